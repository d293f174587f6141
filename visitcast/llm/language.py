"""Language of every word, and from that of the text, by a linear-chain CRF.

A word's features are the word itself (a lexicon) and its letter pairs,
triples and fours, where those that touch the word's edge stand for its
affixes.  Learned transitions say how readily the language changes from one
word to the next, so that a mixed text is labelled in stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.words import LETTERS, in_chunks, read_words

TABLE = 1 << 16
UNKNOWN = "und"
#: Per language, about this many whole documents are learned from, drawn by a hash of their id.
SAMPLE_DOCS = 400
STRETCH, SEQUENCE, BATCH, PASSES, RATE = 24, 64, 256, 3, 0.2
CHAIN_BYTES = 8 << 20


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows for each letter (three columns), the first letter of each
    word, each word's lexicon row, and the first word of each text."""
    words = read_words(texts, LETTERS)
    here, starts = words.codes.astype(np.uint32), words.starts
    before, second, after = np.zeros((3, len(here)), np.uint32)
    before[1:], second[2:], after[:-1] = here[:-1], here[:-2], here[1:]
    before[starts], second[starts], after[starts[starts > 0] - 1] = 0, 0, 0
    second[np.minimum(starts + 1, len(here) - 1)] = 0
    letters = np.flatnonzero(words.codes)
    here, before, second, after = (x[letters] for x in (here, before, second, after))
    pair = before << 8 | here
    row = lambda x, table: (x * np.uint32(2654435761) >> np.uint32(16)) + np.uint32(table * TABLE)
    grams = np.stack([pair, row(pair << 8 | after, 1), row(second << 24 | pair << 8 | after, 2)], axis=1)
    return grams, np.searchsorted(letters, starts), (words.hashes >> np.uint64(48)).astype(np.int64) + 3 * TABLE, words.first


def emissions(weights: np.ndarray, grams: np.ndarray, starts: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    per_letter = weights[grams[:, 0]] + weights[grams[:, 1]] + weights[grams[:, 2]]
    return np.add.reduceat(per_letter, starts) + weights[lexicon]


def forward_backward(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label at each word, and the expected label changes.

    All texts advance together, one word a step; the longest come first, so
    that those still running are always the leading ones.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    running = np.searchsorted(-length, -np.arange(steps), "left")
    fit = np.exp(emission - emission.max(axis=1, keepdims=True)) + 1e-30
    change, forward = np.exp(transition), np.empty_like(fit)
    for t in range(steps):
        at = begin[:running[t]] + t
        now = fit[at] if t == 0 else (now[:running[t]] @ change) * fit[at]
        now /= now.sum(axis=1, keepdims=True)
        forward[at] = now
    pairs, back = np.zeros_like(transition), np.ones((len(begin), fit.shape[1]), fit.dtype)
    for t in range(steps - 1, 0, -1):
        at = begin[:running[t]] + t
        seen = fit[at] * back[:running[t]]
        before = seen @ change.T
        scale = (forward[at - 1] * before).sum(axis=1, keepdims=True)
        pairs += change * (forward[at - 1].T @ (seen / scale))
        forward[at] *= back[:running[t]]
        back[:running[t]] = before / before.sum(axis=1, keepdims=True)
    forward[begin[length > 0]] *= back[length > 0]
    return forward / forward.sum(axis=1, keepdims=True), pairs


#: Sure words that every text gets on top of its own.
DOUBT_WORDS = 10


def learn(docs: DataFrame, key: str, lang: str, text: str = "text") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, feature weights and transitions, learned from the rows whose
    text and language are not null.

    The sample is bounded for each language (``SAMPLE_DOCS`` documents) and
    fits on the driver.  Stretches of different documents are joined to
    sequences, so that changes of language occur to learn from.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang, text)
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((4 * TABLE, 0), np.float32), np.zeros((0, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int((1 << 20) * min(1, SAMPLE_DOCS / n)))])
    sample = (known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.try_element_at(share, F.col(lang)))
              .select(key, lang, F.col(text).alias("text")).toArrow().combine_chunks().sort_by([(key, "ascending"), ("text", "ascending")]))
    texts = sample.column("text").combine_chunks()
    grams, starts, lexicon, first = word_features(texts)
    label = np.repeat(np.searchsorted(languages, sample.column(lang).to_pylist()), np.diff(first))
    return languages, *_fit(grams, starts, lexicon, label, len(languages))


def _fit(grams, starts, lexicon, label, labels) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    weights, transition = np.zeros((4 * TABLE, labels), np.float32), np.zeros((labels, labels), np.float32)
    slopes, change_slopes = np.full_like(weights, 1e-2), np.full_like(transition, 1e-2)
    letters = np.diff(np.append(starts, len(grams)))
    for _ in range(PASSES):
        cuts = np.flatnonzero(random.random(len(label)) < 1 / STRETCH)
        stretches = np.split(np.arange(len(label)), cuts)
        words = np.concatenate([stretches[i] for i in random.permutation(len(stretches))])
        for begin in range(0, len(words), BATCH * SEQUENCE):
            w = words[begin:begin + BATCH * SEQUENCE]
            size = letters[w]
            at = np.concatenate([[0], np.cumsum(size)[:-1]])
            own = grams[np.repeat(starts[w] - at, size) + np.arange(size.sum())]
            first = np.append(np.arange(0, len(w), SEQUENCE), len(w))
            chance, pairs = forward_backward(emissions(weights, own, at, lexicon[w]), first, transition)
            chance[np.arange(len(w)), label[w]] -= 1
            slope = np.zeros_like(weights)
            rows = np.concatenate([own.ravel(), lexicon[w]])
            errors = np.concatenate([np.repeat(np.repeat(chance, size, axis=0), 3, axis=0), chance])
            for k in range(labels):
                slope[:, k] = np.bincount(rows, errors[:, k], len(weights))
            inner = np.setdiff1d(np.arange(1, len(w)), first)
            np.subtract.at(pairs, (label[w][inner - 1], label[w][inner]), 1)
            slopes += slope ** 2
            change_slopes += pairs ** 2
            weights -= RATE * slope / np.sqrt(slopes)
            transition -= RATE * pairs / np.sqrt(change_slopes)
    return weights, transition


def word_chances(texts: pa.Array, weights: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each language at each word, and the first word of each text."""
    found, counts = [np.zeros((0, weights.shape[1]), weights.dtype)], [np.zeros(1, np.int64)]
    for some in in_chunks(texts, CHAIN_BYTES // 8):
        grams, starts, lexicon, first = word_features(some)
        found.append(emissions(weights, grams, starts, lexicon))
        counts.append(np.diff(first))
    emission, first = np.concatenate(found), np.cumsum(np.concatenate(counts))
    if not emission.size:
        return emission, first
    return forward_backward(emission, first, transition)[0], first


def word_labeller(languages: list[str], weights: np.ndarray, transition: np.ndarray) -> Callable[[Column], Column]:
    """A column function from texts to their stretches of one language:
    ``lang``, ``first_word`` (words from 0, runs of letters) and ``n_words``.

    Null texts and texts without letters have no stretches, and none has any
    if no language was learned.
    """
    kind = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])

    @F.arrow_udf("array<struct<lang: string, first_word: int, n_words: int>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, parts = [np.zeros(1, np.int64)], [np.zeros((3, 0), np.int64)]
            for chain in in_chunks(batch, CHAIN_BYTES):
                chance, first = word_chances(chain, weights, transition)
                best = chance.argmax(axis=1) if chance.size else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(chain)), np.diff(first))[:len(best)]
                begins = np.flatnonzero(np.append(True, (best[1:] != best[:-1]) | (owner[1:] != owner[:-1]))[:len(best)])
                sizes.append(np.bincount(owner[begins], minlength=len(chain)))
                parts.append(np.stack([best[begins], begins - first[owner[begins]], np.diff(np.append(begins, len(best)))]))
            lang, word, n = np.concatenate(parts, axis=1)
            columns = [pa.array(languages, pa.string()).take(pa.array(lang)), pa.array(word.astype(np.int32)), pa.array(n.astype(np.int32))]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
                                           pa.StructArray.from_arrays(columns, fields=list(kind)))

    return label


def identifier(languages: list[str], weights: np.ndarray, transition: np.ndarray) -> Callable[[Column], Column]:
    """A column function from texts to ``lang``, ``score`` and ``known``: the
    language with the highest mean chance over all words, that mean, and how
    sure the words are of any learned language each.

    A balanced mixture of learned languages has a low score but is well
    known; other languages and encoded data are not.  ``DOUBT_WORDS`` sure
    words are added, so that no short text is unknown for one odd word.
    Texts that are null or have no letter are ``und``, with 0 for both; so is
    every text if no language was learned.
    """
    shared = pa.array([*languages, UNKNOWN])

    @F.arrow_udf("lang string, score double, known double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best, score, known = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for chain in in_chunks(batch, CHAIN_BYTES):
                chance, first = word_chances(chain, weights, transition)
                count = np.diff(first)
                lettered = pc.fill_null(pc.match_substring_regex(chain, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                sure = lettered & (count > 0) & (len(languages) > 0)
                mean, certain = np.zeros((len(count), max(1, len(languages)))), np.zeros(len(count))
                if len(languages) and first[-1]:
                    mean[count > 0] = np.add.reduceat(chance, first[:-1][count > 0], dtype=np.float64) / count[count > 0, None]
                    certain[count > 0] = np.add.reduceat(chance.max(axis=1), first[:-1][count > 0], dtype=np.float64)
                best.append(np.where(sure, mean.argmax(axis=1), len(languages)))
                score.append(np.where(sure, np.minimum(mean.max(axis=1), 1), 0))
                known.append(np.where(sure, (certain + DOUBT_WORDS) / (count + DOUBT_WORDS), 0))
            yield pa.StructArray.from_arrays([shared.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score)),
                                              pa.array(np.concatenate(known))], ["lang", "score", "known"])

    return identify
