"""Benchmark passages in training texts, also with words replaced, inserted
or left out.

Spaced seeds hash a few words at fixed places and ignore those between, so
a replaced word spoils only the seeds that look at it.  Seeds of the
benchmark and of the texts are matched, and around every match the passage
is aligned with the text word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.words import ALPHANUMERIC, Words, in_chunks, mix, read_words

#: 1: the word is looked at, 0: it may be any word.  These are all ways to
#: look at three of up to six words.  If half of a passage's words, and five at
#: least, are in place, three of them lie within six words, so one mask hits.
MASKS = tuple("1" + "".join("01"[i == middle] for i in range(1, last)) + "1" for last in range(2, 6) for middle in range(1, last))
#: Shorter passages are found only word for word, as others can't be told from chance.
LEAST_WORDS = 5
#: A text contains a passage if it has this share of its words in order.
LEAST_SHARE = 0.5
#: It also does if so many of the passage's words stand there verbatim, whatever their share.
VERBATIM_WORDS = 13
#: Inserted and missing words may shift parts of a passage by so many words.
MOST_SHIFT = 8
#: A shifted part joins the others if it adds at least so many equal words.
SHIFT_COST = 3
#: The benchmark is matched in parts of about this many characters, each small enough for every task.
PART_CHARS = 16 << 20
FILTER_BITS = 22
BLOCK_WORDS = 1 << 17
BLOCK_HITS = 1 << 18


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for every place where the mask fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


def _shifts() -> np.ndarray:
    """Shifts by preference: the later, the smaller."""
    return np.array(sorted(range(-MOST_SHIFT, MOST_SHIFT + 1), key=lambda s: (-abs(s), s)))


def align(near: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the equal words of the best alignment, by how much the
    passage's beginning is shifted in it, and the longest verbatim stretch.

    ``near`` holds the text around the passage's supposed place, with
    ``MOST_SHIFT`` more words on either side.  Column d of the state is the
    passage shifted by d - ``MOST_SHIFT``.  One number holds score, equal
    words and first shift, so that the maximum settles all three.
    """
    width, score, equal = 2 * MOST_SHIFT + 1, 1 << 32, 1 << 8
    best = np.tile(np.argsort(_shifts()), (len(near), 1)).astype(np.int64)
    skipped = np.full_like(best, -(1 << 62))
    run, longest = np.zeros((len(near), width), np.int32), np.zeros(len(near), np.int32)
    for i in range(passages.shape[1]):
        same = near[:, i:i + width] == passages[:, i:i + 1]
        run = (run + 1) * same
        np.maximum(longest, run.max(axis=1), out=longest)
        skipped[:, :-1] = np.maximum(skipped[:, 1:], best[:, 1:] - SHIFT_COST * score)
        skipped[:, -1] = -(1 << 62)
        best = np.maximum(best + same * (score + equal), skipped)
        best[:, 1:] = np.maximum(best[:, 1:], np.maximum.accumulate(best, axis=1)[:, :-1] - SHIFT_COST * score)
    top = best.max(axis=1)
    return top % score // equal, _shifts()[top % equal], longest


class Index:
    """Passages and their seeds, by mask."""

    def __init__(self, ids: list, texts: list):
        words = read_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids, self.hashes, self.first = ids, words.hashes, words.first
        item, self.filters, self.seeds, self.places = words.text_of_word(), {}, {}, {}
        offset = np.arange(len(item)) - self.first[item]
        for mask in MASKS:
            every = seeds(self.hashes, mask)
            whole = np.flatnonzero((words.counts[item] >= LEAST_WORDS)[:len(every)] & (item[:len(every)] == item[len(item) - len(every):]))
            every, place = every[whole], np.stack([item[whole], offset[whole]], axis=1)
            order = np.argsort(every, kind="stable")
            self.seeds[mask], self.places[mask] = every[order], place[order]
            self.filters[mask] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[mask][every >> np.uint64(64 - FILTER_BITS)] = True

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the passages it contains, with the word where each begins."""
        words = read_words(texts, ALPHANUMERIC)
        owner, places = words.text_of_word(), self._verbatim(words)
        hits, per_word = [], np.zeros(len(owner) + 1, np.int64)
        for mask in MASKS:
            own = seeds(words.hashes, mask)
            at = np.flatnonzero(self.filters[mask][own >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.seeds[mask], own[at], side) for side in ("left", "right"))
            at, low, high = (x[high > low] for x in (at, low, high))
            per_word[at + 1] += high - low
            hits.append((self.places[mask], at, low, high))
        total, begin = np.cumsum(per_word), 0
        # A phrase may begin thousands of passages, so hits are followed up a stretch of words at a time.
        while total[begin] < total[-1]:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + BLOCK_HITS, "right")) - 1)
            found = [np.zeros((3, 0), np.int64)]
            for entries, at, low, high in hits:
                some = slice(*np.searchsorted(at, (begin, end)))
                size = high[some] - low[some]
                entry = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low[some], size)
                item, offset = entries[entry].T
                place = np.repeat(at[some], size)
                found.append(np.stack([owner[place], item, place - offset]))
            text, item, start = np.concatenate(found, axis=1)
            order = np.lexsort((start, text, item, np.diff(self.first)[item]))
            text, item, start = text[order], item[order], start[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1])
            places += self._confirmed(words, text[new], item[new], start[new])
            begin = end
        return self._apart(words, places)

    def _verbatim(self, words: Words) -> list[tuple]:
        """Places of the passages too short for seeds, which must stand there word for word."""
        owner, size, places = words.text_of_word(), np.diff(self.first), []
        for n in range(1, LEAST_WORDS):
            items = np.flatnonzero(size == n)
            if not len(items):
                continue
            wanted, own = seeds(self.hashes, "1" * n)[self.first[items]], seeds(words.hashes, "1" * n)
            order = np.argsort(wanted, kind="stable")
            at = np.flatnonzero(np.isin(own, wanted) & (owner[:len(own)] == owner[len(owner) - len(own):]))
            low, high = (np.searchsorted(wanted[order], own[at], side) for side in ("left", "right"))
            for place, first, last in zip(at.tolist(), low.tolist(), high.tolist()):
                places += [(int(owner[place]), int(items[i]), -n, place, n) for i in order[first:last]]
        return places

    def _confirmed(self, words: Words, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> list[tuple]:
        """The places, sorted by passage length, where the passage really stands."""
        size, places, begin = np.diff(self.first)[item], [], 0
        while begin < len(text):
            end = min(len(text), begin + max(1, BLOCK_WORDS // int(size[begin])))
            end = begin + max(1, int(np.searchsorted(size[begin:end], 2 * size[begin], "right")))
            t, p, s, n = (x[begin:end] for x in (text, item, start, size))
            step = np.arange(n[-1])
            passages = np.where(step < n[:, None], self.hashes[np.minimum(self.first[p][:, None] + step, len(self.hashes) - 1)], np.uint64(1))
            at = s[:, None] + np.arange(-MOST_SHIFT, n[-1] + MOST_SHIFT)
            inside = (at >= words.first[t][:, None]) & (at < words.first[t + 1][:, None])
            near = np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], np.uint64(0))
            least = np.maximum(LEAST_WORDS, LEAST_SHARE * n)
            width = 2 * MOST_SHIFT + 1
            present = sum((near[:, i:i + width] == passages[:, i:i + 1]).any(axis=1).astype(np.int64) for i in step)
            able = np.flatnonzero(present >= np.minimum(least, VERBATIM_WORDS))
            equal, shift, longest = align(near[able], passages[able])
            sure = (equal >= least[able]) | (longest >= VERBATIM_WORDS)
            able = able[sure]
            places += zip(t[able].tolist(), p[able].tolist(), (-equal[sure]).tolist(), (s[able] + shift[sure]).tolist(), n[able].tolist())
            begin = end
        return places

    def _apart(self, words: Words, places: list[tuple]) -> list[list[dict]]:
        """The best of all places where a passage would overlap itself."""
        out: list[list[dict]] = [[] for _ in range(len(words))]
        kept: dict[tuple[int, int], list[int]] = {}
        for t, p, equal, s, n in sorted(set(places)):
            others = kept.setdefault((t, p), [])
            i = bisect_left(others, s)
            if all(abs(s - other) >= min(n, MOST_SHIFT + 1) for other in others[max(0, i - 1):i + 1]):
                others.insert(i, s)
                out[t].append({"item_id": self.ids[p], "first_word": int(s - words.first[t]), "n_words": n, "n_equal": -equal})
        return out


OVERLAP = "array<struct<item_id: bigint, first_word: bigint, n_words: int, n_equal: int>>"


def _finder(index: Index) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int32()), ("n_equal", pa.int32())]))

    @F.arrow_udf(OVERLAP)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([x for texts in in_chunks(batch) for x in index.overlaps(texts)], kind)

    return find


def benchmark_overlaps(benchmark: DataFrame, item: str = "item_id", passage: str = "text") -> Callable[[Column], Column]:
    """A column function from texts to the benchmark passages in them.

    Words are letters and digits, lower case; ``first_word`` is negative if
    a passage's beginning is cut off.  Null and empty texts contain nothing,
    and passages that are null or without words are never found; those
    shorter than ``LEAST_WORDS`` words only word for word.  Repeated passages are each reported.  A long benchmark is
    matched part by part.
    """
    rows = benchmark.where(F.col(passage).isNotNull()).select(F.col(item).cast("bigint").alias("id"), F.col(passage).alias("text"))
    parts = (rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PART_CHARS + 1
    finders = []
    for part in range(parts):
        found = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        finders.append(_finder(Index([r.id for r in found], [r.text for r in found])))
    return lambda text: F.concat(*[find(text) for find in finders])
