"""Toxicity scores by logistic regression over hashed word patterns.

A text's features are its words, the beginnings of long words, pairs of
neighbours, and pairs with one or two words skipped between them, each
counted once.  FTRL-proximal learning
keeps a rate for every feature and sets weak weights to exactly zero, so
the model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitcast.llm.words import ALPHANUMERIC, Words, in_chunks, mix, read_words, run_hashes

FEATURE_BITS = 20
#: At most about this many labelled documents are learned from, drawn by a hash of their id.
SAMPLE_ROWS = 16_000
PASSES = 3
#: Longer words are also known by so many of their first bytes, which inflected forms share.
STEM_BYTES = 5
#: L1 grows with the root of the row count, as the noise in a feature's summed gradients does.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.1, 0.01


def beginnings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``STEM_BYTES`` of all longer words, and the text each belongs to."""
    if not len(words.starts):
        return words.hashes, words.text_of_word()
    size = np.diff(np.append(words.starts, len(words.codes)))
    place = np.arange(len(words.codes) - words.starts[0]) - np.repeat(words.starts - words.starts[0], size)
    codes = words.codes.copy()
    codes[words.starts[0]:][place >= STEM_BYTES] = 0
    longer = np.add.reduceat(words.codes != 0, words.starts, dtype=np.int64) > STEM_BYTES
    return mix(run_hashes(codes, words.starts)[longer]), words.text_of_word()[longer]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Feature numbers, the text each belongs to, and the number of texts."""
    words = read_words(texts, ALPHANUMERIC)
    h, owner = words.hashes, words.text_of_word()
    found, owners = ([own, stem] for own, stem in zip((h, owner), beginnings(words)))
    for gap in (1, 2, 3):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] >> np.uint64(1)))[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners), len(words)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def feature_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct features of each text."""
    for batch in batches:
        sizes, numbers = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for texts in in_chunks(batch):
            number, owner, n = features(texts)
            both = np.unique(owner << FEATURE_BITS | number)
            sizes.append(np.bincount(both >> FEATURE_BITS, minlength=n))
            numbers.append((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(numbers)))


def _learn(table: pa.Table) -> pa.Table:
    """Weights learned from rows of ``order``, ``label`` and ``features``; feature -1 is the bias."""
    known = [np.append(x, np.int32(1 << FEATURE_BITS)) for chunk in table.column("features").chunks
             for x in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
    order = np.lexsort(([len(x) for x in known], table.column("order").to_numpy()))
    examples, labels = [known[i] for i in order], table.column("label").to_numpy()[order]
    z, n = np.zeros((2, (1 << FEATURE_BITS) + 1))
    sparse = np.full(len(z), L1 * np.sqrt(len(examples)))
    sparse[-1] = 0

    def weights(at):
        strong = np.maximum(np.abs(z[at]) - sparse[at], 0)
        return -np.sign(z[at]) * strong / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += error - (np.sqrt(n[at] + error ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error ** 2
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return pa.table({"feature": np.where(used == len(w) - 1, -1, used), "weight": w[used]})


def learn(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Weights by feature, learned from the documents that ``labels`` marks
    0 or 1.  Other labels, null texts' words and unlabelled documents teach
    nothing; without any label the model is empty.  A repeated label counts
    again, and contradicting labels each count.

    The drawn labels are bounded by ``sample_rows``: they are broadcast, and
    one task learns from the features of their texts, at most
    2^``FEATURE_BITS`` numbers each.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("label"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
    learned = (docs.select(key, F.xxhash64(key).alias("order"), F.col(text).alias("text")).join(F.broadcast(drawn), key)
               .select("order", feature_lists("text").alias("features"), "label").groupBy().applyInArrow(lambda t: _learn(t), "feature bigint, weight double"))
    return {r.feature: r.weight for r in learned.collect()}


def scorer(model: dict[int, float]) -> Callable[[Column], Column]:
    """A column function from texts to the chance of label 1.

    Null and empty texts get the chance of a text without known features;
    an empty model gives 0 throughout.
    """
    bias = model.get(-1, 0.0) if model else -np.inf
    known = np.array(sorted(k for k in model if k >= 0), np.int64)
    values = np.array([model[k] for k in known])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(1 << FEATURE_BITS)
        weight[known] = values
        for batch in batches:
            sums = [np.zeros(0)]
            for texts in in_chunks(batch):
                number, owner, n = features(texts)
                used = weight[number] != 0
                both = np.unique(owner[used] << FEATURE_BITS | number[used])
                sums.append(np.bincount(both >> FEATURE_BITS, weight[both & ((1 << FEATURE_BITS) - 1)], n))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + bias, -700, 700))))

    return score
