"""Groups of near-duplicate documents.

Documents with the same set of shingles are one class.  Classes whose
SetSketch registers agree in a band of neighbours fall into one family,
which needs no pairs: every class links to the lowest one in its bucket.
Inside a family, pairs that are not connected yet are estimated from their
registers and confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm import setsketch
from visitcast.llm.components import connected
from visitcast.llm.storage import stored
from visitcast.llm.words import in_chunks, mix, read_words

SHINGLE_WORDS = 5
#: Documents are similar if they share this percentage of their shingles.
PERCENT = 80
#: At 80 % similarity, all 64 bands of 8 registers miss with a chance of 8 in a million.
BAND_ROWS = 8
BLOCK_CLASSES = 4_096
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    hashes, first = read_words(texts).shingles(words)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def digest(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in in_chunks(batch.column(1)):
            sets = shingle_sets(texts, words)
            keys = setsketch.band_keys(setsketch.sketches(*_joined(sets)), BAND_ROWS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(done, len(texts)), pa.array(map(len, sets), pa.int64()),
                pa.array([digest(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))],
                ["id", "n_shingles", "digest", "bands"])
            done += len(texts)


def _links(table: pa.Table, words: int, percent: int) -> pa.Table:
    """A link from every similar class to the lowest it is connected with in
    its family; only pairs that are not connected yet are looked at."""
    table = table.combine_chunks().sort_by([("family", "ascending"), ("class", "ascending")])
    sets = []
    for column in table.column("text").chunks:
        for texts in in_chunks(column):
            sets += shingle_sets(texts, words)
    ids, family = table.column("class").to_numpy(), table.column("family").to_numpy()
    right = np.array([len(s) > 0 and digest(s) == d for s, d in zip(sets, table.column("digest").to_pylist())], bool)
    right[1:] &= ~((ids[1:] == ids[:-1]) & right[:-1])
    place = np.flatnonzero(right)
    sets, ids, family = [sets[i] for i in place], ids[place], family[place]
    sizes = np.array([len(s) for s in sets])
    lowest = ids.copy()
    for begin, end in zip(*_runs(family)):
        own, size, root = sets[begin:end], sizes[begin:end], np.arange(end - begin)
        registers = setsketch.sketches(*_joined(own)) if len(own) > 16 else None
        for i in range(len(own) - 1):
            others = i + 1 + np.flatnonzero((root[i + 1:] != root[i])
                                            & (100 * np.minimum(size[i + 1:], size[i]) >= percent * np.maximum(size[i + 1:], size[i])))
            if registers is not None and len(others):
                equal = (registers[others] == registers[i]).sum(axis=1)
                others = others[np.argsort(-equal, kind="stable")]
                others = others[setsketch.may_reach(percent / 100, registers[i], registers[others], size[i], size[others])]
            for j in others:
                if root[j] != root[i]:
                    common = len(np.intersect1d(own[i], own[j], assume_unique=True))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        root[(root == root[i]) | (root == root[j])] = min(root[i], root[j])
        lowest[begin:end] = ids[begin:end][root]
    linked = lowest != ids
    return pa.table({"a": ids[linked], "b": lowest[linked]})


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end index of every run of equal values."""
    if not len(values):
        return values, values
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])


def families(classes: DataFrame) -> DataFrame:
    """``class`` and ``family`` of all classes that share a band with another."""
    # The null check stands here because the join below adds it to one side alone, and then Spark deals out the bands twice.
    bands = classes.where("class is not null").select("class", F.explode("bands").alias("band")).repartition("band")
    hubs = bands.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("most")).where("most > hub")
    return connected(bands.join(hubs.select("band", "hub"), "band").select(F.col("class").alias("a"), F.col("hub").alias("b"))
                     ).select(F.col("node").alias("class"), F.col("component").alias("family"))


def similar_links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between classes, enough to connect what is similar.

    Small families share a task's group.  A family beyond the block limits is
    cut into blocks, and every two blocks meet in a group of their own.
    Members grow with the corpus, so they are never broadcast to the texts.
    """
    members = stored(families(classes).join(classes.select("class", "digest", "n_shingles"), "class"), "families")
    wide = (members.groupBy("family").agg(F.count("class").alias("n"), F.sum("n_shingles").alias("s"))
            .select("family", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("s") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    groups = members.count() // 500 + 1
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.col("family").alias("group"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    small = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(groups)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    placed = (members.join(wide, "family")
              .withColumn("at", F.explode(F.when(F.col("blocks") > 1, meets).otherwise(small)))
              .select("class", "family", "digest", "at.*"))
    return (docs.withColumnRenamed("id", "class").join(placed.hint("merge"), "class").groupBy("group", "low", "high")
            .applyInArrow(lambda group: _links(group, words, percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct shingles of ``words`` words, lower
    case and split at ASCII white space; fewer words are one shingle.  Two
    documents are linked if they share ``percent`` of their shingles, and a
    component's id is the lowest document id in it.  Null and blank texts
    have no shingles and are alone.  Rows without an id are alone and have
    a null component.  Repeated rows each keep their row.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(texts.mapInArrow(lambda batches: _sketch(batches, words),
                                       "id bigint, n_shingles bigint, digest bigint, bands array<bigint>"), "sketches")
    classes = stored(sketched.where("digest is not null and id is not null").groupBy("digest", "n_shingles")
                     .agg(F.min("id").alias("class"), F.any_value("bands").alias("bands")), "classes")
    groups = connected(similar_links(texts, classes, words, percent))
    known = (classes.select("digest", "n_shingles", "class")
             .join(groups.withColumnRenamed("node", "class"), "class", "left")
             .select("digest", "n_shingles", F.coalesce("component", "class").alias("component_id")))
    return (sketched.select(F.col("id").alias(id_col), "n_shingles", "digest")
            .join(known, ["digest", "n_shingles"], "left")
            .select(id_col, "n_shingles", F.when(F.col(id_col).isNotNull(), F.coalesce("component_id", F.col(id_col))).alias("component_id")))
