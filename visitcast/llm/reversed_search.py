"""Ranked lexical search with the roles reversed.

Queries are few and documents many, so the queries are indexed: the terms of
all queries form an inverted index that goes to every task, and each document's
term counts stream through it once.  A task keeps only the best documents of
every query; these short lists are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.storage import stored
from visitcast.llm.words import ALPHANUMERIC, in_chunks, read_words

BEST = 10
#: Entries of an index that goes to the tasks, at 12 bytes each.  More queries take more passes.
INDEX_ENTRIES = 2_000_000
#: Scores and matches that a task holds at a time.
BLOCK = 2_000_000
#: Stands for a missing document id, behind all others of equal score.
NO_ID = (1 << 63) - 1


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in in_chunks(batch.column(1)):
            words = read_words(texts, ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)).take(pa.array(words.text_of_word())),
                                              pa.array(words.hashes.view(np.int64))], ["item", "term"])
            done += len(texts)


class QueryIndex:
    """Distinct terms of some queries, and which queries hold each."""

    def __init__(self, entries: pa.Table):
        entries = entries.combine_chunks()
        items = entries.column("item").combine_chunks().dictionary_encode()
        self.items, item = items.dictionary, items.indices.to_numpy()
        self.terms, term = np.unique(entries.column("term").to_numpy().view(np.uint64), return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.holders = item[order].astype(np.int32)
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length of every document, and how often it has each indexed term."""
        for batch in batches:
            done = 0
            for texts in in_chunks(batch.column(1)):
                words = read_words(texts, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
                known = self.terms[place] == words.hashes
                found, times = np.unique(words.text_of_word()[known] * len(self.terms) + place[known], return_counts=True)
                first = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(self.terms)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array(words.counts),
                    pa.ListArray.from_arrays(first, pa.array((found % len(self.terms)).astype(np.int32))),
                    pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))], ["doc", "length", "terms", "times"])
                done += len(texts)

    def best(self, batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best documents of every query among those of a task."""
        item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        least = np.zeros(len(self.items), np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            terms, times = (np.asarray(batch.column(i).flatten(), np.int64) for i in (2, 3))
            size = np.asarray(batch.column(2).value_lengths(), np.int64)
            length = 10 + 90 * batch.column(1).to_numpy() * documents // total
            value = weights[terms] * (1_000_000_000 * times // (1_000 * times + 8 * np.repeat(length, size)))
            reach = (self.first[1:] - self.first[:-1])[terms]
            ends = np.concatenate([[0], np.cumsum(size)])
            load = np.concatenate([[0], np.cumsum(reach)])[ends] + np.arange(len(ids) + 1) * len(self.items)
            begin = 0
            while begin < len(ids):
                end = max(begin + 1, int(np.searchsorted(load, load[begin] + BLOCK, "right")) - 1)
                own = slice(ends[begin], ends[end])
                n = reach[own]
                row = np.repeat(np.repeat(np.arange(end - begin), size[begin:end]), n)
                entry = np.repeat(self.first[terms[own]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                scores = np.zeros((end - begin, len(self.items)), np.int64)
                np.add.at(scores, (row, self.holders[entry]), np.repeat(value[own], n))
                good, of = np.nonzero((scores > 0) & (scores >= least))
                item, score, doc = (np.concatenate(x) for x in ((item, of), (score, scores[good, of]), (doc, ids[begin:end][good])))
                order = np.lexsort((doc, -score, item))
                item, score, doc = item[order], score[order], doc[order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                least[item[rank == k - 1]] = score[rank == k - 1]
                item, score, doc = item[rank < k], score[rank < k], doc[rank < k]
                begin = end
        yield pa.RecordBatch.from_arrays([self.items.take(pa.array(item)), pa.array(doc, mask=doc == NO_ID), pa.array(score)],
                                         ["item", "doc", "score"])


def _blocks(entries: DataFrame) -> int:
    """How many parts the queries are dealt to, so that each part's index
    stays within its bound.  A single query is never cut."""
    sizes = entries.groupBy("item").count()
    queries, parts = sizes.count(), 1
    while parts < queries and sizes.groupBy(F.pmod(F.xxhash64("item"), F.lit(parts))).agg(
            F.sum("count").alias("n")).agg(F.max("n")).first()[0] > INDEX_ENTRIES:
        parts *= 2
    return parts


def search(docs: DataFrame, items: DataFrame, k: int = BEST, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lowered.  Rare terms count more, repeated terms and long documents
    less; a document without a query's terms is not ranked.  Equal scores go by ascending
    document id, missing ids last.  Rows that share a query id are one query
    with the terms of all; rows without one are left out.  Repeated documents
    are each ranked.  Null and empty texts have no terms.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    queries = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    kind = queries.schema["item"].dataType.simpleString()
    entries = stored(queries.mapInArrow(_query_terms, f"item {kind}, term bigint").distinct(), "query-terms")
    found = None
    parts = _blocks(entries)
    for part in range(parts):
        own = entries.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            best = _best_of(texts, QueryIndex(own), k, kind)
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item {kind}, doc bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"))


def _best_of(texts: DataFrame, index: QueryIndex, k: int, kind: str) -> DataFrame:
    counts = stored(texts.mapInArrow(index.count, "doc bigint, length bigint, terms array<int>, times array<int>"), "term-counts")
    documents, total = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(index.terms), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    return counts.mapInArrow(lambda batches: index.best(batches, weights, documents, max(1, total), k),
                             f"item {kind}, doc bigint, score bigint")
