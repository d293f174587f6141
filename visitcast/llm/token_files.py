"""Token ids of a corpus as ORC files in document order.

ORC packs integer runs tightly, its row indexes and Bloom filters on the
document id let a reader skip the stripes it doesn't need, and stripes can
be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from visitcast.llm.tokens import as_lists

SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens int, ids array<int>"
#: Rows hold hundreds of ids, so an index entry covers fewer of them than usual.
OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
           "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20)}


def write_tokens(docs: DataFrame, path: str, encode: Callable, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids to a new folder, ascending by ``key`` over
    all files and inside each; null keys come first.

    A row also has the file part's number and how many ids stand before it
    in that part, so that readers find its place in the whole corpus from
    one total for each part.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for ids, first in encode(batch.column(1)):
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(size)), pa.array(np.full(len(size), part, np.int32)),
                    pa.array(start + first[:-1]), pa.array(size.astype(np.int32)), as_lists(ids, first)],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                done, start = done + len(size), start + len(ids)

    (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(tokenize, SCHEMA).write.options(**OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` of every document."""
    stored = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return (stored.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    values = np.asarray(ids.flatten(), np.int32).astype("<i4", copy=False)
    ends = np.cumsum(np.asarray(ids.value_lengths(), np.int64))
    return pa.array([zlib.crc32(x) for x in np.split(values, ends[:-1])] if len(ids) else [], pa.int64())
