"""Reproducible shuffle of a table into shards, without moving its rows.

Every row gets its number in key order, and a Feistel network permutes the
numbers.  The permuted place is a function of row number, row count and
seed alone: shard and slot can be computed for any row, and shards differ
by at most one row however often a key or a text repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.order import running_start, slice_bounds, slice_of

ROUNDS = 4
MAX_WALK = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Place of row ``number`` (0 to ``rows`` - 1) in the shuffled order.

    The network permutes the numbers below side * side, the next square
    from ``rows`` up.  A result outside the table is permuted again until
    it falls inside (cycle walking).  A walk is never longer than the gap to
    the square; for more than 1,000 rows a step leaves the table with a
    chance under 7 %, so ``MAX_WALK`` steps end every walk, and a row that
    should still be outside stops the query instead of being misplaced.
    """
    side = math.isqrt(max(rows, 1) - 1) + 1
    keys = F.array(*[F.lit(seed * ROUNDS + i) for i in range(ROUNDS)])

    def network(x: Column) -> Column:
        halves = F.aggregate(
            keys, F.struct((x / side).cast("bigint").alias("left"), (x % side).alias("right")),
            lambda h, key: F.struct(h["right"].alias("left"),
                                    ((h["left"] + F.pmod(F.xxhash64(h["right"], key), F.lit(side))) % side).alias("right")))
        return halves["left"] * side + halves["right"]

    walk = F.sequence(F.lit(1), F.lit(min(side * side - rows, MAX_WALK) + 1))
    place = F.aggregate(walk, network(number), lambda x, _: F.when(x < rows, x).otherwise(network(x)))
    return F.when(place < rows, place).otherwise(F.raise_error(F.lit("the walk left the table")).cast("bigint"))


def shuffled_shards(df: DataFrame, key: str, shards: int, seed: int = 0, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in
    its shard) to every row.

    Rows are numbered by ``key``, null first, then by ``ties``; rows equal in
    all of these are interchangeable.  Existing columns named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.  Only narrow rows
    should be passed: they are sorted inside slices of the key range.
    """
    rows = df.count()
    cut = df.withColumn("_part", slice_of(F.col(key), slice_bounds(df, key)))
    order = [F.col(c).asc_nulls_first() for c in (key, *ties)]
    place = permuted(F.col("_row"), rows, seed)
    return (running_start(cut, "_part", order, F.lit(1), "_row").withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards))
            .drop("_part", "_row", "_place"))
