"""Order over a whole table without sorting it in one task.

A table's integer key range is cut into slices of about equal row counts.
A row's slice follows from its key alone, so slices stay the same when a
task runs again, and work that needs neighbours or running totals happens
inside slices, with one small total per slice in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 2_000
MAX_SLICES = 20_000


def slice_bounds(df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE) -> list[int]:
    """Lowest key of each slice but the first, ascending; at most
    ``MAX_SLICES`` numbers.  Null keys belong to the first slice."""
    n = df.agg(F.count(key)).first()[0]
    slices = min(MAX_SLICES, n // rows_per_slice)
    if slices < 2:
        return []
    shares = [i / slices for i in range(1, slices)]
    found = df.agg(F.percentile_approx(F.col(key).cast("long"), shares, 10 * slices)).first()[0]
    return sorted(set(found))


def slice_of(key: Column, bounds: list[int]) -> Column:
    """Number of the slice that holds ``key``: a binary search in ``bounds``."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.coalesce(F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.try_element_at(table, at + step) <= key.cast("long"), at + step).otherwise(at)), F.lit(0))


def running_start(df: DataFrame, slice_col: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one, by
    slice and then by ``order`` inside the slice."""
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(F.col(slice_col).alias("_slice")).agg(F.sum(amount).alias("_total"))
              .select("_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")))
    inside = Window.partitionBy(slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(F.broadcast(totals), F.col(slice_col) == F.col("_slice"))
            .withColumn(name, F.col(name) + F.col("_base")).drop("_slice", "_base"))
