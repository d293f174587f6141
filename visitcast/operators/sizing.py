"""Size-checked broadcast.

A side is broadcast only after its size is bounded by a count; beyond the
bound the join is left to the shuffle strategies (sort-merge with adaptive
skew splitting).  ``limit(bound + 1)`` stops a count early on big inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows up to which a lookup side is broadcast.  The district, province and
# spot lookups hold hundreds to a few thousand rows.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_counts(frames: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, int]:
    """Row counts (capped at ``max_rows + 1``) of several frames in one job."""
    tagged = None
    for name, df in frames.items():
        part = df.limit(max_rows + 1).select(F.lit(name).alias("t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    got = {r["t"]: r["n"] for r in tagged.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(got.get(name, 0)) for name in frames}


def join_few(many: DataFrame, few: DataFrame, on, how: str = "inner", bound: DataFrame | None = None) -> DataFrame:
    """``many`` rows joined with ``few``, which has at most as many as ``bound``.

    ``many`` is never broadcast.  Spark estimates a table by the size of its
    files, and those of well compressed rows can be a hundredth of the rows."""
    bound = few if bound is None else bound
    if bound.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        return many.join(F.broadcast(few), on, how)
    return many.hint("merge").join(few, on, how)


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df
