"""Warehouse jobs: the transform run (dimension, incremental fact, marts),
day-level mart refresh, keyed delete + insert, and crash-safe fact loads.

Layout under one root: replaced tables are versioned folders (a version is
visible once committed); the fact and each mart version are partitioned by
``baseYmd`` so a load or refresh rewrites whole days with dynamic partition
overwrite.  Days being written to the fact are first recorded in a marker
table; a restart treats marked days as not loaded and rewrites them.  A
small day manifest, updated before the mark is cleared, lists the stored
days, so finding what is loaded never opens the fact's files.  Days whose
marts are still to be computed are listed likewise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitcast import schemas
from visitcast.functions import district_code
from visitcast.operators import models as M
from visitcast.operators.incremental import (delete_insert, new_days_only,
                                             require_same_schema)
from visitcast.operators.quality import multiset_diff
from visitcast.sources.raw_tables import append_weather, read_tourism, read_weather, replace_tourism
from visitcast.sources.tables import Warehouse

DIM, FACT, BY_CITY, BY_CITY_TOTAL = ("dim_tourist_spot", "fact_tour_weather", "by_city",
                                     "by_city_total")
LOOKUPS = ("korea_dept", "signgu", "tourist_spot")
# The dimension version that both marts were built with.
MARTS_DIM = "marts_dim_version"
# Days that the fact has changed since the marts were computed.
MARTS_DUE = "marts_due_days"
_DAYS = "baseYmd date"


class FactLoadInterrupted(RuntimeError):
    """Raised by a load that was stopped on purpose after a partial write."""


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _write_day_list(wh: Warehouse, days, name: str) -> None:
    """A small table of days, bounded by the calendar, in one file."""
    wh.replace(wh.spark.createDataFrame([(d,) for d in sorted(days)], _DAYS).coalesce(1), name)


def _day_list(wh: Warehouse, name: str) -> set:
    df = wh.read(name)
    return set() if df is None else {r["baseYmd"] for r in df.collect()}


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@dataclass
class FactUpdate:
    """What one fact load did: the days it rewrote."""
    days: list = field(default_factory=list)


class FactTable:
    """The incremental fact: Parquet partitioned by day, plus its marker of
    days in progress."""

    def __init__(self, wh: Warehouse, name: str = FACT):
        self.wh, self.name = wh, name
        self.spark = wh.spark
        self.path = wh.path(name)
        self.loading = f"{name}_loading"
        self.manifest = f"{name}_days"

    def read(self) -> DataFrame | None:
        df = self.wh.read_plain(self.name, schemas.FACT_TOUR_WEATHER)
        return None if df is None else df.select(*schemas.FACT_COLUMNS)

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        return df if df is not None else _empty(self.spark, schemas.FACT_TOUR_WEATHER)

    def days_in_progress(self) -> DataFrame:
        df = self.wh.read(self.loading)
        return df if df is not None else _empty(self.spark, _DAYS)

    def stored_days(self) -> DataFrame:
        """Days the fact holds, from its day manifest (one row per day, so
        no fact file is opened); a fact written without a manifest is
        scanned instead."""
        manifest = self.wh.read(self.manifest)
        if manifest is not None:
            return manifest
        fact = self.read()
        return _empty(self.spark, _DAYS) if fact is None else fact.select("baseYmd").distinct()

    def loaded_days(self) -> DataFrame:
        """Days whose load committed: stored days not marked in progress."""
        return self.stored_days().join(F.broadcast(self.days_in_progress()), "baseYmd", "left_anti")

    def reopen(self, days) -> None:
        """Let the next load rewrite these days, although they are loaded."""
        _write_day_list(self.wh, set(days) | _day_list(self.wh, self.loading), self.loading)

    def reopen_loaded(self, days) -> None:
        """Reopen those of the days that are loaded; the others are open anyway."""
        late = set(days) & {r["baseYmd"] for r in self.loaded_days().collect()}
        if late:
            self.reopen(late)

    def _stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        # The staged copy pins the rows of this load (its inputs may change
        # while it runs) and keeps the write from reading its own target.
        path = self.wh.path(f"_staging/{self.name}-{uuid.uuid4().hex[:12]}")
        rows.select(*schemas.FACT_COLUMNS).hint("rebalance").write.parquet(path)
        staged = self.spark.read.schema(schemas.FACT_TOUR_WEATHER).parquet(path) \
            .select(*schemas.FACT_COLUMNS)
        return path, staged

    def _write_days(self, staged: DataFrame, days: list, stop_after_rows=None, reopened: set = frozenset()) -> None:
        """Mark the days, rewrite them, record them in the day manifest, and
        only then clear the mark; a stop at any point leaves them marked,
        so the next load redoes them.  Reopened days are written only if their
        rows change, and emptied if they have none any more."""
        # The stored days are read before the rewrite.
        before = {r["baseYmd"] for r in self.stored_days().collect()}
        _write_day_list(self.wh, reopened | set(days), self.loading)
        if stop_after_rows is not None:
            self.wh.overwrite_days(stop_after_rows(staged), self.path)
            raise FactLoadInterrupted(f"load stopped with {len(days)} days in progress")
        if reopened:
            self.wh.replace_days(staged, self.path, reopened)
            staged = staged.where(~F.col("baseYmd").isin(list(reopened)))
        if set(days) - reopened:
            self.wh.overwrite_days(staged, self.path)
        _write_day_list(self.wh, before - reopened | set(days), self.manifest)
        _write_day_list(self.wh, _day_list(self.wh, MARTS_DUE) | reopened | set(days), MARTS_DUE)
        _write_day_list(self.wh, [], self.loading)

    def update(self, batch: DataFrame, stop_after_rows=None, complete: bool = False) -> FactUpdate:
        """Add the batch rows of days not yet loaded; loaded days stay frozen,
        days left in progress by a stopped load are rewritten whole.

        ``stop_after_rows`` (a function picking part of the staged rows)
        stops the load after writing only that part, as a crash would.
        A ``complete`` batch has all rows of the days not loaded, so a reopened
        day without any is emptied.
        """
        target = self.read()
        if target is not None:
            require_same_schema(batch, target.schema)
        else:
            require_same_schema(batch, schemas.FACT_TOUR_WEATHER)
        fresh = new_days_only(batch.where(F.col("baseYmd").isNotNull()), self.loaded_days())
        path, staged = self._stage(fresh)
        # The days of one load are bounded by the calendar; the list selects
        # the partitions to rewrite.
        days = sorted(r["baseYmd"] for r in staged.select("baseYmd").distinct().collect())
        reopened = _day_list(self.wh, self.loading) if complete else set()
        if days or reopened:
            self._write_days(staged, days, stop_after_rows, reopened)
        _delete_own(self.spark, path)
        return FactUpdate(days)

    def new_rows(self, weather: DataFrame, visitors: DataFrame, geo: M.Geography) -> DataFrame:
        """Fact rows of the days not yet loaded.  A fact row's day is both its
        reading's day and its visitor row's day, so loaded days are removed
        from both inputs before the join: an incremental run joins only new
        days instead of rebuilding the whole history and discarding it."""
        loaded = F.broadcast(self.loaded_days())
        w = weather.join(loaded, F.to_date(weather["tm"]) == loaded["baseYmd"], "left_anti")
        v = visitors.join(loaded, "baseYmd", "left_anti")
        return M.fact_tour_weather(w, v, geo)

    def pending_days(self, batch: DataFrame) -> DataFrame:
        """Days an update with ``batch`` would add, with their row counts."""
        fresh = new_days_only(batch.where(F.col("baseYmd").isNotNull()), self.loaded_days())
        return fresh.groupBy("baseYmd").agg(F.count(F.lit(1)).alias("fact_rows"))

    def delete_insert(self, batch: DataFrame, keys: list[str] = schemas.FACT_KEY) -> FactUpdate:
        """Remove fact rows whose key the batch holds, insert the batch;
        only the days the batch touches are rewritten."""
        require_same_schema(batch, self.read_or_empty().schema)
        path, staged_batch = self._stage(batch.where(F.col("baseYmd").isNotNull()))
        days = sorted(r["baseYmd"] for r in staged_batch.select("baseYmd").distinct().collect())
        if days:
            touched = self.read_or_empty().where(F.col("baseYmd").isin(days))
            merged = delete_insert(touched, staged_batch, keys)
            mpath, staged_merge = self._stage(merged)
            self._write_days(staged_merge, days)
            _delete_own(self.spark, mpath)
        _delete_own(self.spark, path)
        return FactUpdate(days)


def _read_versioned(wh: Warehouse, name: str, columns: list[str]) -> DataFrame | None:
    df = wh.read(name)
    return None if df is None else df.select(*columns)


def load_lookups(wh: Warehouse, lookups: dict[str, DataFrame], count: bool = False) -> dict[str, int]:
    """Replace each lookup table in full with its source rows; optionally
    count what is now stored."""
    counts = {}
    for name in LOOKUPS:
        if name in lookups:
            wh.replace(lookups[name], name)
            if count:
                counts[name] = wh.read(name).count()
    return counts


def stored_geography(wh: Warehouse) -> M.Geography:
    return M.Geography(wh.read(LOOKUPS[2]), wh.read(LOOKUPS[1]), wh.read(LOOKUPS[0]))


def read_by_city(wh: Warehouse) -> DataFrame | None:
    return _read_versioned(wh, BY_CITY, schemas.BY_CITY_COLUMNS)


def read_by_city_total(wh: Warehouse) -> DataFrame | None:
    return _read_versioned(wh, BY_CITY_TOTAL, schemas.BY_CITY_TOTAL_COLUMNS)


def read_dim(wh: Warehouse) -> DataFrame | None:
    return _read_versioned(wh, DIM, [f.name for f in schemas.DIM_TOURIST_SPOT.fields])


def refresh_marts_for_days(wh: Warehouse, days: list, geo: M.Geography | None = None) -> None:
    """Recompute both marts for the given days only, rewriting those day
    partitions of the current mart versions; other days stay untouched."""
    if not days:
        return
    geo = geo or M.Geography(wh.read("tourist_spot"), wh.read("signgu"), wh.read("korea_dept"),
                             dim=read_dim(wh))
    cur_city, cur_total = wh.current(BY_CITY), wh.current(BY_CITY_TOTAL)
    if cur_city is None or cur_total is None:
        rebuild_marts(wh, geo)
        return
    fact = FactTable(wh).read_or_empty().where(F.col("baseYmd").isin(days))
    by_city = M.mart_by_city(fact, geo)
    spath = wh.path(f"_staging/{BY_CITY}-{uuid.uuid4().hex[:12]}")
    by_city.hint("rebalance").write.parquet(spath)
    staged = wh.spark.read.parquet(spath).select(*schemas.BY_CITY_COLUMNS)
    wh.replace_days(staged, cur_city, days)
    wh.replace_days(M.mart_by_city_total(staged), cur_total, days)
    _delete_own(wh.spark, spath)
    _write_day_list(wh, _day_list(wh, MARTS_DUE) - set(days), MARTS_DUE)


def rebuild_marts(wh: Warehouse, geo: M.Geography) -> None:
    """Replace both marts in full: by_city from the stored fact and
    dimension, by_city_total from the stored by_city."""
    fact = FactTable(wh).read_or_empty()
    wh.replace(M.mart_by_city(fact, geo), BY_CITY, partition_by=["baseYmd"])
    wh.replace(M.mart_by_city_total(read_by_city(wh)), BY_CITY_TOTAL, partition_by=["baseYmd"])
    if _day_list(wh, MARTS_DUE):
        _write_day_list(wh, [], MARTS_DUE)


def _record_marts_dim(wh: Warehouse) -> None:
    """Both marts are complete for the current dimension."""
    wh.replace(wh.spark.createDataFrame([(wh.current(DIM),)], "version string").coalesce(1), MARTS_DIM)


def change_lookups(wh: Warehouse, lookups: dict[str, DataFrame]) -> None:
    """Switch to new lookup tables and carry them into loaded days.

    Only days with readings of a spot, or visitors of a district code, whose
    place changes are computed again, and of these only days whose rows change
    are written.  These days are reopened first, so a refresh after a stop
    completes the change."""
    if all(_same_rows(lookups[n], wh.read(n)) for n in LOOKUPS):
        refresh_warehouse(wh)
        return
    old, new = stored_geography(wh), M.Geography(*[lookups[n] for n in reversed(LOOKUPS)])
    spots = multiset_diff(old.dim(), new.dim(), old.dim().columns).select("spotName").distinct()
    codes = multiset_diff(old.signgu, new.signgu, new.signgu.columns).select(F.col("signgu_code").alias("code")).distinct()
    weather, visitors = read_weather(wh), read_tourism(wh)
    touched = weather.join(old.dim_side(spots), "spotName", "left_semi").select(F.to_date("tm").alias("day")).union(
        visitors.withColumn("code", district_code("signguCode")).join(codes, "code", "left_semi").select("baseYmd"))
    # Days are bounded by the calendar.
    days = {r["day"] for r in touched.distinct().collect()} - {None}
    fact = FactTable(wh)
    if days:
        fact.reopen(days)
    wh.replace_together(lookups)
    geo = stored_geography(wh)
    wh.replace(geo.dim(), DIM)
    geo = geo.with_dim(read_dim(wh))
    loaded = [r["baseYmd"] for r in fact.loaded_days().collect()]
    fact.update(fact.new_rows(read_weather(wh, lambda day: ~day.isin(loaded)), visitors, geo), complete=True)
    refresh_marts_for_days(wh, sorted(_day_list(wh, MARTS_DUE)), geo)
    _record_marts_dim(wh)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return multiset_diff(a, b, a.columns).limit(1).count() == 0


def refresh_warehouse(wh: Warehouse, extra_visitors: DataFrame | None = None,
                      extra_weather: DataFrame | None = None) -> DataFrame:
    """The transform run, in order: spot dimension, incremental fact,
    by_city, by_city_total, each reading the stored result before it.

    Work follows change: an unchanged dimension is not rewritten, and when
    the dimension is unchanged only the days the fact load added are
    recomputed in the marts; a run with unchanged inputs writes nothing.
    The marts' dimension version is stored once both are complete, so a run
    after a stop anywhere rebuilds or completes them.
    ``extra_visitors`` and ``extra_weather`` are rows kept outside the raw
    tables (streamed loads) that count as part of them; extra visitor rows
    replace stored ones of the same day, district and class.
    """
    lookups = {n: wh.read(n) for n in LOOKUPS}
    geo_new = M.Geography(lookups["tourist_spot"], lookups["signgu"], lookups["korea_dept"])
    old_dim = read_dim(wh)
    dim_changed = old_dim is None or not _same_rows(geo_new.dim(), old_dim)
    if dim_changed:
        wh.replace(geo_new.dim(), DIM)
    geo = geo_new.with_dim(read_dim(wh))
    covered = wh.read(MARTS_DIM)
    marts_stale = dim_changed or covered is None or covered.first()[0] != wh.current(DIM)
    fact = FactTable(wh)
    # Named days select the files to read where the raw tables are laid out by day.
    loaded = [r["baseYmd"] for r in fact.loaded_days().collect()]
    weather = read_weather(wh, lambda day: ~day.isin(loaded))
    visitors = read_tourism(wh).where(~F.col("baseYmd").isin(loaded))
    if extra_weather is not None:
        weather = weather.unionByName(extra_weather)
    if extra_visitors is not None:
        key = ["baseYmd", "signguCode", "touDivNm"]
        visitors = visitors.join(extra_visitors.select(*key), key, "left_anti").select(*schemas.TOURISM_COLUMNS) \
            .unionByName(extra_visitors)
    fact.update(fact.new_rows(weather, visitors, geo), complete=True)
    if marts_stale or wh.current(BY_CITY_TOTAL) is None:
        rebuild_marts(wh, geo)
        _record_marts_dim(wh)
    else:
        refresh_marts_for_days(wh, sorted(_day_list(wh, MARTS_DUE)), geo)
    return read_by_city_total(wh)


def seed_warehouse(wh: Warehouse, sources) -> Warehouse:
    """Load raw tables and lookups into an empty warehouse (a restore from
    a folder of raw tables)."""
    load_lookups(wh, {n: getattr(sources, n) for n in LOOKUPS})
    replace_tourism(wh, sources.tourism)
    append_weather(wh, sources.weather_info)
    return wh
