"""Daily loads, recovery, seed reload and backfill.

Each load reads the raw feed for its day, checks it, and writes through the
warehouse's commit rules; a load that finds nothing usable raises before
writing anything.  The backfill evaluates a whole range of run days as one
set-based job instead of a loop of daily jobs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitcast import schemas
from visitcast.functions import day_key, parse_day
from visitcast.operators.quality import dedupe, multiset_diff, validate_spot_catalogue
from visitcast.plans import warehouse as W
from visitcast.sources import archive as A
from visitcast.sources import lookups as LU
from visitcast.sources import visitor_feed as VF
from visitcast.sources import weather_feed as WF
from visitcast.sources.tables import Warehouse

ARCHIVE = "visitor_archive"
ARCHIVE_QUARANTINE = "archive_quarantine"
PAGE_QUARANTINE = "visitor_page_quarantine"
FORECAST_LOG = "weather_call_log"


class NoUsableData(RuntimeError):
    """A daily load found nothing it may load."""


class RejectedArchive(RuntimeError):
    """A strict archive load met a line it may not load."""


class CatalogueProblems(RuntimeError):
    """A spot catalogue failed validation, so it was not loaded."""


# Visitors -----------------------------------------------------------------

def visitor_rows_for_day(pages: DataFrame, run_day: datetime.date) -> DataFrame:
    """New visitor-table rows of one requested day (no fetch id)."""
    day_pages = pages.where(F.col("start_ymd") == run_day.strftime("%Y%m%d"))
    return VF.parse_visitor_pages(day_pages).select(*schemas.TOURISM_COLUMNS)


def gate_pages(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Verdict per fetch; pages of unusable fetches go to a quarantine."""
    wh.append(VF.quarantined_pages(pages), PAGE_QUARANTINE)
    return VF.payload_gate(pages)


def ingest_visitors_daily(wh: Warehouse, pages: DataFrame, run_day: datetime.date,
                          refresh: bool = True) -> DataFrame:
    """Load one day's visitor pages: check the fetches, add the typed rows
    to the history, write the history as the CSV archive, and replace the
    visitor table from that archive.  Returns the visitor table."""
    day_pages = pages.where(F.col("start_ymd") == run_day.strftime("%Y%m%d"))
    usable = VF.payload_gate(day_pages).where(F.col("verdict") == VF.OK)
    if usable.limit(1).count() == 0:
        raise NoUsableData(f"no usable visitor fetch for {run_day}")
    new = VF.parse_visitor_pages(day_pages).select(*schemas.TOURISM_COLUMNS)
    history = W.read_tourism(wh).unionByName(new)
    replace_visitors_via_archive(wh, history)
    if refresh:
        W.refresh_warehouse(wh)
    return W.read_tourism(wh)


def replace_visitors_via_archive(wh: Warehouse, history: DataFrame) -> None:
    """Write the history as a new archive version, then reload the visitor
    table from that archive alone."""
    target = wh.path(f"{ARCHIVE}/{_version()}")
    A.write_archive(history, target)
    W.replace_tourism(wh, A.read_archive(wh.spark, target))


def _version() -> str:
    from visitcast.sources.tables import new_version_name
    return new_version_name()


def read_current_archive(wh: Warehouse) -> DataFrame:
    return A.read_archive(wh.spark, wh.current(ARCHIVE))


def archive_roundtrip(wh: Warehouse, tourism: DataFrame) -> DataFrame:
    """Write visitor rows as the archive and read them back."""
    A.write_archive(tourism, wh.path(f"{ARCHIVE}/{_version()}"))
    return read_current_archive(wh)


def recover_visitors_from_archive(wh: Warehouse, lines: DataFrame, refresh: bool = True) -> DataFrame:
    """Rebuild the visitor table from raw archive lines, strictly: any
    rejected line fails the job before anything is written."""
    parsed = A.parse_archive_lines(lines)
    bad = parsed.where(F.col("status") != A.OK).limit(1).collect()
    if bad:
        raise RejectedArchive(f"archive line rejected: {bad[0].asDict()}")
    W.replace_tourism(wh, parsed.select(*schemas.TOURISM_COLUMNS))
    if refresh:
        W.refresh_warehouse(wh)
    return W.read_tourism(wh)


def bulk_load_validated(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load clean archive lines into the visitor table and set the others
    apart with their reason.  Returns every line with its status."""
    parsed = A.parse_archive_lines(lines)
    W.replace_tourism(wh, parsed.where(F.col("status") == A.OK).select(*schemas.TOURISM_COLUMNS))
    rejected = parsed.where(F.col("status") != A.OK) \
        .select("file_name", "line_no", "status").dropDuplicates()
    wh.append(lines.dropDuplicates(["file_name", "line_no"]).join(rejected, ["file_name", "line_no"]),
              ARCHIVE_QUARANTINE)
    return parsed


def load_archive_drop(wh: Warehouse, lines: DataFrame, refresh: bool = True) -> DataFrame:
    """Load archive files handed in later, each whole or not at all: one bad
    line refuses its file, and the others go on.  Refused lines are set apart
    with their reason.  Returns a report with one row per file.

    All accepted files reach the visitor table in one step."""
    path = wh.path(f"_staging/drop-{_version()}")
    A.parse_archive_lines(lines, spaces_are_data=True).write.parquet(path)
    parsed = wh.spark.read.parquet(path)
    bad = F.col("status") != A.OK
    files = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in (A.EXTRA_FIELD, A.BAD_DATE, A.BAD_COUNT)],
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"), F.sum("touNum").alias("visitors"))
    clean = F.col("first_bad_line").isNull()
    report = lines.select("file_name").distinct().join(files, "file_name", "left").select(
        "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", A.EXTRA_FIELD, A.BAD_DATE, A.BAD_COUNT)],
        "first_bad_line", F.when(clean, F.coalesce("lines", F.lit(0))).otherwise(0).cast("long").alias("loaded_rows"),
        F.when(clean, F.col("visitors")).alias("visitors"))
    wh.append(lines.join(parsed.where(bad).select("file_name", "line_no", "status").distinct(), ["file_name", "line_no"]),
              ARCHIVE_QUARANTINE)
    refused = parsed.where(bad).select("file_name").distinct()
    accepted = parsed.join(refused, "file_name", "left_anti").select(*schemas.TOURISM_COLUMNS)
    if accepted.limit(1).count():
        replace_visitors_via_archive(wh, W.read_tourism(wh).unionByName(accepted))
    if refresh:
        W.refresh_warehouse(wh)
    return report


def correct_loaded_days(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Bring revised visitor counts into days that are already loaded.

    A delivered row replaces all rows of its day, district and class, and adds
    what was missing so far.  Only days whose rows really change are rewritten,
    in the fact and in both marts; a second run finds none.  The days are
    reopened before the visitor table changes, so a run after a stop anywhere
    completes the correction.  Returns the mart over all classes."""
    old = W.read_tourism(wh)
    path = wh.path(f"_staging/corrections-{_version()}")
    # The table's days are bounded by the calendar.
    loaded = F.broadcast(old.select("baseYmd").distinct())
    VF.parse_visitor_pages(pages).select(*schemas.TOURISM_COLUMNS).join(loaded, "baseYmd", "left_semi").write.parquet(path)
    revised = wh.spark.read.schema(schemas.TOURISM).parquet(path)
    key = ["baseYmd", "signguCode", "touDivNm"]
    known = old.join(revised.select(*key).distinct(), key, "left_semi")
    changed = multiset_diff(known, revised, schemas.TOURISM_COLUMNS)
    days = [r["baseYmd"] for r in changed.select("baseYmd").distinct().collect()]
    if days:
        W.FactTable(wh).reopen(days)
        new = revised.where(F.col("baseYmd").isin(days))
        replace_visitors_via_archive(wh, old.join(new.select(*key).distinct(), key, "left_anti").unionByName(new))
    return W.refresh_warehouse(wh)


# Weather ------------------------------------------------------------------

def log_forecast_calls(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Judge every forecast call by its raw pages and keep the verdicts: a
    call that is not complete stands in the log with its reason."""
    return wh.spark.read.parquet(wh.append(WF.judge_calls(pages), FORECAST_LOG))


def weather_batch(requests: DataFrame, items: DataFrame, run_day: datetime.date) -> DataFrame:
    """Last item of every successful call of one run day, typed."""
    day_requests = requests.where(F.col("run_date") == F.lit(run_day))
    return WF.last_items(day_requests, items).select(*schemas.WEATHER_COLUMNS)


def append_weather(wh: Warehouse, batch: DataFrame) -> None:
    """Append a weather batch in one job: all its files appear at commit, a
    failed job leaves none.  An empty batch is refused."""
    if batch.limit(1).count() == 0:
        raise NoUsableData("empty weather batch")
    W.append_weather(wh, batch)


def ingest_weather_daily(wh: Warehouse, requests: DataFrame, items: DataFrame,
                         run_day: datetime.date, refresh: bool = True) -> DataFrame:
    """Keep the last item of every successful call of the run day and append
    them to the weather table.  Returns the batch."""
    batch = weather_batch(requests, items, run_day)
    path = wh.path(f"_staging/weather-{_version()}")
    batch.write.parquet(path)
    staged = wh.spark.read.schema(schemas.WEATHER_INFO).parquet(path)
    append_weather(wh, staged)
    if refresh:
        W.refresh_warehouse(wh)
    return staged


# Seeds ----------------------------------------------------------------------

def read_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup seed file: headed UTF-8 CSV (a leading byte-order mark is
    dropped), read with the table's declared schema so codes stay text."""
    return spark.read.schema(LU.SCHEMAS[name]).options(
        header="true", encoding="UTF-8", mode="FAILFAST").csv(path)


def reload_seeds(wh: Warehouse, seeds: dict[str, DataFrame], refresh: bool = True,
                 validate: bool = False) -> DataFrame:
    """Replace the three lookup tables in full, then refresh the warehouse.
    Returns the stored row count of each.

    With ``validate``, a spot catalogue with any problem (unknown or missing
    district code, repeated course stop, missing coordinates) blocks the
    reload before anything is written."""
    if validate and "tourist_spot" in seeds:
        districts = seeds["signgu"] if "signgu" in seeds else wh.read("signgu")
        problems = validate_spot_catalogue(seeds["tourist_spot"], districts)
        first = problems.limit(1).collect()
        if first:
            raise CatalogueProblems(f"spot catalogue not loaded: {first[0].asDict()}")
    counts = W.load_lookups(wh, seeds, count=True)
    if refresh:
        W.refresh_warehouse(wh)
    return wh.spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                    "table string, rows bigint")


def reload_lookup_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the three lookup tables by a new edition given as lines of CSV
    files, then refresh the warehouse.  Readers see all three old tables or
    all three new ones; a file that can't be read leaves them as they are.
    Returns the spot dimension."""
    wh.replace_together({name: LU.read_lookup(lines, name) for name in W.LOOKUPS})
    W.refresh_warehouse(wh)
    return W.read_dim(wh)


def apply_lookup_edition(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Carry a new edition of the lookup files through a built warehouse, also
    into loaded days.  A file that can't be read leaves everything as it is.
    Returns the mart by visitor class."""
    path = wh.path(f"_staging/edition-{_version()}")
    for name in W.LOOKUPS:
        LU.read_lookup(lines, name).write.parquet(f"{path}/{name}")
    W.change_lookups(wh, {name: wh.spark.read.schema(LU.SCHEMAS[name]).parquet(f"{path}/{name}") for name in W.LOOKUPS})
    return W.read_by_city(wh)


# Clean copies ---------------------------------------------------------------

def write_clean_copy(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Write the table without exact repeated rows beside the raw one."""
    wh.replace(dedupe(df), f"{name}_clean")
    return wh.read(f"{name}_clean").select(*df.columns)


# Backfill ---------------------------------------------------------------------

def backfill(wh: Warehouse, pages: DataFrame, requests: DataFrame, items: DataFrame,
             first: datetime.date, last: datetime.date, refresh: bool = True) -> DataFrame:
    """Catch up run days ``first``..``last``: each day's visitor and weather
    loads follow their daily rules (a failed day adds nothing and does not
    stop the others), all days are evaluated in one job, written once, and
    the warehouse is refreshed once.  Returns one status row per day."""
    if first > last:
        raise ValueError("first day after last day")
    spark = wh.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_day"))
    key = day_key("run_day")
    in_range = pages.where(parse_day("start_ymd").between(F.lit(first), F.lit(last)))
    visitors = VF.parse_visitor_pages(in_range).join(
        in_range.select("fetch_id", "start_ymd").distinct(), "fetch_id")
    vpath = wh.path(f"_staging/visitors-{_version()}")
    visitors.write.parquet(vpath)
    staged_v = spark.read.parquet(vpath)
    w_req = requests.where(F.col("run_date").between(F.lit(first), F.lit(last)))
    weather = WF.last_items(w_req, items)
    wpath = wh.path(f"_staging/weather-{_version()}")
    weather.write.parquet(wpath)
    staged_w = spark.read.parquet(wpath)
    v_counts = staged_v.groupBy(F.col("start_ymd").alias("k")).agg(F.count(F.lit(1)).alias("visitor_rows"))
    w_counts = staged_w.groupBy(F.col("run_date").alias("run_day")).agg(
        F.count(F.lit(1)).alias("weather_rows"))
    status = days.withColumn("k", key).join(v_counts, "k", "left").join(w_counts, "run_day", "left") \
        .select("run_day", F.coalesce("visitor_rows", F.lit(0)).cast("long").alias("visitor_rows"),
                F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"))
    status = status.withColumn("status", F.when((F.col("visitor_rows") > 0) & (F.col("weather_rows") > 0), "ok")
                               .when(F.col("weather_rows") > 0, "visitor_failed")
                               .when(F.col("visitor_rows") > 0, "weather_failed")
                               .otherwise("both_failed"))
    spath = wh.path(f"_staging/backfill-{_version()}")
    status.write.parquet(spath)
    if staged_v.limit(1).count() > 0:
        replace_visitors_via_archive(
            wh, W.read_tourism(wh).unionByName(staged_v.select(*schemas.TOURISM_COLUMNS)))
    if staged_w.limit(1).count() > 0:
        W.append_weather(wh, staged_w)
    if refresh:
        W.refresh_warehouse(wh)
    return spark.read.parquet(spath)
