"""Streaming loads of the visitor pages and the forecast calls.

Both feeds are file streams.  Each micro-batch is handled in
``foreachBatch`` in three idempotent steps:

1. land the batch's raw rows under its batch id (a replayed batch
   overwrites its own landing, so nothing is counted twice), in one pass,
   as every further use of the batch itself would read its files again;
2. find the partitions the batch touches: requested days for visitor
   pages, request-id buckets for forecast calls;
3. recompute the outputs of exactly those partitions from everything
   landed there, and swap them in with dynamic partition overwrite.

Recomputing from landed rows makes the result independent of micro-batch
boundaries: pages of one fetch, or a call and its items, may arrive in
different batches.  The checkpoint records processed files, so a restarted
query resumes where it stopped.  Requests and items share one query (a
union of the two streams), so no two writers race on one output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from visitcast import schemas
from visitcast.sources import visitor_feed as VF
from visitcast.sources import weather_feed as WF
from visitcast.sources.tables import read_stored, write_by

# Request-id buckets of the forecast outputs: a batch rewrites only the
# buckets its calls fall in.
WEATHER_BUCKETS = 64


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(WEATHER_BUCKETS)).cast("int")


@dataclass
class StreamLayout:
    """Folders of one streaming load under a shared root."""
    root: str

    def at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    from visitcast.sources.tables import path_exists
    return path_exists(spark, path)


def _replace_partitions(df: DataFrame, path: str, partition: str, touched: list) -> None:
    """Rewrite the ``touched`` partitions.  Each also gets a marker row, so
    that one without rows any more is rewritten too; ``_current`` skips them."""
    values = [(None if v is None else str(v),) for v in touched]
    markers = df.sparkSession.createDataFrame(values, f"{partition} string").select(
        F.col(partition).cast(df.schema[partition].dataType), F.lit(True).alias("_marker"))
    df = df.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    write_by(df, path, partition)


def _current(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path).where("not _marker").drop("_marker")


def _read(spark: SparkSession, path: str, schema, partition: str, values: list) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_stored(spark, path).where(F.col(partition).isin(values)).select(*schema.fieldNames())


_KINDS = {"page": schemas.VISITOR_PAGES, "request": schemas.WEATHER_REQUESTS,
          "item": schemas.WEATHER_ITEMS}


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """Several feeds in one frame: a ``kind`` tag and a column for each feed
    with the row's fields, NULL for the other feeds."""
    out = None
    for kind, df in frames.items():
        part = df.select(F.lit(kind).alias("kind"), *[
            (F.struct(*schema.names) if k == kind else F.lit(None).cast(schema)).alias(k)
            for k, schema in _KINDS.items() if k in frames])
        out = part if out is None else out.unionByName(part)
    return out


def untag(batch: DataFrame, kind: str) -> DataFrame:
    """The rows of one feed from a tagged batch, with their own columns."""
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


LANDED = "landed"


def _part(kind: str) -> F.Column:
    """Where a row lands: by its requested day, or its bucket of request ids."""
    return F.col("page.start_ymd") if kind == "page" else _bucket(f"{kind}.request_id").cast("string")


def _land(batch: DataFrame, layout: StreamLayout, epoch: int) -> DataFrame:
    """Store the raw rows of a tagged batch.  Returns the rows of all batches,
    with their ``_epoch`` and ``part``."""
    kinds = [k for k in _KINDS if k in batch.columns]
    part = F.coalesce(*[F.when(F.col("kind") == k, _part(k)) for k in kinds])
    write_by(batch.withColumns({"_epoch": F.lit(epoch), "part": part}), layout.at(LANDED), "part", within=("_epoch", "kind"))
    schema = T.StructType([T.StructField(k, _KINDS[k]) for k in kinds]).add("_epoch", "long").add("kind", "string").add("part", "string")
    return read_stored(batch.sparkSession, layout.at(LANDED), schema=schema)


def _parts(landed: DataFrame, epoch: int, *kinds: str) -> list[str]:
    """Parts that a batch has rows of these feeds for: requested days, which the
    calendar bounds, or at most ``WEATHER_BUCKETS`` buckets."""
    new = landed.where((F.col("_epoch") == epoch) & F.col("kind").isin(*kinds))
    return [r["part"] for r in new.select("part").distinct().collect()]


def file_stream(spark: SparkSession, folder: str, table: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table: all of ``folder`` whose names begin with
    the table's and end in ``.parquet``, be they files or folders of files."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{folder}/{table}*.parquet")


# Visitor pages ----------------------------------------------------------------

PARSED, TOTALS = "visitor_rows", "visitor_totals"
_TOTALS = "baseYmd date, touDivNm string, visitors double, districts bigint"
_BASE_DAY = T.StructType([T.StructField("baseYmd", T.DateType(), True)])


def _visitor_batch(layout: StreamLayout):
    def handle(batch: DataFrame, epoch: int) -> None:
        _visitor_rows(layout, _land(batch, layout, epoch), epoch)
    return handle


def _visitor_rows(layout: StreamLayout, landed: DataFrame, epoch: int) -> set:
    """Bring the rows of the days that a batch has pages for up to date; returns
    the days whose rows may have changed."""
    spark = landed.sparkSession
    days = _parts(landed, epoch, "page")
    if not days:
        return set()
    # A page id is unique in the feed; a page delivered twice counts once.
    pages = untag(landed.where(F.col("part").isin(days)), "page").dropDuplicates(["page_id"])
    before = {r["baseYmd"] for r in _read(spark, layout.at(PARSED), _BASE_DAY, "start_ymd", days)
              .distinct().collect()}
    rows = VF.newest_deliveries(VF.usable_items(pages)).select(*VF.PARSED_COLUMNS, "start_ymd")
    _replace_partitions(rows, layout.at(PARSED), "start_ymd", days)
    after = _current(spark, layout.at(PARSED)).where(F.col("start_ymd").isin(days))
    touched = before | {r["baseYmd"] for r in after.select("baseYmd").distinct().collect()}
    kept = _current(spark, layout.at(PARSED))
    has_null = any(t is None for t in touched)
    sel = F.col("baseYmd").isin([t for t in touched if t is not None])
    if has_null:
        sel = sel | F.col("baseYmd").isNull()
    totals = kept.where(sel).groupBy("baseYmd", "touDivNm").agg(
        F.sum("touNum").alias("visitors"), F.count_distinct("signguCode").alias("districts"))
    _replace_partitions(totals, layout.at(TOTALS), "baseYmd", list(touched))
    return touched - {None}


def start_visitor_stream(spark: SparkSession, source: str, layout: StreamLayout,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    s = file_stream(spark, source, "visitor_pages", schemas.VISITOR_PAGES, max_files_per_trigger)
    w = tagged_union({"page": s}).writeStream.foreachBatch(_visitor_batch(layout)) \
        .option("checkpointLocation", layout.at("_checkpoint_visitors"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_visitor_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return _current(spark, layout.at(PARSED)).select(*VF.PARSED_COLUMNS)


def read_visitor_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    if not _exists(spark, layout.at(TOTALS)):
        return spark.createDataFrame([], _TOTALS)
    return _current(spark, layout.at(TOTALS)).select("baseYmd", "touDivNm", "visitors",
                                                        "districts")


# Forecast calls ---------------------------------------------------------------

LAST, CALLS, HEALTH = "weather_last_items", "call_outcomes", "feed_health"
_LAST = ["request_id", "run_date"] + schemas.WEATHER_COLUMNS
_RUN_DATE = T.StructType([T.StructField("run_date", T.DateType(), True)])


def _weather_batch(layout: StreamLayout):
    def handle(batch: DataFrame, epoch: int) -> None:
        _weather_rows(layout, _land(batch, layout, epoch), epoch)
    return handle


def _weather_rows(layout: StreamLayout, landed: DataFrame, epoch: int) -> None:
    spark = landed.sparkSession
    parts = _parts(landed, epoch, "request", "item")
    if not parts:
        return
    touched, buckets = landed.where(F.col("part").isin(parts)), [int(p) for p in parts]
    # Request ids and item numbers are unique in the feed; copies are repeated deliveries.
    lreq, litems = untag(touched, "request").dropDuplicates(["request_id"]), untag(touched, "item")
    old_days = {r["run_date"] for r in _read(spark, layout.at(CALLS), _RUN_DATE, "bucket", buckets)
                .distinct().collect()}
    _replace_partitions(WF.last_items(lreq, litems).withColumn("bucket", _bucket("request_id")),
                        layout.at(LAST), "bucket", buckets)
    # Copies don't change which item is the last, only how many there are.
    calls = WF.request_outcomes(lreq, litems.select("request_id", "item_no").distinct()).withColumn("bucket", _bucket("request_id"))
    _replace_partitions(calls, layout.at(CALLS), "bucket", buckets)
    new_days = _current(spark, layout.at(CALLS)).where(F.col("bucket").isin(buckets))
    # Run days are bounded by the calendar.
    days = [d for d in old_days | {r["run_date"] for r in new_days.select("run_date")
                                   .distinct().collect()} if d is not None]
    if not days:
        return
    health = _current(spark, layout.at(CALLS)).where(F.col("run_date").isin(days)) \
        .groupBy("run_date").agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("outcome") == WF.OK, 1)).alias("ok"),
            F.count(F.when(F.col("outcome") == WF.EMPTY, 1)).alias("empty"),
            F.count(F.when(F.col("outcome") == WF.FAILED, 1)).alias("failed"),
            F.sum("items").cast("long").alias("items"))
    _replace_partitions(health, layout.at(HEALTH), "run_date", days)


def start_weather_stream(spark: SparkSession, source: str, layout: StreamLayout,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    req = file_stream(spark, source, "weather_requests", schemas.WEATHER_REQUESTS,
                      max_files_per_trigger)
    items = file_stream(spark, source, "weather_items", schemas.WEATHER_ITEMS, max_files_per_trigger)
    w = tagged_union({"request": req, "item": items}).writeStream \
        .foreachBatch(_weather_batch(layout)) \
        .option("checkpointLocation", layout.at("_checkpoint_weather"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_weather_last_items(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    if not _exists(spark, layout.at(LAST)):
        return spark.createDataFrame([], WF.last_items(
            spark.createDataFrame([], schemas.WEATHER_REQUESTS),
            spark.createDataFrame([], schemas.WEATHER_ITEMS)).schema)
    return _current(spark, layout.at(LAST)).select(*_LAST)


def read_feed_health(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    cols = ["run_date", "calls", "ok", "empty", "failed", "items"]
    if not _exists(spark, layout.at(HEALTH)):
        return spark.createDataFrame([], "run_date date, calls bigint, ok bigint, empty bigint, "
                                         "failed bigint, items bigint")
    return _current(spark, layout.at(HEALTH)).select(*cols)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Refresh on arrival -----------------------------------------------------------

def _forecast_days(layout: StreamLayout, request_ids: DataFrame) -> set:
    """Days that the stored last items of these calls forecast."""
    spark = request_ids.sparkSession
    if not _exists(spark, layout.at(LAST)):
        return set()
    last = _current(spark, layout.at(LAST)).join(request_ids, "request_id", "left_semi")
    # Forecast days are bounded by the calendar.
    return {r["day"] for r in last.select(F.to_date("tm").alias("day")).distinct().collect()} - {None}


def refresh_on_arrival(spark: SparkSession, source: str, wh, max_files_per_trigger: int | None = None,
                       available_now: bool = True, interval: str = "60 seconds",
                       late_rows: bool = False) -> list[StreamingQuery]:
    """Stream both feeds into the warehouse and refresh the fact and marts:
    once after all available input, so that a day's data may arrive in several
    micro-batches, or after every micro-batch of an endless stream.  The visitor table is the stored history plus
    the streamed rows (newest delivery per day, district and class); the
    weather table is the stored rows plus each streamed call's last item.
    A replayed batch lands over itself and the fact keeps loaded days
    frozen, so restarts add no duplicates.  An endless stream, and one with
    ``late_rows``, reopens the loaded days that a micro-batch has rows for, so
    that late rows reach the marts; a stop before the refresh replays the batch and reopens them again."""
    from visitcast.plans import warehouse as WH
    layout = StreamLayout(wh.path("_stream"))

    def extra_visitors():
        if not _exists(spark, layout.at(PARSED)):
            return None
        return read_visitor_rows(spark, layout).select(*schemas.TOURISM_COLUMNS)

    def extra_weather():
        if not _exists(spark, layout.at(LAST)):
            return None
        return read_weather_last_items(spark, layout).select(*schemas.WEATHER_COLUMNS)

    v = file_stream(spark, source, "visitor_pages", schemas.VISITOR_PAGES, max_files_per_trigger)
    req = file_stream(spark, source, "weather_requests", schemas.WEATHER_REQUESTS,
                      max_files_per_trigger)
    items = file_stream(spark, source, "weather_items", schemas.WEATHER_ITEMS, max_files_per_trigger)
    both = tagged_union({"page": v, "request": req, "item": items})

    def handle(batch: DataFrame, epoch: int) -> None:
        landed = _land(batch, layout, epoch)
        days = _visitor_rows(layout, landed, epoch)
        _weather_rows(layout, landed, epoch)
        if late_rows or not available_now:
            new = landed.where(F.col("_epoch") == epoch)
            ids = untag(new, "request").select("request_id").union(untag(new, "item").select("request_id")).distinct()
            WH.FactTable(wh).reopen_loaded(days | _forecast_days(layout, ids))
        if not available_now:
            WH.refresh_warehouse(wh, extra_visitors(), extra_weather())

    w = both.writeStream.foreachBatch(handle) \
        .option("checkpointLocation", layout.at("_checkpoint_refresh"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    query = w.start()
    if available_now:
        run_to_end(query)
        WH.refresh_warehouse(wh, extra_visitors(), extra_weather())
    return [query]
