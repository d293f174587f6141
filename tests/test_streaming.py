"""Streaming loads equal their batch results whatever the micro-batch
boundaries, and a restart from the checkpoint adds no duplicates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from visitcast import schemas
from visitcast.sources import weather_feed as WF
from visitcast.sources.tables import Sources
from visitcast.streaming import feeds as SF


def split_table(df, folder, table, parts):
    """Write a table as several files, one per arrival."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    for p in range(parts):
        (df.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/_tmp_{table}_{p}"))
    return [f"{folder}/_tmp_{table}_{p}" for p in range(parts)]


def land_files(spark, src_dirs, landing, table):
    """Copy each written part as one file ``<table>-<n>.parquet`` into the
    landing folder, so the stream sees them as separate arrivals."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    n = 0
    for d in src_dirs:
        p = jvm.org.apache.hadoop.fs.Path(d)
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.endswith(".parquet"):
                jvm.org.apache.hadoop.fs.FileUtil.copy(
                    fs, st.getPath(), fs, jvm.org.apache.hadoop.fs.Path(f"{landing}/{table}-{n}.parquet"),
                    False, conf)
                n += 1
    return n


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landing(spark):
    base = spark.sparkContext.getCheckpointDir() + "/landing"
    s = Sources(spark, data_dir("sf0.01"))
    for table, df in [("visitor_pages", s.visitor_pages), ("weather_requests", s.weather_requests),
                      ("weather_items", s.weather_items)]:
        land_files(spark, split_table(df, base + "/_parts", table, 4), base + "/in", table)
    return base + "/in", s


def test_weather_stream_matches_batch_when_replayed(spark, landing, scratch):
    folder, s = landing
    layout = SF.StreamLayout(scratch)
    SF.run_to_end(SF.start_weather_stream(spark, folder, layout, max_files_per_trigger=1))
    # Replay the last batch as a restart would after a crash before commit.
    handle = SF._weather_batch(layout)
    reqs = spark.read.schema(s.weather_requests.schema).parquet(f"{folder}/weather_requests-3.parquet")
    handle(SF.tagged_union({"request": reqs, "item": s.weather_items.limit(0)}), 10**6)
    handle(SF.tagged_union({"request": reqs, "item": s.weather_items.limit(0)}), 10**6)
    assert rows(SF.read_weather_last_items(spark, layout)) == rows(
        WF.last_items(s.weather_requests, s.weather_items))
    outcomes = WF.request_outcomes(s.weather_requests, s.weather_items)
    want = outcomes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("outcome") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        F.sum("items").cast("long").alias("items"))
    assert rows(SF.read_feed_health(spark, layout)) == rows(want)


def test_batch_is_read_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    call = (1, 7, dt.date(2024, 3, 1), "2024022912", dt.datetime(2024, 3, 1, 1), 200, None)
    calls = spark.createDataFrame(spark.sparkContext.parallelize([call], 1).map(read), schemas.WEATHER_REQUESTS)
    items = spark.createDataFrame([], schemas.WEATHER_ITEMS)
    layout = SF.StreamLayout(scratch)
    SF._weather_batch(layout)(SF.tagged_union({"request": calls, "item": items}), 0)
    assert rows(SF.read_feed_health(spark, layout)) == [(dt.date(2024, 3, 1), 1, 0, 1, 0, 0)]
    assert reads.value == 1
