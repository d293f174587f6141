"""The warehouse's two growing raw tables: visitor counts and weather readings.

Small warehouses keep them as plain files.  ``store_by_day`` lays both out by
day, and from then on every load keeps that layout, so that a reader who asks
for some days opens the files of these days only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from visitcast import schemas
from visitcast.sources.tables import BY_DAY, TOGETHER, Warehouse, committed_batches, content_by_day, new_version_name

VISITORS, WEATHER = "tourism", "weather_info"
# The weather table has no date column of its own to be laid out by.
_WEATHER_BY_DAY = T.StructType([*schemas.WEATHER_INFO.fields, T.StructField("day", T.DateType())])


class ContentChanged(RuntimeError):
    """A copy of a table does not hold the table's rows."""


def laid_out_by_day(wh: Warehouse) -> bool:
    """Whether the raw tables are stored by day; both always switch together."""
    return any(f"/{BY_DAY}" in batch for batch in committed_batches(wh.spark, wh.path(WEATHER)))


def read_tourism(wh: Warehouse) -> DataFrame:
    """The visitor table; a filter on ``baseYmd`` selects its files by day."""
    stored = wh.read(VISITORS, schemas.TOURISM)
    return wh.spark.createDataFrame([], schemas.TOURISM) if stored is None else stored.select(*schemas.TOURISM_COLUMNS)


def read_weather(wh: Warehouse, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """The weather table, or the days for which ``wanted`` is true: a
    condition on the date of a reading."""
    if laid_out_by_day(wh):
        stored, day = wh.read_appended(WEATHER, _WEATHER_BY_DAY), F.col("day")
    else:
        stored, day = wh.read_appended(WEATHER, schemas.WEATHER_INFO), F.to_date("tm")
    if stored is None:
        return wh.spark.createDataFrame([], schemas.WEATHER_INFO)
    return (stored.where(wanted(day)) if wanted else stored).select(*schemas.WEATHER_COLUMNS)


def replace_tourism(wh: Warehouse, rows: DataFrame) -> None:
    wh.replace(rows, VISITORS, partition_by=["baseYmd"] if laid_out_by_day(wh) else None)


def append_weather(wh: Warehouse, rows: DataFrame) -> None:
    """Add readings as one batch, whole or not at all."""
    rows = rows.select(*schemas.WEATHER_COLUMNS)
    if laid_out_by_day(wh):
        _write_weather_by_day(wh, rows, new_version_name())
    else:
        wh.append(rows, WEATHER)


def _write_weather_by_day(wh: Warehouse, rows: DataFrame, version: str) -> str:
    return wh.replace(rows.withColumn("day", F.to_date("tm")), WEATHER, partition_by=["day"], version=BY_DAY + version)


def store_by_day(wh: Warehouse) -> DataFrame:
    """Rewrite both raw tables by day and return how many rows each day has.

    The copies are compared with the tables before readers switch to them,
    both at once.  Rows without a day are kept in a folder of their own.
    Tables already stored by day stay as they are.
    """
    if not laid_out_by_day(wh):
        version = new_version_name() + TOGETHER
        visitors, weather = read_tourism(wh), read_weather(wh)
        copies = [(visitors, F.col("baseYmd"), wh.replace(visitors, VISITORS, partition_by=["baseYmd"], version=version)),
                  (weather, F.to_date("tm"), _write_weather_by_day(wh, weather, version))]
        for table, day, path in copies:
            copy = wh.spark.read.schema(table.schema).parquet(path).select(*table.columns)
            if content_by_day(copy, day) != content_by_day(table, day):
                raise ContentChanged(f"the copy in {path} differs from its table, which stays in use")
        wh.switch(version)
    counts = [rows.groupBy(F.lit(name).alias("table"), day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
              for name, rows, day in ((VISITORS, read_tourism(wh), F.col("baseYmd")), (WEATHER, read_weather(wh), F.to_date("tm")))]
    return counts[0].unionByName(counts[1])
