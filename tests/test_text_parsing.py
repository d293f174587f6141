"""Text that a plain cast would misread, and quoted fields of any length (made-up values)."""

import datetime as dt

from visitcast.functions.columns import parse_tm, to_double


def test_only_decimal_numbers_are_counts(spark):
    texts = ["12.5", "1.0E7", "-3", ".5", "NaN", "Infinity", "10d", "0x1p3", "", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_double("t")).collect()] == [12.5, 1e7, -3.0, 0.5] + [None] * 7


def test_forecast_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 02:30",), ("2021-02-30 02:30",), ("2021-03-14",)], "t string")
        assert [r[0] for r in df.select(parse_tm("t")).collect()] == [dt.datetime(2021, 3, 14, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
