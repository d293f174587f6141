import datetime as dt

from pyspark.sql import functions as F

from visitcast import functions as VF


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).collect()[0]["r"]


def test_season_by_month_and_null(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12]
    rows = [(dt.date(2021, m, 15),) for m in months] + [(None,)]
    got = [r["s"] for r in spark.createDataFrame(rows, "d date")
           .select(VF.season("d").alias("s")).collect()]
    assert got == ["WINTER", "SPRING", "SPRING", "SUMMER", "SUMMER", "FALL", "FALL", "WINTER", "WINTER"]


def test_base_time_is_previous_day_noon(spark):
    assert one(spark, VF.base_time(F.col("d")), dt.date(2024, 3, 1), "d date") == "2024022912"


def test_round_whole_halves_away_from_zero(spark):
    rows = [(2.5,), (-2.5,), (4.2 + 4.8 - 4.5,), (0.49,), (None,)]
    got = [r["r"] for r in spark.createDataFrame(rows, "x double")
           .select(VF.round_whole("x").alias("r")).collect()]
    assert got == [3.0, -3.0, 5.0, 0.0, None]


def test_visitor_count_truncates_toward_zero(spark):
    rows = [("26.46",), ("-26.7",), ("",), (None,), ("abc",), ("71358.00",)]
    got = [r["r"] for r in spark.createDataFrame(rows, "t string")
           .select(VF.visitor_count("t").alias("r")).collect()]
    assert got == [26.0, -26.0, None, None, None, 71358.0]


def test_codes(spark):
    assert one(spark, VF.pad_code("c"), "11110", "c string") == "1111000000"
    assert one(spark, VF.district_code("c"), "1111000000", "c string") == "11110"


def test_parse_day_rejects_impossible_dates(spark):
    got = [r["r"] for r in spark.createDataFrame([("20240229",), ("20230229",), ("2023",)], "t string")
           .select(VF.parse_day("t").alias("r")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None]


def test_last_item_of_empty_array_is_null(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],)], "a array<int>")
    assert [r["r"] for r in df.select(VF.last_item("a").alias("r")).collect()] == [3, None]


def test_key_concatenation_propagates_null(spark):
    df = spark.createDataFrame([("서울", "종로구", dt.date(2021, 1, 1), 12, "A"),
                                (None, "중구", dt.date(2021, 1, 1), 9, "B")],
                               "c string, d string, day date, h int, s string")
    got = [(r["k"], r["f"]) for r in df.select(VF.district_key("c", "d").alias("k"),
                                                 VF.fact_key("day", "h", "s").alias("f")).collect()]
    assert got == [("서울종로구", "2021010112A"), (None, "202101019B")]
