"""Data-quality diagnostics and clean-ups of the raw tables.

All counts are grouped aggregations (partial aggregation before the
shuffle, so one hot key or one heavily repeated row costs no more than any
other); multiset comparisons union both sides and group once, which is
NULL-safe without a full outer join.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from visitcast.functions import district_code
from visitcast.operators.models import Geography, visitors_conformed
from visitcast.operators.sizing import broadcast_if_small
from visitcast.operators.staging import stg_district, stg_visitors
from visitcast.schemas import TOURISM_COLUMNS


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """rows, distinct rows, repeated rows and repeated groups of a table,
    treating rows equal in every column (NULL equal to NULL) as one."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("repeated_groups")) \
        .select(F.lit(table).alias("table"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
                .alias("repeated_rows"),
                "repeated_groups")


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row; values untouched."""
    return df.dropDuplicates()


@F.pandas_udf(T.StringType())
def _trim_nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()))


def unmatched_weather_spots(weather_info: DataFrame, tourist_spot: DataFrame) -> DataFrame:
    """Weather spot names with no exact catalogue match, and whether trimming
    plus NFC normalisation would match one."""
    names = tourist_spot.select(F.col("spot_name").alias("spotName")).distinct()
    by_name = weather_info.groupBy("spotName").agg(
        F.count(F.lit(1)).alias("rows"), F.min("tm").alias("first_tm"),
        F.max("tm").alias("last_tm"))
    unmatched = by_name.join(broadcast_if_small(names), "spotName", "left_anti")
    norm_names = names.select(_trim_nfc("spotName").alias("norm")).distinct() \
        .withColumn("fixable", F.lit(True))
    return unmatched.withColumn("norm", _trim_nfc("spotName")) \
        .join(broadcast_if_small(norm_names), "norm", "left") \
        .select("spotName", "rows", "first_tm", "last_tm",
                F.coalesce("fixable", F.lit(False)).alias("fixable"))


def unknown_visitor_codes(tourism: DataFrame, signgu: DataFrame) -> DataFrame:
    """Five-character visitor codes that the district lookup lacks (their rows
    never reach the fact): rows, visitors and first/last day per code."""
    codes = signgu.select(F.col("signgu_code").alias("code5"))
    return tourism.withColumn("code5", district_code("signguCode")) \
        .join(broadcast_if_small(codes), "code5", "left_anti") \
        .groupBy("code5").agg(F.count(F.lit(1)).alias("rows"),
                              F.sum("touNum").alias("visitors"),
                              F.min("baseYmd").alias("first_day"),
                              F.max("baseYmd").alias("last_day"))


def district_name_collisions(signgu: DataFrame) -> DataFrame:
    """District names that are ambiguous: several codes for one name, or one
    name in several provinces; also how many (province, name) pairs carry
    two or more codes."""
    pairs = signgu.groupBy("sido_name", "signgu_name").agg(
        F.count_distinct("signgu_code").alias("n"))
    multi = pairs.groupBy("signgu_name").agg(
        F.count(F.when(F.col("n") >= 2, 1)).alias("multi_code_pairs"))
    per_name = signgu.groupBy("signgu_name").agg(
        F.count_distinct("signgu_code").alias("codes"),
        F.count_distinct("sido_name").alias("provinces"))
    return per_name.join(multi, "signgu_name") \
        .where((F.col("codes") > 1) | (F.col("provinces") > 1)) \
        .select(F.col("signgu_name").alias("signguNm"), "codes", "provinces",
                "multi_code_pairs")


def district_code_aliases(signgu: DataFrame) -> DataFrame:
    """Every code of each (province, district) name pair, sorted, so old and
    new codes of one district can be conformed."""
    return signgu.groupBy(F.col("sido_name").alias("cityNm"),
                          F.col("signgu_name").alias("signguNm")) \
        .agg(F.sort_array(F.collect_set("signgu_code")).alias("codes")) \
        .withColumn("n_codes", F.size("codes").cast("long"))


def spot_name_fanout(dim: DataFrame) -> DataFrame:
    """Spot names with several dimension rows: their row count, distinct
    districts and the weight (rows squared) one reading gets in the marts."""
    return dim.groupBy("spotName").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("cityNm", "signguNm").alias("districts")) \
        .where(F.col("dim_rows") > 1) \
        .withColumn("weight", (F.col("dim_rows") * F.col("dim_rows")).cast("long"))


def late_arrivals(parsed: DataFrame, pages: DataFrame, tourism: DataFrame) -> DataFrame:
    """Parsed deliveries for days the visitor table already holds."""
    days = tourism.where(F.col("baseYmd").isNotNull()).select("baseYmd").distinct()
    known = tourism.select("baseYmd", "signguCode", "touDivNm", "touNum") \
        .where(F.col("touNum").isNotNull()).distinct().withColumn("_seen", F.lit(1))
    fetched = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    hits = parsed.join(broadcast_if_small(days), "baseYmd", "left_semi") \
        .join(known, ["baseYmd", "signguCode", "touDivNm", "touNum"], "left")
    return hits.groupBy("fetch_id", "baseYmd").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_seen").isNull(), 1)).alias("changed")) \
        .join(fetched, "fetch_id") \
        .select("fetch_id", "baseYmd", "rows", "fetched_at",
                F.datediff(F.to_date("fetched_at"), "baseYmd").cast("int").alias("days_late"),
                "changed")


def feed_coverage_gaps(tourism: DataFrame, weather_info: DataFrame) -> DataFrame:
    """Days on which only one feed has rows, so no fact rows can exist yet."""
    v = tourism.where(F.col("baseYmd").isNotNull()).groupBy(F.col("baseYmd").alias("day")) \
        .agg(F.count(F.lit(1)).alias("v_rows"))
    w = weather_info.groupBy(F.to_date("tm").alias("day")).agg(F.count(F.lit(1)).alias("w_rows")) \
        .where(F.col("day").isNotNull())
    j = v.join(w, "day", "full")
    return j.where(F.col("v_rows").isNull() != F.col("w_rows").isNull()).select(
        "day", F.when(F.col("w_rows").isNull(), "visitors_only").otherwise("weather_only").alias("feed"),
        F.coalesce("v_rows", "w_rows").alias("rows"))


def course_failure_rate(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast API reliability per course: calls, failed and empty calls,
    failure rate and calls fetched two or more days late."""
    r = outcomes.join(requests.select("request_id", "fetched_at"), "request_id")
    return r.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("outcome") == "empty", 1)).alias("empty"),
        F.count(F.when(F.datediff(F.to_date("fetched_at"), "run_date") >= 2, 1)).alias("late")) \
        .select("course_id", "calls", "failed", "empty",
                (F.col("failed") / F.col("calls")).alias("failure_rate"), "late")


def unordered_item_arrays(typed_items: DataFrame) -> DataFrame:
    """Calls whose items are not in time order by position.

    Copies of an item (same call and position) are first collapsed by a
    grouped aggregation, so the per-call window sees at most one row per
    position however many copies arrived."""
    per_item = typed_items.groupBy("request_id", "item_no").agg(
        F.first("tm").alias("tm"), F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy("request_id").orderBy("item_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_item.withColumn("_inv", F.col("tm") < F.max("tm").over(order))
    return flagged.groupBy("request_id").agg(
        F.sum("_copies").alias("items"),
        F.max_by("tm", "item_no").alias("last_tm"),
        F.max("tm").alias("max_tm"),
        F.max(F.coalesce(F.col("_inv"), F.lit(False))).alias("_unordered")) \
        .where("_unordered").select("request_id", "items", "last_tm", "max_tm")


def visitor_count_anomalies(conformed: DataFrame) -> DataFrame:
    """Visitor rows more than three population standard deviations from
    the mean of their district and class (signed z-score)."""
    v = conformed.where(F.col("touNum").isNotNull())
    stats = v.groupBy("signguCode", "touDivNm").agg(
        F.avg("touNum").alias("_mean"), F.stddev_pop("touNum").alias("_sd"))
    z = (F.col("touNum") - F.col("_mean")) / F.col("_sd")
    return v.join(broadcast_if_small(stats), ["signguCode", "touDivNm"]) \
        .where((F.col("_sd") > 0) & (F.abs(z) > 3)) \
        .select("signguCode", "touDivNm", "baseYmd", "touNum", z.alias("z"))


def fact_fanout_by_day(fact: DataFrame, weather_info: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per fact day: weather and visitor rows of that day, fact rows, and
    fact rows per weather row (runaway fan-out shows here first)."""
    f = fact.groupBy("baseYmd").agg(F.count(F.lit(1)).alias("fact_rows"))
    w = weather_info.groupBy(F.to_date("tm").alias("baseYmd")).agg(
        F.count(F.lit(1)).alias("weather_rows"))
    v = conformed.groupBy("baseYmd").agg(F.count(F.lit(1)).alias("visitor_rows"))
    return f.join(w, "baseYmd", "left").join(v, "baseYmd", "left").select(
        "baseYmd", F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"),
        F.coalesce("visitor_rows", F.lit(0)).alias("visitor_rows"), "fact_rows",
        F.try_divide(F.col("fact_rows").cast("double"), F.col("weather_rows")).alias("fanout"))


def validate_spot_catalogue(tourist_spot: DataFrame, signgu: DataFrame) -> DataFrame:
    """One row per catalogue row and problem."""
    codes = signgu.select(F.col("signgu_code").alias("signgu_code"), F.lit(1).alias("_known"))
    stops = tourist_spot.groupBy("course_id", "course_order").agg(F.count(F.lit(1)).alias("_n"))
    t = tourist_spot.join(broadcast_if_small(codes.distinct()), "signgu_code", "left") \
        .join(stops, ["course_id", "course_order"], "left")
    problems = F.array(
        F.when(F.col("signgu_code").isNull(), F.lit("null_code")),
        F.when(F.col("signgu_code").isNotNull() & F.col("_known").isNull(), F.lit("unknown_code")),
        F.when(F.col("_n") > 1, F.lit("duplicate_stop")),
        F.when(F.col("longitude").isNull() | F.col("latitude").isNull(),
               F.lit("missing_coordinates")))
    return t.select(F.col("course_id"), F.col("course_order").alias("stop"), "spot_id",
                    F.col("signgu_code").alias("code"),
                    F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def multiset_diff(a: DataFrame, b: DataFrame, columns: list[str],
                  a_name: str = "a_count", b_name: str = "b_count") -> DataFrame:
    """Distinct rows whose multiplicity differs between ``a`` and ``b``
    (NULL equals NULL), with both counts."""
    tagged = a.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    g = tagged.groupBy(*columns).agg(F.sum("_a").cast("long").alias(a_name),
                                     F.sum("_b").cast("long").alias(b_name))
    return g.where(F.col(a_name) != F.col(b_name))


def archive_vs_table_diff(archive_ok: DataFrame, tourism: DataFrame) -> DataFrame:
    """Visitor rows whose count in the clean archive lines differs from their
    count in the visitor table."""
    return multiset_diff(archive_ok, tourism, TOURISM_COLUMNS, "archive_count", "table_count")


def _placed_spots(geo: Geography) -> DataFrame:
    """Every spot name of the dimension with each of its districts."""
    return geo.dim().select("spotName", "cityNm", "signguNm").distinct()


def visitor_row_accounting(tourism: DataFrame, weather_info: DataFrame, geo: Geography) -> DataFrame:
    """Visitor rows per day by what keeps them out of the fact, or 'used'.

    Rows are counted by day and district code before they meet districts,
    spots and weather, so a hot day or district costs no more than others."""
    names = ["cityNm", "signguNm"]
    spots = _placed_spots(geo).dropna(subset=names)
    readings = weather_info.select("spotName", F.to_date("tm").alias("day")).distinct()
    weather = readings.join(geo.dim_side(spots), "spotName").select("day", *names).distinct().withColumn("weather", F.lit(True))
    raw = stg_visitors(tourism).groupBy(F.col("baseYmd").alias("day"), "signguCode").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("touNum").alias("visitors"))
    districts = stg_district(geo.signgu).join(spots.select(*names).distinct().withColumn("spot", F.lit(True)), names, "left") \
        .withColumn("known", F.lit(True))
    found = raw.join(districts, "signguCode", "left").join(weather, ["day", *names], "left") \
        .groupBy("day", "signguCode").agg(F.first("rows").alias("rows"), F.first("visitors").alias("visitors"),
                                          *[F.max(c).alias(c) for c in ("known", "spot", "weather")])
    reason = (F.when(F.col("day").isNull(), "no_day").when(F.col("known").isNull(), "unknown_code")
              .when(F.col("spot").isNull(), "no_spot").when(F.col("weather").isNull(), "no_weather").otherwise("used"))
    return found.groupBy(F.lit("visitors").alias("feed"), "day", reason.alias("reason")).agg(
        F.sum("rows").alias("rows"), F.sum("visitors").alias("visitors"))


def weather_row_accounting(weather_info: DataFrame, tourism: DataFrame, geo: Geography) -> DataFrame:
    """Weather rows per day by what keeps them out of the fact, or 'used'."""
    names = ["cityNm", "signguNm"]
    visitors = visitors_conformed(tourism, geo).select(F.col("baseYmd").alias("day"), *names).distinct().withColumn("visitors", F.lit(True))
    raw = weather_info.groupBy(F.to_date("tm").alias("day"), "spotName").agg(F.count(F.lit(1)).alias("rows"))
    spots = _placed_spots(geo).select("*", F.lit(True).alias("known"), F.expr("nvl2(cityNm, nvl2(signguNm, true, null), null)").alias("placed"))
    found = raw.join(geo.dim_side(spots), "spotName", "left").join(visitors, ["day", *names], "left") \
        .groupBy("day", "spotName").agg(F.first("rows").alias("rows"), *[F.max(c).alias(c) for c in ("known", "placed", "visitors")])
    reason = (F.when(F.col("known").isNull(), "unknown_spot").when(F.col("placed").isNull(), "no_district")
              .when(F.col("visitors").isNull(), "no_visitors").otherwise("used"))
    return found.groupBy(F.lit("weather").alias("feed"), "day", reason.alias("reason")).agg(
        F.sum("rows").alias("rows"), F.lit(None).cast("double").alias("visitors"))
