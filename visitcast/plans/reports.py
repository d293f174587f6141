"""Reports over the marts and the raw forecast items.

Everything starts from ``daily_district_summary`` (one row per district and
day) or from the typed forecast items.  Windows are only ever partitioned by
a district or a call, whose sizes are bounded by the calendar and by a
forecast window, never by data volume; every other step is a grouped
aggregation with partial aggregation before its shuffle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window, functions as F

from visitcast.functions import month_start, season
from visitcast.operators.sizing import broadcast_if_small, join_few
from visitcast.schemas import WEATHER_MEASURES

SUMMARY_KEY = ["signguCode", "cityNm", "signguNm", "deptId", "baseYmd", "season",
               "daywkDivNm"]
DISTRICT = ["cityNm", "signguNm"]

# Rain-chance thresholds (percent) for a dry and a wet day.
DRY_MAX_POP = 20
WET_MIN_POP = 60


def daily_district_summary(by_city_total: DataFrame) -> DataFrame:
    """One row per district and day: mean of the hourly totals (a day with
    weather at several hours counts once) and unrounded mean weather."""
    return by_city_total.groupBy(*SUMMARY_KEY).agg(
        F.avg("totTouNum").alias("visitors"),
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES],
        F.count(F.lit(1)).alias("hours")).select(
        "signguCode", "cityNm", "signguNm", "deptId", "baseYmd", "season",
        "daywkDivNm", "visitors", *WEATHER_MEASURES, "hours")


def report_period(summary: DataFrame, first: datetime.date = datetime.date(2021, 1, 1),
                  last: datetime.date = datetime.date(2022, 12, 31)) -> DataFrame:
    """Visitors and mean weather per province and month within [first, last]."""
    s = summary.where(F.col("baseYmd").between(F.lit(first), F.lit(last)))
    return s.groupBy("cityNm", "deptId", month_start("baseYmd").alias("month")).agg(
        F.sum("visitors").alias("visitors"), *[F.avg(m).alias(m) for m in WEATHER_MEASURES],
        F.count_distinct("baseYmd").alias("days"))


def report_season(summary: DataFrame) -> DataFrame:
    """Mean daily visitors, mean temperature and day count per district and
    season."""
    return summary.groupBy("cityNm", "signguNm", "season").agg(
        F.avg("visitors").alias("visitors"), F.avg("th3").alias("th3"),
        F.count(F.lit(1)).alias("days")).select(
        "cityNm", "signguNm", "season", "visitors", "th3", "days")


def report_weather_bands(summary: DataFrame, measure: str = "th3", width: float = 5.0) -> DataFrame:
    """Mean daily visitors per band [k*width, (k+1)*width) of one measure."""
    if measure not in WEATHER_MEASURES or not width > 0:
        raise ValueError("measure must be a weather measure and width positive")
    band = (F.floor(F.col(measure) / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return summary.where(F.col(measure).isNotNull()).groupBy(band.alias("band")).agg(
        F.avg("visitors").alias("visitors"),
        F.count_distinct("cityNm", "signguNm").alias("districts"),
        F.count(F.lit(1)).alias("days"))


def _corr(x: str, y: str) -> F.Column:
    """Pearson correlation over rows where both are present; NULL for fewer
    than two rows or a zero variance (never an error)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    n = F.count(xs)
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys)))
    return F.when(n >= 2, r)


def report_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of daily visitors with each weather measure per
    district (NULL below two rows or at zero variance)."""
    return summary.groupBy(*DISTRICT).agg(
        F.count(F.lit(1)).alias("days"),
        *[_corr("visitors", m).alias(f"corr_{m}") for m in WEATHER_MEASURES])


def weather_sensitivity_ranking(correlation: DataFrame, min_days: int = 10) -> DataFrame:
    """Districts ranked by |corr_pop|.  One row per district: the ranking
    window sees at most the district lookup's size."""
    q = correlation.where(F.col("corr_pop").isNotNull() & (F.col("days") >= min_days))
    w = Window.orderBy(F.abs("corr_pop").desc(), F.col("cityNm").asc(), F.col("signguNm").asc())
    return q.select(F.row_number().over(w).alias("rank"), "cityNm", "signguNm", "corr_pop", "days")


def weekday_profile(summary: DataFrame) -> DataFrame:
    """Mean daily visitors per district and weekday, and each weekday's share
    of the district's overall mean (weekend lift)."""
    overall = summary.groupBy(*DISTRICT).agg(F.avg("visitors").alias("_all"))
    per_day = summary.groupBy(*DISTRICT, "daywkDivNm").agg(
        F.avg("visitors").alias("visitors"), F.count(F.lit(1)).alias("days"))
    cond = [per_day[c].eqNullSafe(overall[c]) for c in DISTRICT]
    j = per_day.join(broadcast_if_small(overall), cond, "left")
    return j.select(per_day["cityNm"], per_day["signguNm"], "daywkDivNm", "visitors", "days",
                    F.when(F.col("_all") != 0, F.col("visitors") / F.col("_all")).alias("share"))


def province_monthly_trend(summary: DataFrame) -> DataFrame:
    """Monthly visitors per province with the previous calendar month's
    visitors and the relative change."""
    m = summary.groupBy("cityNm", month_start("baseYmd").alias("month")).agg(
        F.sum("visitors").alias("visitors"))
    prev = m.select(F.col("cityNm").alias("_c"), F.add_months("month", 1).alias("_m"),
                    F.col("visitors").alias("prev_visitors"))
    j = m.join(prev, m["cityNm"].eqNullSafe(prev["_c"]) & (m["month"] == prev["_m"]), "left")
    return j.select("cityNm", "month", "visitors", "prev_visitors",
                    F.when(F.col("prev_visitors") != 0,
                           F.col("visitors") / F.col("prev_visitors") - 1).alias("change"))


def rolling_visitors_7d(summary: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of daily visitors per district."""
    d = summary.groupBy(*DISTRICT, "baseYmd").agg(F.sum("visitors").alias("day_visitors"))
    w = Window.partitionBy(*DISTRICT).orderBy(F.unix_date("baseYmd")).rangeBetween(-6, 0)
    return d.select(*DISTRICT, "baseYmd", "day_visitors",
                    F.avg("day_visitors").over(w).alias("mean_7d"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def _monthly_visitors(conformed: DataFrame, keys: list[str]) -> DataFrame:
    v = conformed.where(F.col("baseYmd").isNotNull() & F.col("touNum").isNotNull())
    return v.groupBy(*keys, month_start("baseYmd").alias("month")).agg(
        F.sum("touNum").alias("visitors"))


def year_over_year_visitors(conformed: DataFrame) -> DataFrame:
    """Monthly visitors per district against the same month a year earlier;
    both codes of a district add up, since districts are matched by name."""
    m = _monthly_visitors(conformed, DISTRICT)
    prev = m.select(F.col("cityNm").alias("_c"), F.col("signguNm").alias("_s"),
                    F.add_months("month", 12).alias("_m"), F.col("visitors").alias("last_year"))
    j = m.join(prev, (m["cityNm"] == prev["_c"]) & (m["signguNm"] == prev["_s"]) &
               (m["month"] == prev["_m"]), "left")
    return j.select("cityNm", "signguNm", "month", "visitors", "last_year",
                    F.when(F.col("last_year") != 0,
                           F.col("visitors") / F.col("last_year")).alias("ratio"))


def top_districts_per_month(conformed: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest districts of each month (ties by province, then district
    name)."""
    m = _monthly_visitors(conformed, DISTRICT)
    w = Window.partitionBy("month").orderBy(F.col("visitors").desc(), "cityNm", "signguNm")
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("month", "rank", "cityNm", "signguNm", "visitors")


def visitor_class_mix(conformed: DataFrame) -> DataFrame:
    """Visitors per district code, month and visitor class, with each class's
    share of the month."""
    m = _monthly_visitors(conformed, ["signguCode", "touDivNm"])
    total = F.sum("visitors").over(Window.partitionBy("signguCode", "month"))
    return m.select("signguCode", "month", "touDivNm", "visitors",
                    F.when(total != 0, F.col("visitors") / total).alias("share"))


def best_travel_days(summary: DataFrame, k: int = 3) -> DataFrame:
    """Per district, the k least crowded dry days on record (warmer first on
    ties)."""
    dry = summary.where(F.col("pop").isNotNull() & (F.col("pop") <= DRY_MAX_POP))
    w = Window.partitionBy(*DISTRICT).orderBy(
        F.col("visitors").asc_nulls_last(), F.col("th3").desc_nulls_last(),
        F.col("baseYmd").asc(), F.col("daywkDivNm").asc_nulls_last())
    return dry.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "cityNm", "signguNm", "rank", "baseYmd", "daywkDivNm", "visitors", "th3", "pop")


def rainy_day_effect(summary: DataFrame) -> DataFrame:
    """Mean daily visitors on dry versus wet days per district, with day counts
    and the wet/dry ratio."""
    is_dry = F.col("pop") <= DRY_MAX_POP
    is_wet = F.col("pop") >= WET_MIN_POP
    g = summary.groupBy(*DISTRICT).agg(
        F.avg(F.when(is_dry, F.col("visitors"))).alias("dry"),
        F.avg(F.when(is_wet, F.col("visitors"))).alias("wet"),
        F.count(F.when(is_dry, 1)).alias("dry_days"),
        F.count(F.when(is_wet, 1)).alias("wet_days"))
    return g.where((F.col("dry_days") > 0) | (F.col("wet_days") > 0)).select(
        *DISTRICT, "dry", "wet", "dry_days", "wet_days",
        F.when(F.col("dry") != 0, F.col("wet") / F.col("dry")).alias("ratio"))


def temperature_sweet_spot(summary: DataFrame, width: float = 5.0, min_days: int = 3) -> DataFrame:
    """Per district, the temperature band (of at least ``min_days`` days)
    with the highest mean daily visitors; ties go to the lower band."""
    band = (F.floor(F.col("th3") / F.lit(width)) * F.lit(width)).cast("double")
    b = summary.where(F.col("th3").isNotNull()).groupBy(*DISTRICT, band.alias("band")).agg(
        F.avg("visitors").alias("visitors"), F.count(F.lit(1)).alias("days")) \
        .where(F.col("days") >= min_days)
    w = Window.partitionBy(*DISTRICT).orderBy(F.col("visitors").desc_nulls_last(), "band")
    return b.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select(*DISTRICT, "band", "visitors", "days")


def theme_weather_visitors(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Visitors and temperature per spot theme and season over fact x
    dimension; the fact is reduced per (spot, season) before the join."""
    partial = fact.groupBy("spotName", season("baseYmd").alias("season")).agg(
        F.sum("touNum").alias("s_t"), F.count("touNum").alias("c_t"),
        F.sum("th3").alias("s_h"), F.count("th3").alias("c_h"),
        F.count(F.lit(1)).alias("n"))
    themes = dim.groupBy("spotName", "thema").agg(F.count(F.lit(1)).alias("k"))
    j = partial.join(broadcast_if_small(themes), "spotName")
    g = j.groupBy("thema", "season").agg(
        *[F.sum(F.col(c) * F.col("k")).alias(c) for c in ["s_t", "c_t", "s_h", "c_h", "n"]])
    return g.select("thema", "season", F.try_divide("s_t", "c_t").alias("visitors"),
                    F.try_divide("s_h", "c_h").alias("th3"), F.col("n").cast("long").alias("rows"))


def spot_daily_weather(typed_items: DataFrame) -> DataFrame:
    """Daily forecast summary per spot over all items: temperature range and
    mean, peak rain chance, item count."""
    return typed_items.groupBy("spotName", F.to_date("tm").alias("day")).agg(
        F.min("th3").alias("th3_min"), F.max("th3").alias("th3_max"),
        F.avg("th3").alias("th3_mean"), F.max("pop").alias("pop_max"),
        F.count(F.lit(1)).alias("items"))


def forecast_hour_profile(typed_items: DataFrame) -> DataFrame:
    """Mean temperature, humidity and rain chance per area and hour of day over
    all forecast items."""
    return typed_items.groupBy("courseAreaId", F.hour("tm").cast("int").alias("hour")).agg(
        F.avg("th3").alias("th3_mean"), F.avg("rhm").alias("rhm_mean"),
        F.avg("pop").alias("pop_mean"), F.count(F.lit(1)).alias("items"))


def forecast_revision_spread(requests: DataFrame, typed_items: DataFrame) -> DataFrame:
    """How much successive forecasts for one spot and hour disagree.

    A call covers the hours before its run day's noon, so calls of
    consecutive run days forecast overlapping hours.  Per spot and target
    time: the number of run days that forecast it, and the range and
    population deviation of their temperatures and rain chances (each
    call's value counted once, copies of an item collapsed).  Rows are
    clustered by spot and time once, which serves every step.
    """
    per_call = typed_items.where(F.col("tm").isNotNull()).repartition("spotName", "tm").groupBy("request_id", "spotName", "tm").agg(
        F.avg("th3").alias("th3"), F.avg("pop").alias("pop"))
    runs = requests.where(F.col("http_status") == 200).select("request_id", "run_date")
    j = join_few(per_call, runs, "request_id", bound=requests)
    return j.groupBy("spotName", "tm").agg(
        F.count_distinct("run_date").alias("run_days"),
        F.count(F.lit(1)).alias("calls"),
        (F.max("th3") - F.min("th3")).alias("th3_range"),
        F.stddev_pop("th3").alias("th3_sd"),
        (F.max("pop") - F.min("pop")).cast("double").alias("pop_range"),
        F.stddev_pop("pop").alias("pop_sd")).where(F.col("run_days") >= 2)


def latest_forecasts(requests: DataFrame, typed_items: DataFrame) -> DataFrame:
    """Items of the latest successful call with items per course and run day."""
    counts = typed_items.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    ok = requests.where(F.col("http_status") == 200).join(counts, "request_id")
    chosen = ok.groupBy("course_id", "run_date").agg(
        F.max(F.struct("fetched_at", "request_id")).alias("_best")) \
        .select("course_id", "run_date", F.col("_best.request_id").alias("request_id"))
    return join_few(typed_items.drop("course_id"), chosen, "request_id", bound=requests)


def course_weather_summary(requests: DataFrame, typed_items: DataFrame) -> DataFrame:
    """Per course and run day, the latest successful call with items and
    what its items said."""
    items = latest_forecasts(requests, typed_items)
    return items.groupBy("course_id", "run_date", "request_id").agg(
        F.count_distinct("spotName").alias("spots"), F.count_distinct("tm").alias("times"),
        F.avg("th3").alias("th3_mean"), F.max("pop").alias("pop_max"),
        F.count(F.lit(1)).alias("items"))


def gap_fill_weather(typed_items: DataFrame) -> DataFrame:
    """Fill missing temperatures by linear interpolation in time within one
    call and spot; rows sharing a time contribute their mean.

    Rows are clustered by call and spot once, which serves every step.  Copies
    of an item are collapsed first (with their count, so a time's mean still
    weighs every row); the interpolation windows then run over distinct items
    of one call and spot, a set bounded by the forecast window, and each item
    is repeated as often as it came."""
    key = ["request_id", "spotName"]
    columns = ["request_id", "item_no", "spotName", "tm", "th3"]
    items = typed_items.where("request_id is not null and item_no is not null").select(*columns) \
        .repartition(*key).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    # Seconds on the wall clock, with no time-zone conversion.
    t = (F.unix_date(F.to_date("tm")).cast("long") * 86400 + F.hour("tm") * 3600 +
         F.minute("tm") * 60 + F.second("tm"))
    same_time = Window.partitionBy(*key, "tm")
    line = Window.partitionBy(*key).orderBy("_t")
    before = line.rangeBetween(Window.unboundedPreceding, -1)
    after = line.rangeBetween(1, Window.unboundedFollowing)
    weighted = F.sum(F.col("th3") * F.col("_n")).over(same_time) / \
        F.sum(F.when(F.col("th3").isNotNull(), F.col("_n"))).over(same_time)
    x = items.withColumn("_t", t).withColumn("_v", weighted) \
        .withColumn("_pt", F.when(F.col("_v").isNotNull(), F.struct(F.col("_t").alias("t"),
                                                                      F.col("_v").alias("v"))))
    x = x.withColumn("_lo", F.last("_pt", ignorenulls=True).over(before)) \
        .withColumn("_hi", F.first("_pt", ignorenulls=True).over(after))
    interp = (F.col("_lo.v") + (F.col("_hi.v") - F.col("_lo.v")) *
              (F.col("_t") - F.col("_lo.t")) / (F.col("_hi.t") - F.col("_lo.t")))
    est = (F.when(F.col("tm").isNull(), F.lit(None))
           .when(F.col("_v").isNotNull(), F.col("_v"))
           .when(F.col("_lo").isNotNull() & F.col("_hi").isNotNull(), interp)
           .otherwise(F.coalesce(F.col("_lo.v"), F.col("_hi.v"))))
    filled = F.coalesce("th3", est)
    out = x.select("request_id", "item_no", "spotName", "tm", filled.alias("th3_filled"),
                   (F.col("th3").isNull() & filled.isNotNull()).alias("filled"), F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))))
    return out.drop("col")


# Temperature band (degrees) within which two days count as similar.
BAND = 5


def _weather_kind():
    """Temperature band and rainy side of a day; either may be NULL."""
    return [F.floor(F.col("th3") / BAND).alias("band"), (F.col("pop") >= WET_MIN_POP).alias("wet")]


def district_forecasts(requests: DataFrame, items: DataFrame, places: DataFrame) -> DataFrame:
    """Mean forecast temperature and rain chance per district and day, from
    the latest run day that covers it.  ``places`` has each spot once per
    district.  Items are summed per call, spot and day before they meet it."""
    sums = [c for m in ("th3", "pop") for c in (F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}"))]
    totals = [F.sum(c).alias(c) for c in ("s_th3", "c_th3", "s_pop", "c_pop")]
    by_call = items.where("tm is not null").groupBy("request_id", "spotName", F.to_date("tm").alias("day")).agg(*sums)
    by_run = by_call.join(requests.select("request_id", "run_date"), "request_id") \
        .groupBy("spotName", "day", "run_date").agg(*totals) \
        .join(places, "spotName").groupBy(*DISTRICT, "day", "run_date").agg(*totals)
    return by_run.groupBy(*DISTRICT, "day").agg(F.max(F.struct("run_date", "s_th3", "c_th3", "s_pop", "c_pop")).alias("last")) \
        .select(*DISTRICT, "day", "last.run_date", F.try_divide("last.s_th3", "last.c_th3").alias("th3"),
                F.try_divide("last.s_pop", "last.c_pop").alias("pop"))


def expected_visitors(forecasts: DataFrame, summary: DataFrame) -> DataFrame:
    """Visitors to expect per district and forecast day: the mean of its
    earlier days, and of those with similar weather.

    Forecasts and past days of a district are lined up by date, and running
    sums up to the day before give both means, so no forecast is paired with
    every past day.  A window holds one district's days."""
    past = summary.where("visitors is not null").select(
        *DISTRICT, F.col("baseYmd").alias("day"), F.lit(None).cast("date").alias("run_date"), "th3", "pop", "visitors")
    days = past.unionByName(forecasts.withColumn("visitors", F.lit(None).cast("double")), allowMissingColumns=True) \
        .select("*", *_weather_kind())

    def before(*keys):
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)

    known = F.col("band").isNotNull() & F.col("wet").isNotNull()
    every, similar = before(*DISTRICT), before(*DISTRICT, "band", "wet")
    return days.select(
        *DISTRICT, "day", "run_date", "th3", "pop", F.count("visitors").over(every).alias("past_days"),
        F.avg("visitors").over(every).alias("usual"),
        F.when(known, F.count("visitors").over(similar)).otherwise(0).alias("similar_days"),
        F.when(known, F.avg("visitors").over(similar)).alias("expected")).where("run_date is not null and past_days > 0")
