"""The star schema: spot dimension, conformed visitors, the fact and the
two marts.

Join plan.  The three lookups are fixed-size and are broadcast behind a
row-count check.  The weather x visitors join is many-to-many on
(province, district, day); it is a shuffle join left to adaptive execution,
which splits a skewed district-day.  The marts never multiply the fact by
the dimension row by row: the fact is first reduced to sums and counts per
(spot, day, hour, class, weekday) and only those partials meet the
dimension, whose repeats become integer weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from visitcast.functions import hour_of_day, round_whole, season
from visitcast.operators.sizing import (BROADCAST_MAX_ROWS, broadcast_when,
                                        row_counts)
from visitcast.operators.staging import (dated, stg_district, stg_province,
                                         stg_spot, stg_visitors, stg_weather)
from visitcast.schemas import (BY_CITY_COLUMNS, BY_CITY_KEY,
                               BY_CITY_TOTAL_COLUMNS, BY_CITY_TOTAL_KEY,
                               FACT_COLUMNS, WEATHER_MEASURES)


class Geography:
    """The three lookups (spot catalogue, districts, provinces) with their
    sizes checked once, in one job.

    District codes are unique in the district lookup, so each catalogue row
    meets at most one district and at most every province: the dimension has
    at most ``spots * max(1, provinces)`` rows.  Anything derived from the
    dimension is broadcast only when that bound is within the limit.
    """

    def __init__(self, tourist_spot: DataFrame, signgu: DataFrame, korea_dept: DataFrame,
                 dim: DataFrame | None = None, max_rows: int = BROADCAST_MAX_ROWS):
        self.tourist_spot, self.signgu, self.korea_dept = tourist_spot, signgu, korea_dept
        n = row_counts({"tourist_spot": tourist_spot, "signgu": signgu,
                        "korea_dept": korea_dept}, max_rows)
        self.counts = n
        self.small_districts = n["signgu"] <= max_rows
        self.small_provinces = n["korea_dept"] <= max_rows
        self.small_dim = n["tourist_spot"] * max(1, n["korea_dept"]) <= max_rows
        self._dim = dim

    def with_dim(self, dim: DataFrame | None) -> "Geography":
        """The same lookups and checked sizes, with a stored dimension."""
        other = object.__new__(Geography)
        other.__dict__.update(self.__dict__)
        other._dim = dim
        return other

    def districts(self) -> DataFrame:
        return broadcast_when(stg_district(self.signgu), self.small_districts)

    def provinces(self) -> DataFrame:
        return broadcast_when(stg_province(self.korea_dept), self.small_provinces)

    def dim(self) -> DataFrame:
        if self._dim is None:
            self._dim = _build_dim(self)
        return self._dim

    def dim_side(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame derived from the dimension when it is small."""
        return broadcast_when(df, self.small_dim)


def _build_dim(geo: Geography) -> DataFrame:
    spots = stg_spot(geo.tourist_spot)
    districts, provinces = geo.districts(), geo.provinces()
    placed = spots.join(districts, spots["spotCode"] == districts["signguCode"], "left")
    with_dept = placed.join(provinces, placed["cityNm"] == provinces["cityNm"], "left")
    return with_dept.select(spots["spotName"], spots["thema"],
                            districts["signguCode"], districts["cityNm"],
                            districts["signguNm"], provinces["deptId"])


def dim_tourist_spot(tourist_spot: DataFrame, signgu: DataFrame,
                     korea_dept: DataFrame) -> DataFrame:
    """One row per catalogue stop (repeats kept) with its district and
    province.  An unknown code yields NULL geography, not the catalogue's
    code; ``deptId`` comes from the province whose name equals ``cityNm``."""
    return Geography(tourist_spot, signgu, korea_dept).dim()


def visitors_conformed(tourism: DataFrame, geo: Geography) -> DataFrame:
    """Visitor rows with the 5-digit code and the lookup's official names;
    codes unknown to the lookup are dropped."""
    v = stg_visitors(tourism)
    return v.join(geo.districts(), "signguCode").select(
        "signguCode", "cityNm", "signguNm", "baseYmd", "daywkDivNm",
        "touDivNm", "touNum")


def weather_by_district(weather_info: DataFrame, geo: Geography) -> DataFrame:
    """Each reading with the district of every dimension row of its spot;
    readings of unknown spots are kept with NULL geography."""
    d = geo.dim_side(geo.dim().select("spotName", "signguCode", "cityNm", "signguNm"))
    return weather_info.join(d, "spotName", "left").select(
        "spotName", "tm", *WEATHER_MEASURES, "signguCode", "cityNm",
        "signguNm")


def _placed_dim(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("cityNm").isNotNull() & F.col("signguNm").isNotNull()) \
              .select("spotName", "cityNm", "signguNm")


def fact_tour_weather(weather_info: DataFrame, tourism: DataFrame,
                      geo: Geography) -> DataFrame:
    """The fact: each reading x each dimension row of its spot x each visitor
    row of that district (matched by province and district names, so both
    codes of a renamed district meet) on the reading's calendar day."""
    w = stg_weather(weather_info) \
        .withColumn("baseYmd", F.to_date("tm")) \
        .withColumn("tm_hour", hour_of_day("tm"))
    placed = w.join(geo.dim_side(_placed_dim(geo.dim())), "spotName")
    v = dated(visitors_conformed(tourism, geo)).select(
        "cityNm", "signguNm", "baseYmd", "daywkDivNm", "touNum", "touDivNm")
    return placed.join(v, ["cityNm", "signguNm", "baseYmd"]).select(*FACT_COLUMNS)


_PARTIAL_KEY = ["spotName", "baseYmd", "tm_hour", "touDivNm", "daywkDivNm"]


def _partial_sums(weight: F.Column | None = None):
    """Sums and non-null counts of the visitor count and each measure."""
    w = weight if weight is not None else F.lit(1)
    aggs = [F.sum(F.col("touNum") * w).alias("s_touNum"),
            F.sum(F.when(F.col("touNum").isNotNull(), w)).alias("c_touNum")]
    for m in WEATHER_MEASURES:
        aggs += [F.sum(F.col(m).cast("double") * w).alias(f"s_{m}"),
                 F.sum(F.when(F.col(m).isNotNull(), w)).alias(f"c_{m}")]
    return aggs


def _by_city_from_partials(partials: DataFrame, geo: Geography) -> DataFrame:
    """Finish ``by_city`` from per-spot partial sums: weight them by how many
    dimension rows each spot has in each district, then average."""
    weights = geo.dim().groupBy("spotName", "signguCode", "cityNm", "signguNm",
                                "deptId").agg(F.count(F.lit(1)).alias("k"))
    joined = partials.join(geo.dim_side(weights), "spotName", "left") \
        .withColumn("k", F.coalesce("k", F.lit(1)))
    sums = [F.sum(F.col(c) * F.col("k")).alias(c)
            for c in ["s_touNum", "c_touNum"] +
            [f"{p}_{m}" for m in WEATHER_MEASURES for p in ("s", "c")]]
    g = joined.withColumn("season", season("baseYmd")).groupBy(*BY_CITY_KEY).agg(*sums)
    out = [F.try_divide("s_touNum", "c_touNum").alias("touNum")]
    out += [round_whole(F.try_divide(f"s_{m}", f"c_{m}")).alias(m)
            for m in WEATHER_MEASURES]
    return g.select(*BY_CITY_KEY, *out).select(*BY_CITY_COLUMNS)


def mart_by_city(fact: DataFrame, geo: Geography) -> DataFrame:
    """Mean visitors and rounded mean weather per district, day, hour,
    visitor class and weekday, over the fact joined again to the dimension
    on spot name (a spot listed k times in a district weighs k*k)."""
    partials = fact.groupBy(*_PARTIAL_KEY).agg(*_partial_sums())
    return _by_city_from_partials(partials, geo)


def mart_by_city_from_sources(weather_info: DataFrame, tourism: DataFrame,
                              geo: Geography) -> DataFrame:
    """``mart_by_city`` computed without materialising the fact.

    Weather is reduced to (spot, day, hour) and visitors to (district, day,
    class, weekday) before they meet, so the many-to-many product is never
    built; the result equals ``mart_by_city(fact_tour_weather(...), dim)``.
    """
    w = stg_weather(weather_info).withColumn("baseYmd", F.to_date("tm")) \
        .withColumn("tm_hour", hour_of_day("tm"))
    w_aggs = [F.count(F.lit(1)).alias("n_w")]
    for m in WEATHER_MEASURES:
        w_aggs += [F.sum(F.col(m).cast("double")).alias(f"s_{m}"),
                   F.count(m).alias(f"c_{m}")]
    wagg = w.groupBy("spotName", "baseYmd", "tm_hour").agg(*w_aggs)
    d1 = _placed_dim(geo.dim()).groupBy("spotName", "cityNm", "signguNm") \
        .agg(F.count(F.lit(1)).alias("k1"))
    placed = wagg.join(geo.dim_side(d1), "spotName")
    vagg = dated(visitors_conformed(tourism, geo)) \
        .groupBy("cityNm", "signguNm", "baseYmd", "touDivNm", "daywkDivNm") \
        .agg(F.count(F.lit(1)).alias("n_v"), F.sum("touNum").alias("s_t"),
             F.count("touNum").alias("c_t"))
    j = placed.join(vagg, ["cityNm", "signguNm", "baseYmd"])
    wk = F.col("n_w") * F.col("k1")
    vk = F.col("n_v") * F.col("k1")
    aggs = [F.sum(wk * F.col("s_t")).alias("s_touNum"),
            F.sum(wk * F.col("c_t")).alias("c_touNum")]
    for m in WEATHER_MEASURES:
        aggs += [F.sum(vk * F.col(f"s_{m}")).alias(f"s_{m}"),
                 F.sum(vk * F.col(f"c_{m}")).alias(f"c_{m}")]
    partials = j.groupBy(*_PARTIAL_KEY).agg(*aggs)
    return _by_city_from_partials(partials, geo)


def mart_by_city_total(by_city: DataFrame) -> DataFrame:
    """Total visitors over the classes and the rounded mean of the already
    rounded weather means, per district, day and hour."""
    aggs = [F.sum("touNum").alias("totTouNum")]
    aggs += [round_whole(F.avg(m)).alias(m) for m in WEATHER_MEASURES]
    return by_city.groupBy(*BY_CITY_TOTAL_KEY).agg(*aggs).select(*BY_CITY_TOTAL_COLUMNS)

