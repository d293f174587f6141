"""Every named query as a function of ``(spark, source_dir)``.

``source_dir`` is a folder of input tables (``<table>.parquet``).  Queries
are lazy DataFrames unless the job's purpose is to write: those run their
writes in a fresh warehouse under the session's shared directory and return
what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F

from visitcast.operators import models as M
from visitcast.operators import quality as Q
from visitcast.plans import courses as C
from visitcast.plans import loads as L
from visitcast.plans import reports as R
from visitcast.plans import stats as ST
from visitcast.plans import warehouse as WH
from visitcast.plans.workspace import new_warehouse
from visitcast.sources import archive as A
from visitcast.sources import raw_tables as RT
from visitcast.sources import visitor_feed as VF
from visitcast.sources import weather_feed as WF
from visitcast.sources.tables import Sources
from visitcast.streaming import feeds as SF


def _geo(s: Sources) -> M.Geography:
    return M.Geography(s.tourist_spot, s.signgu, s.korea_dept)


def _summary(s: Sources) -> DataFrame:
    geo = _geo(s)
    by_city = M.mart_by_city_from_sources(s.weather_info, s.tourism, geo)
    return R.daily_district_summary(M.mart_by_city_total(by_city))


def _conformed(s: Sources) -> DataFrame:
    return M.visitors_conformed(s.tourism, _geo(s))


# Star schema ---------------------------------------------------------------

def _lookups_only(spark: SparkSession, source_dir: str, label: str):
    s = Sources(spark, source_dir)
    wh = new_warehouse(spark, label)
    WH.load_lookups(wh, {n: getattr(s, n) for n in WH.LOOKUPS})
    return s, wh, WH.stored_geography(wh)


def build_dim_tourist_spot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the spot dimension in full and return it."""
    s, wh, geo = _lookups_only(spark, source_dir, "dim")
    wh.replace(geo.dim(), WH.DIM)
    return WH.read_dim(wh)


def build_fact_tour_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact in full, written partitioned by day, and return it."""
    s, wh, geo = _lookups_only(spark, source_dir, "fact")
    wh.replace(geo.dim(), WH.DIM)
    geo = geo.with_dim(WH.read_dim(wh))
    fact = WH.FactTable(wh)
    fact.update(fact.new_rows(s.weather_info, s.tourism, geo))
    return fact.read_or_empty()


def _stored_by_city(spark: SparkSession, source_dir: str, label: str):
    s, wh, geo = _lookups_only(spark, source_dir, label)
    wh.replace(geo.dim(), WH.DIM)
    geo = geo.with_dim(WH.read_dim(wh))
    # The mart is computed from per-spot and per-district partials, which
    # equals grouping the fact joined again to the dimension.
    by_city = M.mart_by_city_from_sources(s.weather_info, s.tourism, geo)
    wh.replace(by_city, WH.BY_CITY, partition_by=["baseYmd"])
    return wh


def mart_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: replace the by-city mart and return it."""
    return WH.read_by_city(_stored_by_city(spark, source_dir, "by-city"))


def mart_by_city_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the by-city mart, then the all-classes mart computed from the
    stored by-city mart; return the latter."""
    wh = _stored_by_city(spark, source_dir, "by-city-total")
    wh.replace(M.mart_by_city_total(WH.read_by_city(wh)), WH.BY_CITY_TOTAL,
               partition_by=["baseYmd"])
    return WH.read_by_city_total(wh)


def weather_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return M.weather_by_district(s.weather_info, _geo(s))


def visitors_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conformed(Sources(spark, source_dir))


# Feeds ---------------------------------------------------------------------

def payload_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per fetch; unusable fetches' pages are quarantined."""
    return L.gate_pages(new_warehouse(spark, "gate"), Sources(spark, source_dir).visitor_pages)


def visitor_pages_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return VF.parse_visitor_pages(Sources(spark, source_dir).visitor_pages)


def weather_items_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return WF.type_items(Sources(spark, source_dir).weather_items)


def weather_request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return WF.request_outcomes(s.weather_requests, s.weather_items)


def weather_last_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return WF.last_items(s.weather_requests, s.weather_items)


def csv_bulk_load_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines replace the visitor table; the others are quarantined."""
    return L.bulk_load_validated(new_warehouse(spark, "bulk"),
                                 Sources(spark, source_dir).archive_lines)


def weather_pages_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed reading per complete forecast call, from its raw pages; the
    other calls are logged with a reason."""
    log = L.log_forecast_calls(new_warehouse(spark, "forecast-pages"), Sources(spark, source_dir).weather_pages)
    return WF.typed_readings(log, "request_id", "run_date", "items")


# Diagnostics ---------------------------------------------------------------

def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.duplicate_summary(s.tourism, "tourism").unionByName(
        Q.duplicate_summary(s.weather_info, "weather_info"))


def unmatched_weather_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.unmatched_weather_spots(s.weather_info, s.tourist_spot)


def unknown_visitor_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.unknown_visitor_codes(s.tourism, s.signgu)


def district_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.district_name_collisions(Sources(spark, source_dir).signgu)


def district_code_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.district_code_aliases(Sources(spark, source_dir).signgu)


def spot_name_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.spot_name_fanout(_geo(Sources(spark, source_dir)).dim())


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.late_arrivals(VF.parse_visitor_pages(s.visitor_pages), s.visitor_pages, s.tourism)


def feed_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.feed_coverage_gaps(s.tourism, s.weather_info)


def course_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.course_failure_rate(WF.request_outcomes(s.weather_requests, s.weather_items),
                                 s.weather_requests)


def unordered_item_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unordered_item_arrays(WF.type_items(Sources(spark, source_dir).weather_items))


def visitor_count_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.visitor_count_anomalies(_conformed(Sources(spark, source_dir)))


def fact_fanout_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    geo = _geo(s)
    return Q.fact_fanout_by_day(M.fact_tour_weather(s.weather_info, s.tourism, geo),
                                s.weather_info, M.visitors_conformed(s.tourism, geo))


def validate_spot_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.validate_spot_catalogue(s.tourist_spot, s.signgu)


def raw_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw rows of each feed and day reach the fact, and why the others don't."""
    s = Sources(spark, source_dir)
    geo = _geo(s)
    return Q.visitor_row_accounting(s.tourism, s.weather_info, geo).unionByName(
        Q.weather_row_accounting(s.weather_info, s.tourism, geo))


def archive_vs_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return Q.archive_vs_table_diff(A.archive_rows(s.archive_lines), s.tourism)


# Reports -------------------------------------------------------------------

def daily_district_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary(Sources(spark, source_dir))


def report_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_period(_summary(Sources(spark, source_dir)))


def report_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_season(_summary(Sources(spark, source_dir)))


def report_weather_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_weather_bands(_summary(Sources(spark, source_dir)))


def report_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.report_correlation(_summary(Sources(spark, source_dir)))


def weather_sensitivity_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.weather_sensitivity_ranking(R.report_correlation(_summary(Sources(spark, source_dir))))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.weekday_profile(_summary(Sources(spark, source_dir)))


def province_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.province_monthly_trend(_summary(Sources(spark, source_dir)))


def rolling_visitors_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rolling_visitors_7d(_summary(Sources(spark, source_dir)))


def best_travel_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.best_travel_days(_summary(Sources(spark, source_dir)))


def rainy_day_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rainy_day_effect(_summary(Sources(spark, source_dir)))


def temperature_sweet_spot(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.temperature_sweet_spot(_summary(Sources(spark, source_dir)))


def year_over_year_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.year_over_year_visitors(_conformed(Sources(spark, source_dir)))


def top_districts_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_districts_per_month(_conformed(Sources(spark, source_dir)))


def visitor_class_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.visitor_class_mix(_conformed(Sources(spark, source_dir)))


def theme_weather_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    geo = _geo(s)
    return R.theme_weather_visitors(M.fact_tour_weather(s.weather_info, s.tourism, geo), geo.dim())


def spot_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.spot_daily_weather(WF.type_items(Sources(spark, source_dir).weather_items))


def forecast_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.forecast_hour_profile(WF.type_items(Sources(spark, source_dir).weather_items))


def course_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return R.course_weather_summary(s.weather_requests, WF.type_items(s.weather_items))


def course_rain_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outdoor stops that would be wet, per course and forecast day."""
    s = Sources(spark, source_dir)
    return C.rain_outlook(R.latest_forecasts(s.weather_requests, WF.type_items(s.weather_items)), s.tourist_spot)


def spot_dry_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of dry hours in each spot's forecasts."""
    s = Sources(spark, source_dir)
    return C.dry_windows(R.latest_forecasts(s.weather_requests, WF.type_items(s.weather_items)))


def forecast_revision_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disagreement between successive forecasts of one spot and hour."""
    s = Sources(spark, source_dir)
    return R.forecast_revision_spread(s.weather_requests, WF.type_items(s.weather_items))


def gap_fill_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.gap_fill_weather(WF.type_items(Sources(spark, source_dir).weather_items))


def expected_visitors_by_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors to expect per district and forecast day."""
    s = Sources(spark, source_dir)
    geo = _geo(s)
    places = geo.dim_side(geo.dim().where("cityNm is not null and signguNm is not null")
                          .select("spotName", "cityNm", "signguNm").distinct())
    forecasts = R.district_forecasts(s.weather_requests, WF.type_items(s.weather_items), places)
    return R.expected_visitors(forecasts, _summary(s))


# Jobs that write ------------------------------------------------------------
#
# Each runs in a new warehouse under the session's shared directory, seeded
# from the input folder, and returns what it stored.  Run days default to the
# most recent day the feed can serve.

def _seeded(spark: SparkSession, source_dir: str, label: str):
    s = Sources(spark, source_dir)
    return s, WH.seed_warehouse(new_warehouse(spark, label), s)


def latest_visitor_day(pages: DataFrame) -> _dt.date:
    """The most recent requested day with a usable fetch."""
    row = VF.payload_gate(pages).where(_F.col("verdict") == VF.OK) \
        .agg(_F.max("start_ymd").alias("d")).collect()[0]
    if row["d"] is None:
        raise L.NoUsableData("no usable visitor fetch at all")
    return _dt.datetime.strptime(row["d"], "%Y%m%d").date()


def latest_weather_day(requests: DataFrame, items: DataFrame) -> _dt.date:
    """The most recent run day with a successful call that has items."""
    row = WF.request_outcomes(requests, items).where(_F.col("outcome") == WF.OK) \
        .agg(_F.max("run_date").alias("d")).collect()[0]
    if row["d"] is None:
        raise L.NoUsableData("no successful forecast call at all")
    return row["d"]


def store_raw_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite both raw tables by day; rows stored for each day."""
    _, wh = _seeded(spark, source_dir, "by-day")
    return RT.store_by_day(wh)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    _, wh = _seeded(spark, source_dir, "refresh")
    return WH.refresh_warehouse(wh)


def ingest_visitors_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "visitors")
    return L.ingest_visitors_daily(wh, s.visitor_pages, latest_visitor_day(s.visitor_pages))


def ingest_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "weather")
    day = latest_weather_day(s.weather_requests, s.weather_items)
    return L.ingest_weather_daily(wh, s.weather_requests, s.weather_items, day)


def weather_append(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "append")
    day = latest_weather_day(s.weather_requests, s.weather_items)
    L.append_weather(wh, L.weather_batch(s.weather_requests, s.weather_items, day))
    return WH.read_weather(wh)


def recover_visitors_from_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict recovery; fails (writing nothing) when the archive holds a
    rejected line."""
    s, wh = _seeded(spark, source_dir, "recover")
    return L.recover_visitors_from_archive(wh, s.archive_lines)


def reload_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "seeds")
    return L.reload_seeds(wh, {n: getattr(s, n) for n in WH.LOOKUPS})


def reload_lookup_files(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "lookups")
    return L.reload_lookup_files(wh, s.lookup_lines)


def apply_lookup_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring a warehouse built over the old lookup tables to the new edition."""
    s, wh = _seeded(spark, source_dir, "edition")
    WH.refresh_warehouse(wh)
    return L.apply_lookup_edition(wh, s.lookup_lines)


def load_archive_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "drop")
    return L.load_archive_drop(wh, s.archive_drop_lines)


def correct_loaded_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct a warehouse that was built before the pages came."""
    s, wh = _seeded(spark, source_dir, "correct")
    WH.refresh_warehouse(wh)
    return L.correct_loaded_days(wh, s.visitor_pages)


def backfill_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the 30 run days ending at the latest usable visitor day."""
    s, wh = _seeded(spark, source_dir, "backfill")
    last = latest_visitor_day(s.visitor_pages)
    return L.backfill(wh, s.visitor_pages, s.weather_requests, s.weather_items,
                      last - _dt.timedelta(days=29), last)


def archive_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "archive")
    return L.archive_roundtrip(wh, Sources(spark, source_dir).tourism)


def dedupe_tourism(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.write_clean_copy(new_warehouse(spark, "clean"), Sources(spark, source_dir).tourism,
                              "tourism")


def dedupe_weather_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.write_clean_copy(new_warehouse(spark, "clean"),
                              Sources(spark, source_dir).weather_info, "weather_info")


# Statistics -------------------------------------------------------------------

def approx_distinct_spots_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return ST.approx_distinct_spots_per_day(s.weather_requests, s.weather_items)


def approx_visitor_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.approx_visitor_quantiles(_summary(Sources(spark, source_dir)))


def approx_temperature_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.approx_temperature_percentiles(WF.type_items(Sources(spark, source_dir).weather_items))


def visitor_weather_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.visitor_weather_regression(_summary(Sources(spark, source_dir)))


def district_weather_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.district_weather_clusters(_summary(Sources(spark, source_dir)))


def visitor_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.visitor_forecast_model(_summary(Sources(spark, source_dir)))


# Streaming ----------------------------------------------------------------------

def _stream_layout(spark: SparkSession, label: str) -> SF.StreamLayout:
    return SF.StreamLayout(new_warehouse(spark, label).root)


def stream_weather_items(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _stream_layout(spark, "stream-weather")
    SF.run_to_end(SF.start_weather_stream(spark, source_dir, layout))
    return SF.read_weather_last_items(spark, layout)


def stream_feed_health(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _stream_layout(spark, "stream-health")
    SF.run_to_end(SF.start_weather_stream(spark, source_dir, layout))
    return SF.read_feed_health(spark, layout)


def stream_visitor_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _stream_layout(spark, "stream-visitors")
    SF.run_to_end(SF.start_visitor_stream(spark, source_dir, layout))
    return SF.read_visitor_rows(spark, layout)


def stream_daily_visitor_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _stream_layout(spark, "stream-totals")
    SF.run_to_end(SF.start_visitor_stream(spark, source_dir, layout))
    return SF.read_visitor_totals(spark, layout)


def refresh_on_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    s, wh = _seeded(spark, source_dir, "arrival")
    for q in SF.refresh_on_arrival(spark, source_dir, wh):
        SF.run_to_end(q)
    return WH.read_by_city_total(wh)


def stream_marts_with_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both feeds into a built warehouse; late rows reopen loaded days."""
    _, wh = _seeded(spark, source_dir, "late-rows")
    WH.refresh_warehouse(wh)
    SF.refresh_on_arrival(spark, source_dir, wh, late_rows=True)
    return WH.read_by_city(wh)


def district_weather_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per district: how visitors respond to temperature, wind and rain, the
    wet/dry visitor ratio and the weekend lift (the features the district
    clusters are built on)."""
    return ST.district_weather_profile(_summary(Sources(spark, source_dir)))
