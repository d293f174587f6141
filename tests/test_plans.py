"""Physical plans of the read-only queries: no Cartesian products or
nested-loop joins, no row-at-a-time Python, and Arrow-batched Python only
where a step needs it (Unicode normalisation of distinct names, the small
per-district least-squares solve)."""

import pytest

from oracle import data_dir
from visitcast.plans import catalog

READ_ONLY = [
    "build_dim_tourist_spot", "build_fact_tour_weather", "mart_by_city", "mart_by_city_total",
    "weather_by_district", "visitors_conformed", "visitor_pages_parse", "weather_items_typed",
    "weather_request_outcomes", "weather_last_items", "duplicate_raw_rows", "unmatched_weather_spots",
    "unknown_visitor_codes", "district_name_collisions", "district_code_aliases", "spot_name_fanout",
    "late_arrivals", "feed_coverage_gaps", "course_failure_rate", "unordered_item_arrays",
    "visitor_count_anomalies", "fact_fanout_by_day", "validate_spot_catalogue",
    "archive_vs_table_diff", "daily_district_summary", "report_period", "report_season",
    "report_weather_bands", "report_correlation", "weather_sensitivity_ranking", "weekday_profile",
    "province_monthly_trend", "rolling_visitors_7d", "best_travel_days", "rainy_day_effect",
    "temperature_sweet_spot", "year_over_year_visitors", "top_districts_per_month",
    "visitor_class_mix", "theme_weather_visitors", "spot_daily_weather", "forecast_hour_profile",
    "course_weather_summary", "gap_fill_weather", "forecast_revision_spread",
    "approx_distinct_spots_per_day", "approx_visitor_quantiles", "approx_temperature_percentiles",
    "visitor_weather_regression", "district_weather_profile",
]
ARROW_ALLOWED = {"unmatched_weather_spots": "ArrowEvalPython",
                 "visitor_weather_regression": "MapInPandas"}


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for op in ("ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        if op in plan:
            assert ARROW_ALLOWED.get(name) == op, f"{name} runs {op}"
