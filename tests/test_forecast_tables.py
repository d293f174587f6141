"""Forecast items are many rows in small files: they must never be broadcast,
nor sorted to find each call's last one."""

import datetime as dt

import pytest

from builders import frame, spot_row
from visitcast import schemas
from visitcast.plans import courses, reports
from visitcast.sources import weather_feed as WF

DAY = dt.date(2021, 1, 2)


@pytest.fixture
def forecast(spark, scratch):
    """Two calls of one course, three hours each (all values made up)."""
    hours = [(r, 1, n, f"2021-01-01 0{n}:00", "t", "x", "A", "s", th3, "1", "1", "50", "10")
             for r in (1, 2) for n, th3 in ((1, "2"), (2, ""), (3, "6"))]
    frame(spark, hours, schemas.WEATHER_ITEMS).write.parquet(scratch)
    requests = frame(spark, [(r, 1, DAY, "2021010112", dt.datetime(2021, 1, 2, r), 200, None) for r in (1, 2)], schemas.WEATHER_REQUESTS)
    return requests, spark.read.schema(schemas.WEATHER_ITEMS).parquet(scratch)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def item_join(df):
    """The last join by call of a plan, which has the items on its left."""
    return next(line for line in plan(df).splitlines() if "Join [request_id" in line)


def test_course_summary_does_not_broadcast_items(forecast):
    requests, items = forecast
    summary = reports.course_weather_summary(requests, WF.type_items(items))
    assert "BuildRight" in item_join(summary)
    row = summary.first()
    assert (row["request_id"], row["times"], row["items"]) == (2, 3, 3)


def test_rain_outlook_does_not_broadcast_items(spark, forecast):
    requests, items = forecast
    stops = frame(spark, [spot_row("A", "11110")], schemas.TOURIST_SPOT)
    outlook = courses.rain_outlook(reports.latest_forecasts(requests, WF.type_items(items)), stops)
    assert "BuildRight" in item_join(outlook)
    row = outlook.first()
    assert (row["request_id"], row["outdoor_stops"], row["wet_stops"], row["pop_max"]) == (2, 1, 0, 10)


def test_dry_windows_cluster_items_once(forecast):
    requests, items = forecast
    windows = courses.dry_windows(reports.latest_forecasts(requests, WF.type_items(items)))
    assert "BuildRight" in item_join(windows)
    assert plan(windows).split("Join [request_id")[0].count("Exchange hashpartitioning") == 1
    assert [(w["hours"], w["th3_mean"]) for w in windows.collect()] == [(3, 4.0)]


def test_gap_filling_needs_no_join(spark, forecast):
    _, items = forecast
    twice = WF.type_items(items.unionByName(items))
    filled = reports.gap_fill_weather(twice)
    assert "Join" not in plan(filled)
    assert sorted((r["item_no"], r["th3_filled"], r["filled"]) for r in filled.where("request_id = 1").collect()) == \
        [(1, 2.0, False)] * 2 + [(2, 4.0, True)] * 2 + [(3, 6.0, False)] * 2


def test_last_items_are_found_by_number(forecast):
    requests, items = forecast
    last = WF.last_items(requests, items.unionByName(items))
    assert "BuildRight" in next(line for line in plan(last).splitlines() if "LeftSemi" in line)
    assert sorted((r["request_id"], r["th3"]) for r in last.collect()) == [(1, 6.0), (2, 6.0)]


def test_revision_spread_clusters_items_once(forecast):
    requests, items = forecast
    spread = reports.forecast_revision_spread(requests, WF.type_items(items))
    assert plan(spread).count("Exchange hashpartitioning") == 1
    assert spread.count() == 0
