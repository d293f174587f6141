from pyspark.sql import functions as F

from builders import D, TS, frame, spot_row, worked_example
from visitcast import schemas
from visitcast.operators import models as M
from visitcast.plans import reports as R


def geo_of(t):
    return M.Geography(t["tourist_spot"], t["signgu"], t["korea_dept"])


def test_worked_example(spark):
    t = worked_example(spark)
    geo = geo_of(t)
    dim = geo.dim()
    assert dim.count() == 5
    assert dim.where(F.col("spotName") == "D").first()["signguCode"] is None
    fact = M.fact_tour_weather(t["weather_info"], t["tourism"], geo)
    assert sorted(r["spotName"] for r in fact.collect()) == ["A"] * 4 + ["B"] * 2 + ["C"]
    by_city = M.mart_by_city(fact, geo)
    rows = {(r["signguCode"], r["touDivNm"]): r for r in by_city.collect()}
    assert set(rows) == {("11110", "a"), ("11110", "b"), ("42110", "a")}
    # A has weight 4: (4 * -1 - 11) / 5 = -3; deduplicating would give -6.
    assert rows[("11110", "a")]["th3"] == -3.0
    assert rows[("11110", "b")]["touNum"] == 122265.0
    # Code 51110 meets 42110 through the names; -2.5 rounds away from zero.
    assert rows[("42110", "a")]["th3"] == -3.0 and rows[("42110", "a")]["touNum"] == 100.0
    assert all(r["season"] == "WINTER" and r["tm_hour"] == 12 for r in rows.values())
    total = {r["signguCode"]: (r["totTouNum"], r["th3"])
             for r in M.mart_by_city_total(by_city).collect()}
    assert total == {"11110": (193623.0, -3.0), "42110": (100.0, -3.0)}


def test_direct_mart_equals_mart_over_fact(spark):
    t = worked_example(spark)
    geo = geo_of(t)
    via_fact = M.mart_by_city(M.fact_tour_weather(t["weather_info"], t["tourism"], geo), geo)
    direct = M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo)
    assert sorted(map(tuple, via_fact.collect())) == sorted(map(tuple, direct.collect()))


def test_two_codes_of_one_district_average_on_one_day(spark):
    t = worked_example(spark)
    day = D(2021, 1, 1)
    t["tourism"] = frame(spark, [("4211000000", "춘천시", "금요일", "a", 1.0, day),
                                 ("5111000000", "춘천시", "금요일", "a", 2.0, day)], schemas.TOURISM)
    by_city = M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo_of(t))
    assert [r["touNum"] for r in by_city.collect()] == [1.5]


def test_spot_name_in_two_districts_meets_both(spark):
    t = worked_example(spark)
    t["tourist_spot"] = frame(spark, [spot_row("A", "11110", order=1), spot_row("A", "11140", order=2)],
                              schemas.TOURIST_SPOT)
    by_city = M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo_of(t))
    # Each district's mean includes the other's counts.
    got = {(r["signguCode"], r["touDivNm"]): r["touNum"] for r in by_city.collect()}
    assert got[("11110", "a")] == got[("11140", "a")] == (71358.0 + 58156.0) / 2


def test_unknown_code_and_null_day_are_absent_from_fact(spark):
    t = worked_example(spark)
    t["tourism"] = t["tourism"].unionByName(frame(spark, [
        ("9999900000", "x", "금요일", "a", 5.0, D(2021, 1, 1)),
        ("1111000000", "종로구", None, "c", 7.0, None)], schemas.TOURISM))
    fact = M.fact_tour_weather(t["weather_info"], t["tourism"], geo_of(t))
    assert fact.where(F.col("touNum").isin(5.0, 7.0)).count() == 0


def test_weather_at_two_hours_gives_two_total_rows(spark):
    t = worked_example(spark)
    t["weather_info"] = frame(spark, [(TS(2021, 1, 1, 12), "t", "x", "C", "s", 1.0, 1.0, 1, 50, 10),
                                      (TS(2021, 1, 1, 15), "t", "x", "C", "s", 3.0, 1.0, 1, 50, 10)],
                              schemas.WEATHER_INFO)
    total = M.mart_by_city_total(M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo_of(t)))
    assert sorted((r["tm_hour"], r["totTouNum"]) for r in total.collect()) == [(12, 100.0), (15, 100.0)]
    summary = R.daily_district_summary(total).collect()
    assert len(summary) == 1 and summary[0]["visitors"] == 100.0 and summary[0]["hours"] == 2


def test_same_day_ingested_twice_leaves_marts_unchanged(spark):
    t = worked_example(spark)
    geo = geo_of(t)
    once = M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo)
    twice = M.mart_by_city_from_sources(t["weather_info"].unionByName(t["weather_info"]),
                                        t["tourism"].unionByName(t["tourism"]), geo)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_report_correlation_is_null_for_constant_measure(spark):
    rows = [("s", "c", "g", "k", D(2021, 1, d), "WINTER", "월", float(d), 1.0, 2.0, 3.0, 4.0, 5.0, 1)
            for d in range(1, 5)]
    cols = ("signguCode string, cityNm string, signguNm string, deptId string, baseYmd date, "
            "season string, daywkDivNm string, visitors double, th3 double, ws double, sky double, "
            "rhm double, pop double, hours bigint")
    r = R.report_correlation(spark.createDataFrame(rows, cols)).first()
    assert r["corr_th3"] is None and r["days"] == 4


def test_dimension_is_broadcast_and_plan_has_no_python_or_cartesian(spark):
    t = worked_example(spark)
    geo = geo_of(t)
    df = M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
