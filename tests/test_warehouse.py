"""Warehouse jobs on hand-built tables: commits, frozen days, keyed
delete + insert, schema guard, crash recovery and daily loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import D, TS, frame, worked_example
from visitcast import schemas
from visitcast.operators import models as M
from visitcast.operators.incremental import SchemaMismatch
from visitcast.plans import loads as L
from visitcast.plans import warehouse as WH
from visitcast.sources.tables import Warehouse


class T:
    def __init__(self, tables):
        self.__dict__.update(tables)


def seeded(spark, scratch, tables):
    return WH.seed_warehouse(Warehouse(spark, scratch), T(tables))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_under(path):
    p = path.replace("file:", "")
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(p) for f in fs)


def test_refresh_from_empty_equals_marts_and_second_run_writes_nothing(spark, scratch):
    t = worked_example(spark)
    wh = seeded(spark, scratch, t)
    got = WH.refresh_warehouse(wh)
    geo = M.Geography(t["tourist_spot"], t["signgu"], t["korea_dept"])
    want = M.mart_by_city_total(M.mart_by_city_from_sources(t["weather_info"], t["tourism"], geo))
    assert rows(got) == rows(want)
    before = files_under(wh.root)
    WH.refresh_warehouse(wh)
    assert files_under(wh.root) == before


def test_loaded_day_is_frozen_and_late_second_feed_loads_later(spark, scratch):
    t = worked_example(spark)
    wh = seeded(spark, scratch, t)
    WH.refresh_warehouse(wh)
    fact_before = rows(WH.FactTable(wh).read())
    # A late visitor row for the loaded day, and a new day whose weather came first.
    late = frame(spark, [("1111000000", "종로구", "금요일", "c", 9.0, D(2021, 1, 1))], schemas.TOURISM)
    wh.append(frame(spark, [(TS(2021, 1, 2, 12), "t", "x", "A", "s", 0.0, 1.0, 1, 50, 10)],
                    schemas.WEATHER_INFO), "weather_info")
    wh.replace(WH.read_tourism(wh).unionByName(late), "tourism")
    WH.refresh_warehouse(wh)
    assert rows(WH.FactTable(wh).read()) == fact_before
    second = frame(spark, [("1111000000", "종로구", "토요일", "a", 3.0, D(2021, 1, 2))], schemas.TOURISM)
    wh.replace(WH.read_tourism(wh).unionByName(second), "tourism")
    WH.refresh_warehouse(wh)
    fact = WH.FactTable(wh).read()
    assert fact.where(F.col("baseYmd") == D(2021, 1, 2)).count() == 2  # A is listed twice
    assert fact.where(F.col("touNum") == 9.0).count() == 0
    # The marts got the new day too, and equal a full rebuild.
    full = M.mart_by_city(fact, WH.stored_geography(wh))
    assert rows(WH.read_by_city(wh)) == rows(full)


def fact_row(day, hour, spot, cls, num):
    return (day, hour, spot, 1.0, 1.0, 1, 50, 10, "금요일", num, cls)


def test_delete_insert_keeps_every_class_and_untouched_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = WH.FactTable(wh)
    d = D(2021, 1, 1)
    fact.update(frame(spark, [fact_row(d, 12, "A", "a", 1.0), fact_row(d, 12, "B", "a", 2.0)],
                      schemas.FACT_TOUR_WEATHER))
    batch = frame(spark, [fact_row(d, 12, "A", c, 5.0) for c in ("a", "b", "c")],
                  schemas.FACT_TOUR_WEATHER)
    fact.delete_insert(batch)
    got = sorted((r["spotName"], r["touDivNm"], r["touNum"]) for r in fact.read().collect())
    assert got == [("A", "a", 5.0), ("A", "b", 5.0), ("A", "c", 5.0), ("B", "a", 2.0)]


def test_schema_guard_refuses_and_leaves_fact_untouched(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = WH.FactTable(wh)
    d = D(2021, 1, 1)
    fact.update(frame(spark, [fact_row(d, 12, "A", "a", 1.0)], schemas.FACT_TOUR_WEATHER))
    before = files_under(fact.path)
    bad = frame(spark, [fact_row(D(2021, 1, 2), 12, "A", "a", 1.0)], schemas.FACT_TOUR_WEATHER) \
        .withColumn("note", F.lit("x"))
    with pytest.raises(SchemaMismatch):
        fact.update(bad)
    retyped = frame(spark, [fact_row(D(2021, 1, 2), 12, "A", "a", 1.0)], schemas.FACT_TOUR_WEATHER) \
        .withColumn("pop", F.col("pop").cast("double"))
    with pytest.raises(SchemaMismatch):
        fact.update(retyped)
    assert files_under(fact.path) == before


def test_interrupted_load_resumes_to_the_uninterrupted_result(spark, scratch):
    days = [D(2021, 1, d) for d in range(1, 5)]
    batch = frame(spark, [fact_row(d, h, s, "a", float(h)) for d in days for h in (9, 15)
                          for s in ("A", "B")], schemas.FACT_TOUR_WEATHER)
    clean = WH.FactTable(Warehouse(spark, scratch + "/clean"))
    clean.update(batch)
    fact = WH.FactTable(Warehouse(spark, scratch + "/crash"))
    fact.update(batch.where(F.col("baseYmd") == days[0]))
    with pytest.raises(WH.FactLoadInterrupted):
        fact.update(batch, stop_after_rows=lambda staged: staged.where(F.col("tm_hour") < 12))
    assert fact.days_in_progress().count() == 3
    fact.update(batch)
    assert fact.days_in_progress().count() == 0
    assert rows(fact.read()) == rows(clean.read())


def test_marts_refreshed_for_days_equal_full_rebuild(spark, scratch):
    t = worked_example(spark)
    wh = seeded(spark, scratch, t)
    WH.refresh_warehouse(wh)
    wh.append(frame(spark, [(TS(2021, 1, 2, 12), "t", "x", "B", "s", 4.0, 1.0, 1, 50, 10)],
                    schemas.WEATHER_INFO), "weather_info")
    wh.replace(WH.read_tourism(wh).unionByName(frame(
        spark, [("1111000000", "종로구", "토요일", "a", 3.0, D(2021, 1, 2))], schemas.TOURISM)), "tourism")
    geo = WH.stored_geography(wh)
    added = WH.FactTable(wh).update(M.fact_tour_weather(WH.read_weather(wh), WH.read_tourism(wh), geo))
    assert added.days == [D(2021, 1, 2)]
    WH.refresh_marts_for_days(wh, added.days, geo)
    full = M.mart_by_city(WH.FactTable(wh).read(), geo)
    assert rows(WH.read_by_city(wh)) == rows(full)
    assert rows(WH.read_by_city_total(wh)) == rows(M.mart_by_city_total(full))


def test_daily_loads(spark, scratch):
    import json
    t = worked_example(spark)
    wh = seeded(spark, scratch, t)
    day = dt.date(2021, 1, 2)
    # Made-up visitor payloads: one empty fetch, one usable fetch.
    empty = json.dumps({"response": {"body": {"items": ""}}})
    full = json.dumps({"response": {"body": {"items": {"item": [
        {"signguCode": "11110", "signguNm": "종로구", "daywkDivNm": "토요일", "touDivNm": "a",
         "touNum": "10.7", "baseYmd": "20210102"}]}}}})
    pages = frame(spark, [(1, 1, "20210102", "20210102", 1, 10000, TS(2021, 1, 3), 200, empty),
                          (2, 2, "20210103", "20210103", 1, 10000, TS(2021, 1, 4), 200, full),
                          (3, 2, "20210103", "20210103", 2, 10000, TS(2021, 1, 4), 200, empty)],
                  schemas.VISITOR_PAGES)
    before = rows(WH.read_tourism(wh))
    with pytest.raises(L.NoUsableData):
        L.ingest_visitors_daily(wh, pages, day, refresh=False)
    assert rows(WH.read_tourism(wh)) == before
    after = L.ingest_visitors_daily(wh, pages, dt.date(2021, 1, 3), refresh=False)
    assert after.count() == len(before) + 1
    assert after.where(F.col("touNum") == 10.0).count() == 1
    reqs = frame(spark, [(1, 1, day, "2021010112", TS(2021, 1, 2), 200, None),
                         (2, 2, day, "2021010112", TS(2021, 1, 2), 500, "down")], schemas.WEATHER_REQUESTS)
    items = frame(spark, [(1, 1, 1, "2021-01-01 12:00", "t", "x", "A", "a", "1.0", "1", "1", "50", "")],
                  schemas.WEATHER_ITEMS)
    n0 = WH.read_weather(wh).count()
    batch = L.ingest_weather_daily(wh, reqs, items, day, refresh=False)
    assert batch.count() == 1 and batch.first()["pop"] is None
    L.append_weather(wh, batch)
    assert WH.read_weather(wh).count() == n0 + 2
    with pytest.raises(L.NoUsableData):
        L.ingest_weather_daily(wh, reqs.where(F.col("http_status") != 200), items, day, refresh=False)
    assert WH.read_weather(wh).count() == n0 + 2


def test_day_refresh_reads_only_its_fact_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = WH.FactTable(wh)
    fact.update(frame(spark, [fact_row(D(2021, 1, d), 12, "A", "a", 1.0) for d in (1, 2, 3)],
                      schemas.FACT_TOUR_WEATHER))
    df = fact.read().where(F.col("baseYmd").isin([D(2021, 1, 2)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(baseYmd" in plan and "2021-01-02" in plan
