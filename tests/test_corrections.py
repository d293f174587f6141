"""Corrections of loaded days, new lookup editions and handed-in archive files, on made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from builders import D, TS, frame, worked_example
from test_warehouse import files_under, rows, seeded
from visitcast import schemas
from visitcast.operators import models as M
from visitcast.plans import loads as L
from visitcast.plans import warehouse as WH
from visitcast.sources import lookups
from visitcast.sources.tables import Warehouse
from visitcast.streaming import feeds


def delivery(spark, items, day="20210101"):
    sent = [{"signguCode": c, "signguNm": "구", "daywkDivNm": "금요일", "touDivNm": k, "touNum": n, "baseYmd": day} for c, k, n in items]
    return frame(spark, [(i, 1, day, day, i, 9, TS(2021, 3, 1), 200, json.dumps({"response": {"body": {"items": {"item": x} if x else ""}}}))
                         for i, x in ((1, sent), (2, []))], schemas.VISITOR_PAGES)


@pytest.fixture
def built(spark, scratch):
    """A refreshed warehouse with a second day, and its tables."""
    t = worked_example(spark)
    second = D(2021, 1, 2)
    t["tourism"] = t["tourism"].unionByName(frame(spark, [("1111000000", "종로구", "토요일", "a", 5.0, second)] * 2, schemas.TOURISM))
    t["weather_info"] = t["weather_info"].unionByName(frame(spark, [(TS(2021, 1, 2, 12), "t", "x", "A", "s", 3.0, 1.0, 1, 50, 10)], schemas.WEATHER_INFO))
    wh = seeded(spark, scratch, t)
    WH.refresh_warehouse(wh)
    return wh, t


def full_rebuild(wh, t):
    geo = M.Geography(t["tourist_spot"], t["signgu"], t["korea_dept"])
    by_city = M.mart_by_city_from_sources(WH.read_weather(wh), WH.read_tourism(wh), geo)
    return M.fact_tour_weather(WH.read_weather(wh), WH.read_tourism(wh), geo), by_city, M.mart_by_city_total(by_city)


def assert_rebuilt(wh, t):
    for got, want in zip((WH.FactTable(wh).read(), WH.read_by_city(wh), WH.read_by_city_total(wh)), full_rebuild(wh, t)):
        assert rows(got) == rows(want.select(*got.columns))


def test_only_revised_days_are_rewritten_and_all_tables_equal_a_rebuild(spark, built):
    wh, t = built
    other_day = [f for f in files_under(wh.root) if "baseYmd=2021-01-02" in f]
    pages = delivery(spark, [("11110", "a", "7.5"), ("11110", "c", "1")])
    got = L.correct_loaded_days(wh, pages)
    counts = {(r.signguCode, r.touDivNm, r.touNum) for r in WH.read_tourism(wh).where("baseYmd = '2021-01-01'").collect()}
    assert ("1111000000", "a", 7.0) in counts and ("1111000000", "c", 1.0) in counts and len(counts) == 5
    assert_rebuilt(wh, t)
    assert rows(got) == rows(WH.read_by_city_total(wh))
    assert [f for f in files_under(wh.root) if "baseYmd=2021-01-02" in f] == other_day
    stored = [f for f in files_under(wh.root) if "_staging" not in f]
    L.correct_loaded_days(wh, pages)
    assert [f for f in files_under(wh.root) if "_staging" not in f] == stored


@pytest.mark.parametrize("stop_at", ["refresh_warehouse", "refresh_marts_for_days"])
def test_a_stopped_correction_is_completed_by_the_next_refresh(spark, built, monkeypatch, stop_at):
    wh, t = built
    real = getattr(WH, stop_at)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(WH, stop_at, stop)
    with pytest.raises(KeyboardInterrupt):
        L.correct_loaded_days(wh, delivery(spark, [("11110", "a", "7.5")]))
    monkeypatch.setattr(WH, stop_at, real)
    WH.refresh_warehouse(wh)
    assert_rebuilt(wh, t)


def test_days_not_loaded_are_no_correction(spark, built):
    wh, t = built
    before = WH.read_tourism(wh).count()
    L.correct_loaded_days(wh, delivery(spark, [("11110", "a", "7.5")], "20220101"))
    assert WH.read_tourism(wh).count() == before


LOOKUP_FILES = {"korea_dept": "﻿area_name,area_code\n서울 ,KR-11\n", "signgu": "signgu_code,sido_name,signgu_name\n01110,서울 ,\"종로, \"\"구\"\"\"\n",
                "tourist_spot": "spot_name,theme_class,course_id,spot_id,signgu_code,longitude,latitude,course_order,travel_minutes,indoor_class,theme_name\n"
                                "\nA'b,TH,1,2,01110,127.5,37,1,,실외,t\nA'b,TH,1,2,01110,127.5,37,1,\"\",실외,t\n"}


def lookup_lines(spark, files):
    return frame(spark, [(f"{n}.csv", i, line) for n, text in files.items() for i, line in enumerate(text.rstrip("\n").split("\n"), 1)], schemas.ARCHIVE_LINES)


def test_a_new_lookup_edition_replaces_all_three_tables(spark, built):
    wh, _ = built
    dim = L.reload_lookup_files(wh, lookup_lines(spark, LOOKUP_FILES))
    assert [tuple(r) for r in dim.collect()] == [("A'b", "t", "01110", "서울 ", '종로, "구"', "KR-11")] * 2
    assert {r.travel_minutes for r in wh.read("tourist_spot").collect()} == {None}


@pytest.mark.parametrize("name, text", [("tourist_spot", LOOKUP_FILES["tourist_spot"].replace("127.5", "east")), ("signgu", "signgu_code,sido_name\n1,a\n"),
                                        ("korea_dept", "area_code,area_name\nKR-1,a,b\n"), ("signgu", "")])
def test_an_unreadable_lookup_file_leaves_all_three_tables(spark, built, name, text):
    wh, _ = built
    before = {n: rows(wh.read(n)) for n in WH.LOOKUPS}
    with pytest.raises(Exception):
        L.reload_lookup_files(wh, lookup_lines(spark, LOOKUP_FILES | {name: text}))
    assert {n: rows(wh.read(n)) for n in WH.LOOKUPS} == before
    assert lookups.SCHEMAS.keys() == before.keys()


def as_lines(spark, tables):
    """Lookup tables as lines of CSV files."""
    text = lambda row: ",".join("" if v is None else str(v) for v in row)
    return lookup_lines(spark, {n: "\n".join([",".join(df.columns), *map(text, df.collect())]) for n, df in tables.items()})


def test_a_lookup_edition_reaches_loaded_days_and_rewrites_only_those(spark, built):
    wh, t = built
    other_day = [f for f in files_under(wh.root) if "baseYmd=2021-01-02" in f]
    edition = {n: t[n] for n in WH.LOOKUPS}
    # B moves to another district, and the district of C is gone; only A has readings on the other day.
    edition["tourist_spot"] = t["tourist_spot"].withColumn("signgu_code", F.expr("if(spot_name = 'B', '11140', signgu_code)"))
    edition["signgu"] = t["signgu"].where("signgu_name != '춘천시'")
    L.apply_lookup_edition(wh, as_lines(spark, edition))
    assert_rebuilt(wh, t | edition)
    assert {r.signguNm for r in WH.read_by_city(wh).collect()} == {"종로구", "중구"}
    assert [f for f in files_under(wh.root) if "baseYmd=2021-01-02" in f] == other_day
    stored = [f for f in files_under(wh.root) if "_staging" not in f]
    L.apply_lookup_edition(wh, as_lines(spark, edition))
    assert [f for f in files_under(wh.root) if "_staging" not in f] == stored


def test_days_without_rows_under_the_new_edition_are_emptied(spark, built):
    wh, t = built
    edition = {n: t[n] for n in WH.LOOKUPS} | {"tourist_spot": t["tourist_spot"].where("spot_name = 'B'")}
    L.apply_lookup_edition(wh, as_lines(spark, edition))
    assert_rebuilt(wh, t | edition)
    assert {r.baseYmd for r in WH.read_by_city(wh).collect()} == {D(2021, 1, 1)}


def test_one_bad_line_refuses_its_file_only(spark, built):
    wh, _ = built
    head = "signguCode,signguNm,daywkDivNm,touDivNm,touNum,baseYmd"
    files = {"good": [head, '1111000000,"종로, ""구""",금요일,a,1.5e1,20210103', "", "1111000000,종로구", "1111000000,종로구", '   ', '1,x,y,a,"",""'],
             "day": [head, "1,x,y,a,1,20210230", "1,x,y,a,1,20210101"], "wide": [head, "1,x,y,a,1,20210101,"], "head only": [head],
             **{f"count {c}": [head, "1,x,y,a,2,20210101", f"1,x,y,a,{c},20210101"] for c in ("NaN", "10d", " ", "0x1p3", " 5", "Infinity")}}
    lines = frame(spark, [(n, i, line) for n, text in files.items() for i, line in enumerate(text, 1)], schemas.ARCHIVE_LINES)
    before = WH.read_tourism(wh).count()
    report = {r.file_name: tuple(r)[1:] for r in L.load_archive_drop(wh, lines).collect()}
    assert report == {"good": (5, 0, 0, 0, None, 5, 15.0), "day": (2, 0, 1, 0, 2, 0, None), "wide": (1, 1, 0, 0, 2, 0, None),
                      "head only": (0, 0, 0, 0, None, 0, None), **{n: (2, 0, 0, 1, 3, 0, None) for n in files if n.startswith("count")}}
    assert WH.read_tourism(wh).count() == before + 5
    assert {(r.file_name, r.line_no) for r in wh.read_appended(L.ARCHIVE_QUARANTINE).collect()} == {
        ("day", 2), ("wide", 2), *((n, 3) for n in files if n.startswith("count"))}


def test_a_batch_shows_no_row_before_it_is_committed(spark, scratch):
    wh = Warehouse(spark, scratch)
    reading = frame(spark, [(TS(2021, 1, 1, 12), "t", "x", "A", "s", 1.0, 1.0, 1, 50, 10)], schemas.WEATHER_INFO)
    wh.append(reading, "weather_info")
    # A stopped write leaves files, but no mark of success.
    reading.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{wh.path('weather_info')}/v9-stopped")
    assert WH.read_weather(wh).count() == 1


def test_late_rows_of_an_endless_stream_reach_the_marts(spark, built, scratch):
    wh, t = built
    landing = scratch + "-landing"
    land = lambda pages, n: pages.coalesce(1).write.parquet(f"{landing}/visitor_pages-{n}.parquet")
    land(delivery(spark, [("11110", "a", "9")], "20210102"), 1)
    t["weather_requests"], t["weather_items"] = (frame(spark, [], s) for s in (schemas.WEATHER_REQUESTS, schemas.WEATHER_ITEMS))
    for name in ("weather_requests", "weather_items"):
        t[name].write.parquet(f"{landing}/{name}-1.parquet")
    query, = feeds.refresh_on_arrival(spark, landing, wh, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        visitors = lambda: {(r.touDivNm, r.touNum) for r in WH.read_by_city(wh).where("baseYmd = '2021-01-02'").collect()}
        assert visitors() == {("a", 9.0)}
        # The same day again, now with a second class.
        later = delivery(spark, [("11110", "a", "9"), ("11110", "b", "4")], "20210102")
        land(later.withColumns({"page_id": later.page_id + 10, "fetch_id": later.fetch_id + 10}), 2)
        query.processAllAvailable()
        assert visitors() == {("a", 9.0), ("b", 4.0)}
    finally:
        query.stop()
