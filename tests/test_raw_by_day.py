"""Raw tables laid out by day, on made-up rows."""

import contextlib
from pathlib import Path

import pytest

from builders import D, TS, frame
from test_corrections import assert_rebuilt, built, delivery
from test_warehouse import files_under, rows
from visitcast import schemas
from visitcast.plans import loads as L
from visitcast.plans import warehouse as WH
from visitcast.sources import raw_tables as RT


def with_odd_rows(spark, wh):
    """Rows without a day, and repeated ones."""
    WH.replace_tourism(wh, WH.read_tourism(wh).unionByName(frame(spark, [("1111000000", None, None, "a", None, None)] * 2, schemas.TOURISM)))
    WH.append_weather(wh, frame(spark, [(None, None, "x", "A ", "s", None, 1.0, None, 50, 10)] * 2, schemas.WEATHER_INFO))


@contextlib.contextmanager
def only_readable(wh, day):
    """Spoil the raw tables' files of all other days for a while."""
    spoilt = {Path(f): Path(f).read_bytes() for name in (RT.VISITORS, RT.WEATHER) for f in files_under(f"{wh.root}/{name}")
              if f.endswith(".parquet") and f"={day}/" not in f}
    assert spoilt
    for f in spoilt:
        f.write_bytes(b"spoilt")
    yield
    for f, content in spoilt.items():
        f.write_bytes(content)


def test_all_rows_are_kept_and_a_day_reads_only_its_own_files(spark, built):
    wh, _ = built
    with_odd_rows(spark, wh)
    before = rows(WH.read_tourism(wh)), rows(WH.read_weather(wh))
    report = {(r["table"], r["day"]): r["rows"] for r in RT.store_by_day(wh).collect()}
    assert (rows(WH.read_tourism(wh)), rows(WH.read_weather(wh))) == before
    assert report == {("tourism", D(2021, 1, 1)): 4, ("tourism", D(2021, 1, 2)): 2, ("tourism", None): 2,
                      ("weather_info", D(2021, 1, 1)): 5, ("weather_info", D(2021, 1, 2)): 1, ("weather_info", None): 2}
    with only_readable(wh, "2021-01-02"):
        assert len(rows(WH.read_tourism(wh).where("baseYmd = '2021-01-02'"))) == 2
        assert len(rows(WH.read_weather(wh, lambda day: day == D(2021, 1, 2)))) == 1
    files = files_under(wh.root)
    RT.store_by_day(wh)
    assert files_under(wh.root) == files


def test_later_loads_keep_the_layout_and_read_open_days_only(spark, built):
    wh, t = built
    RT.store_by_day(wh)
    WH.append_weather(wh, frame(spark, [(TS(2021, 1, 3, 12), "t", "x", "A", "s", 3.0, 1.0, 1, 50, 10)], schemas.WEATHER_INFO))
    WH.replace_tourism(wh, WH.read_tourism(wh).unionByName(frame(spark, [("1111000000", "종로구", "일요일", "a", 8.0, D(2021, 1, 3))], schemas.TOURISM)))
    with only_readable(wh, "2021-01-03"):
        WH.refresh_warehouse(wh)
    assert_rebuilt(wh, t)
    L.correct_loaded_days(wh, delivery(spark, [("11110", "a", "7.5")]))
    with only_readable(wh, "2021-01-01"):
        assert 7.0 in [r.touNum for r in WH.read_tourism(wh).where("baseYmd = '2021-01-01'").collect()]
    assert_rebuilt(wh, t)


def test_a_copy_that_differs_leaves_the_old_tables_in_use(spark, built, monkeypatch):
    wh, _ = built
    before = rows(WH.read_tourism(wh)), rows(WH.read_weather(wh))
    write = RT._write_weather_by_day
    monkeypatch.setattr(RT, "_write_weather_by_day", lambda wh, weather, version: write(wh, weather.limit(1), version))
    with pytest.raises(RT.ContentChanged):
        RT.store_by_day(wh)
    assert not RT.laid_out_by_day(wh)
    assert (rows(WH.read_tourism(wh)), rows(WH.read_weather(wh))) == before
    monkeypatch.undo()
    RT.store_by_day(wh)
    assert RT.laid_out_by_day(wh) and rows(WH.read_weather(wh)) == before[1]
