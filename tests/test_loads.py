"""Seeds, backfill and the streaming refresh."""

import datetime as dt

from oracle import data_dir
from visitcast.plans import loads as L
from visitcast.plans import warehouse as WH
from visitcast.sources.tables import Sources, Warehouse


def test_seed_csv_with_byte_order_mark_keeps_codes_as_text(spark, scratch):
    path = scratch.replace("file:", "") + "-seed"
    import os
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/signgu.csv", "w", encoding="utf-8-sig") as f:
        f.write("signgu_code,sido_name,signgu_name\n01110,서울,종로구\n01110,서울,종로구\n51110,강원,춘천시\n")
    df = L.read_seed_csv(spark, f"{path}/signgu.csv", "signgu")
    assert df.columns == ["signgu_code", "sido_name", "signgu_name"]
    assert sorted(r["signgu_code"] for r in df.collect()) == ["01110", "01110", "51110"]
    wh = Warehouse(spark, scratch)
    counts = {r["table"]: r["rows"] for r in L.reload_seeds(wh, {"signgu": df}, refresh=False).collect()}
    assert counts == {"signgu": 3}


def test_catalogue_with_problems_blocks_a_validated_reload(spark, scratch):
    import pytest
    s = Sources(spark, data_dir("sf0.01"))
    wh = Warehouse(spark, scratch)
    with pytest.raises(L.CatalogueProblems):
        L.reload_seeds(wh, {"signgu": s.signgu, "tourist_spot": s.tourist_spot}, refresh=False,
                       validate=True)
    assert wh.read("tourist_spot") is None and wh.read("signgu") is None


def test_strict_recovery_fails_without_writing_and_bulk_load_quarantines(spark, scratch):
    import pytest
    from builders import frame
    from visitcast import schemas
    header = "signguCode,signguNm,daywkDivNm,touDivNm,touNum,baseYmd"
    good = [("a.csv", 1, header), ("a.csv", 2, "1111000000,종로구,금요일,현지인(a),1.5,20210101")]
    bad = good + [("b.csv", 1, header), ("b.csv", 2, "1111000000,종로구,금요일,현지인(a),1,20211301")]
    wh = Warehouse(spark, scratch)
    wh.replace(frame(spark, [("x", "y", "z", "w", 1.0, dt.date(2020, 1, 1))], schemas.TOURISM), "tourism")
    with pytest.raises(L.RejectedArchive):
        L.recover_visitors_from_archive(wh, frame(spark, bad, schemas.ARCHIVE_LINES), refresh=False)
    assert [r["signguCode"] for r in WH.read_tourism(wh).collect()] == ["x"]
    got = L.recover_visitors_from_archive(wh, frame(spark, good, schemas.ARCHIVE_LINES), refresh=False)
    assert [(r["signguCode"], r["touNum"]) for r in got.collect()] == [("1111000000", 1.5)]
    status = {r["file_name"]: r["status"] for r in
              L.bulk_load_validated(wh, frame(spark, bad, schemas.ARCHIVE_LINES)).collect()}
    assert status == {"a.csv": "ok", "b.csv": "bad_date"}
    q = wh.read_appended(L.ARCHIVE_QUARANTINE).collect()
    assert [(r["file_name"], r["status"]) for r in q] == [("b.csv", "bad_date")]
    assert WH.read_tourism(wh).count() == 1
