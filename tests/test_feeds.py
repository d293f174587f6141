"""Visitor pages and forecast calls.  All payloads are made up for the tests."""

import datetime as dt
import json

from builders import TS, frame
from visitcast import schemas
from visitcast.sources import weather_feed as WF


def body(items):
    inner = "" if items == "" else {"item": items}
    return json.dumps({"response": {"header": {"resultCode": "0000"},
                                    "body": {"items": inner, "pageNo": 1}}}, ensure_ascii=False)


def item(code, cls, num, day="20240301"):
    return {"signguCode": code, "signguNm": "n", "daywkDivCd": "5", "daywkDivNm": "금요일",
            "touDivCd": "1", "touDivNm": cls, "touNum": num, "baseYmd": day}


_pid = iter(range(1, 10_000))


def page(fetch, no, b, status=200, at=TS(2024, 3, 2, 1), day="20240301"):
    return (next(_pid), fetch, day, day, no, 10000, at, status, b)


def pages(spark, rows):
    return frame(spark, rows, schemas.VISITOR_PAGES)


def _requests(spark, rows):
    return frame(spark, rows, schemas.WEATHER_REQUESTS)


def _items(spark, rows):
    return frame(spark, rows, schemas.WEATHER_ITEMS)


def witem(req, no, tm, spot="s", th3="1.0", pop="10"):
    return (req, 1, no, tm, "테마", "1100000000", spot, "area", th3, "1.0", "1", "50", pop)


def test_last_item_by_position_and_outcomes(spark):
    day = dt.date(2024, 3, 1)
    reqs = _requests(spark, [(1, 1, day, "2024022912", TS(2024, 3, 1), 200, None),
                             (2, 2, day, "2024022912", TS(2024, 3, 1), 200, None),
                             (3, 3, day, "2024022912", TS(2024, 3, 1), None, "timeout")])
    items = _items(spark, [witem(1, 1, "2024-02-29 11:00"), witem(1, 2, "2024-02-29 12:00", th3=""),
                           witem(1, 3, "2024-02-29 10:00", spot="O'Brien 공원 ")])
    last = WF.last_items(reqs, items).collect()
    assert len(last) == 1
    assert last[0]["tm"] == TS(2024, 2, 29, 10) and last[0]["spotName"] == "O'Brien 공원 "
    outcomes = {r["request_id"]: (r["items"], r["outcome"]) for r in WF.request_outcomes(reqs, items).collect()}
    assert outcomes == {1: (3, "ok"), 2: (0, "empty"), 3: (0, "failed")}
    typed = {r["item_no"]: r["th3"] for r in WF.type_items(items).collect()}
    assert typed == {1: 1.0, 2: None, 3: 1.0}
