"""Loads that call the APIs, against made-up servers; no network is used."""

import datetime as dt
import json

import pytest

from builders import frame
from visitcast import schemas
from visitcast.sources import weather_feed as WF

FIRST = dt.date(2021, 1, 1)


def body(items, total):
    return json.dumps({"response": {"body": {"items": {"item": items} if items else "", "totalCount": total}}})


def visitor_server(most):
    """Sends ``most`` items a page at most.  The second day has none, the third
    fails on page 2, the fourth sends its first page for ever."""
    def fetch(url, params):
        day, page, size = params["startYmd"], params["pageNo"], min(params["numOfRows"], most)
        items = [{"signguCode": f"1111{i}", "signguNm": "구", "touDivNm": "a", "touNum": f"{i}.9", "baseYmd": day} for i in range(5)]
        if day == "20210102":
            items = []
        if day == "20210103" and page == 2:
            return 500, "Internal Server Error"
        return 200, body(items[:size] if day == "20210104" else items[(page - 1) * size:page * size], len(items))
    return fetch


def forecast_server(url, params):
    """Course 1 answers with three items on two pages, course 2 with none,
    course 3 with fewer than it says, course 4 not at all."""
    course, page = params["COURSE_ID"], params["pageNo"]
    names = {1: ["ab", "c"], 2: [""], 3: ["a", ""]}.get(course)
    if names is None or params["CURRENT_DATE"] == "2021010112":
        return None, None
    return 200, body([{"tm": "2021-01-01 12:00", "spotName": n, "th3": "1.5", "sky": 3, "rhm": ""} for n in names[page - 1]], [0, 3, 0, 2][course])


def test_calls_are_complete_only_with_every_page_and_item(spark):
    item = {"tm": "2021-01-01 12:00", "spotName": "é", "th3": 2, "pop": "30", "ws": None}
    one, two = body([item], 1), body([item, {**item, "spotName": "last"}], 3)
    sent = {1: [(1, 200, one)], 2: [(1, 200, two), (2, 200, body([item], 3))], 3: [(1, 200, two)], 4: [(2, 200, one)], 5: [(1, 200, one + " x")],
            6: [(1, 200, one[:-3])], 7: [(1, 500, "Error")], 8: [(1, None, None)], 9: [(1, 200, body([], 0))], 10: [(1, 200, one), (1, 200, one)],
            11: [(1, 200, '{"response": {}}')], 12: [(1, 200, one + "]")], 13: [(1, 200, two), (3, 200, one)]}
    pages = frame(spark, [(r, p, 7, FIRST, "2020123112", 9, None, status, text) for r, found in sent.items() for p, status, text in found], schemas.WEATHER_PAGES)
    calls = WF.judge_calls(pages)
    assert {r.request_id: r.reason for r in calls.collect()} == {
        1: None, 2: None, 3: WF.WRONG_COUNT, 4: WF.LOST_PAGE, 5: WF.NOT_JSON, 6: WF.NOT_JSON, 7: WF.FAILED, 8: WF.FAILED, 9: WF.NO_ITEMS, 10: None,
        11: WF.NO_ITEMS, 12: WF.NOT_JSON, 13: WF.LOST_PAGE}
    got = {r.request_id: (r["items"], r.spotName, r.th3, r["pop"], r.ws) for r in WF.typed_readings(calls, "request_id", "items").collect()}
    assert got == {1: (1, "é", 2.0, 30, None), 2: (3, "é", 2.0, 30, None), 10: (1, "é", 2.0, 30, None)}
    assert WF.judge_calls(pages.limit(0)).count() == 0
