"""Invariants on random small inputs (all values are made up)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import frame, spot_row
from visitcast import schemas
from visitcast.operators import models as M
from visitcast.plans import warehouse as WH
from visitcast.sources.tables import Warehouse

DAYS = [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 6, 30)]
CODES = ["11110", "11140", "42110", "51110", "99999"]
SPOTS = ["A", "B", "C", "D"]
CLASSES = ["현지인(a)", "외지인(b)", None]

measure = st.one_of(st.none(), st.integers(-20, 40).map(lambda x: x / 2))
small_int = st.one_of(st.none(), st.integers(0, 100))

weather_rows = st.lists(st.tuples(
    st.sampled_from(DAYS), st.sampled_from([9, 12, 15]), st.sampled_from(SPOTS + ["Z"]),
    measure, measure, small_int, small_int, small_int), min_size=1, max_size=25)
visitor_rows = st.lists(st.tuples(
    st.sampled_from(CODES), st.sampled_from(CLASSES), st.sampled_from(["금요일", None]),
    st.one_of(st.none(), st.integers(0, 1000).map(float)), st.sampled_from(DAYS + [None])),
    min_size=1, max_size=25)
spot_rows = st.lists(st.tuples(st.sampled_from(SPOTS), st.sampled_from(CODES + [None])),
                     min_size=1, max_size=8)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def tables(spark, weather, visitors, spots):
    signgu = frame(spark, [("11110", "서울", "종로구"), ("11140", "서울", "중구"),
                           ("42110", "강원", "춘천시"), ("51110", "강원", "춘천시")], schemas.SIGNGU)
    dept = frame(spark, [("KR-11", "서울"), ("KR-42", "강원")], schemas.KOREA_DEPT)
    ts = frame(spark, [spot_row(n, c, order=i) for i, (n, c) in enumerate(spots)], schemas.TOURIST_SPOT)
    w = frame(spark, [(dt.datetime.combine(d, dt.time(h)), "t", "x", n, "s", a, b, c, e, f)
                      for d, h, n, a, b, c, e, f in weather], schemas.WEATHER_INFO)
    v = frame(spark, [(c + "00000", "n", wd, cls, num, d) for c, cls, wd, num, d in visitors],
              schemas.TOURISM)
    return w, v, M.Geography(ts, signgu, dept)


def close_rows(a, b):
    key = lambda r: tuple(str(x) for x in r[:9])
    a, b = sorted(a, key=key), sorted(b, key=key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@SETTINGS
@given(weather=weather_rows, visitors=visitor_rows, spots=spot_rows)
def test_mart_from_partials_equals_mart_over_fact(spark, weather, visitors, spots):
    w, v, geo = tables(spark, weather, visitors, spots)
    via_fact = M.mart_by_city(M.fact_tour_weather(w, v, geo), geo).collect()
    direct = M.mart_by_city_from_sources(w, v, geo).collect()
    assert close_rows([tuple(r) for r in via_fact], [tuple(r) for r in direct])
    total = M.mart_by_city_total(M.mart_by_city_from_sources(w, v, geo)).collect()
    s_city = sum(r["touNum"] for r in direct if r["touNum"] is not None)
    s_total = sum(r["totTouNum"] for r in total if r["totTouNum"] is not None)
    assert math.isclose(s_city, s_total, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(weather=weather_rows, visitors=visitor_rows, spots=spot_rows)
def test_loading_day_by_day_equals_one_build(spark, scratch, weather, visitors, spots):
    w, v, geo = tables(spark, weather, visitors, spots)
    import uuid
    root = f"{scratch}-{uuid.uuid4().hex[:8]}"
    one = WH.FactTable(Warehouse(spark, root + "/one"))
    one.update(one.new_rows(w, v, geo))
    steps = WH.FactTable(Warehouse(spark, root + "/steps"))
    for day in sorted(DAYS):
        from pyspark.sql import functions as F
        steps.update(steps.new_rows(w.where(F.to_date("tm") <= F.lit(day)),
                                    v.where(F.col("baseYmd") <= F.lit(day)), geo))
    a = one.read_or_empty().collect()
    b = steps.read_or_empty().collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


text = st.text(alphabet=st.sampled_from(list('ab ,"\'가나다()[]·-') + ["́"]), max_size=12)
