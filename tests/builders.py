"""Small hand-built input tables for the tests (all values made up)."""

import datetime as dt

from visitcast import schemas

D = dt.date
TS = dt.datetime


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def spot_row(name, code, theme="t", course=1, order=1, spot_id=1, lon=127.0, lat=37.0):
    return ("TH01", course, spot_id, code, name, lon, lat, order, None, "실외", theme)


def worked_example(spark):
    """Two provinces, a district with an old and a new code, a spot listed
    twice, an unknown spot code and an unknown weather spot."""
    korea_dept = frame(spark, [("KR-11", "서울"), ("KR-42", "강원")], schemas.KOREA_DEPT)
    signgu = frame(spark, [("11110", "서울", "종로구"), ("11140", "서울", "중구"),
                           ("42110", "강원", "춘천시"), ("51110", "강원", "춘천시")], schemas.SIGNGU)
    spots = frame(spark, [spot_row("A", "11110", order=1), spot_row("A", "11110", order=2),
                          spot_row("B", "11110", order=3), spot_row("C", "42110", order=4),
                          spot_row("D", "99999", order=5)], schemas.TOURIST_SPOT)
    noon = TS(2021, 1, 1, 12, 0)
    weather = frame(spark, [(noon, "t", "x", n, "s", th3, 1.0, 1, 50, 10) for n, th3 in
                            [("A", -1.0), ("B", -11.0), ("C", -2.5), ("D", 5.0), ("E", 5.0)]],
                    schemas.WEATHER_INFO)
    day = D(2021, 1, 1)
    tourism = frame(spark, [("1111000000", "종로구", "금요일", "a", 71358.0, day),
                            ("1111000000", "종로구", "금요일", "b", 122265.0, day),
                            ("1114000000", "중구", "금요일", "a", 58156.0, day),
                            ("5111000000", "춘천시", "금요일", "a", 100.0, day)], schemas.TOURISM)
    return {"korea_dept": korea_dept, "signgu": signgu, "tourist_spot": spots,
            "weather_info": weather, "tourism": tourism}
