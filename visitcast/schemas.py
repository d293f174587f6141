"""Declared schemas of every stored table.  Nothing is inferred."""

from pyspark.sql import types as T

S, D, I, L, DT, TS = (T.StringType(), T.DoubleType(), T.IntegerType(),
                      T.LongType(), T.DateType(), T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw visitor table: district x day x visitor class, as loaded from the archive.
TOURISM = _struct(("signguCode", S), ("signguNm", S), ("daywkDivNm", S),
                  ("touDivNm", S), ("touNum", D), ("baseYmd", DT))
TOURISM_COLUMNS = [f.name for f in TOURISM.fields]

# Raw weather table: one row per course fetch.
WEATHER_INFO = _struct(("tm", TS), ("thema", S), ("courseAreaId", S),
                       ("spotName", S), ("spotAreaName", S), ("th3", D),
                       ("ws", D), ("sky", I), ("rhm", I), ("pop", I))
WEATHER_COLUMNS = [f.name for f in WEATHER_INFO.fields]
WEATHER_MEASURES = ["th3", "ws", "sky", "rhm", "pop"]

# Lookup tables.
KOREA_DEPT = _struct(("area_code", S), ("area_name", S))
SIGNGU = _struct(("signgu_code", S), ("sido_name", S), ("signgu_name", S))
TOURIST_SPOT = _struct(("theme_class", S), ("course_id", I), ("spot_id", I),
                       ("signgu_code", S), ("spot_name", S), ("longitude", D),
                       ("latitude", D), ("course_order", I),
                       ("travel_minutes", I), ("indoor_class", S),
                       ("theme_name", S))

# Raw feeds.
VISITOR_PAGES = _struct(("page_id", L), ("fetch_id", L), ("start_ymd", S),
                        ("end_ymd", S), ("page_no", I), ("num_rows", I),
                        ("fetched_at", TS), ("http_status", I), ("body", S))
ARCHIVE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))
WEATHER_REQUESTS = _struct(("request_id", L), ("course_id", I),
                           ("run_date", DT), ("base_time", S),
                           ("fetched_at", TS), ("http_status", I),
                           ("error", S))
WEATHER_ITEMS = _struct(("request_id", L), ("course_id", I), ("item_no", I),
                        ("tm", S), ("thema", S), ("courseAreaId", S),
                        ("spotName", S), ("spotAreaName", S), ("th3", S),
                        ("ws", S), ("sky", S), ("rhm", S), ("pop", S))

WEATHER_PAGES = _struct(("request_id", L), ("page_no", I), ("course_id", I),
                        ("run_date", DT), ("base_time", S), ("num_rows", I),
                        ("fetched_at", TS), ("http_status", I), ("body", S))

# Items of the visitor API payload; every field arrives as text.
VISITOR_ITEM = _struct(("signguCode", S), ("signguNm", S), ("daywkDivCd", S),
                       ("daywkDivNm", S), ("touDivCd", S), ("touDivNm", S),
                       ("touNum", S), ("baseYmd", S))

# Models.
DIM_TOURIST_SPOT = _struct(("spotName", S), ("thema", S), ("signguCode", S),
                           ("cityNm", S), ("signguNm", S), ("deptId", S))
FACT_TOUR_WEATHER = _struct(("baseYmd", DT), ("tm_hour", I), ("spotName", S),
                            ("th3", D), ("ws", D), ("sky", I), ("rhm", I),
                            ("pop", I), ("daywkDivNm", S), ("touNum", D),
                            ("touDivNm", S))
FACT_COLUMNS = [f.name for f in FACT_TOUR_WEATHER.fields]
FACT_KEY = ["baseYmd", "tm_hour", "spotName"]

BY_CITY_KEY = ["signguCode", "cityNm", "signguNm", "baseYmd", "season",
               "tm_hour", "touDivNm", "daywkDivNm", "deptId"]
BY_CITY_COLUMNS = BY_CITY_KEY + ["touNum"] + WEATHER_MEASURES
BY_CITY_TOTAL_KEY = ["signguCode", "cityNm", "signguNm", "baseYmd", "season",
                     "tm_hour", "daywkDivNm", "deptId"]
BY_CITY_TOTAL_COLUMNS = BY_CITY_TOTAL_KEY + ["totTouNum"] + WEATHER_MEASURES

# Weekend day names as sent by the visitor feed (Saturday, Sunday).
WEEKEND_DAYS = ["토요일", "일요일"]
