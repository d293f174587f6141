"""Staging projections: rename the raw columns to the warehouse names."""

from pyspark.sql import DataFrame, functions as F

from visitcast.functions import district_code


def stg_province(korea_dept: DataFrame) -> DataFrame:
    return korea_dept.select(F.col("area_code").alias("deptId"),
                             F.col("area_name").alias("cityNm"))


def stg_district(signgu: DataFrame) -> DataFrame:
    return signgu.select(F.col("signgu_code").alias("signguCode"),
                         F.col("sido_name").alias("cityNm"),
                         F.col("signgu_name").alias("signguNm"))


def stg_spot(tourist_spot: DataFrame) -> DataFrame:
    return tourist_spot.select(F.col("spot_name").alias("spotName"),
                               F.col("signgu_code").alias("spotCode"),
                               F.col("theme_name").alias("thema"))


def stg_visitors(tourism: DataFrame) -> DataFrame:
    """Five-character district code; the feed's own district name is dropped."""
    return tourism.select(district_code("signguCode").alias("signguCode"),
                          "baseYmd", "daywkDivNm", "touDivNm", "touNum")


def stg_weather(weather_info: DataFrame) -> DataFrame:
    return weather_info.select("tm", "courseAreaId", "spotName", "spotAreaName",
                               "th3", "ws", "sky", "rhm", "pop")


def dated(df: DataFrame, col: str = "baseYmd") -> DataFrame:
    return df.where(F.col(col).isNotNull())
