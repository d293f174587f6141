"""Where to go and when: reports on courses and their stops, from the latest
forecast of each course and run day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from visitcast.plans.reports import WET_MIN_POP

OUTDOOR = "실외"


def rain_outlook(forecasts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per course and forecast day, how many outdoor stops would be wet.

    The newest run that forecasts a day decides; a stop listed twice counts
    twice.  Items are reduced to one rain chance per spot and day before they
    meet the catalogue, and the window holds one course's spots on one day."""
    key = ["course_id", "day"]
    spots = forecasts.where("tm is not null").groupBy("course_id", F.to_date("tm").alias("day"), "run_date", "request_id", "spotName") \
        .agg(F.max("pop").alias("pop"))
    newest = F.max("run_date").over(Window.partitionBy(*key))
    spots = spots.withColumn("newest", newest).where(F.col("run_date").eqNullSafe(F.col("newest")))
    outdoor = catalogue.where(F.col("indoor_class") == OUTDOOR)
    stops = outdoor.groupBy("course_id", F.col("spot_name").alias("spotName")).agg(F.count(F.lit(1)).alias("stops"))
    known = F.when(F.col("pop").isNotNull(), F.col("stops"))
    days = spots.join(stops, ["course_id", "spotName"], "left").groupBy(*key, "request_id").agg(
        F.sum(F.when(F.col("pop") >= WET_MIN_POP, F.col("stops"))).alias("wet"), F.sum(known).alias("known"),
        F.max(F.when(F.col("stops").isNotNull(), F.col("pop"))).alias("pop_max"))
    totals = outdoor.groupBy("course_id").agg(F.count(F.lit(1)).alias("outdoor"))
    wet, known, stops = (F.coalesce(c, F.lit(0)) for c in ("wet", "known", "outdoor"))
    return days.join(totals, "course_id", "left").select(
        *key, "request_id", stops.alias("outdoor_stops"), wet.alias("wet_stops"), (stops - known).alias("unknown_stops"), "pop_max")


def dry_windows(forecasts: DataFrame) -> DataFrame:
    """Longest runs of dry hours per course, run day and spot.

    Hours in a row lie as far apart as their numbers, so time less number is
    the same for a whole run and names it.  A window function sees the hours
    of one forecast of one spot, by which the rows are clustered once."""
    line = ["course_id", "run_date", "spotName"]
    hours = forecasts.where("tm is not null").repartition(*line).groupBy(*line, "tm").agg(F.max("pop").alias("pop"), F.avg("th3").alias("th3")) \
        .where(F.col("pop") < WET_MIN_POP)
    seconds = F.unix_date(F.to_date("tm")).cast("long") * 86400 + F.hour("tm") * 3600 + F.minute("tm") * 60 + F.second("tm")
    number = F.row_number().over(Window.partitionBy(*line, "past_hour").orderBy("tm"))
    runs = hours.withColumn("seconds", seconds).withColumn("past_hour", F.col("seconds") % 3600) \
        .withColumn("run", F.col("seconds") - 3600 * number)
    return runs.groupBy(*line, "run").agg(
        F.min("tm").alias("start_tm"), F.max("tm").alias("end_tm"), F.count(F.lit(1)).alias("hours"), F.avg("th3").alias("th3_mean")).drop("run")
