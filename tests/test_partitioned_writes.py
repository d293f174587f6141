"""Tables with a folder for each day: creating the files takes longer than
writing their rows, so all tasks must share it."""

from pyspark.sql import functions as F

from visitcast.sources.tables import read_stored, write_by


def test_days_of_few_rows_are_written_by_several_tasks(spark, scratch):
    days = spark.range(120).select("id", (F.col("id") % 60).alias("day"))
    write_by(days, scratch, "day")
    files = spark.read.parquet(scratch).select(F.input_file_name().alias("file")).distinct()
    assert files.count() == 60
    tasks = files.select(F.regexp_extract("file", r"part-(\d+)", 1)).distinct().count()
    assert tasks >= min(4, spark.sparkContext.defaultParallelism)


def test_overwriting_leaves_other_days_and_settings(spark, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting, None)
    write_by(spark.range(4).withColumn("day", F.col("id") % 2), scratch, "day")
    write_by(spark.range(9, 10).withColumn("day", F.lit(1)), scratch, "day")
    assert {(r["id"], r["day"]) for r in spark.read.parquet(scratch).collect()} == {(0, 0), (2, 0), (9, 1)}
    assert spark.conf.get(setting, None) == before


def test_each_task_lists_many_folders(spark, scratch):
    write_by(spark.range(90).withColumn("day", F.col("id")), scratch, "day")
    context = spark.sparkContext
    context.setJobGroup("listing", "list the folders of a table")
    stored = read_stored(spark, scratch)
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages) <= 64
    assert stored.count() == 90
