"""Alerts for double bookings and second open enrolments, sent when the row that causes them arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyceum.streaming.io import table_stream, use_rocksdb_state
from lyceum.streaming.jobs import StreamRun, _start

ALERT = "kind string, resource_id long, row_id long, first_row_id long"


def claims(lessons: DataFrame, enrolments: DataFrame) -> DataFrame:
    """``kind, resource_id, slot, row_id``: what each lesson or open enrolment takes up for itself."""
    slot = F.concat_ws("|", "schedule_version_id", "day_of_week", "pair_no")
    booked = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{column}_id").alias("resource_id"))
                       for kind, column in (("group", "group"), ("teacher", "teacher"), ("classroom", "classroom"))))
    lessons = lessons.select(F.explode(booked).alias("claim"), slot.alias("slot"), F.col("schedule_item_id").alias("row_id"))
    open_ones = enrolments.where("end_at is null").select(
        F.lit("student").alias("kind"), F.col("student_id").alias("resource_id"), F.lit("").alias("slot"), F.col("enrollment_id").alias("row_id"))
    return lessons.select("claim.*", "slot", "row_id").union(open_ones)


def clash_alerts(lessons: DataFrame, enrolments: DataFrame) -> DataFrame:
    """One alert for each row but the first to arrive of a claim.

    The first row of a claim and every other row meet in a join of streams, each pair once; rows seen are kept, so that a
    repeated one gives no alert.
    """
    claim = F.concat_ws("|", "kind", F.coalesce(F.col("resource_id").cast("string"), F.lit("")), "slot")
    rows = claims(lessons, enrolments).select(claim.alias("claim"), "kind", "resource_id", "row_id")
    first = rows.dropDuplicates(["claim"]).select(F.col("claim").alias("first_claim"), F.col("row_id").alias("first_row_id"))
    met = rows.dropDuplicates(["claim", "row_id"]).join(first, F.expr("claim = first_claim and row_id <> first_row_id"))
    return met.select("kind", "resource_id", "row_id", "first_row_id")


def start_clash_alerts(lessons: DataFrame, enrolments: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Appends alerts to a Parquet sink whose log leaves out repeated batches, so a restart neither loses nor repeats any."""
    writer = clash_alerts(lessons, enrolments).writeStream.format("parquet").option("path", run.sink).outputMode("append")
    return _start(writer, run, available_now)


def read_clash_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(ALERT).parquet(run.sink)


def run_clash_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    run = StreamRun.fresh(spark, "clash-alerts")
    start_clash_alerts(table_stream(spark, data_dir, "schedule_item"), table_stream(spark, data_dir, "student_group_enrollment"), run).awaitTermination()
    return read_clash_alerts(spark, run)
