"""Streaming jobs over the payment, grade and enrolment feeds.

Every job reads its feed as a file stream, keeps its progress and state in a
checkpoint folder, and writes a sink that tolerates replayed micro-batches, so
it can be stopped and restarted at any point without loss or double counting.
Run with ``available_now=True`` a job processes what is there and stops;
without it, it keeps running on a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyceum.functions.numeric import half_up_rate
from lyceum.plans.payments import PAYMENT_COLUMNS, month_of
from lyceum.session import fresh_dir
from lyceum.streaming.io import append_updates, latest_rows, table_stream, use_rocksdb_state


@dataclass
class StreamRun:
    """Where a streaming job keeps its sink and checkpoint."""

    sink: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamRun":
        base = fresh_dir(spark, purpose)
        return cls(f"{base}/sink", f"{base}/checkpoint")


def _start(writer, run: StreamRun, available_now: bool, interval: str = "30 seconds") -> StreamingQuery:
    writer = writer.option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ---------------------------------------------------------------- payments

def deduplicated_payments(payments: DataFrame) -> DataFrame:
    """The feed with each payment_id passed on the first time it arrives; the seen ids live in state."""
    return payments.dropDuplicates(["payment_id"]).select(*PAYMENT_COLUMNS)


def start_payment_dedupe(payments: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Appends each payment once to a Parquet sink (the file sink's log makes it exactly-once)."""
    writer = deduplicated_payments(payments).writeStream.format("parquet").option("path", run.sink).outputMode("append")
    return _start(writer, run, available_now)


def read_payment_dedupe(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(run.sink).select(*PAYMENT_COLUMNS)


REVENUE_KEYS = ["course_id", "day"]


def paid_revenue(payments: DataFrame) -> DataFrame:
    """Running PAID revenue per (course, day of paid_at), each payment counted once however late."""
    paid = deduplicated_payments(payments.where(F.col("status") == "PAID"))
    return paid.groupBy("course_id", F.to_date("paid_at").alias("day")).agg(
        F.sum("price").cast("decimal(20,2)").alias("paid_amount"),
        F.count(F.lit(1)).alias("n_payments"),
    )


def start_payment_revenue(payments: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    result = paid_revenue(payments)
    writer = result.writeStream.outputMode("update").foreachBatch(append_updates(result, run.sink))
    return _start(writer, run, available_now)


def read_payment_revenue(spark: SparkSession, run: StreamRun) -> DataFrame:
    return latest_rows(spark, run.sink, REVENUE_KEYS).select("course_id", "day", "paid_amount", "n_payments")


# ---------------------------------------------------------------- grades

PASS_RATE_KEYS = ["course_id", "month"]


def pass_counts(grades: DataFrame) -> DataFrame:
    """Running attempts and passes per (course, month of exam); late rows land in their own month."""
    return grades.groupBy("course_id", month_of("exam_date").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("passed")).alias("passed"),
    )


def start_grade_pass_rate(grades: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    result = pass_counts(grades)
    writer = result.writeStream.outputMode("update").foreachBatch(append_updates(result, run.sink))
    return _start(writer, run, available_now)


def read_grade_pass_rate(spark: SparkSession, run: StreamRun) -> DataFrame:
    counts = latest_rows(spark, run.sink, PASS_RATE_KEYS)
    return counts.select(
        "course_id", "month", "attempts", "passed", half_up_rate(F.col("passed"), F.col("attempts")).alias("pass_pct")
    )


# ---------------------------------------------------------------- enrolments

CURRENT_GROUP_KEYS = ["student_id"]


def current_groups(enrolments: DataFrame) -> DataFrame:
    """Per student: the open enrolment with the latest start (then greatest id) and the open-row count."""
    is_open = F.col("end_at").isNull()
    return enrolments.groupBy("student_id").agg(
        F.max(F.when(is_open, F.struct("start_at", "enrollment_id", "group_id"))).alias("_current"),
        F.count_if(is_open).alias("open_rows"),
    )


def start_current_group(enrolments: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    result = current_groups(enrolments)
    writer = result.writeStream.outputMode("update").foreachBatch(append_updates(result, run.sink))
    return _start(writer, run, available_now)


def read_current_group(spark: SparkSession, run: StreamRun) -> DataFrame:
    state = latest_rows(spark, run.sink, CURRENT_GROUP_KEYS)
    return state.where(F.col("open_rows") > 0).select(
        "student_id", F.col("_current.group_id").alias("group_id"), F.col("_current.start_at").alias("start_at"), "open_rows"
    )


# ---------------------------------------------------------------- registered runs

def _run_once(spark: SparkSession, data_dir: str, table: str, purpose: str, start, read) -> DataFrame:
    use_rocksdb_state(spark)
    run = StreamRun.fresh(spark, purpose)
    start(table_stream(spark, data_dir, table), run, True).awaitTermination()
    return read(spark, run)


def run_payment_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_once(spark, data_dir, "payment", "payment-revenue", start_payment_revenue, read_payment_revenue)


def run_payment_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_once(spark, data_dir, "payment", "payment-dedupe", start_payment_dedupe, read_payment_dedupe)


def run_grade_pass_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_once(spark, data_dir, "exam_grade", "grade-pass-rate", start_grade_pass_rate, read_grade_pass_rate)


def run_current_group_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_once(spark, data_dir, "student_group_enrollment", "current-group", start_current_group, read_current_group)


PAYMENT_REVENUE_STREAM_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE status = 'PAID')
SELECT course_id, CAST(paid_at AS DATE) AS day, CAST(SUM(price) AS DECIMAL(20,2)) AS paid_amount, COUNT(*) AS n_payments
FROM p GROUP BY 1, 2
"""

PAYMENT_DEDUPE_STREAM_SQL = "SELECT DISTINCT * FROM payment"

GRADE_PASS_RATE_STREAM_SQL = """
SELECT course_id, CAST(date_trunc('month', exam_date) AS DATE) AS month, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE passed) AS passed,
       CAST(((20000 * COUNT(*) FILTER (WHERE passed) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS pass_pct
FROM exam_grade GROUP BY 1, 2
"""

CURRENT_GROUP_STREAM_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_at DESC, enrollment_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY student_id) AS open_rows
  FROM student_group_enrollment WHERE end_at IS NULL
)
SELECT student_id, group_id, start_at, open_rows FROM o WHERE rn = 1
"""
