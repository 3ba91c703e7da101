"""Exam views: retakes, examiners, late arrivals and prerequisite order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_rate
from lyceum.operators.ordered import running_max_before
from lyceum.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def retake_success_rate(exam_grade: DataFrame) -> DataFrame:
    """Per course with retakes: attempts, passes, pass share, free attempts and students."""
    agg = (
        exam_grade.where(F.col("retake").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("passed")).alias("passed"),
            F.count_if(F.col("retake.is_free")).alias("free"),
            F.count_distinct("student_user_id").alias("students"),
        )
    )
    return agg.select(
        "course_id",
        "attempts",
        "passed",
        half_up_rate(F.col("passed"), F.col("attempts")).alias("success_pct"),
        "free",
        "students",
    )


def examiner_load(exam_grade: DataFrame, teacher_course: DataFrame) -> DataFrame:
    """Per (examiner, exam year): grades, pass share, students and grades outside the examiner's courses."""
    qualified = (
        teacher_course.select(F.col("teacher_id").alias("examiner_teacher_id"), "course_id")
        .distinct()
        .withColumn("_qualified", F.lit(True))
    )
    agg = (
        exam_grade.join(qualified, ["examiner_teacher_id", "course_id"], "left")
        .withColumn("exam_year", F.year("exam_date"))
        .groupBy("examiner_teacher_id", "exam_year")
        .agg(
            F.count(F.lit(1)).alias("grades"),
            F.count_if(F.col("passed")).alias("_passed"),
            F.count_distinct("student_user_id").alias("students"),
            F.count_if(F.col("_qualified").isNull()).alias("unqualified"),
        )
    )
    return agg.select(
        "examiner_teacher_id",
        "exam_year",
        "grades",
        half_up_rate(F.col("_passed"), F.col("grades")).alias("pass_pct"),
        "students",
        "unqualified",
    )


def _micros(ts: F.Column) -> F.Column:
    return F.unix_micros(ts.cast("timestamp"))


def late_grade_report(exam_grade: DataFrame, delay_days: int = 14) -> DataFrame:
    """Grades whose exam_date is older than the watermark when they arrived.

    Arrival order is ascending grade_id; the watermark of a grade is the
    greatest exam_date among earlier arrivals minus ``delay_days``.
    """
    grades = exam_grade.select("grade_id", "course_id", "exam_date")
    with_max = running_max_before(grades, "grade_id", "exam_date", "_seen")
    watermark = F.col("_seen") - F.make_dt_interval(F.lit(delay_days))
    return (
        with_max.where(F.col("exam_date").isNotNull() & (F.col("exam_date") < watermark))
        .select(
            "grade_id",
            "course_id",
            "exam_date",
            watermark.alias("watermark"),
            ((_micros(F.col("_seen")) - _micros(F.col("exam_date"))) / F.lit(MICROS_PER_DAY))
            .cast("long")
            .cast("int")
            .alias("lateness_days"),
        )
    )


def direct_prerequisites(course: DataFrame) -> DataFrame:
    """Distinct (course_id, prereq_id) edges from the prereq_course_ids lists."""
    return (
        course.select("course_id", F.explode("prereq_course_ids").alias("prereq_id"))
        .where(F.col("prereq_id").isNotNull())
        .distinct()
    )


def prereq_order_violations(course: DataFrame, exam_grade: DataFrame) -> DataFrame:
    """Passed grades whose student had not passed a direct prerequisite strictly earlier."""
    passes = exam_grade.where(F.col("passed")).select("grade_id", "student_user_id", "course_id", "exam_date")
    first_pass = (
        exam_grade.where(F.col("passed") & F.col("exam_date").isNotNull())
        .groupBy("student_user_id", F.col("course_id").alias("missing_prereq_id"))
        .agg(F.min("exam_date").alias("_first_pass"))
    )
    edges = direct_prerequisites(course).withColumnRenamed("prereq_id", "missing_prereq_id")
    checked = passes.join(edges, "course_id").join(first_pass, ["student_user_id", "missing_prereq_id"], "left")
    ok = F.coalesce(F.col("_first_pass") < F.col("exam_date"), F.lit(False))
    return checked.where(~ok).select("grade_id", "student_user_id", "course_id", "exam_date", "missing_prereq_id")


def run_retake_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retake_success_rate(read_table(spark, data_dir, "exam_grade"))


def run_examiner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return examiner_load(read_table(spark, data_dir, "exam_grade"), read_table(spark, data_dir, "teacher_course"))


def run_late_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_grade_report(read_table(spark, data_dir, "exam_grade"))


def run_prereq_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prereq_order_violations(read_table(spark, data_dir, "course"), read_table(spark, data_dir, "exam_grade"))


RETAKE_SUCCESS_RATE_SQL = """
SELECT course_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE passed) AS passed,
       CAST(((20000 * COUNT(*) FILTER (WHERE passed) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS success_pct,
       COUNT(*) FILTER (WHERE retake.is_free) AS free, COUNT(DISTINCT student_user_id) AS students
FROM exam_grade WHERE retake IS NOT NULL GROUP BY course_id
"""

EXAMINER_LOAD_SQL = """
WITH q AS (SELECT DISTINCT teacher_id, course_id FROM teacher_course)
SELECT g.examiner_teacher_id, CAST(year(g.exam_date) AS INTEGER) AS exam_year, COUNT(*) AS grades,
       CAST(((20000 * COUNT(*) FILTER (WHERE g.passed) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2)) AS pass_pct,
       COUNT(DISTINCT g.student_user_id) AS students,
       COUNT(*) FILTER (WHERE q.teacher_id IS NULL) AS unqualified
FROM exam_grade g LEFT JOIN q ON q.teacher_id = g.examiner_teacher_id AND q.course_id = g.course_id
GROUP BY 1, 2
"""

LATE_GRADE_REPORT_SQL = """
WITH w AS (
  SELECT grade_id, course_id, exam_date,
         max(exam_date) OVER (ORDER BY grade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM exam_grade
)
SELECT grade_id, course_id, exam_date, seen - INTERVAL 14 DAY AS watermark,
       CAST((epoch_us(seen) - epoch_us(exam_date)) // 86400000000 AS INTEGER) AS lateness_days
FROM w WHERE exam_date IS NOT NULL AND exam_date < seen - INTERVAL 14 DAY
"""

PREREQ_ORDER_VIOLATIONS_SQL = """
WITH e AS (
  SELECT DISTINCT course_id, p AS prereq_id FROM (SELECT course_id, unnest(prereq_course_ids) AS p FROM course) WHERE p IS NOT NULL
),
fp AS (
  SELECT student_user_id, course_id, min(exam_date) AS first_pass FROM exam_grade
  WHERE passed AND exam_date IS NOT NULL GROUP BY 1, 2
)
SELECT g.grade_id, g.student_user_id, g.course_id, g.exam_date, e.prereq_id AS missing_prereq_id
FROM exam_grade g JOIN e ON e.course_id = g.course_id
LEFT JOIN fp ON fp.student_user_id = g.student_user_id AND fp.course_id = e.prereq_id
WHERE g.passed AND NOT COALESCE(fp.first_pass < g.exam_date, false)
"""
