"""Per-student learning views: last lesson and exam status per course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_mean
from lyceum.sources.tables import read_table

LESSON_ORDER = ["academic_year", "semester", "version_no", "day_of_week", "pair_no", "course_id"]


def versioned_lessons(schedule_item: DataFrame, schedule_version: DataFrame) -> DataFrame:
    """Lessons with their version's term and number; lessons of missing versions drop out.

    The version table is a bounded dimension, so it is broadcast.
    """
    versions = schedule_version.select("schedule_version_id", "academic_year", "semester", "version_no")
    return schedule_item.join(F.broadcast(versions), "schedule_version_id")


def student_last_course(
    enrollment: DataFrame, schedule_item: DataFrame, schedule_version: DataFrame
) -> DataFrame:
    """Per student, the course of the last lesson of any group they were ever in.

    The last lesson is found per group first and only then per student, so the
    plan never builds the student x lesson product.
    """
    lessons = versioned_lessons(schedule_item, schedule_version)
    per_group = lessons.groupBy("group_id").agg(F.max(F.struct(*LESSON_ORDER)).alias("last"))
    members = enrollment.select("student_id", "group_id").distinct()
    per_student = members.join(per_group, "group_id").groupBy("student_id").agg(F.max("last").alias("last"))
    return per_student.select(
        "student_id",
        F.col("last.course_id").alias("last_course_id"),
        *[F.col(f"last.{c}").alias(c) for c in LESSON_ORDER[:-1]],
    )


def grade_status_flags(exam_grade: DataFrame) -> DataFrame:
    """Per (student, course) with grades: attempts, passed/retake flags, best and mean grade."""
    return exam_grade.groupBy("student_user_id", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.bool_or("passed"), F.lit(False)).alias("has_passed"),
        F.bool_or(F.col("retake").isNotNull()).alias("has_retake"),
        F.max("grade_value").alias("best_grade"),
        half_up_mean(F.sum("grade_value"), F.count("grade_value")).alias("mean_grade"),
    )


def run_student_last_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_last_course(
        read_table(spark, data_dir, "student_group_enrollment"),
        read_table(spark, data_dir, "schedule_item"),
        read_table(spark, data_dir, "schedule_version"),
    )


def run_grade_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_status_flags(read_table(spark, data_dir, "exam_grade"))


STUDENT_LAST_COURSE_SQL = """
WITH sg AS (SELECT DISTINCT student_id, group_id FROM student_group_enrollment),
l AS (
  SELECT si.group_id, sv.academic_year, sv.semester, sv.version_no, si.day_of_week, si.pair_no, si.course_id
  FROM schedule_item si JOIN schedule_version sv USING (schedule_version_id)
),
r AS (
  SELECT sg.student_id, l.*, row_number() OVER (
    PARTITION BY sg.student_id
    ORDER BY academic_year DESC, semester DESC, version_no DESC, day_of_week DESC, pair_no DESC, course_id DESC) AS rn
  FROM sg JOIN l USING (group_id)
)
SELECT student_id, course_id AS last_course_id, academic_year, semester, version_no, day_of_week, pair_no
FROM r WHERE rn = 1
"""

GRADE_STATUS_FLAGS_SQL = """
SELECT student_user_id, course_id,
       COUNT(*) AS attempts,
       bool_or(passed) AS has_passed,
       bool_or(retake IS NOT NULL) AS has_retake,
       MAX(grade_value) AS best_grade,
       CAST(((200 * SUM(grade_value) + COUNT(grade_value)) // (2 * COUNT(grade_value))) * 0.01 AS DECIMAL(5,2)) AS mean_grade
FROM exam_grade GROUP BY student_user_id, course_id
"""
