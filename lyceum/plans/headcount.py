"""Distinct students by course and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.sources.tables import read_table

PERIOD = ["course_id", "academic_year", "semester"]


def student_headcount(study_group: DataFrame, student_group_enrollment: DataFrame) -> DataFrame:
    """Distinct students per course and for all courses, each by term, by year and over all time.

    Distinct counts don't add up, but first times do: a student counts for a course and year at the first term there, for
    the year at the first course there, and so on.  All six counts come from one pass over each student's few rows,
    which is followed by plain sums.  Columns that a row doesn't tell apart are null.
    """
    groups = study_group.select("group_id", *PERIOD)
    taken = student_group_enrollment.select("student_id", "group_id").join(groups, "group_id").select("student_id", *PERIOD)
    taken = taken.where("student_id is not null").repartition("student_id").distinct()

    def first(*same: str) -> Column:
        rest = [c for c in PERIOD if c not in same]
        return F.row_number().over(Window.partitionBy("student_id", *same).orderBy(*rest)) == 1

    levels = [("course_id", "academic_year"), ("course_id",), ("academic_year", "semester"), ("academic_year",), ()]
    marked = taken.select("*", *(first(*same).alias(f"first_{i}") for i, same in enumerate(levels)))
    counted = [F.struct(*PERIOD)] + [
        F.when(F.col(f"first_{i}"), F.struct(*((F.col(c) if c in same else F.lit(None).cast(taken.schema[c].dataType)).alias(c) for c in PERIOD)))
        for i, same in enumerate(levels)
    ]
    rows = marked.select(F.explode(F.array_compact(F.array(*counted))).alias("row")).select("row.*")
    return rows.groupBy(*PERIOD).agg(F.count("*").alias("students"))


def run_student_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_headcount(read_table(spark, data_dir, "study_group"), read_table(spark, data_dir, "student_group_enrollment"))


STUDENT_HEADCOUNT_SQL = """
SELECT course_id, academic_year, semester, COUNT(DISTINCT student_id) AS students
FROM student_group_enrollment JOIN study_group USING (group_id)
GROUP BY GROUPING SETS ((course_id, academic_year, semester), (course_id, academic_year), (course_id),
                        (academic_year, semester), (academic_year), ())
HAVING COUNT(*) > 0
"""
