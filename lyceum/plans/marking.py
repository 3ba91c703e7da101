"""Second marking: a few exams of every examiner are marked again by another teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.hashing import hash_sql, seeded_hash
from lyceum.operators.sampling import sample_per_key
from lyceum.plans.params import DEFAULT_SEED
from lyceum.sources.tables import read_table


def draw_second_marking(exam_grade: DataFrame, teacher_course: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``k`` random grades per examiner and year, each with another teacher of the course, if there is one."""
    grades = exam_grade.select("grade_id", "examiner_teacher_id", F.year("exam_date").alias("year"), "course_id")
    drawn = sample_per_key(grades, ["examiner_teacher_id", "year"], k, seed, "grade_id")
    course = Window.partitionBy("course_id")
    pool = teacher_course.select("course_id", "teacher_id").distinct().select(
        "course_id", "teacher_id", (F.row_number().over(course.orderBy("teacher_id")) - 1).alias("place"), F.count("*").over(course).alias("size"))
    own = pool.select("course_id", F.col("teacher_id").alias("examiner_teacher_id"), F.col("place").alias("own"))
    sizes = pool.where("place = 0").select("course_id", "size")
    others = F.col("size") - F.when(F.col("own").isNull(), 0).otherwise(1)
    pick = F.pmod(seeded_hash(seed, F.col("grade_id"), F.lit("second")), F.when(others > 0, others))
    placed = drawn.join(own, ["course_id", "examiner_teacher_id"], "left").join(sizes, "course_id", "left").withColumn("pick", pick)
    # The examiner's own place in the line is stepped over.
    place = F.when(F.col("pick") >= F.col("own"), F.col("pick") + 1).otherwise(F.col("pick"))
    return placed.withColumn("place", place).join(
        pool.select("course_id", "place", F.col("teacher_id").alias("second_examiner_id")), ["course_id", "place"], "left"
    ).select("grade_id", "examiner_teacher_id", "year", "course_id", "second_examiner_id")


def run_second_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    return draw_second_marking(read_table(spark, data_dir, "exam_grade"), read_table(spark, data_dir, "teacher_course"))


SECOND_MARKING_SQL = f"""
WITH drawn AS (
  SELECT grade_id, examiner_teacher_id, CAST(year(exam_date) AS INTEGER) AS year, course_id,
         {hash_sql(DEFAULT_SEED, 'grade_id', "'second'")} AS draw
  FROM exam_grade
  QUALIFY row_number() OVER (PARTITION BY examiner_teacher_id, year(exam_date) ORDER BY {hash_sql(DEFAULT_SEED, 'grade_id')}, grade_id) <= 5
),
others AS (
  SELECT grade_id, list(teacher_id ORDER BY teacher_id) AS teachers
  FROM drawn d JOIN (SELECT DISTINCT course_id, teacher_id FROM teacher_course) c USING (course_id)
  WHERE c.teacher_id <> d.examiner_teacher_id GROUP BY 1
)
SELECT grade_id, examiner_teacher_id, year, course_id, teachers[1 + draw % len(teachers)] AS second_examiner_id
FROM drawn LEFT JOIN others USING (grade_id)
"""
