"""Planning views: progress through programmes, expected revenue of courses, cover for lessons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.plans.versions import latest_active_version
from lyceum.sources.tables import Tables


def program_progress(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per student and programme studied: courses, courses passed, hours left, next course, certificate due."""
    program = t["study_group"].where(F.col("program_id").isNotNull()).select("group_id", "program_id")
    studied = t["student_group_enrollment"].join(program, "group_id").select("student_id", "program_id").distinct()
    courses = (
        t["course"].select("course_id", "hours", F.explode("programs").alias("p"))
        .groupBy(F.col("p.program_id").alias("program_id"), "course_id", "hours").agg(F.min("p.seq_no").alias("_seq"))
    )
    passed = (
        t["exam_grade"].where(F.col("passed")).select(F.col("student_user_id").alias("student_id"), "course_id").distinct()
        .withColumn("_passed", F.lit(True))
    )
    is_open = F.col("course_id").isNotNull() & F.col("_passed").isNull()
    place = F.struct(F.col("_seq").isNull().alias("unplaced"), F.col("_seq").alias("seq"), F.col("course_id").alias("id"))
    progress = (
        studied.join(courses, "program_id", "left").join(passed, ["student_id", "course_id"], "left")
        .groupBy("student_id", "program_id")
        .agg(
            F.count("course_id").alias("courses"), F.count("_passed").alias("passed"),
            F.coalesce(F.sum(F.when(is_open, F.col("hours"))), F.lit(0)).cast("bigint").alias("hours_left"),
            F.min(F.when(is_open, place)).getField("id").alias("next_course_id"),
        )
    )
    certified = t["certificate"].select(F.col("student_user_id").alias("student_id"), "program_id").dropna().distinct()
    done = (F.col("courses") > 0) & (F.col("passed") == F.col("courses"))
    return progress.join(certified.withColumn("_has", F.lit(True)), ["student_id", "program_id"], "left").select(
        "student_id", "program_id", "courses", "passed", "hours_left", "next_course_id",
        (done & F.col("_has").isNull()).alias("certificate_due"),
    )


def course_revenue_forecast(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per course: enrolments expected next term from their straight-line trend, mean tuition and revenue.

    The line's sums come from the terms with enrolments alone, since a term
    without any adds nothing to them.
    """
    number = 2 * F.col("academic_year").cast("int") + F.col("semester")
    groups = t["study_group"].select("group_id", "course_id", number.alias("_term"))
    terms = groups.agg(F.min("_term").alias("_first"), (F.max("_term") - F.min("_term") + 1).cast("double").alias("_terms"))
    sums = (
        t["student_group_enrollment"].groupBy("group_id").agg(F.count(F.lit(1)).alias("_rows"))
        .join(groups, "group_id").crossJoin(F.broadcast(terms))
        .groupBy("course_id").agg(
            F.sum("_rows").cast("double").alias("_sum"),
            F.sum(F.col("_rows") * (F.col("_term") - F.col("_first"))).cast("double").alias("_weighted"),
        )
    )
    tuition = t["teacher_course"].groupBy("course_id").agg(F.avg(F.col("tuition_price").cast("double")).alias("mean_tuition"))
    n, total = F.col("_terms"), F.coalesce("_sum", F.lit(0.0))
    middle = (n - 1) / 2
    slope = F.when(n > 1, (F.coalesce("_weighted", F.lit(0.0)) - middle * total) / (n * (n * n - 1) / 12)).otherwise(0.0)
    expected = F.coalesce(F.greatest(total / n + slope * (n - middle), F.lit(0.0)), F.lit(0.0))
    return (
        t["course"].select("course_id").join(sums, "course_id", "left").join(tuition, "course_id", "left")
        .crossJoin(F.broadcast(terms))
        .select("course_id", expected.alias("expected_enrollments"), "mean_tuition",
                (expected * F.col("mean_tuition")).alias("expected_revenue"))
    )


def lesson_cover(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per lesson of the current timetable: teachers who could stand in, and the least busy of them.

    Substitutes depend on the lesson's course and slot only: a teacher with a
    lesson in a slot is not free in it, which rules out the lesson's own.
    """
    slot = ["day_of_week", "pair_no"]
    version = latest_active_version(t["schedule_version"])
    lessons = t["schedule_item"].join(F.broadcast(version.select("schedule_version_id")), "schedule_version_id").select(
        "schedule_item_id", "teacher_id", "course_id", *slot)
    load = lessons.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("_lessons"))
    free = (
        t["teacher_workslot"].join(F.broadcast(version.select("academic_year", "semester")), ["academic_year", "semester"])
        .select("teacher_id", *slot).distinct()
        .join(lessons, ["teacher_id", *slot], "left_anti")
        .join(load, "teacher_id", "left")
    )
    cover = (
        free.join(t["teacher_course"].select("teacher_id", "course_id").distinct(), "teacher_id")
        .join(lessons, ["course_id", *slot], "left_semi")
        .groupBy("course_id", *slot)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct(F.coalesce("_lessons", F.lit(0)).alias("load"), F.col("teacher_id").alias("id"))).alias("_least"),
        )
    )
    return lessons.join(cover, ["course_id", *slot], "left").select(
        "schedule_item_id", "teacher_id", F.coalesce("_n", F.lit(0)).alias("substitutes"), F.col("_least.id").alias("substitute_id"))


def run_program_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_progress(Tables(spark, data_dir))


def run_course_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_revenue_forecast(Tables(spark, data_dir))


def run_lesson_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return lesson_cover(Tables(spark, data_dir))


PROGRAM_PROGRESS_SQL = """
WITH s AS (
  SELECT DISTINCT student_id, program_id FROM student_group_enrollment JOIN study_group USING (group_id) WHERE program_id IS NOT NULL
),
c AS (
  SELECT u.p.program_id AS program_id, course_id, any_value(hours) AS hours, min(u.p.seq_no) AS seq_no
  FROM (SELECT course_id, hours, unnest(programs) AS p FROM course) u GROUP BY 1, 2
),
g AS (SELECT DISTINCT student_user_id AS student_id, course_id, true AS ok FROM exam_grade WHERE passed),
x AS (SELECT * FROM s LEFT JOIN c USING (program_id) LEFT JOIN g USING (student_id, course_id))
SELECT student_id, program_id, count(course_id) AS courses, count(ok) AS passed,
       CAST(COALESCE(sum(hours) FILTER (WHERE ok IS NULL), 0) AS BIGINT) AS hours_left,
       first(course_id ORDER BY seq_no NULLS LAST, course_id) FILTER (WHERE ok IS NULL AND course_id IS NOT NULL) AS next_course_id,
       count(course_id) > 0 AND count(ok) = count(course_id) AND NOT EXISTS (
         SELECT 1 FROM certificate f WHERE f.student_user_id = x.student_id AND f.program_id = x.program_id) AS certificate_due
FROM x GROUP BY student_id, program_id
"""

COURSE_REVENUE_FORECAST_SQL = """
WITH g AS (SELECT group_id, course_id, 2 * academic_year::INT + semester AS term FROM study_group),
d AS (SELECT course_id, term, count(*) AS n FROM student_group_enrollment JOIN g USING (group_id) GROUP BY ALL),
t AS (SELECT unnest(range(min(term), max(term) + 1)) AS term FROM g),
y AS (SELECT c.course_id, t.term, COALESCE(d.n, 0) AS n FROM course c CROSS JOIN t LEFT JOIN d ON d.course_id = c.course_id AND d.term = t.term),
f AS (
  SELECT course_id, greatest(0, CASE WHEN count(*) = 1 THEN sum(n)
         ELSE regr_intercept(n, term) + regr_slope(n, term) * (max(term) + 1) END)::DOUBLE AS e FROM y GROUP BY course_id
),
p AS (SELECT course_id, avg(tuition_price::DOUBLE) AS m FROM teacher_course GROUP BY course_id)
SELECT course_id, COALESCE(e, 0) AS expected_enrollments, m AS mean_tuition, COALESCE(e, 0) * m AS expected_revenue
FROM course LEFT JOIN f USING (course_id) LEFT JOIN p USING (course_id)
"""

LESSON_COVER_SQL = """
WITH v AS (
  SELECT * FROM schedule_version WHERE is_active
  ORDER BY academic_year DESC, semester DESC, version_no DESC, schedule_version_id DESC LIMIT 1
),
l AS (SELECT i.* FROM schedule_item i JOIN v USING (schedule_version_id)),
s AS (
  SELECT DISTINCT l.schedule_item_id, c.teacher_id, (SELECT count(*) FROM l b WHERE b.teacher_id = c.teacher_id) AS busy
  FROM l JOIN teacher_course c ON c.course_id = l.course_id AND c.teacher_id <> l.teacher_id
  JOIN teacher_workslot w ON w.teacher_id = c.teacher_id AND w.day_of_week = l.day_of_week AND w.pair_no = l.pair_no
  JOIN v ON v.academic_year = w.academic_year AND v.semester = w.semester
  WHERE NOT EXISTS (SELECT 1 FROM l o WHERE o.teacher_id = c.teacher_id AND o.day_of_week = l.day_of_week AND o.pair_no = l.pair_no)
)
SELECT l.schedule_item_id, l.teacher_id, count(s.teacher_id) AS substitutes, first(s.teacher_id ORDER BY busy, s.teacher_id) AS substitute_id
FROM l LEFT JOIN s USING (schedule_item_id) GROUP BY ALL
"""
