"""Timetable history views: teaching load per term, work-slot use and version diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_rate
from lyceum.plans.versions import active_version_per_term
from lyceum.sources.tables import read_table

TERM = ["academic_year", "semester"]
SLOT = ["day_of_week", "pair_no"]
LESSON_TUPLE = ["group_id", "day_of_week", "pair_no", "teacher_id", "course_id", "classroom_id"]


def active_lessons_per_term(schedule_version: DataFrame, schedule_item: DataFrame) -> DataFrame:
    """Lessons of each term's active version, with the term attached (versions broadcast)."""
    active = active_version_per_term(schedule_version).select("schedule_version_id", *TERM)
    return schedule_item.join(F.broadcast(active), "schedule_version_id")


def teacher_term_history(schedule_version: DataFrame, schedule_item: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per (teacher, term) with lessons in the term's active version: lessons, groups, courses, days, students."""
    keys = ["teacher_id", *TERM]
    lessons = active_lessons_per_term(schedule_version, schedule_item)
    load = lessons.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lessons"),
        F.count_distinct("group_id").alias("groups"),
        F.count_distinct("course_id").alias("courses"),
        F.count_distinct("day_of_week").alias("busy_days"),
    )
    taught = lessons.select(*keys, "group_id").distinct()
    students = (
        taught.join(enrollment.select("group_id", "student_id"), "group_id")
        .groupBy(*keys)
        .agg(F.count_distinct("student_id").alias("students"))
    )
    return load.join(students, keys, "left").select(
        *keys, "lessons", "groups", "courses", "busy_days",
        F.coalesce(F.col("students"), F.lit(0).cast("bigint")).alias("students"),
    )


def workslot_utilisation(teacher_workslot: DataFrame, schedule_version: DataFrame, schedule_item: DataFrame) -> DataFrame:
    """Per (teacher, term): declared slots against slots used by the term's active timetable."""
    keys = ["teacher_id", *TERM, *SLOT]
    declared = teacher_workslot.select(*keys).distinct().withColumn("_declared", F.lit(True))
    used = (
        active_lessons_per_term(schedule_version, schedule_item).select(*keys).distinct().withColumn("_used", F.lit(True))
    )
    both = declared.join(used, keys, "full")
    d = F.coalesce(F.col("_declared"), F.lit(False))
    u = F.coalesce(F.col("_used"), F.lit(False))
    return both.groupBy("teacher_id", *TERM).agg(
        F.count_if(d).alias("slots"),
        F.count_if(u).alias("lesson_slots"),
        F.count_if(d & ~u).alias("idle_slots"),
        F.count_if(u & ~d).alias("undeclared_slots"),
    )


def schedule_version_diff(schedule_version: DataFrame, schedule_item: DataFrame) -> DataFrame:
    """Lessons added and removed between consecutive versions of each term.

    Each version's distinct lesson tuples are tagged twice: as the newer side of
    its own comparison and as the older side of its successor's.  One grouping
    on (comparison, tuple) then tells added from removed, with no self-join.
    """
    w = Window.partitionBy(*TERM).orderBy("version_no")
    versions = schedule_version.select(
        "schedule_version_id",
        *TERM,
        "version_no",
        F.lag("version_no").over(w).alias("prev_no"),
        F.lead("version_no").over(w).alias("next_no"),
    )
    lessons = schedule_item.select("schedule_version_id", *LESSON_TUPLE).distinct().join(
        F.broadcast(versions), "schedule_version_id"
    )
    as_new = lessons.where(F.col("prev_no").isNotNull()).select(
        *TERM,
        F.col("prev_no").alias("from_version_no"),
        F.col("version_no").alias("to_version_no"),
        *LESSON_TUPLE,
        F.lit(True).alias("_new"),
        F.lit(False).alias("_old"),
    )
    as_old = lessons.where(F.col("next_no").isNotNull()).select(
        *TERM,
        F.col("version_no").alias("from_version_no"),
        F.col("next_no").alias("to_version_no"),
        *LESSON_TUPLE,
        F.lit(False).alias("_new"),
        F.lit(True).alias("_old"),
    )
    keys = [*TERM, "from_version_no", "to_version_no", *LESSON_TUPLE]
    sides = as_new.unionByName(as_old).groupBy(*keys).agg(F.bool_or("_new").alias("n"), F.bool_or("_old").alias("o"))
    return sides.where(F.col("n") != F.col("o")).select(
        *TERM,
        "from_version_no",
        "to_version_no",
        F.when(F.col("n"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *LESSON_TUPLE,
    )


def run_teacher_term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return teacher_term_history(
        read_table(spark, data_dir, "schedule_version"),
        read_table(spark, data_dir, "schedule_item"),
        read_table(spark, data_dir, "student_group_enrollment"),
    )


def run_workslot_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return workslot_utilisation(
        read_table(spark, data_dir, "teacher_workslot"),
        read_table(spark, data_dir, "schedule_version"),
        read_table(spark, data_dir, "schedule_item"),
    )


def run_schedule_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_version_diff(read_table(spark, data_dir, "schedule_version"), read_table(spark, data_dir, "schedule_item"))


_ACTIVE_PER_TERM_SQL = """
act AS (
  SELECT schedule_version_id, academic_year, semester FROM (
    SELECT *, row_number() OVER (PARTITION BY academic_year, semester ORDER BY version_no DESC, schedule_version_id DESC) AS rn
    FROM schedule_version WHERE is_active) WHERE rn = 1
),
l AS (SELECT si.*, act.academic_year, act.semester FROM schedule_item si JOIN act USING (schedule_version_id))
"""

TEACHER_TERM_HISTORY_SQL = "WITH " + _ACTIVE_PER_TERM_SQL + """,
ld AS (
  SELECT teacher_id, academic_year, semester, COUNT(*) AS lessons, COUNT(DISTINCT group_id) AS groups,
         COUNT(DISTINCT course_id) AS courses, COUNT(DISTINCT day_of_week) AS busy_days
  FROM l GROUP BY 1, 2, 3
),
st AS (
  SELECT t.teacher_id, t.academic_year, t.semester, COUNT(DISTINCT e.student_id) AS students
  FROM (SELECT DISTINCT teacher_id, academic_year, semester, group_id FROM l) t
  JOIN student_group_enrollment e USING (group_id) GROUP BY 1, 2, 3
)
SELECT ld.*, COALESCE(st.students, 0) AS students FROM ld LEFT JOIN st USING (teacher_id, academic_year, semester)
"""

WORKSLOT_UTILISATION_SQL = "WITH " + _ACTIVE_PER_TERM_SQL + """,
d AS (SELECT DISTINCT teacher_id, academic_year, semester, day_of_week, pair_no FROM teacher_workslot),
u AS (SELECT DISTINCT teacher_id, academic_year, semester, day_of_week, pair_no FROM l),
b AS (
  SELECT COALESCE(d.teacher_id, u.teacher_id) AS teacher_id, COALESCE(d.academic_year, u.academic_year) AS academic_year,
         COALESCE(d.semester, u.semester) AS semester, d.teacher_id IS NOT NULL AS dd, u.teacher_id IS NOT NULL AS uu
  FROM d FULL JOIN u USING (teacher_id, academic_year, semester, day_of_week, pair_no)
)
SELECT teacher_id, academic_year, semester, COUNT(*) FILTER (WHERE dd) AS slots, COUNT(*) FILTER (WHERE uu) AS lesson_slots,
       COUNT(*) FILTER (WHERE dd AND NOT uu) AS idle_slots, COUNT(*) FILTER (WHERE uu AND NOT dd) AS undeclared_slots
FROM b GROUP BY 1, 2, 3
"""

SCHEDULE_VERSION_DIFF_SQL = """
WITH v AS (
  SELECT schedule_version_id, academic_year, semester, version_no,
         lag(version_no) OVER (PARTITION BY academic_year, semester ORDER BY version_no) AS prev_no
  FROM schedule_version
),
t AS (
  SELECT DISTINCT v.academic_year, v.semester, v.version_no, si.group_id, si.day_of_week, si.pair_no, si.teacher_id, si.course_id, si.classroom_id
  FROM schedule_item si JOIN v USING (schedule_version_id)
),
c AS (SELECT academic_year, semester, prev_no AS from_no, version_no AS to_no FROM v WHERE prev_no IS NOT NULL),
added AS (
  SELECT c.academic_year, c.semester, c.from_no, c.to_no, group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id
  FROM c JOIN t ON t.academic_year = c.academic_year AND t.semester = c.semester AND t.version_no = c.to_no
  EXCEPT
  SELECT c.academic_year, c.semester, c.from_no, c.to_no, group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id
  FROM c JOIN t ON t.academic_year = c.academic_year AND t.semester = c.semester AND t.version_no = c.from_no
),
removed AS (
  SELECT c.academic_year, c.semester, c.from_no, c.to_no, group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id
  FROM c JOIN t ON t.academic_year = c.academic_year AND t.semester = c.semester AND t.version_no = c.from_no
  EXCEPT
  SELECT c.academic_year, c.semester, c.from_no, c.to_no, group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id
  FROM c JOIN t ON t.academic_year = c.academic_year AND t.semester = c.semester AND t.version_no = c.to_no
)
SELECT academic_year, semester, from_no AS from_version_no, to_no AS to_version_no, 'added' AS change,
       group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id FROM added
UNION ALL
SELECT academic_year, semester, from_no, to_no, 'removed', group_id, day_of_week, pair_no, teacher_id, course_id, classroom_id FROM removed
"""


def room_utilisation(schedule_version: DataFrame, schedule_item: DataFrame) -> DataFrame:
    """Per (timetable version, classroom): lessons, occupied slots of the 42-slot week, their share,
    distinct groups and teachers, and slots booked more than once."""
    keys = ["schedule_version_id", "classroom_id"]
    per_slot = schedule_item.groupBy(*keys, *SLOT).agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("group_id").alias("_groups"),
        F.collect_set("teacher_id").alias("_teachers"),
    )
    per_room = per_slot.groupBy(*keys).agg(
        F.sum("_n").alias("lessons"),
        F.count(F.lit(1)).alias("used_slots"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_groups")))).cast("bigint").alias("groups"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_teachers")))).cast("bigint").alias("teachers"),
        F.count_if(F.col("_n") > 1).alias("double_booked_slots"),
    )
    versions = schedule_version.select("schedule_version_id", *TERM, "version_no", "is_active")
    return per_room.join(F.broadcast(versions), "schedule_version_id").select(
        "schedule_version_id", *TERM, "version_no", "is_active", "classroom_id", "lessons", "used_slots",
        half_up_rate(F.col("used_slots"), F.lit(42)).alias("occupancy_pct"), "groups", "teachers", "double_booked_slots",
    )


def run_room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_utilisation(read_table(spark, data_dir, "schedule_version"), read_table(spark, data_dir, "schedule_item"))


ROOM_UTILISATION_SQL = """
WITH s AS (
  SELECT schedule_version_id, classroom_id, day_of_week, pair_no, COUNT(*) AS n FROM schedule_item GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT schedule_version_id, classroom_id, SUM(n) AS lessons, COUNT(*) AS used_slots,
         COUNT(*) FILTER (WHERE n > 1) AS double_booked_slots
  FROM s GROUP BY 1, 2
),
d AS (
  SELECT schedule_version_id, classroom_id, COUNT(DISTINCT group_id) AS groups, COUNT(DISTINCT teacher_id) AS teachers
  FROM schedule_item GROUP BY 1, 2
)
SELECT r.schedule_version_id, v.academic_year, v.semester, v.version_no, v.is_active, r.classroom_id,
       CAST(r.lessons AS BIGINT) AS lessons, r.used_slots,
       CAST(((20000 * r.used_slots + 42) // 84) * 0.01 AS DECIMAL(5,2)) AS occupancy_pct, d.groups, d.teachers,
       r.double_booked_slots
FROM r JOIN d USING (schedule_version_id, classroom_id) JOIN schedule_version v USING (schedule_version_id)
"""
