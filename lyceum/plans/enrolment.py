"""Enrolment views: term trends, the course funnel and group fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_rate
from lyceum.sources.tables import read_table

TERM_COURSE = ["academic_year", "semester", "course_id"]


def enrollment_trend(study_group: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per (year, semester, course): groups, enrolments, students and students new to the centre."""
    groups = study_group.select("group_id", *TERM_COURSE)
    n_groups = groups.groupBy(*TERM_COURSE).agg(F.count(F.lit(1)).alias("groups"))
    rows = enrollment.select("enrollment_id", "student_id", "group_id", "start_at").join(groups, "group_id")
    counts = rows.groupBy(*TERM_COURSE).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("student_id").alias("students"),
    )
    first = rows.groupBy("student_id").agg(
        F.min(F.struct("start_at", "enrollment_id", *TERM_COURSE)).alias("f")
    )
    new = first.groupBy(*[F.col(f"f.{c}").alias(c) for c in TERM_COURSE]).agg(
        F.count(F.lit(1)).alias("new_students")
    )
    zero = F.lit(0).cast("bigint")
    return (
        n_groups.join(counts, TERM_COURSE, "left")
        .join(new, TERM_COURSE, "left")
        .select(
            *TERM_COURSE,
            "groups",
            F.coalesce(F.col("enrollments"), zero).alias("enrollments"),
            F.coalesce(F.col("students"), zero).alias("students"),
            F.coalesce(F.col("new_students"), zero).alias("new_students"),
        )
    )


def course_funnel(study_group: DataFrame, enrollment: DataFrame, payment: DataFrame, exam_grade: DataFrame) -> DataFrame:
    """Per course: distinct students enrolled, paid, examined and passed, counted independently.

    Each row of a table gives one (course, stage, student) row for every stage it proves, or one without a stage, so
    that its course is listed.  The rows are made distinct on all three columns (an even shuffle even for a hot
    course), and counted per course with a map-side partial aggregate.
    """

    def stages(df: DataFrame, student: str, **proved: Column) -> DataFrame:
        found = F.array_compact(F.array(*(F.when(cond, F.lit(stage)) for stage, cond in proved.items())))
        return df.select("course_id", F.explode_outer(found).alias("stage"), F.col(student).alias("student_id")).withColumn(
            "student_id", F.when(F.col("stage").isNotNull(), F.col("student_id"))
        )

    members = study_group.select("group_id", "course_id").join(enrollment.select("group_id", "student_id"), "group_id", "left")
    stacked = (
        stages(members, "student_id", enrolled=F.col("student_id").isNotNull())
        .unionByName(stages(payment, "student_id", paid=F.col("status") == "PAID"))
        .unionByName(stages(exam_grade, "student_user_id", examined=F.lit(True), passed=F.col("passed")))
        .distinct()
    )
    st = F.col("stage")
    has = F.col("student_id").isNotNull()
    return stacked.groupBy("course_id").agg(
        F.count_if((st == "enrolled") & has).alias("enrolled"),
        F.count_if((st == "paid") & has).alias("paid"),
        F.count_if((st == "examined") & has).alias("examined"),
        F.count_if((st == "passed") & has).alias("passed"),
    )


def group_fill_rate(study_group: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per group: capacity, open and all-time distinct students, fill share and overflow flag."""
    per_group = enrollment.groupBy("group_id").agg(
        F.count_distinct(F.when(F.col("end_at").isNull(), F.col("student_id"))).alias("open_students"),
        F.count_distinct("student_id").alias("all_students"),
    )
    zero = F.lit(0).cast("bigint")
    out = study_group.select("group_id", "capacity").join(per_group, "group_id", "left")
    open_n = F.coalesce(F.col("open_students"), zero)
    return out.select(
        "group_id",
        "capacity",
        open_n.alias("open_students"),
        F.coalesce(F.col("all_students"), zero).alias("all_students"),
        half_up_rate(open_n, F.col("capacity"), precision=7).alias("fill_pct"),
        F.coalesce(open_n > F.col("capacity"), F.lit(False)).alias("over_capacity"),
    )


def run_enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_trend(read_table(spark, data_dir, "study_group"), read_table(spark, data_dir, "student_group_enrollment"))


def run_course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_funnel(
        read_table(spark, data_dir, "study_group"),
        read_table(spark, data_dir, "student_group_enrollment"),
        read_table(spark, data_dir, "payment"),
        read_table(spark, data_dir, "exam_grade"),
    )


def run_group_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_fill_rate(read_table(spark, data_dir, "study_group"), read_table(spark, data_dir, "student_group_enrollment"))


ENROLLMENT_TREND_SQL = """
WITH g AS (SELECT group_id, academic_year, semester, course_id FROM study_group),
ng AS (SELECT academic_year, semester, course_id, COUNT(*) AS groups FROM g GROUP BY 1, 2, 3),
r AS (SELECT e.enrollment_id, e.student_id, e.start_at, g.* FROM student_group_enrollment e JOIN g USING (group_id)),
c AS (SELECT academic_year, semester, course_id, COUNT(*) AS enrollments, COUNT(DISTINCT student_id) AS students FROM r GROUP BY 1, 2, 3),
f AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_at, enrollment_id) AS rn FROM r),
n AS (SELECT academic_year, semester, course_id, COUNT(*) AS new_students FROM f WHERE rn = 1 GROUP BY 1, 2, 3)
SELECT ng.academic_year, ng.semester, ng.course_id, ng.groups,
       COALESCE(c.enrollments, 0) AS enrollments, COALESCE(c.students, 0) AS students, COALESCE(n.new_students, 0) AS new_students
FROM ng LEFT JOIN c USING (academic_year, semester, course_id) LEFT JOIN n USING (academic_year, semester, course_id)
"""

COURSE_FUNNEL_SQL = """
WITH ids AS (SELECT course_id FROM study_group UNION SELECT course_id FROM payment UNION SELECT course_id FROM exam_grade),
e AS (SELECT g.course_id, COUNT(DISTINCT e.student_id) AS n FROM student_group_enrollment e JOIN study_group g USING (group_id) GROUP BY 1),
p AS (SELECT course_id, COUNT(DISTINCT student_id) AS n FROM payment WHERE status = 'PAID' GROUP BY 1),
x AS (SELECT course_id, COUNT(DISTINCT student_user_id) AS n FROM exam_grade GROUP BY 1),
s AS (SELECT course_id, COUNT(DISTINCT student_user_id) AS n FROM exam_grade WHERE passed GROUP BY 1)
SELECT ids.course_id, COALESCE(e.n, 0) AS enrolled, COALESCE(p.n, 0) AS paid, COALESCE(x.n, 0) AS examined, COALESCE(s.n, 0) AS passed
FROM ids LEFT JOIN e USING (course_id) LEFT JOIN p USING (course_id) LEFT JOIN x USING (course_id) LEFT JOIN s USING (course_id)
"""

GROUP_FILL_RATE_SQL = """
WITH a AS (
  SELECT group_id, COUNT(DISTINCT student_id) FILTER (WHERE end_at IS NULL) AS o, COUNT(DISTINCT student_id) AS al
  FROM student_group_enrollment GROUP BY 1
)
SELECT g.group_id, g.capacity, COALESCE(a.o, 0) AS open_students, COALESCE(a.al, 0) AS all_students,
       CASE WHEN g.capacity > 0 THEN CAST(((20000 * COALESCE(a.o, 0) + g.capacity) // (2 * g.capacity)) * 0.01 AS DECIMAL(7,2)) END AS fill_pct,
       COALESCE(COALESCE(a.o, 0) > g.capacity, false) AS over_capacity
FROM study_group g LEFT JOIN a USING (group_id)
"""


OPEN_END = "9999-12-31 00:00:00"


def overlapping_enrollments(enrollment: DataFrame) -> DataFrame:
    """Enrolments that begin before an earlier-starting enrolment of the same student has ended.

    A sweep per student: ordered by (start_at, enrollment_id), each row is
    compared with the latest end among the rows before it (an open end counts
    as never ending), so overlaps are found without pairing a student's rows
    with one another.  ``covering_enrollment_id`` is the earlier row with that
    latest end (the greater id on ties).  Rows that end before they start hold
    no time and are left out.
    """
    rows = enrollment.where(F.col("end_at").isNull() | (F.col("end_at") >= F.col("start_at"))).where(
        F.col("start_at").isNotNull()
    )
    end = F.coalesce(F.col("end_at"), F.lit(OPEN_END).cast("timestamp_ntz"))
    cover = F.struct(end.alias("end"), F.col("enrollment_id").alias("id"))
    # The sweep runs per (student, month of start); earlier months are carried in from a one-row-per-month
    # summary, so even a student holding a large share of the rows is spread over many tasks.
    rows = rows.withColumn("_month", F.trunc(F.col("start_at").cast("date"), "month")).withColumn("_c", cover)
    inside = Window.partitionBy("student_id", "_month").orderBy("start_at", "enrollment_id").rowsBetween(
        Window.unboundedPreceding, -1)
    months = rows.groupBy("student_id", "_month").agg(F.max("_c").alias("_mmax"))
    earlier = Window.partitionBy("student_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("student_id", "_month", F.max("_mmax").over(earlier).alias("_carry"))
    swept = (
        rows.withColumn("_inside", F.max("_c").over(inside))
        .join(carried, ["student_id", "_month"])
        .withColumn("_cover", F.greatest(F.col("_carry"), F.col("_inside")))
    )
    return swept.where(F.col("start_at") < F.col("_cover.end")).select(
        "enrollment_id", "student_id", "group_id", "start_at", "end_at",
        F.col("_cover.id").alias("covering_enrollment_id"),
        F.when(F.col("_cover.end") < F.lit(OPEN_END).cast("timestamp_ntz"), F.col("_cover.end")).alias("covering_end_at"),
    )


def run_overlapping_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_enrollments(read_table(spark, data_dir, "student_group_enrollment"))


OVERLAPPING_ENROLLMENTS_SQL = """
WITH r AS (
  SELECT *, COALESCE(end_at, TIMESTAMP '9999-12-31 00:00:00') AS e FROM student_group_enrollment
  WHERE start_at IS NOT NULL AND (end_at IS NULL OR end_at >= start_at)
),
w AS (
  SELECT *, max({'e': e, 'id': enrollment_id}) OVER (
    PARTITION BY student_id ORDER BY start_at, enrollment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c
  FROM r
)
SELECT enrollment_id, student_id, group_id, start_at, end_at, c.id AS covering_enrollment_id,
       CASE WHEN c.e < TIMESTAMP '9999-12-31 00:00:00' THEN c.e END AS covering_end_at
FROM w WHERE start_at < c.e
"""
