"""The five centre reports: course outcomes, teacher workload, course
co-occurrence (see ``catalogue``), student profile and unacknowledged
timetables.

Each report aggregates its fact tables to the report's grain *before* joining
them, so joins never fan out, and all metrics of one grain are joined on one
key.  The timetable selections are one-row frames from ``versions`` and are
broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.numeric import NONE_LABEL, half_up_mean, half_up_rate, yes_no
from lyceum.plans.catalogue import course_teacher_labels, joined_sorted
from lyceum.plans.learning import student_last_course
from lyceum.plans.payments import distinct_payments
from lyceum.plans.versions import latest_active_version, nth_recent_active_term
from lyceum.sources.tables import Tables


def open_enrollments(enrollment: DataFrame) -> DataFrame:
    """Enrolments that are still running (no end)."""
    return enrollment.where(F.col("end_at").isNull())


def course_outcomes(t: Mapping[str, DataFrame], offset: int = 3, term: tuple[int, int] | None = None) -> DataFrame:
    """Per course in a recent term: enrolled students, groups, qualified teachers and
    the shares of enrolled students who passed, failed or retook the course exam.

    The term is the (year, semester) of the active version at 0-based position
    ``offset`` in (year, semester) descending order, unless ``term`` is given.
    """
    if term is None:
        chosen = nth_recent_active_term(t["schedule_version"], offset)
    else:
        spark = t["schedule_version"].sparkSession
        chosen = spark.createDataFrame([term], "academic_year smallint, semester smallint")
    groups = t["study_group"].join(F.broadcast(chosen), ["academic_year", "semester"]).select("group_id", "course_id")
    groups_cnt = groups.groupBy("course_id").agg(F.count(F.lit(1)).alias("groups_cnt"))
    enrolled = (
        open_enrollments(t["student_group_enrollment"])
        .join(groups, "group_id")
        .select("course_id", F.col("student_id").alias("student_user_id"))
        .distinct()
    )
    flags = t["exam_grade"].groupBy("student_user_id", "course_id").agg(
        F.bool_or(F.coalesce(F.col("passed"), F.lit(False))).alias("has_passed"),
        F.bool_or(F.col("retake").isNotNull()).alias("has_retake"),
    )
    per_course = (
        enrolled.join(flags, ["student_user_id", "course_id"], "left")
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("enrolled_students"),
            F.count_if(F.col("has_passed")).alias("_passed"),
            F.count_if(F.col("has_passed") == F.lit(False)).alias("_failed"),
            F.count_if(F.col("has_retake")).alias("_retake"),
        )
    )
    labels = course_teacher_labels(t["teacher_course"], t["account"]).select("course_id", "teachers")
    names = t["course"].select("course_id", F.col("name").alias("course_name"))
    n = F.col("enrolled_students")
    return (
        per_course.join(groups_cnt, "course_id", "left")
        .join(labels, "course_id", "left")
        .join(names, "course_id", "left")
        .select(
            "course_id",
            "course_name",
            F.coalesce(F.col("teachers"), F.lit(NONE_LABEL)).alias("teachers"),
            "enrolled_students",
            F.coalesce(F.col("groups_cnt"), F.lit(0)).alias("groups_cnt"),
            half_up_rate(F.col("_passed"), n).alias("passed_pct"),
            half_up_rate(F.col("_failed"), n).alias("failed_pct"),
            half_up_rate(F.col("_retake"), n).alias("retake_pct"),
        )
    )


def teacher_workload(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per teacher account, load in the current timetable (latest active version)."""
    current = F.broadcast(latest_active_version(t["schedule_version"]))
    term = current.select("academic_year", "semester")
    teachers = t["account"].where(F.col("role") == "TEACHER").select(
        F.col("user_id").alias("teacher_id"), "fio", "qualification"
    )
    lessons = t["schedule_item"].join(current.select("schedule_version_id"), "schedule_version_id").select(
        "teacher_id", "course_id", "group_id", "day_of_week"
    )
    courses = lessons.groupBy("teacher_id").agg(F.count_distinct("course_id").alias("courses_now"))
    term_groups = t["study_group"].join(F.broadcast(term), ["academic_year", "semester"]).select("group_id")
    taught = lessons.select("teacher_id", "group_id").distinct().join(term_groups, "group_id")
    students = (
        taught.join(open_enrollments(t["student_group_enrollment"]).select("group_id", "student_id"), "group_id")
        .groupBy("teacher_id")
        .agg(F.count_distinct("student_id").alias("students"))
    )
    per_day = lessons.groupBy("teacher_id", "day_of_week").agg(F.count(F.lit(1)).alias("n"))
    days = per_day.groupBy("teacher_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("day_of_week")).alias("neg_day"))).alias("busy"),
        F.min(F.struct(F.col("n"), F.col("day_of_week").alias("day"))).alias("light"),
    )
    working = (
        t["teacher_workslot"].join(F.broadcast(term), ["academic_year", "semester"])
        .groupBy("teacher_id")
        .agg(F.count_distinct("day_of_week").alias("working_days"))
    )
    curators = (
        t["study_group"].join(F.broadcast(term), ["academic_year", "semester"])
        .where(F.col("curator_teacher_id").isNotNull())
        .select(F.col("curator_teacher_id").alias("teacher_id"))
        .distinct()
        .withColumn("_curator", F.lit(True))
    )
    out = (
        teachers.join(courses, "teacher_id", "left")
        .join(students, "teacher_id", "left")
        .join(working, "teacher_id", "left")
        .join(days, "teacher_id", "left")
        .join(curators, "teacher_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "teacher_id",
        "fio",
        "qualification",
        F.coalesce(F.col("courses_now"), zero).alias("courses_now"),
        F.coalesce(F.col("students"), zero).alias("students"),
        F.coalesce(F.col("working_days"), zero).alias("working_days"),
        F.coalesce((-F.col("busy.neg_day")).cast("int"), F.lit(-1)).alias("busiest_day"),
        F.coalesce(F.col("busy.n"), zero).alias("busiest_day_lessons"),
        F.coalesce(F.col("light.day").cast("int"), F.lit(-1)).alias("least_loaded_day"),
        F.coalesce(F.col("light.n"), zero).alias("least_loaded_day_lessons"),
        yes_no(F.coalesce(F.col("_curator"), F.lit(False))).alias("is_curator"),
    )


def student_profile(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per student account: contacts, last course, purchases, payment health,
    completion rate, mean grade and whether a bought course is unfinished."""
    students = t["account"].where(F.col("role") == "STUDENT").select(
        F.col("user_id").alias("student_id"), "fio", "email", "phone"
    )
    last = student_last_course(t["student_group_enrollment"], t["schedule_item"], t["schedule_version"])
    last_name = last.join(
        t["course"].select(F.col("course_id").alias("last_course_id"), F.col("name").alias("last_course")),
        "last_course_id",
        "left",
    ).select("student_id", "last_course")
    # One pass over the payment feed at the (student, course) grain; the pass flag joins at that grain,
    # and a second, map-side-combined aggregate rolls it up per student.
    per_course = distinct_payments(t["payment"], "student_id", "course_id", "price", "status").groupBy("student_id", "course_id").agg(
        F.sum(F.when(F.col("status") == "PAID", F.col("price"))).alias("_paid"),
        F.bool_and(F.coalesce(F.col("status") == "PAID", F.lit(False))).alias("_all_paid"),
        F.count_if(F.col("status") == "PAID").alias("_paid_n"),
    )
    passed = (
        t["exam_grade"].where(F.col("passed"))
        .select(F.col("student_user_id").alias("student_id"), "course_id")
        .distinct()
        .withColumn("_passed", F.lit(True))
    )
    bought = F.col("_paid_n") > 0
    completion = (
        per_course.join(passed, ["student_id", "course_id"], "left")
        .groupBy("student_id")
        .agg(
            F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(20,2)").alias("total_paid"),
            F.bool_and("_all_paid").alias("_all_paid"),
            F.count_if(bought).alias("bought_courses"),
            F.count_if(bought & F.coalesce(F.col("_passed"), F.lit(False))).alias("_completed"),
        )
    )
    grades = t["exam_grade"].groupBy(F.col("student_user_id").alias("student_id")).agg(
        half_up_mean(F.sum("grade_value"), F.count("grade_value")).alias("avg_grade")
    )
    out = (
        students.join(last_name, "student_id", "left")
        .join(completion, "student_id", "left")
        .join(grades, "student_id", "left")
    )
    n_bought = F.coalesce(F.col("bought_courses"), F.lit(0).cast("bigint"))
    completed = F.coalesce(F.col("_completed"), F.lit(0).cast("bigint"))
    return out.select(
        "student_id",
        "fio",
        "email",
        "phone",
        "last_course",
        n_bought.alias("bought_courses"),
        F.coalesce(half_up_rate(completed, n_bought), F.lit(0).cast("decimal(5,2)")).alias("completion_pct"),
        F.coalesce(F.col("total_paid"), F.lit(0).cast("decimal(20,2)")).alias("total_paid"),
        yes_no(F.coalesce(F.col("_all_paid"), F.lit(True))).alias("all_paid"),
        "avg_grade",
        yes_no(completed < n_bought).alias("has_unfinished"),
    )


def unacknowledged_schedules(t: Mapping[str, DataFrame]) -> DataFrame:
    """Teachers with lessons in the current timetable who have not accepted it
    (no acknowledgement, or one that is neither SEEN nor APPROVED)."""
    current = F.broadcast(latest_active_version(t["schedule_version"]).select("schedule_version_id"))
    pairs = t["schedule_item"].join(current, "schedule_version_id").select("teacher_id", "course_id").distinct()
    totals = pairs.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("_pairs"))
    accepted = (
        t["schedule_ack"].join(current, "schedule_version_id")
        .where(F.col("status").isin("SEEN", "APPROVED"))
        .select("teacher_id")
        .distinct()
    )
    names = t["course"].select("course_id", F.col("name").alias("course_name"))
    open_pairs = (
        pairs.join(accepted, "teacher_id", "left_anti")
        .join(names, "course_id")
        .groupBy("teacher_id")
        .agg(
            F.count(F.lit(1)).alias("not_ack_cnt"),
            joined_sorted(F.col("course_name")).alias("courses"),
        )
    )
    people = t["account"].select(F.col("user_id").alias("teacher_id"), "fio", "qualification")
    return (
        open_pairs.join(totals, "teacher_id")
        .join(people, "teacher_id")
        .select(
            "teacher_id",
            "fio",
            "qualification",
            "not_ack_cnt",
            "courses",
            half_up_rate(F.col("not_ack_cnt"), F.col("_pairs")).alias("not_ack_pct"),
        )
        .orderBy(F.col("not_ack_cnt").desc(), F.col("teacher_id"))
    )


def run_course_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_outcomes(Tables(spark, data_dir))


def run_teacher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return teacher_workload(Tables(spark, data_dir))


def run_student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_profile(Tables(spark, data_dir))


def run_unacknowledged_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return unacknowledged_schedules(Tables(spark, data_dir))


COURSE_OUTCOMES_SQL = """
WITH term AS (
  SELECT academic_year, semester FROM schedule_version WHERE is_active
  ORDER BY academic_year DESC, semester DESC LIMIT 1 OFFSET 3
),
g AS (SELECT sg.group_id, sg.course_id FROM study_group sg JOIN term USING (academic_year, semester)),
gc AS (SELECT course_id, COUNT(*) AS groups_cnt FROM g GROUP BY course_id),
en AS (
  SELECT DISTINCT g.course_id, e.student_id
  FROM student_group_enrollment e JOIN g USING (group_id) WHERE e.end_at IS NULL
),
fl AS (
  SELECT student_user_id, course_id, bool_or(passed) AS has_passed, bool_or(retake IS NOT NULL) AS has_retake
  FROM exam_grade GROUP BY 1, 2
),
pc AS (
  SELECT en.course_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE fl.has_passed) AS p,
         COUNT(*) FILTER (WHERE NOT fl.has_passed) AS f,
         COUNT(*) FILTER (WHERE fl.has_retake) AS r
  FROM en LEFT JOIN fl ON fl.student_user_id = en.student_id AND fl.course_id = en.course_id
  GROUP BY en.course_id
),
lab AS (
  SELECT tc.course_id, string_agg(DISTINCT a.fio || ' (' || a.qualification || ')', ', '
                                  ORDER BY a.fio || ' (' || a.qualification || ')') AS teachers
  FROM teacher_course tc LEFT JOIN account a ON a.user_id = tc.teacher_id GROUP BY tc.course_id
)
SELECT pc.course_id, c.name AS course_name, COALESCE(lab.teachers, '—') AS teachers, pc.n AS enrolled_students,
       COALESCE(gc.groups_cnt, 0) AS groups_cnt,
       CAST(((20000 * pc.p + pc.n) // (2 * pc.n)) * 0.01 AS DECIMAL(5,2)) AS passed_pct,
       CAST(((20000 * pc.f + pc.n) // (2 * pc.n)) * 0.01 AS DECIMAL(5,2)) AS failed_pct,
       CAST(((20000 * pc.r + pc.n) // (2 * pc.n)) * 0.01 AS DECIMAL(5,2)) AS retake_pct
FROM pc LEFT JOIN gc USING (course_id) LEFT JOIN lab USING (course_id) LEFT JOIN course c USING (course_id)
"""

STUDENT_PROFILE_SQL = """
WITH sg AS (SELECT DISTINCT student_id, group_id FROM student_group_enrollment),
l AS (
  SELECT si.group_id, sv.academic_year, sv.semester, sv.version_no, si.day_of_week, si.pair_no, si.course_id
  FROM schedule_item si JOIN schedule_version sv USING (schedule_version_id)
),
r AS (
  SELECT sg.student_id, l.course_id, row_number() OVER (
    PARTITION BY sg.student_id
    ORDER BY academic_year DESC, semester DESC, version_no DESC, day_of_week DESC, pair_no DESC, course_id DESC) AS rn
  FROM sg JOIN l USING (group_id)
),
lc AS (SELECT r.student_id, c.name AS last_course FROM r LEFT JOIN course c USING (course_id) WHERE rn = 1),
p AS (SELECT DISTINCT * FROM payment),
m AS (
  SELECT student_id, COALESCE(SUM(price) FILTER (WHERE status = 'PAID'), 0) AS total_paid,
         bool_and(COALESCE(status = 'PAID', false)) AS all_paid
  FROM p GROUP BY 1
),
b AS (SELECT DISTINCT student_id, course_id FROM p WHERE status = 'PAID'),
ps AS (SELECT DISTINCT student_user_id AS student_id, course_id FROM exam_grade WHERE passed),
cp AS (
  SELECT b.student_id, COUNT(*) AS bought, COUNT(ps.course_id) AS done
  FROM b LEFT JOIN ps ON ps.student_id = b.student_id AND ps.course_id = b.course_id GROUP BY 1
),
gr AS (
  SELECT student_user_id AS student_id,
         CAST(((200 * SUM(grade_value) + COUNT(grade_value)) // (2 * COUNT(grade_value))) * 0.01 AS DECIMAL(5,2)) AS avg_grade
  FROM exam_grade GROUP BY 1
)
SELECT a.user_id AS student_id, a.fio, a.email, a.phone, lc.last_course,
       COALESCE(cp.bought, 0) AS bought_courses,
       CASE WHEN COALESCE(cp.bought, 0) = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE CAST(((20000 * cp.done + cp.bought) // (2 * cp.bought)) * 0.01 AS DECIMAL(5,2)) END AS completion_pct,
       CAST(COALESCE(m.total_paid, 0) AS DECIMAL(20,2)) AS total_paid,
       CASE WHEN COALESCE(m.all_paid, true) THEN 'Да' ELSE 'Нет' END AS all_paid,
       gr.avg_grade,
       CASE WHEN COALESCE(cp.done, 0) < COALESCE(cp.bought, 0) THEN 'Да' ELSE 'Нет' END AS has_unfinished
FROM account a
LEFT JOIN lc ON lc.student_id = a.user_id
LEFT JOIN m ON m.student_id = a.user_id
LEFT JOIN cp ON cp.student_id = a.user_id
LEFT JOIN gr ON gr.student_id = a.user_id
WHERE a.role = 'STUDENT'
"""
