"""Entrance exams and certificates: the admission funnel and the rules both tables obey."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.sources.tables import Tables

PAY_STATUSES = ("NOT_REQUIRED", "UNPAID", "PAID")


def admission_funnel(entrance_exam: DataFrame, study_group: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per course and year of the exam: applicants, passed, admitted, joined, and fees paid and unpaid.

    Applicants are first reduced to one row per course, year and student, so no
    distinct counts are needed.  A student joined if an enrolment in a group of
    the course starts at or after an exam that admitted them.
    """
    keys = ["course_id", "year", "student_user_id"]
    joined = (
        enrollment.join(study_group.select("group_id", "course_id"), "group_id")
        .groupBy("course_id", F.col("student_id").alias("student_user_id")).agg(F.max("start_at").alias("_last_start"))
    )
    fee = {s: F.sum(F.when(F.col("pay_status") == s, F.col("fee"))) for s in ("PAID", "UNPAID")}
    students = (
        entrance_exam.withColumn("year", F.year("taken_at")).groupBy(*keys)
        .agg(
            F.bool_or("passed").alias("_passed"), F.bool_or("admitted").alias("_admitted"),
            F.min(F.when(F.col("admitted"), F.col("taken_at"))).alias("_admitted_at"),
            fee["PAID"].alias("_paid"), fee["UNPAID"].alias("_unpaid"),
        )
        .join(joined, ["course_id", "student_user_id"], "left")
    )
    return students.groupBy("course_id", "year").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if("_passed").alias("passed"),
        F.count_if("_admitted").alias("admitted"),
        F.count_if(F.col("_last_start") >= F.col("_admitted_at")).alias("joined"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(20,2)").alias("fees_paid"),
        F.coalesce(F.sum("_unpaid"), F.lit(0)).cast("decimal(20,2)").alias("fees_unpaid"),
    )


def check_exams_and_certificates(t: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the rules of entrance exams and certificates as (table_name, rule, row_key, n_rows)."""
    exam, certificate = t["entrance_exam"], t["certificate"]
    parents = {
        "student_user_id": t["account"].where(F.col("role") == "STUDENT").select("user_id"),
        "course_id": t["course"].select("course_id"),
        "program_id": t["course"].select(F.explode("programs.program_id")).distinct(),
        "schedule_item_id": t["schedule_item"].select("schedule_item_id"),
        "grade_id": t["exam_grade"].select("grade_id"),
    }

    def violations(rows: DataFrame, table: str, rule: str, row_key, n_rows=F.lit(1)) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           row_key.cast("string").alias("row_key"), n_rows.cast("bigint").alias("n_rows"))

    def repeated(rows: DataFrame, table: str, cols: list[str]) -> DataFrame:
        counts = rows.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return violations(counts, table, "unique:" + ",".join(cols), F.concat_ws("|", *cols), F.col("_n"))

    def dangling(rows: DataFrame, table: str, key: str, col: str) -> DataFrame:
        known = parents[col].toDF(col)
        return violations(rows.where(F.col(col).isNotNull()).join(known, col, "left_anti"), table, f"fk:{col}", F.col(key))

    one_owner = F.col("course_id").isNull() == F.col("program_id").isNull()
    exam_rules = {
        "admitted_passed": F.col("admitted") & ~F.col("passed"),
        "range:fee": F.col("fee") < 0,
        "domain:pay_status": ~F.col("pay_status").isin(*PAY_STATUSES),
    }
    found = [violations(exam.where(broken), "entrance_exam", rule, F.col("entrance_exam_id")) for rule, broken in exam_rules.items()]
    found += [
        violations(certificate.where(one_owner), "certificate", "course_or_program", F.col("certificate_id")),
        repeated(exam, "entrance_exam", ["student_user_id", "course_id"]),
        repeated(certificate, "certificate", ["certificate_number"]),
    ]
    found += [dangling(exam, "entrance_exam", "entrance_exam_id", c) for c in ("student_user_id", "course_id", "schedule_item_id")]
    found += [dangling(certificate, "certificate", "certificate_id", c) for c in ("student_user_id", "course_id", "program_id", "grade_id")]
    return reduce(DataFrame.unionByName, found)


def run_admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return admission_funnel(t["entrance_exam"], t["study_group"], t["student_group_enrollment"])


def run_check_exams_and_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_exams_and_certificates(Tables(spark, data_dir))


ADMISSION_FUNNEL_SQL = """
WITH s AS (
  SELECT course_id, student_id, max(start_at) AS last_start
  FROM student_group_enrollment JOIN study_group USING (group_id) GROUP BY ALL
)
SELECT e.course_id, CAST(year(taken_at) AS INTEGER) AS year,
       count(DISTINCT student_user_id) AS applicants,
       count(DISTINCT student_user_id) FILTER (WHERE passed) AS passed,
       count(DISTINCT student_user_id) FILTER (WHERE admitted) AS admitted,
       count(DISTINCT student_user_id) FILTER (WHERE admitted AND last_start >= taken_at) AS joined,
       COALESCE(sum(fee) FILTER (WHERE pay_status = 'PAID'), 0) AS fees_paid,
       COALESCE(sum(fee) FILTER (WHERE pay_status = 'UNPAID'), 0) AS fees_unpaid
FROM entrance_exam e LEFT JOIN s ON s.course_id = e.course_id AND s.student_id = e.student_user_id
GROUP BY ALL
"""

CHECK_EXAMS_AND_CERTIFICATES_SQL = """
WITH pr AS (SELECT DISTINCT u.p.program_id AS program_id FROM (SELECT unnest(programs) AS p FROM course) u),
x AS (
  SELECT 'entrance_exam' AS table_name, entrance_exam_id AS id, unnest([
    CASE WHEN admitted AND NOT passed THEN 'admitted_passed' END,
    CASE WHEN fee < 0 THEN 'range:fee' END,
    CASE WHEN pay_status NOT IN ('NOT_REQUIRED', 'UNPAID', 'PAID') THEN 'domain:pay_status' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM account WHERE role = 'STUDENT' AND user_id = student_user_id) THEN 'fk:student_user_id' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM course c WHERE c.course_id = e.course_id) THEN 'fk:course_id' END,
    CASE WHEN schedule_item_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM schedule_item i WHERE i.schedule_item_id = e.schedule_item_id) THEN 'fk:schedule_item_id' END
  ]) AS rule FROM entrance_exam e
  UNION ALL
  SELECT 'certificate', certificate_id, unnest([
    CASE WHEN (course_id IS NULL) = (program_id IS NULL) THEN 'course_or_program' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM account WHERE role = 'STUDENT' AND user_id = student_user_id) THEN 'fk:student_user_id' END,
    CASE WHEN course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course c WHERE c.course_id = f.course_id) THEN 'fk:course_id' END,
    CASE WHEN program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr WHERE pr.program_id = f.program_id) THEN 'fk:program_id' END,
    CASE WHEN grade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exam_grade g WHERE g.grade_id = f.grade_id) THEN 'fk:grade_id' END
  ]) FROM certificate f
)
SELECT table_name, rule, CAST(id AS VARCHAR) AS row_key, CAST(1 AS BIGINT) AS n_rows FROM x WHERE rule IS NOT NULL
UNION ALL
SELECT 'entrance_exam', 'unique:student_user_id,course_id', student_user_id || '|' || course_id, count(*)
FROM entrance_exam GROUP BY student_user_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'certificate', 'unique:certificate_number', certificate_number, count(*) FROM certificate GROUP BY certificate_number HAVING count(*) > 1
"""
