"""Deleting any of the centre's rows along all references between its tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.references import CASCADE, CLEAR, UNLIST, Reference, delete_rows, preview_deletes
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import Tables

IDS = {
    "account": "user_id",
    "course": "course_id",
    "study_group": "group_id",
    "classroom": "classroom_id",
    "schedule_version": "schedule_version_id",
    "schedule_item": "schedule_item_id",
    "exam_grade": "grade_id",
}

REFERENCES = (
    Reference("course", "prereq_course_ids", "course", UNLIST),
    Reference("teacher_course", "teacher_id", "account"),
    Reference("teacher_course", "course_id", "course"),
    Reference("study_group", "curator_staff_id", "account"),
    Reference("study_group", "curator_teacher_id", "account"),
    Reference("study_group", "course_id", "course"),
    Reference("student_group_enrollment", "student_id", "account"),
    Reference("student_group_enrollment", "group_id", "study_group"),
    Reference("schedule_item", "schedule_version_id", "schedule_version", CASCADE),
    Reference("schedule_item", "group_id", "study_group"),
    Reference("schedule_item", "teacher_id", "account"),
    Reference("schedule_item", "course_id", "course"),
    Reference("schedule_item", "classroom_id", "classroom"),
    Reference("schedule_ack", "schedule_version_id", "schedule_version", CASCADE),
    Reference("schedule_ack", "teacher_id", "account"),
    Reference("teacher_workslot", "teacher_id", "account"),
    Reference("exam_grade", "student_user_id", "account"),
    Reference("exam_grade", "examiner_teacher_id", "account"),
    Reference("exam_grade", "retake.examiner_teacher_id", "account"),
    Reference("exam_grade", "course_id", "course"),
    Reference("payment", "student_id", "account"),
    Reference("payment", "teacher_id", "account"),
    Reference("payment", "accepted_by_staff_user_id", "account"),
    Reference("payment", "course_id", "course"),
    Reference("entrance_exam", "student_user_id", "account"),
    Reference("entrance_exam", "course_id", "course"),
    Reference("entrance_exam", "schedule_item_id", "schedule_item", CLEAR),
    Reference("certificate", "student_user_id", "account"),
    Reference("certificate", "course_id", "course"),
    Reference("certificate", "grade_id", "exam_grade", CLEAR),
)


def every_row(t: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_id`` of all rows that other tables can refer to."""
    return reduce(DataFrame.union, (
        t[table].where(F.col(key).isNotNull()).select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_id"))
        for table, key in IDS.items()
    ))


def preview_row_deletes(t: Mapping[str, DataFrame], requests: DataFrame | None = None) -> DataFrame:
    """What deleting each requested row alone would do; without requests, each row of the centre's tables."""
    return preview_deletes(t, REFERENCES, IDS, every_row(t) if requests is None else requests)


def store_row_deletes(store: TableStore, requests: DataFrame) -> DataFrame:
    """Deletes all requested rows and stores the changed tables, or changes nothing if a row that stays forbids it.

    Returns the rows that forbid it, counted per row that would go; none means the delete is done.
    """
    blockers, changed = delete_rows(store, REFERENCES, IDS, requests)
    blockers = store.replace("delete_blockers", blockers)
    if blockers.isEmpty():
        for name, table in changed.items():
            store.replace(name, table)
    return blockers


def run_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_row_deletes(Tables(spark, data_dir))


DELETE_ROWS_SQL = """
WITH uses AS (
  SELECT 'account' AS table_name, unnest(list_distinct([teacher_id])) AS row_id FROM teacher_course
  UNION ALL SELECT 'account', unnest(list_distinct([curator_staff_id, curator_teacher_id])) FROM study_group
  UNION ALL SELECT 'account', student_id FROM student_group_enrollment
  UNION ALL SELECT 'account', teacher_id FROM schedule_item
  UNION ALL SELECT 'account', teacher_id FROM schedule_ack
  UNION ALL SELECT 'account', teacher_id FROM teacher_workslot
  UNION ALL SELECT 'account', unnest(list_distinct([student_user_id, examiner_teacher_id, retake.examiner_teacher_id])) FROM exam_grade
  UNION ALL SELECT 'account', unnest(list_distinct([student_id, teacher_id, accepted_by_staff_user_id])) FROM payment
  UNION ALL SELECT 'account', student_user_id FROM entrance_exam
  UNION ALL SELECT 'account', student_user_id FROM certificate
  UNION ALL SELECT 'course', course_id FROM teacher_course
  UNION ALL SELECT 'course', course_id FROM study_group
  UNION ALL SELECT 'course', course_id FROM schedule_item
  UNION ALL SELECT 'course', course_id FROM exam_grade
  UNION ALL SELECT 'course', course_id FROM payment
  UNION ALL SELECT 'course', course_id FROM entrance_exam
  UNION ALL SELECT 'course', course_id FROM certificate
  UNION ALL SELECT 'study_group', group_id FROM student_group_enrollment
  UNION ALL SELECT 'study_group', group_id FROM schedule_item
  UNION ALL SELECT 'classroom', classroom_id FROM schedule_item
),
blocked AS (SELECT table_name, row_id, COUNT(*) AS blockers FROM uses WHERE row_id IS NOT NULL GROUP BY 1, 2),
exams AS (SELECT schedule_item_id, COUNT(*) AS n FROM entrance_exam GROUP BY 1),
lessons AS (
  SELECT schedule_version_id, COUNT(*) AS n, SUM(COALESCE(e.n, 0)) AS exams
  FROM schedule_item LEFT JOIN exams e USING (schedule_item_id) GROUP BY 1),
acks AS (SELECT schedule_version_id, COUNT(*) AS n FROM schedule_ack GROUP BY 1),
papers AS (SELECT grade_id, COUNT(*) AS n FROM certificate GROUP BY 1),
asked AS (
  SELECT 'account' AS table_name, user_id AS row_id, 1 AS deleted, 0 AS cleared FROM account
  UNION ALL SELECT 'course', course_id, 1, 0 FROM course
  UNION ALL SELECT 'study_group', group_id, 1, 0 FROM study_group
  UNION ALL SELECT 'classroom', classroom_id, 1, 0 FROM classroom
  UNION ALL SELECT 'schedule_version', v.schedule_version_id, 1 + COALESCE(l.n, 0) + COALESCE(a.n, 0), COALESCE(l.exams, 0)
    FROM schedule_version v LEFT JOIN lessons l USING (schedule_version_id) LEFT JOIN acks a USING (schedule_version_id)
  UNION ALL SELECT 'schedule_item', schedule_item_id, 1, COALESCE(e.n, 0) FROM schedule_item LEFT JOIN exams e USING (schedule_item_id)
  UNION ALL SELECT 'exam_grade', grade_id, 1, COALESCE(p.n, 0) FROM exam_grade LEFT JOIN papers p USING (grade_id)
)
SELECT table_name, row_id, COALESCE(blockers, 0) AS blockers,
       CAST(CASE WHEN blockers IS NULL THEN deleted ELSE 0 END AS BIGINT) AS deleted,
       CAST(CASE WHEN blockers IS NULL THEN cleared ELSE 0 END AS BIGINT) AS cleared
FROM asked LEFT JOIN blocked USING (table_name, row_id)
"""
