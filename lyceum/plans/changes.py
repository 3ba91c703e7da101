"""Table changes of the centre's data: defaults, id-continuing appends,
timetable-driven inserts and upserts, corrections and deletes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyceum.operators.merge import append_with_ids, delete_where, fill_defaults, insert_ignore, merge_by_key, update_where, upsert
from lyceum.plans.integrity import ROW_KEYS, row_key
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.plans.payments import PAYMENT_COLUMNS
from lyceum.plans.versions import latest_active_version
from lyceum.sources.storage import TableStore


def table_defaults(table: str, as_of: dt.datetime) -> dict[str, Column]:
    """Column defaults of each table; ``as_of`` stands for the load's "now"."""
    now = F.lit(as_of).cast("timestamp_ntz")
    defaults = {
        "account": {"is_active": F.lit(True), "created_at": now},
        "study_group": {"capacity": F.lit(10)},
        "payment": {"paid_at": now, "status": F.lit("PAID")},
        "schedule_version": {"is_active": F.lit(False), "created_at": now},
        "exam_grade": {"exam_date": now, "passed": F.lit(False)},
        "retake": {"is_free": F.lit(True), "pay_status": F.lit("NOT_REQUIRED"), "taken_at": now},
        "student_group_enrollment": {"start_at": now},
    }
    return defaults.get(table, {})


def apply_defaults(batch: DataFrame, table: str, schema: StructType, as_of: dt.datetime) -> DataFrame:
    """The batch in the table's full shape, omitted columns filled from the table's defaults."""
    return fill_defaults(batch, schema, table_defaults(table, as_of))


# ---------------------------------------------------------------- appends and inserts

def reissue_cancelled_payments(payment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A new PAID payment for every cancelled payment_id, ids continuing the table's."""
    cancelled = (
        payment.where(F.col("status") == "CANCELED")
        .select(*PAYMENT_COLUMNS)
        .distinct()
        .select(
            F.col("payment_id").alias("source_payment_id"),
            "student_id", "teacher_id", "course_id", "price",
            F.lit(as_of).cast("timestamp_ntz").alias("paid_at"),
            F.lit("PAID").alias("status"),
            "accepted_by_staff_user_id",
        )
    )
    new = append_with_ids(payment, cancelled, "payment_id", ["source_payment_id"])
    return new.select("payment_id", "source_payment_id", *PAYMENT_COLUMNS[1:])


WORKSLOT_KEY = ["teacher_id", "academic_year", "semester", "day_of_week", "pair_no"]


def sync_workslots_with_timetable(
    schedule_version: DataFrame, schedule_item: DataFrame, teacher_workslot: DataFrame
) -> DataFrame:
    """Work slots to insert so every lesson of an active version has its teacher's slot."""
    active = schedule_version.where(F.col("is_active")).select("schedule_version_id", "academic_year", "semester")
    batch = schedule_item.join(F.broadcast(active), "schedule_version_id").select(*WORKSLOT_KEY)
    fresh = insert_ignore(teacher_workslot, batch, WORKSLOT_KEY)
    return append_with_ids(teacher_workslot, fresh, "workslot_id", WORKSLOT_KEY).select("workslot_id", *WORKSLOT_KEY)


def latest_term(schedule_version: DataFrame) -> DataFrame:
    """One-row frame: the greatest (academic_year, semester) with any version."""
    return schedule_version.select("academic_year", "semester").orderBy(
        F.col("academic_year").desc(), F.col("semester").desc()
    ).limit(1)


def activate_first_version(schedule_version: DataFrame, term: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The version table after making version 1 of ``term`` (a one-row frame) active.

    An existing version 1 only gets is_active = true; a missing one is inserted
    with the next id and created_at = as_of.
    """
    key = ["academic_year", "semester", "version_no"]
    start = schedule_version.agg((F.coalesce(F.max("schedule_version_id"), F.lit(0)) + 1).alias("schedule_version_id"))
    batch = term.select(
        F.col("academic_year").cast("smallint").alias("academic_year"),
        F.col("semester").cast("smallint").alias("semester"),
        F.lit(1).cast("smallint").alias("version_no"),
        F.lit(True).alias("is_active"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    ).crossJoin(start)
    return upsert(schedule_version, batch, key, ["is_active"]).select(
        "schedule_version_id", "academic_year", "semester", "version_no", "is_active", "created_at"
    )


# ---------------------------------------------------------------- corrections

def propose_name_corrections(account: DataFrame) -> DataFrame:
    """(user_id, fio) for accounts whose name has edge or repeated spaces or is all upper case."""
    squeezed = F.regexp_replace(F.trim(F.col("fio")), r"\s+", " ")
    fixed = F.when(F.upper(squeezed) == squeezed, F.initcap(squeezed)).otherwise(squeezed)
    return account.where(F.col("fio").isNotNull() & (fixed != F.col("fio"))).select("user_id", fixed.alias("fio"))


def correct_account_names(account: DataFrame, corrections: DataFrame) -> DataFrame:
    """The account table with ``corrections`` (user_id, fio) applied; unknown ids change nothing."""
    return update_where(account, ["user_id"], corrections.select("user_id", "fio"))


# ---------------------------------------------------------------- deletes

def drop_payments_with_status(payment: DataFrame, statuses: Sequence[str] = ("CANCELED",)) -> DataFrame:
    """The payment table without rows of the given statuses (null status stays)."""
    return delete_where(payment, F.col("status").isin(*statuses))


COURSE_BLOCKERS = (
    ("teacher_course", "course_id"),
    ("study_group", "course_id"),
    ("schedule_item", "course_id"),
    ("exam_grade", "course_id"),
    ("payment", "course_id"),
)


def delete_restrict(t: Mapping[str, DataFrame], course_ids: DataFrame) -> DataFrame:
    """Child rows that block deleting ``course_ids`` (a frame with course_id), counted per child and course.

    No rows means the delete may go ahead; any row refuses it as a whole.
    """
    ids = course_ids.select("course_id").distinct()
    frames = [
        t[table].groupBy(F.col(col).alias("course_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(ids, "course_id", "left_semi")
        .select(F.lit(table).alias("child_table"), F.lit(col).alias("child_column"), "course_id", "n_rows")
        for table, col in COURSE_BLOCKERS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def without_courses(course: DataFrame, course_ids: DataFrame) -> DataFrame:
    """The course table without ``course_ids``, which also leave the other courses' prerequisite lists."""
    ids = course_ids.select("course_id").distinct()
    kept = course.join(ids, "course_id", "left_anti")
    gone = ids.select(F.col("course_id").alias("_entry"), F.lit(True).alias("_gone"))
    # What is left of a list depends on the list alone, so each distinct list is worked out once.
    entries = kept.select("prereq_course_ids").distinct().select(
        "prereq_course_ids", F.posexplode("prereq_course_ids").alias("_pos", "_entry"))
    left = F.array_sort(F.collect_list(F.when(F.col("_gone").isNull(), F.struct("_pos", "_entry"))))
    lists = entries.join(gone, "_entry", "left").groupBy("prereq_course_ids").agg(left.getField("_entry").alias("_left"))
    return kept.join(lists, "prereq_course_ids", "left").withColumn(
        "prereq_course_ids", F.coalesce("_left", "prereq_course_ids")).select(*course.columns)


def courses_off_timetable(t: Mapping[str, DataFrame]) -> DataFrame:
    """Courses with no lesson in the current timetable: candidates for retirement."""
    current = F.broadcast(latest_active_version(t["schedule_version"]).select("schedule_version_id"))
    taught = t["schedule_item"].join(current, "schedule_version_id").select("course_id").distinct()
    return t["course"].select("course_id").join(taught, "course_id", "left_anti")


def delete_cascade(t: Mapping[str, DataFrame], version_ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deletes timetable versions with their lessons and acknowledgements.

    Returns the deleted rows as (table_name, row_key) and the three tables
    without them.
    """
    ids = version_ids.select("schedule_version_id").distinct()
    deleted = None
    remaining = {}
    for table in ("schedule_version", "schedule_item", "schedule_ack"):
        df = t[table]
        gone = df.join(ids, "schedule_version_id", "left_semi").select(
            F.lit(table).alias("table_name"), row_key(ROW_KEYS[table]).alias("row_key")
        )
        deleted = gone if deleted is None else deleted.unionByName(gone)
        remaining[table] = df.join(ids, "schedule_version_id", "left_anti")
    return deleted, remaining


def superseded_versions(schedule_version: DataFrame) -> DataFrame:
    """Inactive versions older than their term's active version: drafts that can be purged."""
    w = Window.partitionBy("academic_year", "semester")
    active_no = F.max(F.when(F.col("is_active"), F.col("version_no"))).over(w)
    return (
        schedule_version.withColumn("_active_no", active_no)
        .where(~F.col("is_active") & (F.col("version_no") < F.col("_active_no")))
        .select("schedule_version_id")
    )


def delete_set_null(child: DataFrame, column: str, deleted: DataFrame, deleted_key: str) -> DataFrame:
    """``child`` with ``column`` cleared where it references a deleted key."""
    gone = deleted.select(F.col(deleted_key).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(gone, child[column] == gone["_gone"], "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.lit(None)).otherwise(F.col(c)).cast(child.schema[c].dataType).alias(c) if c == column
          else F.col(c) for c in child.columns]
    )


def merge_payment_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The payment table after merging a batch of events by payment_id."""
    return merge_by_key(target.select(*PAYMENT_COLUMNS), batch.select(*PAYMENT_COLUMNS), ["payment_id"])


# ---------------------------------------------------------------- jobs that store their changes

def store_reissued_payments(store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Appends the reissued payments to the payment table and returns them."""
    return store.append("payment", reissue_cancelled_payments(store["payment"], as_of))


def store_missing_workslots(store: TableStore) -> DataFrame:
    """Appends the work slots that active timetables need; a second run finds none."""
    missing = sync_workslots_with_timetable(store["schedule_version"], store["schedule_item"], store["teacher_workslot"])
    return store.append("teacher_workslot", missing)


def delete_courses(store: TableStore, course_ids: DataFrame) -> DataFrame:
    """Deletes courses with their prerequisite entries, or nothing if any row still needs one of them.

    Returns the blocking rows' counts; none means the courses are gone.
    """
    blockers = store.replace("course_delete_blockers", delete_restrict(store, course_ids))
    if blockers.isEmpty():
        store.replace("course", without_courses(store["course"], course_ids))
    return blockers


def purge_superseded_versions(store: TableStore) -> DataFrame:
    """Rewrites the timetable tables without superseded drafts; returns the deleted rows."""
    deleted, remaining = delete_cascade(store, superseded_versions(store["schedule_version"]))
    report = store.replace("deleted_timetable_rows", deleted)
    for name, table in remaining.items():
        store.replace(name, table)
    return report


def run_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reissued_payments(TableStore.fresh(spark, data_dir, "reissued-payments"))


def run_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_missing_workslots(TableStore.fresh(spark, data_dir, "workslots"))


def run_upsert_schedule_version(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "schedule-version")
    versions = store["schedule_version"]
    return store.replace("schedule_version", activate_first_version(versions, latest_term(versions), DEFAULT_AS_OF))


def run_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "account-names")
    account = store["account"]
    return store.replace("account", correct_account_names(account, propose_name_corrections(account)))


def run_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "payments-kept")
    return store.replace("payment", drop_payments_with_status(store["payment"]))


def run_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "retired-courses")
    return delete_courses(store, courses_off_timetable(store))


def run_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_superseded_versions(TableStore.fresh(spark, data_dir, "purged-versions"))


APPEND_WITH_IDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM payment WHERE status = 'CANCELED')
SELECT (SELECT COALESCE(MAX(payment_id), 0) FROM payment) + row_number() OVER (ORDER BY payment_id) AS payment_id,
       payment_id AS source_payment_id, student_id, teacher_id, course_id, price,
       TIMESTAMP '2026-02-01 00:00:00' AS paid_at, 'PAID' AS status, accepted_by_staff_user_id
FROM c
"""

INSERT_IGNORE_SQL = """
WITH b AS (
  SELECT DISTINCT si.teacher_id, sv.academic_year, sv.semester, si.day_of_week, si.pair_no
  FROM schedule_item si JOIN schedule_version sv USING (schedule_version_id) WHERE sv.is_active
),
n AS (SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM teacher_workslot w WHERE w.teacher_id = b.teacher_id AND w.academic_year = b.academic_year
    AND w.semester = b.semester AND w.day_of_week = b.day_of_week AND w.pair_no = b.pair_no))
SELECT (SELECT COALESCE(MAX(workslot_id), 0) FROM teacher_workslot)
       + row_number() OVER (ORDER BY teacher_id, academic_year, semester, day_of_week, pair_no) AS workslot_id,
       teacher_id, academic_year, semester, day_of_week, pair_no
FROM n
"""

UPSERT_SCHEDULE_VERSION_SQL = """
WITH term AS (SELECT academic_year, semester FROM schedule_version ORDER BY academic_year DESC, semester DESC LIMIT 1),
hit AS (SELECT sv.schedule_version_id FROM schedule_version sv JOIN term USING (academic_year, semester) WHERE sv.version_no = 1)
SELECT schedule_version_id, academic_year, semester, version_no,
       CASE WHEN schedule_version_id IN (SELECT schedule_version_id FROM hit) THEN true ELSE is_active END AS is_active, created_at
FROM schedule_version
UNION ALL
SELECT (SELECT COALESCE(MAX(schedule_version_id), 0) + 1 FROM schedule_version), academic_year, semester,
       CAST(1 AS SMALLINT), true, TIMESTAMP '2026-02-01 00:00:00'
FROM term WHERE NOT EXISTS (SELECT 1 FROM hit)
"""

UPDATE_WHERE_SQL = """
WITH f AS (SELECT user_id, regexp_replace(trim(fio), '\\s+', ' ', 'g') AS sq FROM account),
c AS (
  SELECT user_id,
         CASE WHEN upper(sq) = sq
              THEN array_to_string(list_transform(string_split(lower(sq), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')
              ELSE sq END AS fixed
  FROM f
)
SELECT a.user_id, a.login, a.password_hash, a.role, a.is_active, a.created_at, a.last_login_at,
       CASE WHEN c.fixed IS NOT NULL AND c.fixed <> a.fio THEN c.fixed ELSE a.fio END AS fio,
       a.email, a.phone, a.qualification, a.position, a.work_start_date, a.interests
FROM account a LEFT JOIN (SELECT DISTINCT * FROM c) c ON c.user_id = a.user_id
"""

DELETE_WHERE_SQL = "SELECT * FROM payment WHERE NOT COALESCE(status IN ('CANCELED'), false)"

DELETE_RESTRICT_SQL = """
WITH cur AS (
  SELECT schedule_version_id FROM schedule_version WHERE is_active
  ORDER BY academic_year DESC, semester DESC, version_no DESC, schedule_version_id DESC LIMIT 1
),
ids AS (
  SELECT DISTINCT course_id FROM course
  WHERE course_id NOT IN (SELECT si.course_id FROM schedule_item si JOIN cur USING (schedule_version_id) WHERE si.course_id IS NOT NULL)
)
SELECT 'teacher_course' AS child_table, 'course_id' AS child_column, course_id, COUNT(*) AS n_rows FROM teacher_course WHERE course_id IN (SELECT course_id FROM ids) GROUP BY 3
UNION ALL SELECT 'study_group', 'course_id', course_id, COUNT(*) FROM study_group WHERE course_id IN (SELECT course_id FROM ids) GROUP BY 3
UNION ALL SELECT 'schedule_item', 'course_id', course_id, COUNT(*) FROM schedule_item WHERE course_id IN (SELECT course_id FROM ids) GROUP BY 3
UNION ALL SELECT 'exam_grade', 'course_id', course_id, COUNT(*) FROM exam_grade WHERE course_id IN (SELECT course_id FROM ids) GROUP BY 3
UNION ALL SELECT 'payment', 'course_id', course_id, COUNT(*) FROM payment WHERE course_id IN (SELECT course_id FROM ids) GROUP BY 3
"""

DELETE_CASCADE_SQL = """
WITH v AS (
  SELECT schedule_version_id FROM (
    SELECT *, max(CASE WHEN is_active THEN version_no END) OVER (PARTITION BY academic_year, semester) AS active_no
    FROM schedule_version) WHERE NOT is_active AND version_no < active_no
)
SELECT 'schedule_version' AS table_name, CAST(schedule_version_id AS VARCHAR) AS row_key FROM schedule_version WHERE schedule_version_id IN (SELECT * FROM v)
UNION ALL SELECT 'schedule_item', CAST(schedule_item_id AS VARCHAR) FROM schedule_item WHERE schedule_version_id IN (SELECT * FROM v)
UNION ALL SELECT 'schedule_ack', CAST(schedule_version_id AS VARCHAR) || '|' || CAST(teacher_id AS VARCHAR) FROM schedule_ack WHERE schedule_version_id IN (SELECT * FROM v)
"""


class DeleteRefused(ValueError):
    """Raised when rows outside the cascade still reference what is being deleted."""


def delete_timetable_versions(
    t: Mapping[str, DataFrame], version_ids: DataFrame, entrance_exam: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deletes timetable versions as one operation: their lessons and acknowledgements go with them,
    and entrance exams linked to a deleted lesson lose the link.

    Returns (deleted rows, the changed tables).  Versions and lessons have no
    restricting references, so this delete is never refused; course deletes
    are (see ``delete_restrict`` and ``refuse_if_blocked``).
    """
    deleted, remaining = delete_cascade(t, version_ids)
    gone_lessons = t["schedule_item"].join(
        version_ids.select("schedule_version_id").distinct(), "schedule_version_id", "left_semi"
    ).select("schedule_item_id")
    if entrance_exam is not None:
        remaining["entrance_exam"] = delete_set_null(entrance_exam, "schedule_item_id", gone_lessons, "schedule_item_id")
    return deleted, remaining


def refuse_if_blocked(blockers: DataFrame) -> None:
    """Refuses a restricted delete as a whole when any blocking row exists."""
    if blockers.limit(1).count() > 0:
        raise DeleteRefused("rows still reference the rows to delete; see the blocker report")
