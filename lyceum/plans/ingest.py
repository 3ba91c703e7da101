"""Roster ingestion jobs: cleaning, typed load, and turning the roster into enrolments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.ordered import dense_ids
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.sources.roster import ROSTER_COLUMNS, RosterRejected, coerce_integers, load_roster, normalize_nulls
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table

ENROLLMENT_COLUMNS = ["enrollment_id", "student_id", "group_id", "start_at", "end_at"]


def _next_id(table: DataFrame, id_col: str) -> DataFrame:
    """One-row frame: the table's maximum id + 1 (1 when empty), as ``_start``."""
    return table.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long").alias("_start"))


def _known_group_rows(accepted: DataFrame, study_group: DataFrame) -> DataFrame:
    return (
        accepted.where(F.col("group_id").isNotNull())
        .join(study_group.select("group_id").distinct(), "group_id", "left_semi")
        .select(F.col("user_id").alias("student_id"), "group_id")
    )


def split_enrollments(accepted: DataFrame, enrollment: DataFrame, study_group: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open enrolments for accepted roster rows whose group exists, ids continuing the table's."""
    rows = _known_group_rows(accepted, study_group).crossJoin(F.broadcast(_next_id(enrollment, "enrollment_id")))
    numbered = dense_ids(rows, ["student_id"], "enrollment_id", start=F.col("_start"))
    return numbered.select(
        "enrollment_id",
        "student_id",
        "group_id",
        F.lit(as_of).cast("timestamp_ntz").alias("start_at"),
        F.lit(None).cast("timestamp_ntz").alias("end_at"),
    )


def roster_enrollment_changes(
    accepted: DataFrame, enrollment: DataFrame, study_group: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Enrolment rows closed or opened by merging the roster into enrolment history."""
    target = _known_group_rows(accepted, study_group).withColumnRenamed("group_id", "target_group")
    ts = F.lit(as_of).cast("timestamp_ntz")
    open_rows = enrollment.where(F.col("end_at").isNull())
    closed = (
        open_rows.join(target, "student_id")
        .where(F.col("group_id") != F.col("target_group"))
        .select("enrollment_id", "student_id", "group_id", "start_at", ts.alias("end_at"), F.lit("closed").alias("change"))
    )
    already = open_rows.select("student_id", F.col("group_id").alias("target_group"))
    to_open = target.join(already, ["student_id", "target_group"], "left_anti").crossJoin(
        F.broadcast(_next_id(enrollment, "enrollment_id"))
    )
    opened = dense_ids(to_open, ["student_id"], "enrollment_id", start=F.col("_start")).select(
        "enrollment_id",
        "student_id",
        F.col("target_group").alias("group_id"),
        ts.alias("start_at"),
        F.lit(None).cast("timestamp_ntz").alias("end_at"),
        F.lit("opened").alias("change"),
    )
    return closed.unionByName(opened)


def apply_enrollment_changes(enrollment: DataFrame, changes: DataFrame) -> DataFrame:
    """The enrolment table after ``changes``: closed rows updated in place, opened rows appended."""
    closed = changes.where(F.col("change") == "closed").select("enrollment_id", F.col("end_at").alias("_new_end"))
    kept = enrollment.join(closed, "enrollment_id", "left").select(
        "enrollment_id", "student_id", "group_id", "start_at", F.coalesce(F.col("_new_end"), F.col("end_at")).alias("end_at")
    )
    opened = changes.where(F.col("change") == "opened").select(*ENROLLMENT_COLUMNS)
    return kept.unionByName(opened)


def store_roster_load(store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Stores the roster's students, their open enrolments, rejected lines and unknown groups; returns the students.

    A student gets an enrolment where no open one in that group exists, so a
    repeated load adds none.  In strict mode nothing is stored when any line is
    rejected.
    """
    load = load_roster(store["roster_upload"], store["study_group"])
    if strict and not load.rejected.isEmpty():
        raise RosterRejected("roster has rejected lines; see the rejected output of a non-strict run")
    students = store.replace("student", load.accepted)
    store.replace("roster_rejected", load.rejected)
    store.replace("roster_unknown_groups", load.unknown_groups)
    enrolment = store["student_group_enrollment"]
    already = enrolment.where(F.col("end_at").isNull()).select(F.col("student_id").alias("user_id"), "group_id")
    fresh = students.join(already, ["user_id", "group_id"], "left_anti")
    store.append("student_group_enrollment", split_enrollments(fresh, enrolment, store["study_group"], as_of))
    return students


def store_roster_changes(store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merges the roster into the stored enrolment history; returns the rows closed and opened."""
    groups, enrolment = store["study_group"], store["student_group_enrollment"]
    accepted = load_roster(store["roster_upload"], groups).accepted
    changes = store.replace("enrollment_changes", roster_enrollment_changes(accepted, enrolment, groups, as_of))
    store.replace("student_group_enrollment", apply_enrollment_changes(enrolment, changes))
    return changes


def run_normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_nulls(read_table(spark, data_dir, "roster_upload").select(*ROSTER_COLUMNS))


def run_coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_integers(read_table(spark, data_dir, "roster_upload"), ["user_id", "group_id"])


def run_load_roster_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_roster_load(TableStore.fresh(spark, data_dir, "roster"))


def run_split_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "roster-enrollments")
    accepted = load_roster(store["roster_upload"], store["study_group"]).accepted
    rows = split_enrollments(accepted, store["student_group_enrollment"], store["study_group"], DEFAULT_AS_OF)
    return store.append("student_group_enrollment", rows)


def run_apply_roster_to_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_roster_changes(TableStore.fresh(spark, data_dir, "roster-changes"))


_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = f"regexp_replace(%s, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_sql(col: str) -> str:
    s = _STRIP % col
    return f"CASE WHEN lower({s}) IN ('', 'null', 'none', 'nan') THEN NULL ELSE {s} END"


def _int_sql(cleaned: str) -> str:
    return (
        f"CASE WHEN regexp_matches({cleaned}, '^[+-]?[0-9]+(\\.0+)?$') "
        f"THEN TRY_CAST(regexp_replace({cleaned}, '\\.0+$', '') AS BIGINT) END"
    )


NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(f"{_clean_sql(c)} AS {c}" for c in ROSTER_COLUMNS) + " FROM roster_upload"

COERCE_INTEGERS_SQL = (
    "WITH c AS (SELECT user_id AS ut, group_id AS gt, "
    + _clean_sql("user_id") + " AS uc, " + _clean_sql("group_id") + " AS gc FROM roster_upload)\n"
    "SELECT ut AS user_id_text, " + _int_sql("uc") + " AS user_id, (uc IS NULL OR " + _int_sql("uc")
    + " IS NOT NULL) AS user_id_ok, gt AS group_id_text, " + _int_sql("gc") + " AS group_id, (gc IS NULL OR "
    + _int_sql("gc") + " IS NOT NULL) AS group_id_ok FROM c"
)

_ROSTER_ACCEPTED_CTE = (
    "c AS (SELECT " + ", ".join(f"{_clean_sql(x)} AS {x}" for x in ["user_id", "fio", "group_id", "phone", "email"])
    + " FROM roster_upload),\n"
    "p AS (SELECT " + _int_sql("user_id") + " AS uid, fio, " + _int_sql("group_id") + " AS gid, phone, email, "
    "(user_id IS NULL OR " + _int_sql("user_id") + " IS NOT NULL) AND (group_id IS NULL OR " + _int_sql("group_id")
    + " IS NOT NULL) AS ok FROM c),\n"
    "d AS (SELECT DISTINCT uid, fio, gid, phone, email FROM p WHERE ok AND uid IS NOT NULL),\n"
    "a AS (SELECT uid AS user_id, fio, gid AS group_id, phone, email FROM d WHERE uid IN "
    "(SELECT uid FROM d GROUP BY uid HAVING COUNT(*) = 1))"
)

LOAD_ROSTER_UPLOAD_SQL = "WITH " + _ROSTER_ACCEPTED_CTE + "\nSELECT * FROM a"

SPLIT_ENROLLMENTS_SQL = (
    "WITH " + _ROSTER_ACCEPTED_CTE + ",\n"
    "k AS (SELECT user_id, group_id FROM a WHERE group_id IN (SELECT group_id FROM study_group))\n"
    "SELECT (SELECT COALESCE(MAX(enrollment_id), 0) FROM student_group_enrollment) + row_number() OVER (ORDER BY user_id) AS enrollment_id, "
    "user_id AS student_id, group_id, TIMESTAMP '2026-02-01 00:00:00' AS start_at, CAST(NULL AS TIMESTAMP) AS end_at FROM k"
)
