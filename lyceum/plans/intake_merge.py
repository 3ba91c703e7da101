"""Bringing a loaded intake into the centre's own tables, whose ids mean other things."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.merge import append_with_ids, insert_ignore
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.session import side_by_side
from lyceum.sources.centre_csv import CsvLoad, assemble_centre_tables, load_csv_texts
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table

# Id of each table, and the name by which its rows are recognised.
RECOGNISED = {"account": ("user_id", "login"), "course": ("course_id", "name"), "study_group": ("group_id", "name")}


def match_by_name(target: DataFrame, rows: DataFrame, id_col: str, name: str) -> DataFrame:
    """``source_id, target_id, inserted`` of each row: the target's lowest id under its name, or a new one.

    New ids continue from the target's maximum in order of the rows' ids.  Rows that share a new name get one id, and
    only the one with the lowest id is inserted.
    """
    rows = rows.select(F.col(id_col).alias("source_id"), name)
    known = target.groupBy(name).agg(F.min(id_col).alias(id_col)).withColumn("first_id", F.lit(None).cast("long"))
    new = rows.groupBy(name).agg(F.min("source_id").alias("first_id")).join(known.select(name), name, "left_anti")
    ids = known.unionByName(append_with_ids(target, new, id_col, ["first_id"]))
    return rows.join(ids, name).select("source_id", F.col(id_col).alias("target_id"), F.col("source_id").eqNullSafe(F.col("first_id")).alias("inserted"))


def _translated(df: DataFrame, ids: DataFrame, *columns: str, keep: bool = False) -> DataFrame:
    """``df`` with the centre's ids in ``columns``.  Rows with an unknown id go, or with ``keep`` have null there."""
    for c in columns:
        mapped = ids.select(F.col("source_id").alias(c), F.col("target_id").alias("_id"))
        df = df.join(mapped, c, "left" if keep else "inner").withColumn(c, F.col("_id")).drop("_id")
    return df


def _program_ids(store: TableStore, programs: DataFrame) -> DataFrame:
    """``source_id, target_id``: ids for new programmes above all that courses and groups of the centre use."""
    used = store["course"].select(F.explode("programs.program_id").alias("program_id")).union(store["study_group"].select("program_id"))
    new = programs.select(F.col("program_id").alias("source_id")).distinct()
    return append_with_ids(used, new, "program_id", ["source_id"]).withColumnRenamed("program_id", "target_id")


def merge_intake(store: TableStore, load: CsvLoad, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Appends an intake's new accounts, courses, groups, qualifications and open enrolments under the centre's ids.

    Returns ``table_name, source_id, target_id, inserted`` for every account with a profile, every course, and every group
    with a course.  Rows that the centre has already are not changed, so merging an intake again adds nothing.  A known
    student who has an open enrolment elsewhere keeps it beside the new one; the partial-key check reports them.
    """
    parsed = side_by_side(store.spark, (partial(store.replace, f"loaded_{name}", rows) for name, rows in load.tables.items()))
    loaded = dict(zip(load.tables, parsed))
    people = reduce(DataFrame.union, (loaded[n].select("user_id") for n in ("teacher", "admin_staff", "student")))
    taken = {
        "account": loaded["account"].join(people, "user_id", "left_semi"), "course": loaded["course"],
        "study_group": loaded["study_group"].join(loaded["course"], "course_id", "left_semi"),
    }
    matched = store.replace("intake_ids", reduce(DataFrame.unionByName, (
        match_by_name(store[name], rows, *RECOGNISED[name]).select(F.lit(name).alias("table_name"), "source_id", "target_id", "inserted")
        for name, rows in taken.items())))
    ids = {name: matched.where(F.col("table_name") == name) for name in RECOGNISED}
    users, courses, groups = ids.values()

    new = assemble_centre_tables(CsvLoad(loaded, load.rejects), as_of)
    programs = store.replace("program_ids", _program_ids(store, reduce(DataFrame.union, (
        loaded[n].select("program_id").where("program_id is not null") for n in ("program", "program_course", "study_group")))))
    needs = _translated(loaded["course_prereq"], courses, "course_id", "prereq_course_id")
    places = _translated(_translated(loaded["program_course"], courses, "course_id"), programs, "program_id")
    tables = {
        "account": _translated(new["account"], users.where("inserted"), "user_id"),
        "course": _translated(loaded["course"], courses.where("inserted"), "course_id")
        .join(needs.groupBy("course_id").agg(F.array_sort(F.collect_set("prereq_course_id")).alias("prereq_course_ids")), "course_id", "left")
        .join(places.groupBy("course_id").agg(F.array_sort(F.collect_set(F.struct("program_id", "seq_no"))).alias("programs")), "course_id", "left"),
        "study_group": _translated(
            _translated(_translated(_translated(loaded["study_group"], groups.where("inserted"), "group_id"), courses, "course_id"),
                        programs, "program_id", keep=True), users, "curator_staff_id", "curator_teacher_id", keep=True),
        "teacher_course": insert_ignore(
            store["teacher_course"], _translated(_translated(new["teacher_course"], users, "teacher_id"), courses, "course_id"), ["teacher_id", "course_id"]),
    }
    enrollment = store["student_group_enrollment"]
    members = _translated(_translated(new["student_group_enrollment"].drop("enrollment_id"), users, "student_id"), groups, "group_id")
    members = insert_ignore(enrollment.where("end_at is null"), members, ["student_id", "group_id"])
    tables["student_group_enrollment"] = append_with_ids(enrollment, members, "enrollment_id", ["student_id", "group_id"])
    side_by_side(store.spark, (
        partial(store.append, name, rows.select(*(F.col(f.name).cast(f.dataType) for f in store[name].schema))) for name, rows in tables.items()))
    return matched


def run_merge_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_intake(TableStore.fresh(spark, data_dir, "merged-intake"), load_csv_texts(read_table(spark, data_dir, "csv_file"), DEFAULT_AS_OF))
