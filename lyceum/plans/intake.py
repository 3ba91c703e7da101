"""Intake of new source files, and clean-up of the catalogue that they bring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.session import side_by_side
from lyceum.sources.centre_csv import load_csv_texts, parsed_values
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table

# Tables of the intake whose rows keep a course in use.
COURSE_USES = ("teacher_course", "study_group", "program_course")


def store_intake(store: TableStore, files: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stores each kind of source file as a typed table, and the refused lines as ``load_rejects``.

    Returns every row that came of the files: ``table_name``, ``line`` (its values as JSON) and ``reason``, which is
    null for loaded rows.
    """
    load = load_csv_texts(files, as_of)
    *tables, rejects = side_by_side(store.spark, (
        partial(store.replace, name, table) for name, table in [*load.tables.items(), ("load_rejects", load.rejects)]))
    loaded = [
        table.select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("line"), F.lit(None).cast("string").alias("reason"))
        for name, table in zip(load.tables, tables)
    ]
    return reduce(DataFrame.unionByName, [*loaded, rejects.withColumnRenamed("file", "table_name")])


def courses_in_use(t: Mapping[str, DataFrame]) -> DataFrame:
    """``course_id`` of every course that a qualification, a group or a programme names."""
    return reduce(DataFrame.union, (t[name].select("course_id") for name in COURSE_USES)).distinct()


def delete_unused_courses(store: TableStore, course_ids: DataFrame | None = None) -> DataFrame:
    """Deletes courses and the prerequisite entries that name them; returns the deleted rows.

    ``course_ids`` names the courses, by default all that are not in use.  If one of them is in use, nothing is
    deleted.  Ids without a course are passed over.
    """
    course, prereq, used = store["course"], store["course_prereq"], courses_in_use(store)
    wanted = course.select("course_id")
    if course_ids is None:
        wanted = wanted.join(used, "course_id", "left_anti")
    else:
        wanted = wanted.join(course_ids, "course_id", "left_semi")
        if not wanted.join(used, "course_id", "left_semi").isEmpty():
            wanted = wanted.limit(0)
    wanted = wanted.distinct()
    kept = prereq.join(wanted, "course_id", "left_anti").join(wanted.toDF("prereq_course_id"), "prereq_course_id", "left_anti")
    entries = prereq.select("course_id", "prereq_course_id").distinct()
    gone = entries.join(kept, ["course_id", "prereq_course_id"], "left_anti")
    deleted = store.replace("deleted_catalogue_rows", wanted.select(
        F.lit("course").alias("table_name"), "course_id", F.lit(None).cast("long").alias("prereq_course_id")
    ).unionByName(gone.withColumn("table_name", F.lit("course_prereq"))))
    store.replace("course_prereq", kept.select(*prereq.columns))
    store.replace("course", course.join(deleted.where("table_name = 'course'"), "course_id", "left_anti"))
    return deleted


def run_load_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_intake(TableStore.fresh(spark, data_dir, "intake"), read_table(spark, data_dir, "csv_file"))


def run_delete_unused_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "catalogue")
    load = load_csv_texts(read_table(spark, data_dir, "csv_file"), DEFAULT_AS_OF)
    side_by_side(spark, (partial(store.replace, name, load.tables[name]) for name in ("course", "course_prereq", *COURSE_USES)))
    return delete_unused_courses(store)


def run_coerce_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_values(read_table(spark, data_dir, "csv_file"), ["bool"])


def run_coerce_money_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_values(read_table(spark, data_dir, "csv_file"), ["money", "date", "ts"])
