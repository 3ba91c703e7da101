"""Merging all versions of a term's timetable into one without clashes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.merge import append_with_ids
from lyceum.operators.turns import accept_in_turn
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.sources.storage import TableStore

TERM = ["academic_year", "semester"]


def merge_timetable_versions(schedule_version: DataFrame, schedule_item: DataFrame) -> DataFrame:
    """Every lesson with its term and ``accepted``; the newest version comes first, then the lower lesson id.

    A lesson is left out if an accepted one has its slot and also its group, teacher or classroom.
    """
    versions = schedule_version.select("schedule_version_id", *TERM, (-F.col("version_no")).alias("_age"))
    lessons = schedule_item.join(F.broadcast(versions), "schedule_version_id")
    slot = [*TERM, "day_of_week", "pair_no"]
    keys = [[*slot, who] for who in ("group_id", "teacher_id", "classroom_id")]
    return accept_in_turn(lessons, keys, ["_age", "schedule_item_id"]).drop("_age")


def store_merged_versions(store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Appends a new inactive version per term with the accepted lessons; returns every lesson's fate."""
    merged = store.replace("merged_lessons", merge_timetable_versions(store["schedule_version"], store["schedule_item"]))
    latest = store["schedule_version"].groupBy(*TERM).agg((F.max("version_no") + 1).cast("smallint").alias("version_no"))
    terms = latest.join(merged.select(*TERM).distinct(), TERM, "left_semi").select(
        "*", F.lit(False).alias("is_active"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    versions = store.append("schedule_version", append_with_ids(store["schedule_version"], terms, "schedule_version_id", TERM))
    lessons = merged.where("accepted").drop("schedule_item_id", "schedule_version_id", "accepted").join(
        F.broadcast(versions.select("schedule_version_id", *TERM)), TERM).drop(*TERM)
    order = ["schedule_version_id", "day_of_week", "pair_no", "classroom_id"]
    store.append("schedule_item", append_with_ids(store["schedule_item"], lessons, "schedule_item_id", order))
    return merged.select("schedule_item_id", *TERM, "accepted")


def run_merge_timetable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_merged_versions(TableStore.fresh(spark, data_dir, "merged-timetables"))
