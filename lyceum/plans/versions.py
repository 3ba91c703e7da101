"""Choosing timetable versions.

``schedule_version`` is a small dimension: a handful of versions per term and
two terms a year, so it never grows with the fact tables.  The selections
below are one-row (or one-row-per-term) frames that are broadcast into the
joins that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lyceum.sources.tables import read_table

VERSION_COLUMNS = ["schedule_version_id", "academic_year", "semester", "version_no", "is_active", "created_at"]


def latest_active_version(schedule_version: DataFrame) -> DataFrame:
    """The active version of the most recent term (at most one row).

    Ordered by (academic_year, semester, version_no, schedule_version_id), all
    descending; a top-1 that Spark runs as a per-partition top-k and merge.
    """
    return (
        schedule_version.where(F.col("is_active"))
        .orderBy(
            F.col("academic_year").desc(),
            F.col("semester").desc(),
            F.col("version_no").desc(),
            F.col("schedule_version_id").desc(),
        )
        .limit(1)
        .select(*VERSION_COLUMNS)
    )


def active_version_per_term(schedule_version: DataFrame) -> DataFrame:
    """One active version per term: the greatest version_no, then the greatest id."""
    w = Window.partitionBy("academic_year", "semester").orderBy(
        F.col("version_no").desc(), F.col("schedule_version_id").desc()
    )
    return (
        schedule_version.where(F.col("is_active"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def nth_recent_active_term(schedule_version: DataFrame, offset: int) -> DataFrame:
    """(academic_year, semester) of the active version at 0-based position ``offset``
    when active versions are ordered by year and semester, both descending."""
    return (
        schedule_version.where(F.col("is_active"))
        .select("academic_year", "semester")
        .orderBy(F.col("academic_year").desc(), F.col("semester").desc())
        .offset(offset)
        .limit(1)
    )


def run_latest_active_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_active_version(read_table(spark, data_dir, "schedule_version"))


LATEST_ACTIVE_VERSION_SQL = """
SELECT schedule_version_id, academic_year, semester, version_no, is_active, created_at
FROM schedule_version
WHERE is_active
ORDER BY academic_year DESC, semester DESC, version_no DESC, schedule_version_id DESC
LIMIT 1
"""
