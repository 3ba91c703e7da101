"""Student roster ingestion: raw text lines to students, groups and rejects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyceum.functions.text import clean_text, integer_ok, parse_integer

ROSTER_COLUMNS = ["user_id", "fio", "group_id", "phone", "email", "comment"]
PARSED = ["user_id", "fio", "group_id", "phone", "email"]


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strips Unicode white space and turns empty or null-like text into null, column by column."""
    cols = columns if columns is not None else df.columns
    return df.select(*[clean_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_integers(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each column c: c_text (original), c (64-bit integer or null), c_ok (false when bad)."""
    out = []
    for c in columns:
        cleaned = clean_text(F.col(c))
        out += [F.col(c).alias(f"{c}_text"), parse_integer(cleaned).alias(c), integer_ok(cleaned).alias(f"{c}_ok")]
    return df.select(*out)


@dataclass
class RosterLoad:
    """Result of one roster load.

    accepted:       one row per accepted user_id (user_id, fio, group_id, phone, email)
    rejected:       every rejected raw line with ``reason`` (bad_integer, null_id, conflict)
    unknown_groups: group_ids of accepted rows with no study_group
    """

    accepted: DataFrame
    rejected: DataFrame
    unknown_groups: DataFrame


def load_roster(roster: DataFrame, study_group: DataFrame) -> RosterLoad:
    """Typed load of raw roster lines; the result does not depend on line order."""
    raw = roster.select(*[F.col(c).cast("string").alias(c) for c in ROSTER_COLUMNS])
    cleaned = {c: clean_text(F.col(c)) for c in ROSTER_COLUMNS}
    parsed = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in ROSTER_COLUMNS],
        parse_integer(cleaned["user_id"]).alias("user_id"),
        cleaned["fio"].alias("fio"),
        parse_integer(cleaned["group_id"]).alias("group_id"),
        cleaned["phone"].alias("phone"),
        cleaned["email"].alias("email"),
        (integer_ok(cleaned["user_id"]) & integer_ok(cleaned["group_id"])).alias("_ints_ok"),
    )
    reason = F.when(~F.col("_ints_ok"), F.lit("bad_integer")).when(F.col("user_id").isNull(), F.lit("null_id"))
    parsed = parsed.withColumn("reason", reason)
    good = parsed.where(F.col("reason").isNull())
    versions = Window.partitionBy("user_id")
    distinct_lines = good.select(*PARSED).distinct().withColumn("_variants", F.count(F.lit(1)).over(versions))
    accepted = distinct_lines.where(F.col("_variants") == 1).select(*PARSED)
    conflicted = distinct_lines.where(F.col("_variants") > 1).select("user_id").distinct()
    raw_cols = [F.col(f"raw_{c}").alias(c) for c in ROSTER_COLUMNS]
    rejected = parsed.where(F.col("reason").isNotNull()).select(*raw_cols, "reason").unionByName(
        good.join(conflicted, "user_id", "left_semi").select(*raw_cols, F.lit("conflict").alias("reason"))
    )
    unknown = (
        accepted.where(F.col("group_id").isNotNull())
        .select("group_id")
        .distinct()
        .join(study_group.select("group_id"), "group_id", "left_anti")
    )
    return RosterLoad(accepted, rejected, unknown)


class RosterRejected(ValueError):
    """Raised in strict mode when a roster load rejects any line."""
