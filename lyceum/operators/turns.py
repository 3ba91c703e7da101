"""Inserting rows one after another, where a row is ignored if it collides with one accepted before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.operators.ordered import dense_ids
from lyceum.session import checkpoint_root


def _claims(df: DataFrame, keys: Sequence[Sequence[str]], *columns: str) -> DataFrame:
    """One row per unique key that a row of ``df`` takes up; a key with a null part takes up nothing."""
    values = [F.array(F.lit(str(i)), *(F.col(c).cast("string") for c in key)) for i, key in enumerate(keys)]
    return df.select(*columns, F.explode(F.array(*values)).alias("_key")).where(~F.exists("_key", lambda x: x.isNull()))


def accept_in_turn(
    batch: DataFrame, keys: Sequence[Sequence[str]], order: Sequence[str], target: DataFrame | None = None
) -> DataFrame:
    """``batch`` with ``accepted``: what inserting its rows in ``order`` would keep, if collisions are ignored.

    A row is accepted unless an accepted earlier row, or a row of ``target``, has the same values in one of the unique
    ``keys``.  Rows that were ignored stand in nobody's way, and null key parts never collide.  Of rows that are equal in
    ``order``, any may come first.

    All rows that come first for each of their keys are accepted at once and those they collide with drop out, until
    no row is left.  So the number of rounds depends on how long chains of collisions are, not on the number of rows.
    """
    checkpoint_root(batch.sparkSession)
    rows = dense_ids(batch, list(order), "_turn").checkpoint(eager=True)
    left = _claims(rows, keys, "_turn")
    ignored = left.limit(0).select("_turn")
    if target is not None:
        taken = left.join(_claims(target, keys).distinct(), "_key", "left_semi").select("_turn").distinct()
        ignored = taken.checkpoint(eager=True)
        left = left.join(ignored, "_turn", "left_anti")
    left = left.checkpoint(eager=True)
    while not left.isEmpty():
        first = left.groupBy("_key").agg(F.min("_turn").alias("_first"))
        met = left.join(first, "_key").select("_turn", "_first").checkpoint(eager=True)
        accepted = met.groupBy("_turn").agg(F.max(F.col("_turn") != F.col("_first")).alias("_waits")).where("not _waits").select(F.col("_turn").alias("_first"))
        out = met.where("_turn <> _first").join(accepted, "_first", "left_semi").select("_turn").distinct().checkpoint(eager=True)
        ignored = ignored.union(out)
        done = accepted.withColumnRenamed("_first", "_turn").union(out)
        left = left.join(done, "_turn", "left_anti").checkpoint(eager=True)
    marks = ignored.withColumn("_ignored", F.lit(True))
    return rows.join(marks, "_turn", "left").withColumn("accepted", F.col("_ignored").isNull()).select(*batch.columns, "accepted")
