"""Random rows per key, the same for any order or partitioning of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyceum.functions.hashing import seeded_hash


def sample_per_key(df: DataFrame, keys: Sequence[str], k: int, seed: int, row_id: str) -> DataFrame:
    """``k`` random rows of each key without replacement, or all if there are fewer.

    The rows with the smallest seeded hashes of ``row_id`` are drawn.  Each task keeps only its own ``k`` smallest per
    key before the shuffle, so a key with very many rows is never gathered.
    """
    drawn = Window.partitionBy(*keys).orderBy("_draw", row_id)
    ranked = df.withColumn("_draw", seeded_hash(seed, F.col(row_id))).withColumn("_place", F.row_number().over(drawn))
    return ranked.where(F.col("_place") <= k).drop("_draw", "_place")
