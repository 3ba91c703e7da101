"""Mixing sources to target weights.

Words are handed out in equal blocks.  Sainte-Lague apportionment (the next block goes to the highest
quotient ``weight / (2 * blocks + 1)``) turns the sources' targets into whole numbers of blocks, and
again those of a source into quotas for its shards.  Within a shard the documents line up in a seeded
order, and the shard's blocks are taken from the front, round after round.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.llm.frames import WORD, stored
from lyceum.sources.tables import read_table

BLOCK_WORDS = 16
SHARD_WORDS = 5_000_000


def apportion(weights: Sequence[float], blocks: int) -> list[int]:
    """Whole numbers of blocks by highest quotients; ties go to the earlier entry."""
    weights = np.asarray(weights, dtype=float)
    total = weights.sum()
    if blocks <= 0 or total <= 0:
        return [0] * len(weights)
    # Every quotient above a common divisor wins its block; only the last few are handed out one by one.
    sure = max(0, blocks - len(weights))
    won = np.floor(weights * sure / total + 0.5).astype(np.int64)
    queue = [(-w / (2 * int(n) + 1), i) for i, (w, n) in enumerate(zip(weights, won)) if w > 0]
    heapq.heapify(queue)
    for _ in range(blocks - int(won.sum())):
        i = queue[0][1]
        won[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * int(won[i]) + 1), i))
    return won.tolist()


def capped_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """``share`` of all sizes split by weight, none above ``most`` times its size; the excess is shared again."""
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        by_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if by_weight * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else by_weight * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Splits a source's blocks over its shards by their words."""
    shards = shards.sort_values("shard")
    return shards.assign(quota=apportion(shards["words"], int(shards["blocks"].iloc[0])))[["rank", "shard", "words", "quota"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    seed: int = 7, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, all but the id in words.

    Sources weigh ``weights`` in turn, in code point order, a null source last.  ``taken`` counts repeats and
    never exceeds ``most`` times the document's size.  The same documents give the same mix however they are
    partitioned.  Null and empty texts have size 0 and take nothing; an empty table gives an empty one.
    The driver holds one number per source, as a mix names its sources.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda t: (t["source"] is None, t["source"] or ""))
    turn = [float(weights[i % len(weights)]) for i in range(len(totals))]
    targets = capped_targets([t["size"] for t in totals], turn, share, most)
    blocks = apportion(targets, round(sum(targets) / block_words))
    sources = spark.createDataFrame(
        [(t["source"], i, t["size"], target, n) for i, (t, target, n) in enumerate(zip(totals, targets, blocks))],
        "source string, rank int, source_size long, target double, blocks long",
    )
    n_shards = 1 + int(sum(t["size"] + block_words * t["rows"] for t in totals) // shard_words)
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    ranked = (
        sized.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .withColumns({"order": order, "shard": F.pmod(F.xxhash64(order), F.lit(n_shards)).cast("int")})
    )
    quotas = (
        ranked.groupBy("rank", "shard", "blocks").agg(F.sum("size").alias("words"))
        .groupBy("rank").applyInPandas(_shard_quotas, "rank int, shard int, words long, quota long")
    )
    earlier = Window.partitionBy("rank", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    quota = F.least(F.col("quota") * block_words, F.floor(F.col("words") * most))
    rounds = F.floor(quota / F.greatest("words", F.lit(1)))
    last_round = F.greatest(F.least(quota - rounds * F.col("words") - F.col("before"), F.col("size")), F.lit(0))
    taken = F.least(rounds * F.col("size") + last_round, F.floor(F.col("size") * most))
    return (
        ranked.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(quotas, ["rank", "shard"])
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def run_mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to one and a half times their words."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
