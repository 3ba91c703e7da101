"""Connected components of a large sparse graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.frames import stored


def _attach(links: DataFrame) -> DataFrame:
    """Each node's neighbours move to the node's smallest neighbour (or the node itself, if smaller)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def _shorten(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point straight at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``, where ``root`` is the smallest node reachable.

    Alternates two steps that keep the components and flatten them into stars; paths shorten by a factor
    each time, so long chains need few rounds.  Runs until a round changes nothing.
    """
    links = stored(links.where("a <> b"), "links")
    seen = None
    while True:
        links = stored(_shorten(_attach(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
