"""Documents to shards through a tree of regions, racks and shards with weighted hash draws.

Each level draws one child for a key: every child waits an exponential time given by a hash of the key
and the child and shortened by the child's weight, and the shortest wait wins.  A child is thus drawn in
proportion to its weight, and a changed weight moves keys only into or out of that child.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.frames import numbered_input, running_total, stored, unit_interval
from lyceum.sources.tables import read_table


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def regular_tree(n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3) -> list[Shard]:
    """``n_shards`` equal shards, filling racks and then regions in order."""
    return [
        Shard(i // (shards_per_rack * racks_per_region), i // shards_per_rack, i) for i in range(n_shards)
    ]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    All other weights stay, so the only keys that move are those the new shard takes.
    """
    return [*tree, Shard(*(1 + max((leaf[i] for leaf in tree), default=-1) for i in range(3)), weight)]


def _children(tree: list[Shard], parent: int | None, child: int) -> dict[int, dict[int, float]]:
    """Parent -> child -> weight of all shards below the child, for two neighbouring levels."""
    found: dict[int, dict[int, float]] = {}
    for leaf in tree:
        below = found.setdefault(0 if parent is None else leaf[parent], {})
        below[leaf[child]] = below.get(leaf[child], 0.0) + leaf.weight
    return found


def _draw(key: Column, level: int, node: Column, children: dict[int, dict[int, float]]) -> Column:
    options = F.create_map(*(
        part
        for parent, below in children.items()
        for part in (
            F.lit(parent),
            F.array(*(F.struct(F.lit(c).alias("id"), F.lit(float(w)).alias("weight")) for c, w in below.items() if w > 0)),
        )
    ))
    waits = F.transform(
        F.element_at(options, node),
        lambda c: F.struct(
            (-F.log(unit_interval(F.xxhash64(key, F.lit(level), c["id"]))) / c["weight"]).alias("wait"),
            c["id"].alias("id"),
        ),
    )
    return F.array_min(waits)["id"]


def shard_of(docs: DataFrame, key: str, tree: list[Shard], name: str) -> DataFrame:
    """Adds ``name``, the shard that the tree draws for ``key``.  Equal keys share a shard; null is a key too."""
    region, rack = f"_{name}_region", f"_{name}_rack"
    return (
        docs.withColumn(region, _draw(F.col(key), 0, F.lit(0), _children(tree, None, 0)))
        .withColumn(rack, _draw(F.col(key), 1, F.col(region), _children(tree, 0, 1)))
        .withColumn(name, _draw(F.col(key), 2, F.col(rack), _children(tree, 1, 2)))
        .drop(region, rack)
    )


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has no bytes and the checksum of an empty one.
    ``slot`` numbers the rows of a shard from 0 without gaps, in input order.  ``grown_shard`` is the shard
    after one more is added.  Repeated ids stay together; other columns of ``docs`` are ignored; an empty
    table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shard_of(shard_of(rows, "doc_id", tree, "shard"), "doc_id", with_new_shard(tree), "grown_shard")
    placed = stored(numbered_input(placed.withColumn("one", F.lit(1))), "shards")
    return running_total(placed, "one", "slot", ["shard"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def run_shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 24 equal shards in two regions."""
    return shard_documents(read_table(spark, sf_dir, "documents"), regular_tree(24))
