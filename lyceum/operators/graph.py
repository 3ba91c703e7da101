"""Iterative graph computations on edge DataFrames.

Each loop step is a join plus an aggregate; the loop runs on the driver only
as control flow (one small action per step to test for convergence), and the
intermediate frames are checkpointed to the shared checkpoint folder so the
plan does not grow with the number of steps and a lost executor never forces
a recomputation from the first step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(src, dst, depth): every pair joined by a path of one or more edges, with the fewest edges.

    Breadth-first: step k extends the pairs first found at step k - 1 by one
    edge and keeps only pairs not seen before, so the first depth found is the
    shortest.  Only each step's new pairs are checkpointed; the reached set is
    the union of those steps, never rewritten.  Pairs meet by sorting, as broadcasts
    would pass many steps' pairs through the driver.  ``edges`` has columns src, dst.
    """
    e = _cut(edges.select("src", "dst").dropna().distinct())
    steps = [e.withColumn("depth", F.lit(1))]
    frontier = steps[0]
    while True:
        reached = reduce(DataFrame.unionByName, steps).select("src", "dst")
        step = (
            frontier.select("src", F.col("dst").alias("mid"), "depth")
            .join(e.select(F.col("src").alias("mid"), "dst").hint("merge"), "mid")
            .groupBy("src", "dst")
            .agg((F.min("depth") + 1).alias("depth"))
        )
        new = _cut(step.join(reached.hint("merge"), ["src", "dst"], "left_anti"))
        if new.isEmpty():
            break
        steps.append(new)
        frontier = new
    return reduce(DataFrame.unionByName, steps).withColumn("depth", F.col("depth").cast("int"))


def strongly_connected_on_cycles(closure: DataFrame) -> DataFrame:
    """(node, component_id, component_size) for nodes on a directed cycle, from a transitive closure.

    A node is on a cycle when it reaches itself; its component is every node it
    reaches that also reaches it back.
    """
    pairs = closure.select("src", "dst")
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = pairs.join(back, ["src", "dst"])
    on_cycle = pairs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    comp = mutual.groupBy(F.col("src").alias("node")).agg(
        F.min("dst").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return comp.join(on_cycle, "node")


def peel(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(settled, rest): nodes taken off layer by layer, and the edges left over.

    A node leaves when none of its edges src -> dst leads to a node still
    there, so its layer (``depth``) is the most edges on any path from it.
    Nodes that reach a cycle never leave; ``rest`` holds their edges to each
    other.  Each step joins the layer just settled with the edges still open.
    """
    rest = _cut(edges.select("src", "dst").dropna().distinct())
    open_nodes = _cut(
        nodes.select("node").unionByName(rest.select(F.col("src").alias("node")))
        .unionByName(rest.select(F.col("dst").alias("node"))).distinct()
    )
    layers: list[DataFrame] = []
    while True:
        layer = _cut(open_nodes.join(rest.select(F.col("src").alias("node")), "node", "left_anti")
                     .withColumn("depth", F.lit(len(layers))))
        layers.append(layer)
        if layer.isEmpty():
            return reduce(DataFrame.unionByName, layers), rest
        open_nodes = _cut(open_nodes.join(layer, "node", "left_anti"))
        rest = _cut(rest.join(layer.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))


def connected_components_bipartite(membership: DataFrame) -> DataFrame:
    """(item, component_id): items linked through shared sets, directly or via other items.

    ``membership`` has columns set_id, item.  Labels start as the item itself
    and spread by alternating minima over sets and items until stable; the
    label is the smallest item of the component.
    """
    m = _cut(membership.select("set_id", "item").dropna().distinct())
    label = _cut(m.select("item").distinct().withColumn("component_id", F.col("item")))
    while True:
        per_set = m.join(label, "item").groupBy("set_id").agg(F.min("component_id").alias("_set_label"))
        spread = m.join(per_set, "set_id").groupBy("item").agg(F.min("_set_label").alias("_new"))
        lower = _cut(
            label.join(spread, "item", "left").select(
                "item", F.least(F.col("component_id"), F.col("_new")).alias("_near"), F.col("component_id").alias("_old")
            )
        )
        # A label is an item too: taking over that item's own label doubles the distance covered by each step.
        of_label = lower.select(F.col("item").alias("_near"), F.col("_near").alias("component_id"))
        nxt = _cut(lower.join(of_label, "_near").select("item", "component_id", "_old"))
        if nxt.where(F.col("component_id") != F.col("_old")).isEmpty():
            return nxt.drop("_old")
        label = nxt.drop("_old")
