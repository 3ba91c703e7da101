"""Computations over a global row order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` sends every row to one task.
Here Spark range-partitions the rows on all order keys (it samples them, so
far-off values, a constant first key or texts with a common prefix still give
even ranges) and sorts each range.  Only the summary of the ranges, one row
each, is scanned to carry totals from one range to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lyceum.session import checkpoint_root

# monotonically_increasing_id keeps the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_ord_range`` and ``_ord_place``: the range holding the row and its place there, from 0.

    The rows are checkpointed in their places, because sampled range bounds may
    differ when a lost range is computed again.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).withColumn("_ord_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    return placed.withColumns({
        "_ord_range": F.shiftright("_ord_at", PLACE_BITS),
        "_ord_place": F.col("_ord_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)),
    }).drop("_ord_at")


def _earlier_ranges() -> WindowSpec:
    return Window.orderBy("_ord_range").rowsBetween(Window.unboundedPreceding, -1)


def running_max_before(df: DataFrame, order_key: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Adds ``out`` = max(value) over all rows with a smaller ``order_key`` (null for none).

    ``order_key`` must be non-null and unique.  Nulls in ``value`` are ignored.
    """
    placed = in_ranges(df, [order_key], ranges)
    inside = Window.partitionBy("_ord_range").orderBy("_ord_place").rowsBetween(Window.unboundedPreceding, -1)
    per_range = placed.groupBy("_ord_range").agg(F.max(value).alias("_ord_max"))
    carried = per_range.select("_ord_range", F.max("_ord_max").over(_earlier_ranges()).alias("_ord_carry"))
    return (
        placed.withColumn("_ord_inside", F.max(value).over(inside))
        .join(F.broadcast(carried), "_ord_range")
        .withColumn(out, F.greatest(F.col("_ord_carry"), F.col("_ord_inside")))
        .drop("_ord_range", "_ord_place", "_ord_inside", "_ord_carry")
    )


def dense_ids(df: DataFrame, order: list[str], out: str, start: Column | int = 1, ranges: int | None = None) -> DataFrame:
    """Adds ``out`` = start, start+1, ... in ascending ``order`` (ties broken by the later keys).

    A row's number is its place in its range plus the rows of all earlier
    ranges.  ``start`` may be a column of a one-row frame already joined in, or
    an int.
    """
    placed = in_ranges(df, order, ranges)
    sizes = placed.groupBy("_ord_range").agg(F.count(F.lit(1)).alias("_ord_size"))
    shifts = sizes.select("_ord_range", F.coalesce(F.sum("_ord_size").over(_earlier_ranges()), F.lit(0)).alias("_ord_shift"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        placed.join(F.broadcast(shifts), "_ord_range")
        .withColumn(out, (base + F.col("_ord_shift") + F.col("_ord_place")).cast("long"))
        .drop("_ord_range", "_ord_place", "_ord_shift")
    )
