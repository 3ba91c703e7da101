"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyceum.session import fresh_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage: later steps read the same rows again, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_interval(hash64: Column) -> Column:
    """A 64-bit hash as a double strictly between 0 and 1."""
    return (F.shiftrightunsigned(hash64, 11).cast("double") + 0.5) / float(2**53)


def numbered_input(df: DataFrame) -> DataFrame:
    """Adds ``part`` (input partition) and ``row`` (order within it); store the result before using them twice."""
    return df.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})


def running_total(df: DataFrame, amount: str, name: str, group: list[str] | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over all earlier rows (of the same ``group``) in input order.

    Two passes: totals per input partition are summed up first, then each partition counts on from
    its own start, so no task sees more rows than one input partition holds.  ``df`` must hold the
    stored columns of :func:`numbered_input`.
    """
    keys = [*(group or []), "part"]
    starts = Window.partitionBy(*(group or [F.lit(0)])).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        df.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(starts), F.lit(0)).alias("_start"))
    )
    earlier = Window.partitionBy(*keys).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_earlier", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
        .join(parts, keys)
        .withColumn(name, F.col("_start") + F.col("_earlier"))
        .drop("_start", "_earlier")
    )
