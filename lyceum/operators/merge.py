"""Batch table changes as DataFrame transforms.

Plain Parquet has no UPDATE, DELETE or MERGE; each change here returns the
new rows or the new table, which the caller writes to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyceum.operators.ordered import dense_ids


def next_id(table: DataFrame, id_col: str, out: str = "_start") -> DataFrame:
    """One-row frame: the table's maximum ``id_col`` + 1 (1 when empty)."""
    return table.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long").alias(out))


def append_with_ids(target: DataFrame, new: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """``new`` numbered densely in ``order``, continuing from the target's maximum id."""
    rows = new.crossJoin(F.broadcast(next_id(target, id_col)))
    return dense_ids(rows, list(order), id_col, start=F.col("_start")).drop("_start")


def fill_defaults(batch: DataFrame, schema: StructType, defaults: dict[str, Column]) -> DataFrame:
    """The batch in the full ``schema``: omitted columns take their default, or null.

    A column present in the batch is kept as it is, nulls included.
    """
    present = set(batch.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not in the target, each key once; a key with a null part never collides.

    For several unique keys, or an order in which rows come, see :func:`lyceum.operators.turns.accept_in_turn`.
    """
    keys = list(key)
    fresh = batch.dropna(subset=keys).dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return fresh.select(*batch.columns).unionByName(batch.where(reduce(Column.__or__, (F.col(k).isNull() for k in keys))))


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], set_cols: Sequence[str]) -> DataFrame:
    """Target rows with matching batch rows' ``set_cols`` applied, plus unmatched batch rows.

    ``batch`` must carry every target column for the rows it inserts and at most
    one row per key.
    """
    keys = list(key)
    updates = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols]).withColumn("_hit", F.lit(True))
    joined = target.join(updates, keys, "left")
    updated = joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
            for c in target.columns
        ]
    )
    inserted = batch.join(target.select(*keys), keys, "left_anti").select(*target.columns)
    return updated.unionByName(inserted)


def update_where(df: DataFrame, key: Sequence[str], updates: DataFrame) -> DataFrame:
    """Rows whose key appears in ``updates`` take its other columns; all other rows stay."""
    keys = list(key)
    cols = [c for c in updates.columns if c not in keys]
    marked = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = df.join(marked.dropDuplicates(keys), keys, "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows not matching ``cond``; a row whose condition is unknown (null) stays."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def merge_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key found in either side; for feeds whose repeats are exact copies.

    The result is the same however the batch is split or how often it is
    merged, so re-running a merge after a stop adds nothing.
    """
    return target.unionByName(batch).dropDuplicates(list(key))
