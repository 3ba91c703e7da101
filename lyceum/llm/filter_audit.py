"""How quality filters interact: what each removes in every order in which they can be applied.

A document only matters through its mask, the set of filters that it fails.  In the lexicographic list of all orders,
those that begin alike stand together, so a mask is removed at one step by whole intervals of orders.  Its count is
added where an interval begins and taken off where it ends; a running sum along the list gives every order's totals.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

COUNTS = ("removed", "good_lost", "toxic_lost")
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Failures of one text that need no other: few words, few different words, many capitals, symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


@cache
def removal_intervals(filters: int) -> np.ndarray:
    """``mask, step, first, end`` of each interval of orders that remove a mask at a step; bit i stands for filter i."""
    found = []
    for step in range(filters):
        size = factorial(filters - step - 1)
        for place, start in enumerate(permutations(range(filters), step + 1)):
            passed, failed = sum(1 << f for f in start[:-1]), 1 << start[-1]
            found += [(m, step, place * size, (place + 1) * size) for m in range(1 << filters) if m & failed and not m & passed]
    return np.array(found)


def order_totals(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Documents removed, as ``[order, step, count]``, for ``counts[i]`` documents with ``masks[i]``."""
    by_mask = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    np.add.at(by_mask, masks, counts)
    mask, step, first, end = removal_intervals(filters).T
    change = np.zeros((factorial(filters) + 1, filters, counts.shape[1]), dtype=np.int64)
    np.add.at(change, (first, step), by_mask[mask])
    np.subtract.at(change, (end, step), by_mask[mask])
    return change.cumsum(axis=0)[:-1]


def audit_orders(failures: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, order of the filters ``names`` (one letter each) and step, zeros included.

    ``failures`` holds ``part``, ``mask`` (bit i set if the document fails filter i), ``good`` and ``toxic`` (booleans,
    null for unknown) of every document.  Counts per part and mask are made before anything is gathered, so a task
    sees at most ``2 ** len(names)`` rows of a part, however many documents it has.
    """
    n = len(names)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        masks = rows["mask"].to_numpy()
        removed = order_totals(masks, rows[["documents", "good", "toxic"]].to_numpy(), n)
        orders = np.array(list(permutations(range(n))))
        fails = np.array([rows["documents"][masks >> f & 1 == 1].sum() for f in range(n)])
        alone = np.array([rows["documents"][masks == 1 << f].sum() for f in range(n)])
        here = removed[:, :, 0]
        shapley = np.bincount(orders.ravel(), here.ravel(), n).astype(np.int64)
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (rows["documents"].sum() - here.cumsum(axis=1)).ravel(),
            "removed": here.ravel(),
            "redundant": (fails[orders] - here).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": removed[:, :, 1].ravel(),
            "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": shapley[orders].ravel(),
        })

    counted = failures.groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counted.groupBy("part").applyInPandas(audit, RESULT)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` of every document, for the filters A to E.

    E fails texts that a smaller ``doc_id`` has too; rows without an id come last, and rows that repeat the id as well
    as the text of a first one pass like it.  Null texts are empty, null sources the part ``''``.  A document is good or
    toxic if any of its rows in ``labels`` says so.  Whole texts are read once; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    rows = stored(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("own"), F.unhex(F.sha2(text, 256)).alias("same")
    ), "filter-masks")
    firsts = rows.groupBy("same").agg(F.min("doc_id").alias("first")).withColumnRenamed("same", "text_of_first")
    # Joining on the id as well spreads the copies of one text over all tasks.
    first = (F.col("same") == F.col("text_of_first")) & F.col("doc_id").eqNullSafe(F.col("first"))
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    copy = F.when(F.col("text_of_first").isNull(), 16).otherwise(0)
    return rows.join(firsts, first, "left").join(marked, "doc_id", "left").select(
        "part", (F.col("own") + copy).alias("mask"), "good", "toxic"
    )


def run_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders of the five filters, over all documents of each source."""
    return audit_orders(document_failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")), "ABCDE")
