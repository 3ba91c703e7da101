"""Moves of students from overfull groups to groups of the same course and term with free places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.operators.merge import append_with_ids
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.session import checkpoint_root
from lyceum.sources.storage import TableStore

SIBLINGS = ["course_id", "academic_year", "semester"]
MOVE = ["student_id", "from_group_id", "to_group_id"]


def group_load(groups: DataFrame, seats: DataFrame) -> DataFrame:
    """Groups with ``surplus``, the students above capacity, and ``free`` places."""
    n = seats.groupBy("group_id").agg(F.count("*").alias("n"))
    over = F.coalesce("n", F.lit(0)) - F.col("capacity")
    return groups.join(n, "group_id", "left").withColumns({"surplus": F.greatest(over, F.lit(0)), "free": F.greatest(-over, F.lit(0))}).drop("n")


def _seats_by_number(load: DataFrame, seats: DataFrame) -> DataFrame:
    """Moves of students who are in one sibling group only, so that any free place suits them.

    Leaving students and free places are numbered within the course and term, and equal numbers meet.  Numbers start
    from totals per group, so no window holds more than one group's students or one term's groups.
    """
    alone = seats.groupBy("student_id", *SIBLINGS).agg(F.count("*").alias("n"), F.min("group_id").alias("group_id")).where("n = 1")
    leaving = alone.join(load.where("surplus > 0").select("group_id", "surplus"), "group_id")
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy("student_id"))
    leaving = leaving.withColumn("rank", rank).where("rank <= surplus")

    def starts(sizes: DataFrame) -> DataFrame:
        before = Window.partitionBy(*SIBLINGS).orderBy("group_id").rowsBetween(Window.unboundedPreceding, -1)
        return sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))

    counts = starts(leaving.groupBy("group_id", *SIBLINGS).agg(F.count("*").alias("size")))
    numbered = leaving.join(counts.select("group_id", "start"), "group_id").withColumn("number", F.col("start") + F.col("rank"))
    free = starts(load.where("free > 0").select("group_id", *SIBLINGS, F.col("free").alias("size")))
    places = free.select(F.col("group_id").alias("to_group_id"), *SIBLINGS, F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("size"))).alias("number"))
    return numbered.join(places, [*SIBLINGS, "number"]).select("student_id", F.col("group_id").alias("from_group_id"), "to_group_id")


def _seats_by_wish(load: DataFrame, seats: DataFrame, turn: int) -> DataFrame:
    """Moves of students who are in several sibling groups: each asks for one free group that they aren't in.

    If anyone can move at all, at least one of them does.
    """
    full = F.collect_list(F.when(F.col("surplus") > 0, F.col("group_id")))
    free = F.collect_list(F.when(F.col("free") > 0, F.col("group_id")))
    terms = load.groupBy(*SIBLINGS).agg(full.alias("full"), free.alias("open")).where("size(full) > 0 and size(open) > 0")
    mine = seats.join(terms, SIBLINGS).groupBy("student_id", *SIBLINGS).agg(
        F.collect_set("group_id").alias("mine"), F.first("full").alias("full"), F.first("open").alias("open"))
    wish = mine.select(
        "student_id", F.array_min(F.array_intersect("mine", "full")).alias("from_group_id"), F.array_sort(F.array_except("open", "mine")).alias("open")
    ).where("from_group_id is not null and size(open) > 0")
    wish = wish.withColumn("to_group_id", F.get("open", F.pmod(F.xxhash64("student_id", F.lit(turn)), F.size("open")).cast("int")))
    for group, limit in (("from_group_id", "surplus"), ("to_group_id", "free")):
        rank = F.row_number().over(Window.partitionBy(group).orderBy("student_id"))
        wish = wish.join(load.select(F.col("group_id").alias(group), limit), group).withColumn("rank", rank).where(F.col("rank") <= F.col(limit))
    return wish.select(*MOVE)


def rebalance_groups(study_group: DataFrame, enrollment: DataFrame) -> DataFrame:
    """``student_id, from_group_id, to_group_id``: moves after which no student of an overfull group could still move.

    A group never loses students below its capacity nor gains any above it.  Groups without a capacity, course or term,
    and enrolments in unknown groups, are left alone.
    """
    checkpoint_root(study_group.sparkSession)
    groups = study_group.select("group_id", *SIBLINGS, "capacity").dropna().dropDuplicates(["group_id"])
    seats = enrollment.where("end_at is null and student_id is not null").select("student_id", "group_id").distinct()
    seats = seats.join(groups.drop("capacity"), "group_id")
    # Only terms of a course with both overfull and free groups matter.
    terms = group_load(groups, seats).groupBy(*SIBLINGS).agg(F.sum("surplus").alias("s"), F.sum("free").alias("f")).where("s > 0 and f > 0").select(*SIBLINGS)
    terms = terms.checkpoint(eager=True)
    groups, seats = groups.join(terms, SIBLINGS, "left_semi").checkpoint(eager=True), seats.join(terms, SIBLINGS, "left_semi").checkpoint(eager=True)
    moves = _seats_by_number(group_load(groups, seats), seats).checkpoint(eager=True)
    made, turn = moves, 0
    while True:
        left = seats.join(made.select("student_id", F.col("from_group_id").alias("group_id")), ["student_id", "group_id"], "left_anti")
        came = made.select("student_id", F.col("to_group_id").alias("group_id")).join(groups.drop("capacity"), "group_id")
        seats = left.unionByName(came).checkpoint(eager=True)
        made = _seats_by_wish(group_load(groups, seats), seats, turn).checkpoint(eager=True)
        if made.isEmpty():
            return moves
        moves, turn = moves.union(made), turn + 1


def store_rebalanced_groups(store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closes the old enrolments of moved students and opens new ones; returns the moves.

    Groups that stay above capacity are stored as ``overfull_groups``.
    """
    enrollment = store["student_group_enrollment"]
    moves = store.replace("group_moves", rebalance_groups(store["study_group"], enrollment))
    moved = moves.select("student_id", F.col("from_group_id").alias("group_id"), F.lit(True).alias("moved"))
    end = F.when(F.col("moved") & F.col("end_at").isNull(), F.greatest("start_at", F.lit(as_of))).otherwise(F.col("end_at"))
    closed = enrollment.join(moved, ["student_id", "group_id"], "left").withColumn("end_at", end.cast(enrollment.schema["end_at"].dataType))
    opened = moves.select("student_id", F.col("to_group_id").alias("group_id"), F.lit(as_of).cast(enrollment.schema["start_at"].dataType).alias("start_at"),
                          F.lit(None).cast(enrollment.schema["end_at"].dataType).alias("end_at"))
    opened = append_with_ids(enrollment, opened, "enrollment_id", ["student_id", "group_id"])
    rows = store.replace("student_group_enrollment", closed.select(*enrollment.columns).unionByName(opened.select(*enrollment.columns)))
    seats = rows.where("end_at is null").select("student_id", "group_id").distinct()
    store.replace("overfull_groups", group_load(store["study_group"].select("group_id", "capacity").distinct(), seats).where("surplus > 0").select("group_id", "capacity", "surplus"))
    return moves


def run_rebalance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_rebalanced_groups(TableStore.fresh(spark, data_dir, "rebalanced-groups"))
