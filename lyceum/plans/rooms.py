"""Moving double-booked and cramped lessons to other rooms of the same slot.

Rooms are numbered 1, 2, ... by capacity, so the rooms that fit a group are
those from some number on.  In a slot, lessons that must move are taken by
rising need, and each gets the first free room after the one before it that
fits: among free rooms counted from 0, lesson i gets number i + max(need_j - j)
over j <= i, where need_j counts the free rooms too small for lesson j.  Both
that maximum and the way from a free room's number to its room are windows over
the slot's lessons, so free rooms are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.operators.ordered import dense_ids
from lyceum.sources.storage import TableStore

SLOT = ["schedule_version_id", "day_of_week", "pair_no"]


def _taken_below(value: str, out: str) -> Column:
    """Taken rooms of the slot whose ``value`` is below the row's."""
    below = Window.partitionBy(*SLOT).orderBy(value).rangeBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.col("_keeps").cast("long")).over(below), F.lit(0)).alias(out)


def repair_room_bookings(schedule_item: DataFrame, study_group: DataFrame, classroom: DataFrame) -> DataFrame:
    """Every lesson with its old and new room (null where no fitting room is left) and whether it moved.

    A lesson keeps its room if it fits and no earlier lesson that fits holds it.
    """
    rooms = dense_ids(classroom.select("classroom_id", "capacity"), ["capacity", "classroom_id"], "_room_no")
    # One row per capacity, a smallint, however many rooms and groups there are.
    sizes = study_group.select("capacity").unionByName(rooms.select("capacity")).distinct()
    per_size = sizes.join(rooms.groupBy("capacity").agg(F.count(F.lit(1)).alias("_n")), "capacity", "left")
    smaller = F.sum("_n").over(Window.orderBy("capacity").rowsBetween(Window.unboundedPreceding, -1))
    first_fit = per_size.select("capacity", (F.coalesce(smaller, F.lit(0)) + 1).alias("_first_fit"))
    n_rooms = rooms.agg(F.count(F.lit(1)).alias("_rooms"))
    needs = study_group.select("group_id", "capacity").join(F.broadcast(first_fit), "capacity").select("group_id", "_first_fit")

    fits = F.coalesce(F.col("_room_no") >= F.col("_first_fit"), F.lit(False))
    holders = Window.partitionBy(*SLOT, "classroom_id", "_fits").orderBy("schedule_item_id")
    lessons = (
        schedule_item.select("schedule_item_id", *SLOT, "group_id", "classroom_id")
        .join(needs, "group_id", "left").join(rooms.select("classroom_id", "_room_no"), "classroom_id", "left")
        .withColumn("_first_fit", F.coalesce("_first_fit", F.lit(1)))
        .withColumn("_fits", fits)
        .withColumn("_keeps", F.col("_fits") & (F.row_number().over(holders) == 1))
    )
    in_slot = Window.partitionBy(*SLOT)
    by_number = Window.partitionBy(*SLOT, "_keeps")
    placed = (
        lessons.withColumn("_at", F.when(F.col("_keeps"), F.col("_room_no")).otherwise(F.col("_first_fit")))
        .select("*", _taken_below("_at", "_taken"), F.count_if("_keeps").over(in_slot).alias("_all_taken"))
        .withColumn("_i", F.row_number().over(by_number.orderBy("_at", "schedule_item_id")).cast("long") - 1)
        .withColumn("_slack", F.max(F.col("_at") - 1 - F.col("_taken") - F.col("_i")).over(by_number.orderBy("_i")))
        .withColumn("_free_no", F.col("_i") + F.col("_slack"))
        # The k-th free room lies behind as many taken rooms as have at most k free rooms before them.
        .withColumn("_at", F.when(F.col("_keeps"), F.col("_room_no") - 1 - F.col("_i")).otherwise(F.col("_free_no")))
    )
    behind = Window.partitionBy(*SLOT).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    chosen = (
        placed.withColumn("_behind", F.coalesce(F.sum(F.col("_keeps").cast("long")).over(behind), F.lit(0)))
        .crossJoin(F.broadcast(n_rooms))
        .withColumn("_new_no", F.when(F.col("_keeps"), F.col("_room_no")).when(
            F.col("_free_no") < F.col("_rooms") - F.col("_all_taken"), F.col("_free_no") + 1 + F.col("_behind")))
    )
    new = rooms.select(F.col("_room_no").alias("_new_no"), F.col("classroom_id").alias("new_classroom_id"))
    return chosen.join(new, "_new_no", "left").select(
        "schedule_item_id", "classroom_id", "new_classroom_id", (~F.col("_keeps")).alias("moved"))


def store_room_repairs(store: TableStore) -> DataFrame:
    """Stores the lessons in their new rooms and the lessons left without one; returns all room changes.

    A lesson without a free fitting room keeps its old entry in the table.
    """
    items = store["schedule_item"]
    repairs = store.replace("room_repairs", repair_room_bookings(items, store["study_group"], store["classroom"]))
    store.replace("lessons_without_room", repairs.where(F.col("new_classroom_id").isNull()).select("schedule_item_id", "classroom_id"))
    moved = repairs.where(F.col("moved")).select("schedule_item_id", "new_classroom_id")
    store.replace("schedule_item", items.join(moved, "schedule_item_id", "left").withColumn(
        "classroom_id", F.coalesce("new_classroom_id", "classroom_id")).select(*items.columns))
    return repairs


def run_repair_room_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_room_repairs(TableStore.fresh(spark, data_dir, "room-repairs"))
