"""Rooms for an extra lesson in the current timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.plans.versions import latest_active_version
from lyceum.sources.tables import read_table

SLOT = ["day_of_week", "pair_no"]


def free_rooms(schedule_version: DataFrame, schedule_item: DataFrame, study_group: DataFrame, classroom: DataFrame) -> DataFrame:
    """Per group of the current term and slot of the week: how many free rooms hold the group, and the smallest.

    Rooms are counted per slot and size, and running totals from the largest size down answer for each group size that
    occurs.  So no group is ever paired with single rooms.
    """
    version = F.broadcast(latest_active_version(schedule_version).select("schedule_version_id", "academic_year", "semester"))
    groups = study_group.join(version, ["academic_year", "semester"]).select("group_id", "capacity")
    week = F.array(*(F.struct(F.lit(d).cast("smallint").alias("day_of_week"), F.lit(p).cast("smallint").alias("pair_no")) for d in range(1, 8) for p in range(1, 7)))
    taken = schedule_item.join(version, "schedule_version_id").select(*SLOT, "classroom_id").distinct()
    rooms = classroom.where("capacity is not null").select("classroom_id", "capacity", F.explode(week).alias("slot")).select(
        "classroom_id", "capacity", "slot.*").join(taken, [*SLOT, "classroom_id"], "left_anti")
    sizes = rooms.groupBy(*SLOT, "capacity").agg(F.countDistinct("classroom_id").alias("rooms"), F.min("classroom_id").alias("room"))

    asked = groups.select("capacity").distinct().select(F.explode(week).alias("slot"), "capacity").select(
        "slot.*", "capacity", F.lit(None).cast("long").alias("rooms"), F.lit(None).cast("long").alias("room"))
    down = Window.partitionBy(*SLOT).orderBy(F.desc("capacity")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sizes.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumns({
        "free_rooms": F.coalesce(F.sum("rooms").over(down), F.lit(0)),
        "smallest": F.min(F.when(F.col("room").isNotNull(), F.struct("capacity", "room"))).over(down),
    }).where("asked").select(*SLOT, "capacity", "free_rooms", F.col("smallest.room").alias("smallest_room_id"))
    return groups.join(totals, "capacity").select("group_id", *SLOT, "free_rooms", "smallest_room_id")


def run_free_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_rooms(*(read_table(spark, data_dir, n) for n in ("schedule_version", "schedule_item", "study_group", "classroom")))


FREE_ROOMS_SQL = """
WITH v AS (
  SELECT * FROM schedule_version WHERE is_active
  ORDER BY academic_year DESC, semester DESC, version_no DESC, schedule_version_id DESC LIMIT 1
),
slots AS (
  SELECT CAST(d.d AS SMALLINT) AS day_of_week, CAST(p.p AS SMALLINT) AS pair_no FROM range(1, 8) d(d), range(1, 7) p(p)
),
free AS (
  SELECT s.*, r.classroom_id, r.capacity FROM slots s, classroom r
  WHERE NOT EXISTS (SELECT 1 FROM schedule_item i JOIN v USING (schedule_version_id)
                    WHERE i.day_of_week = s.day_of_week AND i.pair_no = s.pair_no AND i.classroom_id = r.classroom_id)
)
SELECT g.group_id, s.day_of_week, s.pair_no, COUNT(f.classroom_id) AS free_rooms,
       arg_min(f.classroom_id, (f.capacity, f.classroom_id)) AS smallest_room_id
FROM study_group g JOIN v USING (academic_year, semester) CROSS JOIN slots s
LEFT JOIN free f ON f.day_of_week = s.day_of_week AND f.pair_no = s.pair_no AND f.capacity >= g.capacity
GROUP BY 1, 2, 3
"""
