"""Building a term's timetable as a set-based job.

Slots are the 42 cells of the week grid (7 days x 6 pairs).  Each group gets
its teacher from ``assign_group_teachers`` and two lessons.  A teacher's
lessons are numbered k = 0, 1, ... (two per group, groups in id order) and
lesson k goes to slot (k + offset(teacher)) mod 42, so a teacher never holds
two lessons in one slot, and neither does a group (its two lessons have
consecutive k).  A teacher with more than 21 groups cannot place the rest.
The lesson and placement frames are each read several times, so they are
checkpointed once to the shared checkpoint folder.
Within each slot, lessons and rooms are both ranked by capacity, largest
first, and paired by rank (only the top lessons, as many as there are rooms,
can get one); a group whose lesson finds no room at least as big as the group
is unplaced as a whole.  The number of rooms bounds the ranking in each slot.
The result obeys every clash and capacity rule; it is valid, not optimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.hashing import seeded_index
from lyceum.operators.merge import append_with_ids
from lyceum.operators.ordered import dense_ids
from lyceum.plans.changes import activate_first_version
from lyceum.plans.derive import assign_group_teachers, slot_of
from lyceum.plans.params import DEFAULT_AS_OF, DEFAULT_SEED
from lyceum.session import checkpoint_root
from lyceum.sources.storage import TableStore

SLOTS = 42
LESSONS_PER_GROUP = 2


@dataclass
class Timetable:
    lessons: DataFrame    # schedule_version_id, day_of_week, pair_no, group_id, teacher_id, course_id, classroom_id
    unplaced: DataFrame   # group_id, reason
    versions: DataFrame   # the version table with version 1 of the term active


def build_timetable(
    t, term: DataFrame, rooms: DataFrame, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF
) -> Timetable:
    """Timetable for the term in ``term`` (one row: academic_year, semester) using ``rooms``
    (classroom_id, capacity)."""
    versions = activate_first_version(t["schedule_version"], term, as_of)
    version = F.broadcast(
        versions.join(term, ["academic_year", "semester"]).where(F.col("version_no") == 1).select("schedule_version_id")
    )
    groups = t["study_group"].join(F.broadcast(term), ["academic_year", "semester"]).select("group_id", "course_id", "capacity")
    assigned, no_teacher = assign_group_teachers(groups, t["teacher_course"], seed)
    g = groups.join(assigned.select("group_id", "teacher_id"), "group_id")
    by_teacher = Window.partitionBy("teacher_id").orderBy("group_id")
    g = g.withColumn("_i", F.row_number().over(by_teacher) - 1).withColumn(
        "_offset", seeded_index(seed, F.lit(SLOTS), F.col("teacher_id"))
    )
    checkpoint_root(g.sparkSession)
    lessons = g.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_j")).withColumn(
        "_k", F.col("_i") * LESSONS_PER_GROUP + F.col("_j")
    ).checkpoint(eager=True)
    over_full = lessons.where(F.col("_i") * LESSONS_PER_GROUP + (LESSONS_PER_GROUP - 1) >= SLOTS).select("group_id").distinct()
    lessons = lessons.join(over_full, "group_id", "left_anti").withColumn(
        "_slot", F.pmod(F.col("_k") + F.col("_offset"), F.lit(SLOTS))
    )
    # Only as many lessons as there are rooms can be placed in a slot, so each slot keeps its top lessons by
    # capacity; with a literal bound Spark cuts every slot to that many rows on the map side (window group limit).
    n_rooms = rooms.count()
    in_slot = Window.partitionBy("_slot").orderBy(F.col("capacity").desc(), F.col("group_id"), F.col("_j"))
    ranked = lessons.withColumn("_rank", F.row_number().over(in_slot)).where(F.col("_rank") <= F.lit(n_rooms))
    room_rank = dense_ids(
        rooms.select("classroom_id", F.col("capacity").alias("_room_cap"), (-F.col("capacity")).alias("_size")),
        ["_size", "classroom_id"], "_rank",
    ).drop("_size")
    fitted = ranked.join(room_rank, "_rank").where(F.col("_room_cap") >= F.col("capacity"))
    fitted = fitted.checkpoint(eager=True)
    whole = fitted.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == LESSONS_PER_GROUP)
    no_room = lessons.select("group_id").distinct().join(whole, "group_id", "left_anti")
    kept = fitted.join(whole.select("group_id"), "group_id", "left_semi")
    day, pair = slot_of(F.col("_slot"))
    out = kept.crossJoin(version).select(
        "schedule_version_id", day.alias("day_of_week"), pair.alias("pair_no"), "group_id", "teacher_id", "course_id",
        "classroom_id",
    )
    unplaced = (
        no_teacher.select("group_id", F.lit("no_teacher").alias("reason"))
        .unionByName(over_full.select("group_id", F.lit("teacher_full").alias("reason")))
        .unionByName(no_room.select("group_id", F.lit("no_room").alias("reason")))
    )
    return Timetable(out, unplaced, versions)


def latest_group_term(study_group: DataFrame) -> DataFrame:
    """One-row frame: the most recent (academic_year, semester) with groups."""
    return study_group.select("academic_year", "semester").orderBy(
        F.col("academic_year").desc(), F.col("semester").desc()
    ).limit(1)


def rooms_in_use(schedule_item: DataFrame, study_group: DataFrame) -> DataFrame:
    """Classrooms seen in timetables, each with the largest group capacity it has hosted."""
    return (
        schedule_item.select("classroom_id", "group_id").join(study_group.select("group_id", "capacity"), "group_id")
        .groupBy("classroom_id").agg(F.max("capacity").alias("capacity"))
    )


LESSON_ORDER = ["schedule_version_id", "group_id", "day_of_week", "pair_no"]


def store_timetable(store: TableStore, term: DataFrame, rooms: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stores the term's active version, its lessons under new ids and the groups left out; returns the lessons."""
    made = build_timetable(store, term, rooms, seed)
    lessons = store.append("schedule_item", append_with_ids(store["schedule_item"], made.lessons, "schedule_item_id", LESSON_ORDER))
    store.replace("unplaced_groups", made.unplaced)
    store.replace("schedule_version", made.versions)
    return lessons.select(*made.lessons.columns)


def run_build_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "timetable")
    return store_timetable(store, latest_group_term(store["study_group"]), rooms_in_use(store["schedule_item"], store["study_group"]))
