"""Timetables within the slots that teachers have declared, for every term at once.

Groups without lessons apply for a qualified teacher in rounds.  A teacher serves applicants in pairs of free slots, and
in each slot the largest groups get the largest free rooms.  What a group can't get in one round is free again in the
next, where it applies elsewhere.  In every round the largest applicant of a term gets its lessons, so the rounds end,
and they end only when no group is left that would still fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.hashing import seeded_hash
from lyceum.plans.params import DEFAULT_SEED
from lyceum.session import checkpoint_root
from lyceum.sources.storage import TableStore

TERM = ["academic_year", "semester"]
SLOT = ["day_of_week", "pair_no"]


@dataclass
class Draft:
    lessons: DataFrame   # academic_year, semester, group_id, course_id, teacher_id, day_of_week, pair_no, classroom_id
    left_out: DataFrame  # the study_group rows without lessons


def _apply(groups: DataFrame, qualified: DataFrame, free: DataFrame, rooms: DataFrame, seed: int, turn: int) -> DataFrame:
    """Lessons of the groups that get both of theirs in one round."""
    largest = rooms.groupBy(*TERM, *SLOT).agg(F.max("room_size").alias("largest"))
    slots = free.join(largest, [*TERM, *SLOT])
    # A group fits a teacher if the second best of the teacher's slots has a room for it.
    second = F.get(F.sort_array(F.collect_list("largest"), asc=False), 1).alias("second")
    teachers = slots.groupBy(*TERM, "teacher_id").agg(second).where("second is not null")

    # Teachers of a course stand in line by the size they can take, so those who fit a group are the first in line.
    line = Window.partitionBy(*TERM, "course_id").orderBy(F.desc("second"), "teacher_id")
    pool = teachers.join(qualified, "teacher_id").withColumn("place", F.row_number().over(line))
    kinds = groups.select(*TERM, "course_id", "capacity").distinct().join(pool, [*TERM, "course_id"]).where(
        "second >= capacity").groupBy(*TERM, "course_id", "capacity").agg(F.count("*").alias("fitting"))
    pick = 1 + F.pmod(seeded_hash(seed + turn, F.col("group_id")), F.col("fitting"))
    asked = groups.join(kinds, [*TERM, "course_id", "capacity"]).withColumn("place", pick.cast("int")).join(
        pool.select(*TERM, "course_id", "place", "teacher_id"), [*TERM, "course_id", "place"])
    first = [F.desc("capacity"), seeded_hash(seed, F.col("group_id")), F.col("group_id")]
    by_teacher = Window.partitionBy(*TERM, "teacher_id")
    asked = asked.select(*TERM, "group_id", "course_id", "capacity", "teacher_id",
                         (F.row_number().over(by_teacher.orderBy(*first)) - 1).alias("turn"), F.max("capacity").over(by_teacher).alias("most"))

    wanted = asked.select(*TERM, "teacher_id", "most").distinct()
    best = [F.desc(F.least("largest", "most")), seeded_hash(seed + turn, F.col("teacher_id"), *map(F.col, SLOT)), *map(F.col, SLOT)]
    pairs = slots.join(wanted, [*TERM, "teacher_id"]).withColumn(
        "turn", F.floor((F.row_number().over(by_teacher.orderBy(*best)) - 1) / 2)).drop("most")
    lessons = asked.join(pairs, [*TERM, "teacher_id", "turn"]).where("largest >= capacity")

    in_slot = Window.partitionBy(*TERM, *SLOT)
    ranked = lessons.withColumn("rank", F.row_number().over(in_slot.orderBy(*first)))
    doors = rooms.withColumn("rank", F.row_number().over(in_slot.orderBy(F.desc("room_size"), "classroom_id")))
    placed = ranked.join(doors, [*TERM, *SLOT, "rank"]).where("room_size >= capacity")
    both = F.count("*").over(Window.partitionBy("group_id"))
    return placed.withColumn("both", both).where("both = 2").select(*TERM, "group_id", "course_id", "teacher_id", *SLOT, "classroom_id")


def draft_timetables(
    study_group: DataFrame, teacher_course: DataFrame, teacher_workslot: DataFrame, classroom: DataFrame, seed: int = DEFAULT_SEED
) -> Draft:
    """Two lessons per group in different slots, both with one qualified teacher, or none.

    Teachers teach only in slots of theirs in ``teacher_workslot``; no slot of a term holds a teacher or a classroom
    twice, and rooms hold at least the group's capacity.  No group is left out that would still fit.
    """
    checkpoint_root(study_group.sparkSession)
    groups = study_group.select(*TERM, "group_id", "course_id", "capacity").dropDuplicates(["group_id"])
    qualified = teacher_course.select("teacher_id", "course_id").distinct()
    free = teacher_workslot.select(*TERM, "teacher_id", *SLOT).distinct()
    rooms = classroom.groupBy("classroom_id").agg(F.min("capacity").alias("room_size"))
    # A term has 42 slots at most, so this side stays small however many rooms there are.
    rooms = rooms.where("room_size is not null").crossJoin(F.broadcast(free.select(*TERM, *SLOT).distinct()))
    groups, qualified, free, rooms = (df.checkpoint(eager=True) for df in (groups, qualified, free, rooms))
    rounds = []
    while True:
        lessons = _apply(groups, qualified, free, rooms, seed, len(rounds)).checkpoint(eager=True)
        rounds.append(lessons)
        if lessons.isEmpty():
            break
        groups = groups.join(lessons, "group_id", "left_anti").checkpoint(eager=True)
        free = free.join(lessons, [*TERM, "teacher_id", *SLOT], "left_anti").checkpoint(eager=True)
        rooms = rooms.join(lessons, [*TERM, *SLOT, "classroom_id"], "left_anti").checkpoint(eager=True)
    return Draft(reduce(DataFrame.union, rounds), study_group.join(groups, "group_id", "left_semi"))


def run_timetable_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "timetable-drafts")
    draft = draft_timetables(store["study_group"], store["teacher_course"], store["teacher_workslot"], store["classroom"])
    store.replace("groups_without_lessons", draft.left_out)
    return store.replace("timetable_draft", draft.lessons)
