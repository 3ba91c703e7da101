"""Timetable building: clash, capacity and qualification laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from lyceum.plans.integrity import check_schedule_conflicts
from lyceum.plans.scheduling import build_timetable, latest_group_term, rooms_in_use
from lyceum.sources.tables import Tables


def _laws(t, tt):
    lessons = tt.lessons.cache()
    assert lessons.count() > 0
    items = lessons.withColumn("schedule_item_id", F.monotonically_increasing_id())
    assert check_schedule_conflicts(items).count() == 0
    per_group = lessons.groupBy("group_id").count()
    assert per_group.where(F.col("count") != 2).count() == 0
    assert lessons.join(t["teacher_course"], ["teacher_id", "course_id"], "left_anti").count() == 0
    assert lessons.where(~F.col("day_of_week").between(1, 7) | ~F.col("pair_no").between(1, 6)).count() == 0
    assert lessons.join(tt.unplaced, "group_id", "left_semi").count() == 0
    return lessons


def test_laws_on_tables(spark, sf_mid):
    t = Tables(spark, sf_mid)
    term = latest_group_term(t["study_group"])
    rooms = rooms_in_use(t["schedule_item"], t["study_group"])
    tt = build_timetable(t, term, rooms)
    lessons = _laws(t, tt)
    cap = lessons.join(t["study_group"].select("group_id", "capacity"), "group_id").join(
        rooms.withColumnRenamed("capacity", "room_cap"), "classroom_id")
    assert cap.where(F.col("room_cap") < F.col("capacity")).count() == 0
    active = tt.versions.join(term, ["academic_year", "semester"]).where(F.col("is_active"))
    assert [r.version_no for r in active.collect()] == [1]
    assert lessons.select("schedule_version_id").distinct().count() == 1


def test_small_rooms_and_no_teacher(spark):
    sv = spark.createDataFrame([], "schedule_version_id long, academic_year smallint, semester smallint, version_no smallint, "
                                   "is_active boolean, created_at timestamp_ntz")
    groups = spark.createDataFrame(
        [(1, "g1", 2026, 1, 8, 10), (2, "g2", 2026, 1, 3, 10), (3, "g3", 2026, 1, 5, 11), (4, "g4", 2025, 1, 5, 10)],
        "group_id long, name string, academic_year smallint, semester smallint, capacity smallint, course_id long")
    tc = spark.createDataFrame([(7, 10, "100.00")], "teacher_id long, course_id long, tuition_price string").withColumn(
        "tuition_price", F.col("tuition_price").cast("decimal(10,2)"))
    t = {"schedule_version": sv, "study_group": groups, "teacher_course": tc}
    term = spark.createDataFrame([(2026, 1)], "academic_year smallint, semester smallint")
    rooms = spark.createDataFrame([(100, 4)], "classroom_id long, capacity smallint")
    tt = build_timetable(t, term, rooms)
    got = sorted((r.group_id, r.day_of_week, r.pair_no) for r in tt.lessons.collect())
    assert [g for g, _, _ in got] == [2, 2]
    reasons = {r.group_id: r.reason for r in tt.unplaced.collect()}
    assert reasons == {1: "no_room", 3: "no_teacher"}
    assert [r.schedule_version_id for r in tt.versions.collect()] == [1]
