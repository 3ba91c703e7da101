"""Hand-made edge cases for rounding, CSV scans and derivations (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_mean, half_up_rate
from lyceum.plans.scheduling import build_timetable
from lyceum.sources.csv import csv_scan, write_csv


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 32), (201, 20000), (1, 0), (2, 3), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(half_up_rate(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("3.13"), Decimal("1.01"), None, Decimal("66.67"), Decimal("12.50")]
    m = spark.createDataFrame([(201, 200), (-201, 200), (5, 0)], "s long, c long")
    assert [r[0] for r in m.select(half_up_mean(F.col("s"), F.col("c"))).collect()] == [Decimal("1.01"), Decimal("-1.01"), None]


def test_csv_scan_by_name(spark, tmp_path):
    # Made-up roster text: reordered header, an extra column, quotes, commas, tabs and a line break inside values.
    rows = [("Иванов, \"Ваня\"", "7", "x"), ("\tТаб\nстрока", None, ""), ("", "8.0", "y")]
    df = spark.createDataFrame(rows, "fio string, user_id string, extra string")
    path = str(tmp_path / "roster")
    write_csv(df, path)
    got = csv_scan(spark, path, ["user_id", "fio", "absent_col"]).collect()
    assert sorted((r.user_id or "", r.fio or "", r.absent_col) for r in got) == sorted(
        [("7", "Иванов, \"Ваня\"", None), ("", "\tТаб\nстрока", None), ("8.0", "", None)])


def _term_tables(spark, accounts, groups, enrolments, items, tc, courses=None):
    return {
        "account": spark.createDataFrame(accounts, "user_id long, role string"),
        "study_group": spark.createDataFrame(groups, "group_id long, academic_year smallint, semester smallint, capacity smallint, course_id long"),
        "student_group_enrollment": spark.createDataFrame(
            enrolments, "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz"),
        "schedule_version": spark.createDataFrame(
            [(1, 2024, 1, 1, True, dt.datetime(2024, 8, 1))],
            "schedule_version_id long, academic_year smallint, semester smallint, version_no smallint, is_active boolean, created_at timestamp_ntz"),
        "schedule_item": spark.createDataFrame(
            items, "schedule_item_id long, schedule_version_id long, day_of_week smallint, pair_no smallint, group_id long, teacher_id long, course_id long, classroom_id long"),
        "teacher_course": spark.createDataFrame(tc, "teacher_id long, course_id long, tuition_price decimal(10,2)"),
        "payment": spark.createDataFrame([], "payment_id long"),
        "course": spark.createDataFrame(courses or [(10,)], "course_id long"),
    }


def test_teacher_with_more_groups_than_the_week_holds(spark):
    groups = [(100 + i, 2024, 1, 5, 10) for i in range(23)]
    t = {
        "schedule_version": spark.createDataFrame(
            [], "schedule_version_id long, academic_year smallint, semester smallint, version_no smallint, is_active boolean, created_at timestamp_ntz"),
        "study_group": spark.createDataFrame(groups, "group_id long, academic_year smallint, semester smallint, capacity smallint, course_id long"),
        "teacher_course": spark.createDataFrame([(7, 10, Decimal("1.00"))], "teacher_id long, course_id long, tuition_price decimal(10,2)"),
    }
    rooms = spark.createDataFrame([(1, 30)], "classroom_id long, capacity smallint")
    term = spark.createDataFrame([(2024, 1)], "academic_year smallint, semester smallint")
    tt = build_timetable(t, term, rooms)
    placed = {r.group_id for r in tt.lessons.collect()}
    assert len(placed) == 21 and tt.lessons.count() == 42
    assert {r.reason for r in tt.unplaced.collect()} == {"teacher_full"} and tt.unplaced.count() == 2
    assert tt.lessons.select("day_of_week", "pair_no").distinct().count() == 42
