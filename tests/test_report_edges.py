"""Hand-made edge cases for the reports (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lyceum.plans import reports

D = dt.datetime
RETAKE = "struct<retake_id:bigint,attempt_no:smallint,is_free:boolean,fee:decimal(10,2),pay_status:string,paid_at:timestamp_ntz,taken_at:timestamp_ntz,examiner_teacher_id:bigint>"


def _versions(spark, rows):
    return spark.createDataFrame(
        [(i, y, s, n, a, D(2020, 1, 1)) for i, y, s, n, a in rows],
        "schedule_version_id long, academic_year smallint, semester smallint, version_no smallint, is_active boolean, created_at timestamp_ntz",
    )


def _accounts(spark, rows):
    return spark.createDataFrame(rows, "user_id long, role string, fio string, qualification string, email string, phone string")


def _tables(spark, versions, groups, enrolments, grades, teacher_course, accounts, items=None, slots=None, courses=None):
    return {
        "schedule_version": _versions(spark, versions),
        "study_group": spark.createDataFrame(
            groups, "group_id long, academic_year smallint, semester smallint, course_id long, capacity smallint, curator_teacher_id long"),
        "student_group_enrollment": spark.createDataFrame(
            enrolments, "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz"),
        "exam_grade": spark.createDataFrame(
            [(g, s, c, 1, D(2024, 1, 1), v, p, None if not r else (g, 1, True, Decimal("0.00"), "NOT_REQUIRED", None, D(2024, 1, 2), 1))
             for g, s, c, v, p, r in grades],
            f"grade_id long, student_user_id long, course_id long, examiner_teacher_id long, exam_date timestamp_ntz, grade_value smallint, passed boolean, retake {RETAKE}"),
        "teacher_course": spark.createDataFrame(teacher_course, "teacher_id long, course_id long"),
        "account": _accounts(spark, accounts),
        "course": spark.createDataFrame(courses or [(10, "Алгебра"), (11, "Геометрия")], "course_id long, name string"),
        "schedule_item": spark.createDataFrame(
            items or [], "schedule_item_id long, schedule_version_id long, day_of_week smallint, pair_no smallint, group_id long, teacher_id long, course_id long, classroom_id long"),
        "teacher_workslot": spark.createDataFrame(
            slots or [], "workslot_id long, teacher_id long, academic_year smallint, semester smallint, day_of_week smallint, pair_no smallint"),
    }


def test_course_outcomes_edges(spark):
    versions = [(1, 2023, 1, 1, True), (2, 2023, 2, 1, True), (3, 2024, 1, 1, True)]
    groups = [(100, 2023, 1, 10, 10, None), (101, 2023, 1, 10, 10, None), (102, 2023, 1, 11, 10, None)]
    enrolments = [
        (1, 1, 100, D(2023, 9, 1), None),              # failed then passed
        (2, 2, 100, D(2023, 9, 1), None),              # failed only, with a retake
        (3, 3, 100, D(2023, 9, 1), None),              # never examined
        (4, 4, 100, D(2023, 9, 1), D(2023, 10, 1)),    # closed: not counted
        (5, 5, 102, D(2023, 9, 1), None),              # course without a qualified teacher
    ]
    grades = [(1, 1, 10, 40, False, False), (2, 1, 10, 80, True, False), (3, 2, 10, 30, False, True), (4, 4, 10, 90, True, False)]
    tc = [(7, 10), (8, 10)]
    accounts = [(7, "TEACHER", "Иванов И.", "Senior", None, None), (8, "TEACHER", "Иванов И.", "Senior", None, None)]
    t = _tables(spark, versions, groups, enrolments, grades, tc, accounts)
    assert reports.course_outcomes(t).count() == 0  # fewer than four active versions
    got = {r.course_id: r for r in reports.course_outcomes(t, offset=2).collect()}
    c10 = got[10]
    assert (c10.teachers, c10.enrolled_students, c10.groups_cnt) == ("Иванов И. (Senior)", 3, 2)
    assert (c10.passed_pct, c10.failed_pct, c10.retake_pct) == (Decimal("33.33"), Decimal("33.33"), Decimal("33.33"))
    assert got[11].teachers == "—" and got[11].passed_pct == Decimal("0.00")
    by_term = {r.course_id for r in reports.course_outcomes(t, term=(2023, 1)).collect()}
    assert by_term == {10, 11}


def test_teacher_workload_edges(spark):
    accounts = [(7, "TEACHER", "А", "Lead", None, None), (8, "TEACHER", "Б", "Junior", None, None), (9, "STUDENT", "В", None, None, None)]
    groups = [(100, 2024, 1, 10, 10, 7), (200, 2023, 2, 10, 10, 8)]
    enrolments = [(1, 9, 100, D(2024, 9, 1), None), (2, 10, 200, D(2024, 1, 1), None)]
    items = [
        (1, 5, 1, 1, 100, 7, 10, 1), (2, 5, 1, 2, 100, 7, 10, 1),   # day 1: two lessons
        (3, 5, 3, 1, 100, 7, 11, 1), (4, 5, 3, 2, 100, 7, 11, 1),   # day 3: two lessons (tie, lower day wins)
        (5, 5, 2, 1, 200, 7, 10, 1),                                # day 2: one lesson, group of another term
    ]
    slots = [(1, 7, 2024, 1, 1, 1), (2, 7, 2024, 1, 6, 1), (3, 7, 2023, 2, 4, 1)]
    t = _tables(spark, [(4, 2023, 2, 1, True), (5, 2024, 1, 1, True)], groups, enrolments, [], [], accounts, items, slots)
    got = {r.teacher_id: r for r in reports.teacher_workload(t).collect()}
    a = got[7]
    assert (a.courses_now, a.students, a.working_days) == (2, 1, 2)
    assert (a.busiest_day, a.busiest_day_lessons, a.least_loaded_day, a.least_loaded_day_lessons) == (1, 2, 2, 1)
    assert a.is_curator == "Да" and got[8].is_curator == "Нет"
    assert (got[8].courses_now, got[8].busiest_day, got[8].least_loaded_day) == (0, -1, -1)
    assert set(got) == {7, 8}
    t["schedule_version"] = t["schedule_version"].withColumn("is_active", F.lit(False))
    none = reports.teacher_workload(t).collect()
    assert all((r.courses_now, r.students, r.working_days, r.busiest_day, r.is_curator) == (0, 0, 0, -1, "Нет") for r in none)


def _payments(spark, rows):
    return spark.createDataFrame(
        [(i, s, 7, c, Decimal(p), D(2024, 1, 1), st, None) for i, s, c, p, st in rows],
        "payment_id long, student_id long, teacher_id long, course_id long, price decimal(10,2), paid_at timestamp_ntz, status string, accepted_by_staff_user_id long",
    )


def test_student_profile_edges(spark):
    accounts = [(1, "STUDENT", "Аня", None, "a@x", "1"), (2, "STUDENT", "Боря", None, None, None),
                (3, "STUDENT", "Вика", None, None, None), (7, "TEACHER", "Т", "Lead", None, None)]
    versions = [(1, 2024, 1, 1, False), (2, 2024, 1, 2, True)]
    groups = [(100, 2024, 1, 10, 10, None), (101, 2024, 1, 11, 10, None)]
    enrolments = [(1, 1, 100, D(2024, 9, 1), D(2024, 12, 1)), (2, 1, 101, D(2024, 9, 1), None), (3, 3, 100, D(2024, 9, 1), None)]
    items = [(1, 1, 5, 6, 100, 7, 10, 1),   # a later slot, but in the older version
             (2, 2, 1, 1, 100, 7, 10, 1), (3, 2, 1, 1, 101, 7, 11, 1)]   # tie in version 2 at (1, 1): course 11 wins
    grades = [(1, 1, 10, 70, True, False), (2, 1, 12, 50, False, False), (3, 3, 10, 55, False, False)]
    t = _tables(spark, versions, groups, enrolments, grades, [], accounts, items,
                courses=[(10, "Алгебра"), (11, "Геометрия"), (12, "Химия")])
    t["payment"] = _payments(spark, [
        (1, 1, 10, "100.00", "PAID"), (1, 1, 10, "100.00", "PAID"),   # redelivered copy
        (2, 1, 10, "50.00", "PAID"),                                  # course paid twice
        (3, 1, 11, "80.00", "REFUND"), (4, 1, 11, "80.00", "PAID"),   # refund then repayment
        (5, 3, 10, "30.00", "CANCELED"),
    ])
    got = {r.student_id: r for r in reports.student_profile(t).collect()}
    a = got[1]
    assert a.last_course == "Геометрия"
    assert (a.bought_courses, a.total_paid, a.all_paid) == (2, Decimal("230.00"), "Нет")
    assert (a.completion_pct, a.avg_grade, a.has_unfinished) == (Decimal("50.00"), Decimal("60.00"), "Да")
    b = got[2]
    assert (b.last_course, b.bought_courses, b.total_paid, b.all_paid, b.completion_pct, b.avg_grade, b.has_unfinished) == (
        None, 0, Decimal("0.00"), "Да", Decimal("0.00"), None, "Нет")
    c = got[3]
    assert (c.last_course, c.bought_courses, c.all_paid, c.has_unfinished) == ("Алгебра", 0, "Нет", "Нет")


def test_unacknowledged_edges(spark):
    accounts = [(t, "TEACHER", f"T{t}", "Middle", None, None) for t in (1, 2, 3, 4, 5)]
    versions = [(1, 2024, 1, 1, True), (2, 2024, 2, 1, True)]
    items = [(i, 2, 1, i, 100, t, c, 1) for i, (t, c) in enumerate([(1, 10), (1, 11), (2, 10), (3, 10), (4, 10), (5, 10), (5, 99)], 1)]
    t = _tables(spark, versions, [], [], [], [], accounts, items)
    t["schedule_ack"] = spark.createDataFrame(
        [(2, 2, "SEEN"), (2, 3, "APPROVED"), (2, 4, "REJECTED"), (1, 5, "APPROVED")],
        "schedule_version_id long, teacher_id long, status string")
    rows = [(r.teacher_id, r.not_ack_cnt, r.courses, r.not_ack_pct) for r in reports.unacknowledged_schedules(t).collect()]
    assert rows == [(1, 2, "Алгебра, Геометрия", Decimal("100.00")), (4, 1, "Алгебра", Decimal("100.00")),
                    (5, 1, "Алгебра", Decimal("50.00"))]
