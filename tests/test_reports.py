"""Reports and their intermediates against DuckDB oracles."""

from __future__ import annotations

from collections import Counter

import pytest

from lyceum.plans import catalogue, learning, payments, reports, versions
from lyceum.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("latest_active_version", versions.run_latest_active_version, versions.LATEST_ACTIVE_VERSION_SQL),
    ("course_teacher_labels", catalogue.run_course_teacher_labels, catalogue.COURSE_TEACHER_LABELS_SQL),
    ("course_pairs_sharing_program", catalogue.run_course_pairs_sharing_program, catalogue.COURSE_PAIRS_SHARING_PROGRAM_SQL),
    ("student_last_course", learning.run_student_last_course, learning.STUDENT_LAST_COURSE_SQL),
    ("grade_status_flags", learning.run_grade_status_flags, learning.GRADE_STATUS_FLAGS_SQL),
    ("student_course_payments", payments.run_student_course_payments, payments.STUDENT_COURSE_PAYMENTS_SQL),
    ("dedupe_payments", payments.run_dedupe_payments, payments.DEDUPE_PAYMENTS_SQL),
    ("unpaid_enrollments", payments.run_unpaid_enrollments, payments.UNPAID_ENROLLMENTS_SQL),
    ("tuition_balance", payments.run_tuition_balance, payments.TUITION_BALANCE_SQL),
    ("refund_cancel_rates", payments.run_refund_cancel_rates, payments.REFUND_CANCEL_RATES_SQL),
    ("revenue_by_course_month", payments.run_revenue_by_course_month, payments.REVENUE_BY_COURSE_MONTH_SQL),
    ("cashier_activity", payments.run_cashier_activity, payments.CASHIER_ACTIVITY_SQL),
    ("teacher_revenue", payments.run_teacher_revenue, payments.TEACHER_REVENUE_SQL),
    ("course_outcomes", reports.run_course_outcomes, reports.COURSE_OUTCOMES_SQL),
    ("student_profile", reports.run_student_profile, reports.STUDENT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    df = run(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_teacher_reports_by_loops(spark, sf_small):
    """Both reports on the current timetable, recounted teacher by teacher."""
    t = {n: read_table(spark, sf_small, n).collect() for n in ("account", "course", "schedule_item", "schedule_ack", "study_group", "student_group_enrollment", "teacher_workslot")}
    now = versions.run_latest_active_version(spark, sf_small).first()
    term = (now.academic_year, now.semester)
    lessons = [x for x in t["schedule_item"] if x.schedule_version_id == now.schedule_version_id]
    groups = {g.group_id: g for g in t["study_group"] if (g.academic_year, g.semester) == term}
    names = {c.course_id: c.name for c in t["course"]}
    accepted = {a.teacher_id for a in t["schedule_ack"] if a.schedule_version_id == now.schedule_version_id and a.status != "REJECTED"}
    workload, open_ones = {}, {}
    for a in (a for a in t["account"] if a.role == "TEACHER"):
        own = [x for x in lessons if x.teacher_id == a.user_id]
        taught = {x.group_id for x in own} & set(groups)
        days = Counter(x.day_of_week for x in own)
        busiest, lightest = (min(days, key=lambda d: (sign * days[d], d), default=-1) for sign in (-1, 1))
        workload[a.user_id] = (
            len({x.course_id for x in own}), len({e.student_id for e in t["student_group_enrollment"] if e.end_at is None and e.group_id in taught}),
            len({w.day_of_week for w in t["teacher_workslot"] if w.teacher_id == a.user_id and (w.academic_year, w.semester) == term}),
            busiest, days[busiest], lightest, days[lightest], "Да" if any(g.curator_teacher_id == a.user_id for g in groups.values()) else "Нет",
        )
        if own and a.user_id not in accepted:
            courses = {x.course_id for x in own}
            open_ones[a.user_id] = (len(courses), ", ".join(sorted(names[c] for c in courses)), 100)
    assert {r.teacher_id: tuple(r)[3:] for r in reports.run_teacher_workload(spark, sf_small).collect()} == workload
    got = reports.run_unacknowledged_schedules(spark, sf_small).collect()
    assert {r.teacher_id: tuple(r)[3:] for r in got} == open_ones
    assert [r.teacher_id for r in got] == sorted(open_ones, key=lambda i: (-open_ones[i][0], i))


def test_reports_not_empty(spark, sf_mid):
    for run in (reports.run_course_outcomes, reports.run_teacher_workload, reports.run_student_profile,
                reports.run_unacknowledged_schedules):
        assert run(spark, sf_mid).limit(1).count() == 1


def test_cooccurrence_matrix_matches_pairs(spark, sf_small):
    wide = catalogue.run_course_cooccurrence(spark, sf_small).collect()
    pairs = {(r.row_course, r.col_course) for r in catalogue.run_course_pairs_sharing_program(spark, sf_small).collect()}
    cols = [c for c in wide[0].asDict() if c.startswith("c_")]
    ids = [int(c[2:]) for c in cols]
    assert ids == sorted(ids) and sorted(r.row_course for r in wide) == ids
    for r in wide:
        for c, i in zip(cols, ids):
            assert r[c] == (1 if (r.row_course, i) in pairs else 0)
        assert r[f"c_{r.row_course}"] == 0
    assert all((b, a) in pairs for a, b in pairs)


def test_cooccurrence_matrix_plan_does_not_grow_with_courses(spark):
    course = spark.createDataFrame([(c, [(c // 3,), (c % 2 + 100,)] if c else None) for c in range(40)], "course_id long, programs array<struct<program_id: long>>")
    few, many = (catalogue.course_cooccurrence(course, ids) for ids in ([7, 3, 8, 99], range(1, 40)))
    assert sorted(tuple(r) for r in few.collect()) == [(3, 0, 1, 0, 0), (7, 1, 0, 1, 0), (8, 0, 1, 0, 0)]
    wide = {r.row_course: tuple(r)[1:] for r in many.collect()}
    assert wide == {a: tuple(int(a != b and (a // 3 == b // 3 or a % 2 == b % 2)) for b in range(1, 40)) for a in range(1, 40)}
    lines = [df._jdf.queryExecution().optimizedPlan().toString().lower() for df in (few, many)]
    assert not any("pivot" in plan or "coalesce" in plan for plan in lines)
