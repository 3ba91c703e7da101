"""Enrolment, grade and timetable views against DuckDB oracles."""

from __future__ import annotations

import pytest

from lyceum.plans import enrolment, grades, timetable
from tests.oracle import assert_same, duck

CASES = [
    ("enrollment_trend", enrolment.run_enrollment_trend, enrolment.ENROLLMENT_TREND_SQL),
    ("course_funnel", enrolment.run_course_funnel, enrolment.COURSE_FUNNEL_SQL),
    ("group_fill_rate", enrolment.run_group_fill_rate, enrolment.GROUP_FILL_RATE_SQL),
    ("retake_success_rate", grades.run_retake_success_rate, grades.RETAKE_SUCCESS_RATE_SQL),
    ("examiner_load", grades.run_examiner_load, grades.EXAMINER_LOAD_SQL),
    ("late_grade_report", grades.run_late_grade_report, grades.LATE_GRADE_REPORT_SQL),
    ("prereq_order_violations", grades.run_prereq_order_violations, grades.PREREQ_ORDER_VIOLATIONS_SQL),
    ("teacher_term_history", timetable.run_teacher_term_history, timetable.TEACHER_TERM_HISTORY_SQL),
    ("workslot_utilisation", timetable.run_workslot_utilisation, timetable.WORKSLOT_UTILISATION_SQL),
    ("schedule_version_diff", timetable.run_schedule_version_diff, timetable.SCHEDULE_VERSION_DIFF_SQL),
    ("room_utilisation", timetable.run_room_utilisation, timetable.ROOM_UTILISATION_SQL),
    ("overlapping_enrollments", enrolment.run_overlapping_enrollments, enrolment.OVERLAPPING_ENROLLMENTS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_late_grades_found(spark, sf_mid):
    assert grades.run_late_grade_report(spark, sf_mid).limit(1).count() == 1


def test_overlap_sweep_by_hand(spark):
    import datetime as dt

    d = dt.datetime
    rows = [(1, 7, 10, d(2024, 1, 1), d(2024, 6, 1)), (2, 7, 11, d(2024, 3, 1), d(2024, 4, 1)),
            (3, 7, 12, d(2024, 6, 1), None), (4, 7, 13, d(2024, 7, 1), d(2024, 8, 1)),
            (5, 8, 10, d(2024, 5, 1), d(2024, 4, 1)), (6, 8, 11, d(2024, 4, 15), None)]
    enr = spark.createDataFrame(rows, "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    got = {r.enrollment_id: (r.covering_enrollment_id, r.covering_end_at) for r in enrolment.overlapping_enrollments(enr).collect()}
    assert got == {2: (1, d(2024, 6, 1)), 4: (3, None)}
