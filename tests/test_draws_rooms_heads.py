"""Second marking, free rooms and headcounts: hand-made rows, SQL over the tables, and the plans' promises."""

from __future__ import annotations

from collections import Counter

import pytest

from lyceum.operators.sampling import sample_per_key
from lyceum.plans import free_rooms, headcount, marking
from tests.oracle import assert_same, duck

CASES = [
    (marking.run_second_marking, marking.SECOND_MARKING_SQL),
    (free_rooms.run_free_rooms, free_rooms.FREE_ROOMS_SQL),
    (headcount.run_student_headcount, headcount.STUDENT_HEADCOUNT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=["second_marking", "free_rooms", "student_headcount"])
def test_tables(spark, sf_small, sf_mid, run, sql):
    for folder in (sf_small, sf_mid):
        assert_same(run(spark, folder), duck(folder), sql)


def test_sample_is_fair_and_cut_before_the_shuffle(spark, capsys):
    df = spark.range(3000).selectExpr("id", "id % 3 AS k")
    drawn = Counter(r.id for seed in range(40) for r in sample_per_key(df.where("id < 30"), ["k"], 4, seed, "id").collect())
    assert sum(drawn.values()) == 40 * 12 and len(drawn) == 30 and max(drawn.values()) < 33
    one, other = (sorted(r.id for r in sample_per_key(x, ["k"], 5, 7, "id").collect()) for x in (df, df.repartition(7)))
    assert one == other and len(one) == 15
    sample_per_key(df, ["k"], 5, 7, "id").explain()
    plan = capsys.readouterr().out
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")


def test_second_examiners(spark):
    grades = spark.createDataFrame([(i, 1 + i % 2, "2024-05-01", c) for i in range(60) for c in (10 + i % 3,)],
                                   "grade_id long, examiner_teacher_id long, exam_date string, course_id long")
    teachers = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (1, 11)], "teacher_id long, course_id long")
    got = marking.draw_second_marking(grades, teachers, k=100).collect()
    allowed = {(10, 1): {2, 3}, (10, 2): {1, 3}, (11, 1): {None}, (11, 2): {1}, (12, 1): {None}, (12, 2): {None}}
    seen = {k: {r.second_examiner_id for r in got if (r.course_id, r.examiner_teacher_id) == k} for k in allowed}
    assert len(got) == 60 and seen == allowed


def test_free_rooms_by_hand(spark):
    versions = spark.createDataFrame([(1, 2025, 1, 1, True, None)], "schedule_version_id long, academic_year int, semester int, version_no int, is_active boolean, created_at timestamp")
    groups = spark.createDataFrame([(5, 2025, 1, 6), (6, 2025, 1, 20), (7, 2024, 1, 1)], "group_id long, academic_year int, semester int, capacity smallint")
    rooms = spark.createDataFrame([(1, 10), (2, 6), (3, 5), (4, 6), (5, None)], "classroom_id long, capacity smallint")
    lessons = spark.createDataFrame([(1, 2, 3, 2), (1, 2, 3, 2), (9, 1, 1, 1)], "schedule_version_id long, day_of_week smallint, pair_no smallint, classroom_id long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in free_rooms.free_rooms(versions, lessons, groups, rooms).collect()}
    assert len(got) == 84
    assert got[5, 1, 1] == (3, 2) and got[5, 2, 3] == (2, 4) and got[6, 2, 3] == (0, None)


def test_headcount_by_hand(spark):
    groups = spark.createDataFrame([(1, 7, 2024, 1), (2, 7, 2024, 2), (3, 8, 2025, 1)], "group_id long, course_id long, academic_year smallint, semester smallint")
    taken = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 2), (2, 2), (3, 99)], "student_id long, group_id long")
    got = {tuple(r)[:3]: r.students for r in headcount.student_headcount(groups, taken).collect()}
    assert got == {
        (7, 2024, 1): 1, (7, 2024, 2): 2, (8, 2025, 1): 1, (7, 2024, None): 2, (8, 2025, None): 1, (7, None, None): 2, (8, None, None): 1,
        (None, 2024, 1): 1, (None, 2024, 2): 2, (None, 2025, 1): 1, (None, 2024, None): 2, (None, 2025, None): 1, (None, None, None): 2,
    }
    assert headcount.student_headcount(groups, taken.limit(0)).isEmpty()
