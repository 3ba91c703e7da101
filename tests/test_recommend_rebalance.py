"""Course recommendations against SQL and by hand; group moves by their laws."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lyceum.plans import rebalance, recommendations
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_recommendations_match_sql(spark, sf_small, sf_mid):
    for folder in (sf_small, sf_mid):
        assert_same(recommendations.run_recommend_courses(spark, folder), duck(folder), recommendations.RECOMMEND_COURSES_SQL)


def test_recommendations_by_hand(spark):
    course = spark.createDataFrame([(1, None), (2, []), (3, [1]), (4, [1, 2]), (5, None)], "course_id long, prereq_course_ids array<long>")
    groups = spark.createDataFrame([(10 * c, c) for c in range(1, 6)], "group_id long, course_id long")
    taken = [(1, 10), (1, 10), (2, 10), (2, 20), (3, 10), (3, 20), (3, 30), (3, 40), (4, 50), (5, 99), (None, 10)]
    enrollment = spark.createDataFrame(taken, "student_id long, group_id long")
    grades = spark.createDataFrame([(1, 1, True), (2, 1, True), (2, 2, False)], "student_user_id long, course_id long, passed boolean")
    got = {tuple(r)[:3]: r.score for r in recommendations.recommend_courses(course, groups, enrollment, grades).collect()}
    assert got == {(1, 1, 2): pytest.approx(2 / 3), (1, 2, 3): pytest.approx(1 / 3), (2, 1, 3): pytest.approx(1 / 3 + 1 / 2)}


@pytest.mark.parametrize("popular", [0, 8, 1024])
def test_best_courses_against_all_scores(monkeypatch, popular):
    """Students with few, some or only popular courses, and offers in several batches."""
    monkeypatch.setattr(recommendations, "POPULAR", popular)
    monkeypatch.setattr(recommendations, "STEP", 50)
    rng = np.random.default_rng(popular)
    taken = [sorted({1, *rng.integers(1, 40, rng.integers(0, 6))} if i % 3 else {*rng.integers(1, 40, 2)}) for i in range(90)]
    both = Counter((int(a), int(b)) for t in taken for a in t for b in t)
    students = pa.table({"id": range(90), "courses": [[int(a) for a in t] for t in taken], "counts": [[both[int(a), int(a)] for a in t] for t in taken]})
    offers = [[(a, n) for (a, b), n in sorted(both.items()) if b == c != a] for c in range(1, 40)]
    offers = pa.table({"id": range(1, 40), "courses": [[a for a, _ in o] for o in offers], "counts": [[n for _, n in o] for o in offers]})
    best_id, best = recommendations.best_courses(students, iter(offers.to_batches(16)), 5)
    for t, found, scores in zip(taken, best_id, best):
        want = {b: sum(both[int(a), b] / both[int(a), int(a)] for a in t) for b in range(1, 40) if b not in t}
        want = sorted((-round(x, 10), b) for b, x in want.items() if x)[:5]
        assert [(-round(x, 10), b) for b, x in zip(found.tolist(), scores.tolist()) if x > 0] == want


def shuffled_rows(plan) -> int:
    """Rows written by all shuffles of an executed plan."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_recommendations_shuffle_no_scores_of_all_courses(spark):
    rng = random.Random(3)
    course = spark.createDataFrame([(c, None) for c in range(300)], "course_id long, prereq_course_ids array<long>")
    groups = spark.createDataFrame([(c, c) for c in range(300)], "group_id long, course_id long")
    enrollment = spark.createDataFrame([(s, g) for s in range(2000) for g in (0, rng.randrange(300), rng.randrange(300))], "student_id long, group_id long")
    grades = spark.createDataFrame([], "student_user_id long, course_id long, passed boolean")
    best = recommendations.recommend_courses(course, groups, enrollment, grades)
    assert len(best.collect()) == 2000 * 5
    assert shuffled_rows(best._jdf.queryExecution().executedPlan()) < 2000 * 300 / 4


def check_moves(groups, seats, moves):
    """``groups``: id -> (siblings, capacity); ``seats``: open (student, group) pairs."""
    seats = {(s, g) for s, g in seats if g in groups}
    before, after = Counter(g for _, g in seats), set(seats)
    assert len({(s, a) for s, a, _ in moves}) == len({(s, b) for s, _, b in moves}) == len(moves)
    for s, a, b in moves:
        assert groups[a][0] == groups[b][0] and (s, a) in seats and (s, b) not in seats
        after = after - {(s, a)} | {(s, b)}
    now, siblings = Counter(g for _, g in after), defaultdict(list)
    for g, (key, _) in groups.items():
        siblings[key].append(g)
    for g in {a for _, a, _ in moves}:
        assert before[g] > groups[g][1] <= now[g]
    assert all(now[g] <= groups[g][1] for g in {b for _, _, b in moves})
    for s, g in after:
        if now[g] > groups[g][1]:
            assert not [b for b in siblings[groups[g][0]] if now[b] < groups[b][1] and (s, b) not in after]


def test_random_groups(spark):
    rng = random.Random(5)
    groups = {g: ((g % 6, 2025, 1), rng.choice([0, 2, 5, 9])) for g in range(40)}
    seats = [(s, g) for s in range(90) for g in rng.sample(range(44), rng.choice([1, 2, 6])) if g % 5]
    table = spark.createDataFrame([(g, *key, c) for g, (key, c) in groups.items()], "group_id long, course_id long, academic_year int, semester int, capacity int")
    rows = spark.createDataFrame([(s, g, None) for s, g in seats + seats[:9]], "student_id long, group_id long, end_at timestamp")
    moves = [tuple(r) for r in rebalance.rebalance_groups(table, rows).collect()]
    assert len(moves) > 20
    check_moves(groups, seats, moves)
    assert rebalance.rebalance_groups(table, rows.limit(0)).isEmpty()


def test_stored_moves(spark, sf_mid):
    store = TableStore.fresh(spark, sf_mid, "rebalance-test")
    moves = [tuple(r) for r in rebalance.store_rebalanced_groups(store).collect()]
    groups = {r.group_id: ((r.course_id, r.academic_year, r.semester), r.capacity) for r in store["study_group"].collect()}
    old, new = read_table(spark, sf_mid, "student_group_enrollment"), store["student_group_enrollment"]
    check_moves(groups, [(r.student_id, r.group_id) for r in old.where("end_at is null").collect()], moves)
    assert new.count() == old.count() + len(moves) and new.select("enrollment_id").distinct().count() == new.count()
    assert new.where("end_at < start_at").count() == old.where("end_at < start_at").count()
    assert rebalance.store_rebalanced_groups(store).isEmpty()
