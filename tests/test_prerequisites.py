"""Graph jobs against recursive DuckDB queries and hand-made graphs."""

from __future__ import annotations

import pytest

from lyceum.operators import graph
from lyceum.plans import prerequisites as pq
from tests.oracle import assert_same, duck

CASES = [
    ("prereq_closure", pq.run_prereq_closure, pq.PREREQ_CLOSURE_SQL),
    ("prereq_cycles", pq.run_prereq_cycles, pq.PREREQ_CYCLES_SQL),
    ("prereq_depth", pq.run_prereq_depth, pq.PREREQ_DEPTH_SQL),
    ("program_course_components", pq.run_program_course_components, pq.PROGRAM_COURSE_COMPONENTS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def _courses(spark, prereqs, programs=None):
    rows = [(c, f"c{c}", "d", 10, p, [(g, i + 1) for i, g in enumerate((programs or {}).get(c, []))]) for c, p in prereqs.items()]
    return spark.createDataFrame(
        rows, "course_id long, name string, direction string, hours short, prereq_course_ids array<long>, "
        "programs array<struct<program_id:long,seq_no:short>>",
    )


def test_hand_made_graph(spark):
    # 1 -> 2 -> 3, 4 <-> 5 (cycle), 6 -> 4, 7 -> 7 (self), 8 -> 99 (not a course)
    course = _courses(spark, {1: [2], 2: [3], 3: None, 4: [5], 5: [4], 6: [4, 4], 7: [7], 8: [99]},
                      {1: [10], 2: [10, 11], 3: [11], 4: [12], 6: []})
    closure = {(r.course_id, r.required_course_id): r.depth for r in pq.prereq_closure(course).collect()}
    assert closure[(1, 3)] == 2 and closure[(4, 4)] == 2 and closure[(7, 7)] == 1 and closure[(8, 99)] == 1
    cycles = {r.course_id: (r.cycle_id, r.cycle_size) for r in pq.prereq_cycles(course).collect()}
    assert cycles == {4: (4, 2), 5: (4, 2), 7: (7, 1)}
    depth = {r.course_id: r.depth for r in pq.prereq_depth(course).collect()}
    assert depth == {1: 2, 2: 1, 3: 0, 4: None, 5: None, 6: None, 7: None, 8: 1}
    comps = {r.course_id: (r.component_id, r.component_size) for r in pq.program_course_components(course).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_closure_sends_no_pairs_through_the_driver(spark, monkeypatch):
    plans, cut = [], graph._cut

    def watched(df):
        done = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(graph, "_cut", watched)
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)], "src long, dst long")
    assert graph.transitive_closure(edges).count() == 15
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
