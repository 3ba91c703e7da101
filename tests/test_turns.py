"""Inserts in turn against a loop over the rows, and merged timetables."""

from __future__ import annotations

import random

import pytest

from lyceum.operators.merge import insert_ignore
from lyceum.operators.turns import accept_in_turn
from lyceum.plans.timetable_merge import merge_timetable_versions, store_merged_versions
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import Tables


def _in_a_loop(rows, keys, target=()):
    """Ids of the accepted rows; ``rows`` are in order."""
    taken = {(i, tuple(r[k] for k in key)) for r in target for i, key in enumerate(keys)}
    accepted = set()
    for row in rows:
        claims = {(i, v) for i, key in enumerate(keys) if None not in (v := tuple(row[k] for k in key))}
        if not claims & taken:
            taken |= claims
            accepted.add(row["id"])
    return accepted


@pytest.mark.parametrize("seed,keys", [(1, [["a", "b"], ["c"]]), (2, [["a"], ["b"], ["c", "a"]]), (3, [["b", "c"]])])
def test_equals_a_loop(spark, seed, keys):
    rng = random.Random(seed)
    rows = [{"id": i, **{c: rng.choice([None, *range(9)]) for c in "abc"}} for i in range(120)]
    target = [{"id": -1, "a": 1, "b": 2, "c": 3}, {"id": -2, "a": None, "b": 4, "c": 5}]
    schema = "id long, a int, b int, c int"
    batch = spark.createDataFrame(rows, schema).repartition(5)
    for given in ([], target):
        got = accept_in_turn(batch, keys, ["id"], spark.createDataFrame(given, schema) if given else None).collect()
        assert len(got) == len(rows) and {r.id for r in got if r.accepted} == _in_a_loop(rows, keys, given)
    assert accept_in_turn(batch.limit(0), keys, ["id"]).isEmpty()


def test_null_keys_never_collide(spark):
    batch = spark.createDataFrame([(1, None), (1, None), (1, 2), (1, 2), (3, 3)], "a int, b int")
    target = spark.createDataFrame([(3, 3), (1, None)], "a int, b int")
    got = sorted((str(r.a), str(r.b)) for r in insert_ignore(target, batch, ["a", "b"]).collect())
    assert got == [("1", "2"), ("1", "None"), ("1", "None")]


def test_merged_timetable(spark, sf_small):
    t = Tables(spark, sf_small)
    versions = {v.schedule_version_id: v for v in t["schedule_version"].collect()}
    rows = [r.asDict() | {"id": r.schedule_item_id, "term": (v.academic_year, v.semester), "age": -v.version_no}
            for r in t["schedule_item"].collect() if (v := versions.get(r.schedule_version_id))]
    rows.sort(key=lambda r: (r["age"], r["id"]))
    slot = ["term", "day_of_week", "pair_no"]
    want = _in_a_loop(rows, [[*slot, c] for c in ("group_id", "teacher_id", "classroom_id")])
    got = merge_timetable_versions(t["schedule_version"], t["schedule_item"]).collect()
    assert len(got) == len(rows) and {r.schedule_item_id for r in got if r.accepted} == want

    store = TableStore.fresh(spark, sf_small, "merge-test")
    store_merged_versions(store)
    new = store["schedule_version"].join(t["schedule_version"], "schedule_version_id", "left_anti")
    assert new.count() == len({r["term"] for r in rows}) and new.where("is_active").isEmpty()
    assert store["schedule_item"].join(new, "schedule_version_id", "left_semi").count() == len(want)
