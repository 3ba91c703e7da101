"""Table changes: oracle comparisons on the tables and hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lyceum.operators.merge import append_with_ids, delete_where, insert_ignore, merge_by_key, upsert
from lyceum.operators.ordered import dense_ids, in_ranges
from lyceum.plans import changes
from tests.oracle import assert_same, duck

CASES = [
    ("append_with_ids", changes.run_append_with_ids, changes.APPEND_WITH_IDS_SQL),
    ("insert_ignore", changes.run_insert_ignore, changes.INSERT_IGNORE_SQL),
    ("upsert_schedule_version", changes.run_upsert_schedule_version, changes.UPSERT_SCHEDULE_VERSION_SQL),
    ("update_where", changes.run_update_where, changes.UPDATE_WHERE_SQL),
    ("delete_where", changes.run_delete_where, changes.DELETE_WHERE_SQL),
    ("delete_restrict", changes.run_delete_restrict, changes.DELETE_RESTRICT_SQL),
    ("delete_cascade", changes.run_delete_cascade, changes.DELETE_CASCADE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_append_to_empty_target_starts_at_one(spark):
    target = spark.createDataFrame([], "id long, v string")
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    got = [(r.id, r.v) for r in append_with_ids(target, new, "id", ["v"]).orderBy("id").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("keys", [
    ["id * 7919 % 100003"],
    ["if(id = 0, 1000000000000000, id)"],
    ["7", "id * 7919 % 100003"],
    ["concat('certificate-', lpad(id, 8, '0'))"],
], ids=["spread", "one far-off id", "constant lead key", "common text prefix"])
def test_dense_ids_in_even_ranges(spark, keys):
    names = [f"k{i}" for i in range(len(keys))]
    df = spark.range(0, 5000).selectExpr(*[f"{k} AS {n}" for k, n in zip(keys, names)])
    largest = in_ranges(df, names, 20).groupBy("_ord_range").count().agg(F.max("count")).first()[0]
    assert largest < 1000
    got = dense_ids(df, names, "n", start=10, ranges=20).orderBy("n").collect()
    assert [r.n for r in got] == list(range(10, 5010))
    assert [tuple(r)[:-1] for r in got] == sorted(tuple(r)[:-1] for r in got)


def test_insert_ignore_batch_duplicates_and_rerun(spark):
    target = spark.createDataFrame([(1, "x")], "k long, v string")
    batch = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (None, "z")], "k long, v string")
    fresh = insert_ignore(target, batch, ["k"])
    assert sorted((r.k, r.v) for r in fresh.collect() if r.k is not None) == [(2, "y")]
    again = insert_ignore(target.unionByName(fresh), batch, ["k"])
    assert [tuple(r) for r in again.collect()] == [(None, "z")]  # a missing key is unlike any other


def test_upsert_updates_only_listed_columns(spark):
    target = spark.createDataFrame([(1, 2025, 1, False, "old")], "id long, y int, v int, a boolean, note string")
    batch = spark.createDataFrame([(9, 2025, 1, True, "new"), (10, 2026, 1, True, "ins")], "id long, y int, v int, a boolean, note string")
    got = sorted(tuple(r) for r in upsert(target, batch, ["y", "v"], ["a"]).collect())
    assert got == [(1, 2025, 1, True, "old"), (10, 2026, 1, True, "ins")]


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, "CANCELED"), (2, None), (3, "PAID")], "id long, status string")
    assert sorted(r.id for r in delete_where(df, F.col("status").isin("CANCELED")).collect()) == [2, 3]


def test_merge_is_order_free_and_idempotent(spark, sf_small):
    pay = spark.read.parquet(f"{sf_small}/payment.parquet")
    cut = F.col("paid_at") < F.lit(dt.datetime(2024, 1, 1))
    target, batch = pay.where(cut), pay.where(~cut)
    once = merge_by_key(target, batch, ["payment_id"])
    b1, b2 = batch.where(F.col("payment_id") % 2 == 0), batch.where(F.col("payment_id") % 2 == 1)
    pieces = merge_by_key(merge_by_key(target, b2, ["payment_id"]), b1, ["payment_id"])
    twice = merge_by_key(once, batch, ["payment_id"])
    want = sorted(tuple(r) for r in once.collect())
    for other in (pieces, twice):
        assert sorted(tuple(r) for r in other.collect()) == want
    assert len(want) == pay.select("payment_id").distinct().count()


def test_cascade_then_set_null(spark):
    versions = spark.createDataFrame([(1,), (2,)], "schedule_version_id long")
    items = spark.createDataFrame([(10, 1), (11, 2)], "schedule_item_id long, schedule_version_id long")
    acks = spark.createDataFrame([(1, 5, "SEEN")], "schedule_version_id long, teacher_id long, status string")
    t = {"schedule_version": versions, "schedule_item": items, "schedule_ack": acks}
    deleted, rest = changes.delete_cascade(t, spark.createDataFrame([(1,), (99,)], "schedule_version_id long"))
    assert sorted(tuple(r) for r in deleted.collect()) == [("schedule_ack", "1|5"), ("schedule_item", "10"), ("schedule_version", "1")]
    assert [r.schedule_item_id for r in rest["schedule_item"].collect()] == [11]
    exams = spark.createDataFrame([(100, 10), (101, 11), (102, None)], "entrance_exam_id long, schedule_item_id long")
    gone = items.join(rest["schedule_item"], "schedule_item_id", "left_anti")
    cleared = changes.delete_set_null(exams, "schedule_item_id", gone, "schedule_item_id")
    assert sorted((r.entrance_exam_id, r.schedule_item_id) for r in cleared.collect()) == [(100, None), (101, 11), (102, None)]


def test_version_delete_chain_and_refusal(spark):
    versions = spark.createDataFrame([(1,), (2,)], "schedule_version_id long")
    items = spark.createDataFrame([(10, 1), (11, 2)], "schedule_item_id long, schedule_version_id long")
    acks = spark.createDataFrame([(1, 5, "SEEN")], "schedule_version_id long, teacher_id long, status string")
    exams = spark.createDataFrame([(100, 10), (101, 11)], "entrance_exam_id long, schedule_item_id long")
    t = {"schedule_version": versions, "schedule_item": items, "schedule_ack": acks}
    _, rest = changes.delete_timetable_versions(t, spark.createDataFrame([(1,)], "schedule_version_id long"), exams)
    assert sorted((r.entrance_exam_id, r.schedule_item_id) for r in rest["entrance_exam"].collect()) == [(100, None), (101, 11)]
    blockers = spark.createDataFrame([("payment", "course_id", 1, 3)], "child_table string, child_column string, course_id long, n_rows long")
    with pytest.raises(changes.DeleteRefused):
        changes.refuse_if_blocked(blockers)
    changes.refuse_if_blocked(blockers.limit(0))
