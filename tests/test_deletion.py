"""Deletes along references: chains, cycles, refusals and the centre's own tables."""

from __future__ import annotations

from lyceum.operators.references import CASCADE, CLEAR, Reference, delete_rows, preview_deletes
from lyceum.plans import deletion
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import Tables
from tests.oracle import assert_same, duck

IDS = {"a": "a_id", "b": "b_id", "c": "c_id"}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _asked(spark, *rows):
    return spark.createDataFrame(rows, "table_name string, row_id long")


def test_chain_of_three_tables(spark):
    """a <- b <- c go together; d blocks c rows but not if it goes itself, and e loses its link to b."""
    t = {
        "a": spark.createDataFrame([(1,), (2,), (3,)], "a_id long"),
        "b": spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None)], "b_id long, a_id long"),
        "c": spark.createDataFrame([(20, 10), (21, 12)], "c_id long, b_id long"),
        "d": spark.createDataFrame([(1, 20), (3, 21), (3, 21)], "a_id long, c_id long"),
        "e": spark.createDataFrame([(5, 11), (6, None), (7, 13)], "n long, b_id long"),
    }
    refs = (Reference("b", "a_id", "a", CASCADE), Reference("c", "b_id", "b", CASCADE), Reference("d", "a_id", "a", CASCADE),
            Reference("d", "c_id", "c"), Reference("e", "b_id", "b", CLEAR))
    blockers, _ = delete_rows(t, refs, IDS, _asked(spark, ("a", 1), ("a", 2)))
    assert _rows(blockers) == [("d", "c", 21, 2)]
    blockers, changed = delete_rows(t, refs, IDS, _asked(spark, ("a", 1)))
    assert blockers.isEmpty()
    assert {k: _rows(v) for k, v in changed.items() if k != "b"} == {
        "a": [(2,), (3,)], "c": [(21, 12)], "d": [(3, 21), (3, 21)], "e": sorted([(5, None), (6, None), (7, 13)], key=str)}
    assert {r.b_id for r in changed["b"].collect()} == {12, 13}
    seen = preview_deletes(t, refs, IDS, _asked(spark, ("a", 2), ("a", 3), ("b", 11), ("b", 12), ("a", 99)))
    assert _rows(seen) == [("a", 2, 2, 0, 0), ("a", 3, 0, 3, 0), ("a", 99, 0, 0, 0), ("b", 11, 0, 1, 1), ("b", 12, 2, 0, 0)]


def test_cycle_and_blockers_that_go(spark):
    """Rows of a and b take each other along; the reference from c to a would forbid it, but those rows go as well."""
    t = {
        "a": spark.createDataFrame([(1, 10), (2, 11), (3, None)], "a_id long, b_id long"),
        "b": spark.createDataFrame([(10, 2), (11, 1), (12, 3)], "b_id long, a_id long"),
        "c": spark.createDataFrame([(20, 10, 1), (21, 12, 3), (22, 12, 1)], "c_id long, b_id long, a_id long"),
    }
    refs = (Reference("a", "b_id", "b", CASCADE), Reference("b", "a_id", "a", CASCADE), Reference("c", "b_id", "b", CASCADE), Reference("c", "a_id", "a"))
    seen = preview_deletes(t, refs, IDS, _asked(spark, ("a", 1), ("b", 12), ("a", 3)))
    assert _rows(seen) == [("a", 1, 1, 0, 0), ("a", 3, 0, 4, 0), ("b", 12, 0, 3, 0)]
    blockers, changed = delete_rows(t, refs, IDS, _asked(spark, ("a", 1), ("b", 12)))
    assert blockers.isEmpty() and _rows(changed["b"]) == [] and _rows(changed["c"]) == [] and [r.a_id for r in changed["a"].collect()] == [3]


def test_preview_of_every_row(spark, sf_small, odd_dir):
    assert_same(deletion.run_delete_rows(spark, sf_small), duck(sf_small), deletion.DELETE_ROWS_SQL)
    assert_same(deletion.run_delete_rows(spark, odd_dir), duck(odd_dir), deletion.DELETE_ROWS_SQL)


def test_stored_delete_is_all_or_nothing(spark, sf_small):
    store = TableStore.fresh(spark, sf_small, "deletes")
    t = Tables(spark, sf_small)
    version = t["schedule_item"].groupBy("schedule_version_id").count().orderBy("count").first().schedule_version_id
    busy = t["payment"].first().course_id
    before = t["schedule_item"].count()
    assert not deletion.store_row_deletes(store, _asked(spark, ("schedule_version", version), ("course", busy))).isEmpty()
    assert store["schedule_item"].count() == before and store["schedule_version"].count() == t["schedule_version"].count()
    assert deletion.store_row_deletes(store, _asked(spark, ("schedule_version", version))).isEmpty()
    gone = t["schedule_item"].where(t["schedule_item"].schedule_version_id == version)
    assert store["schedule_item"].count() == before - gone.count()
    assert store["schedule_ack"].where(f"schedule_version_id = {version}").isEmpty()
    linked = store["entrance_exam"].join(gone, "schedule_item_id", "left_semi")
    assert linked.isEmpty() and store["entrance_exam"].count() == t["entrance_exam"].count()
