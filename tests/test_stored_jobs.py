"""Jobs that change tables: what they store, and what a second run over the result adds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lyceum.plans import changes, scheduling
from lyceum.sources.storage import TableStore


@pytest.fixture
def store(spark, sf_small):
    return TableStore.fresh(spark, sf_small, "job-test")


def test_appended_rows_join_the_table_in_its_own_columns(store):
    payment = store["payment"]
    new = changes.store_reissued_payments(store)
    assert new.count() > 0 and "source_payment_id" in new.columns
    assert store["payment"].columns == payment.columns
    assert store["payment"].count() == payment.count() + new.count()
    assert store["payment"].agg(F.max("payment_id")).first() == new.agg(F.max("payment_id")).first()


def test_timetable_is_stored_with_new_ids_and_unplaced_groups(store):
    term = scheduling.latest_group_term(store["study_group"])
    rooms = scheduling.rooms_in_use(store["schedule_item"], store["study_group"])
    before = store["schedule_item"]
    lessons = scheduling.store_timetable(store, term, rooms)
    ids = store["schedule_item"].select("schedule_item_id")
    assert ids.count() == before.count() + lessons.count() == ids.distinct().count()
    in_term = store["study_group"].join(term, ["academic_year", "semester"]).count()
    assert in_term == lessons.select("group_id").distinct().count() + store["unplaced_groups"].select("group_id").distinct().count()
    first = store["schedule_version"].join(term, ["academic_year", "semester"]).where("version_no = 1")
    assert [r.is_active for r in first.collect()] == [True]


def test_superseded_versions_leave_the_stored_tables(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    put("schedule_version", [(1, 2025, 1, 1, False), (2, 2025, 1, 2, True)],
        "schedule_version_id long, academic_year short, semester short, version_no short, is_active boolean")
    put("schedule_item", [(10, 1), (11, 2)], "schedule_item_id long, schedule_version_id long")
    put("schedule_ack", [(1, 5), (2, 5)], "schedule_version_id long, teacher_id long")
    store = TableStore(spark, str(tmp_path), str(tmp_path / "changes"))
    assert changes.purge_superseded_versions(store).count() == 3
    assert [r.schedule_item_id for r in store["schedule_item"].collect()] == [11]
    assert changes.purge_superseded_versions(store).count() == 0


def test_course_delete_is_refused_whole_or_takes_prerequisite_entries(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    put("course", [(1, [2, 3]), (2, None), (3, [2]), (4, [3])], "course_id long, prereq_course_ids array<long>")
    for name, _ in changes.COURSE_BLOCKERS:
        put(name, [(4,), (4,)] if name == "payment" else [], "course_id long")
    store = TableStore(spark, str(tmp_path), str(tmp_path / "changes"))
    ids = spark.createDataFrame([(2,), (4,)], "course_id long")
    assert [tuple(r) for r in changes.delete_courses(store, ids).collect()] == [("payment", "course_id", 4, 2)]
    assert store["course"].count() == 4
    assert changes.delete_courses(store, ids.where("course_id = 2")).count() == 0
    assert {r.course_id: r.prereq_course_ids for r in store["course"].collect()} == {1: [3], 3: [], 4: [3]}


def test_unfinished_writes_are_skipped(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "payment.parquet"))
    store = TableStore(spark, str(tmp_path), str(tmp_path / "changes"))
    store.append("payment", spark.range(3, 5))
    for kind in ("version", "part"):
        (tmp_path / "changes" / "payment" / f"{kind}=99999999999999999999-half").mkdir()
    assert sorted(r.id for r in store["payment"].collect()) == [0, 1, 2, 3, 4]
    store.replace("payment", store["payment"].where("id > 3"))
    assert [r.id for r in store["payment"].collect()] == [4]
