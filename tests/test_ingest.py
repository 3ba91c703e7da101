"""Roster ingestion: cleaning, integer parsing, typed load and enrolment merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lyceum.functions.text import clean_text, parse_boolean, parse_integer, integer_ok
from lyceum.plans import ingest
from lyceum.sources.centre_csv import load_file
from lyceum.sources.roster import load_roster, normalize_nulls
from lyceum.sources.storage import TableStore
from tests.oracle import assert_same, duck

CASES = [
    ("normalize_nulls", ingest.run_normalize_nulls, ingest.NORMALIZE_NULLS_SQL),
    ("coerce_integers", ingest.run_coerce_integers, ingest.COERCE_INTEGERS_SQL),
    ("load_roster_upload", ingest.run_load_roster_upload, ingest.LOAD_ROSTER_UPLOAD_SQL),
    ("split_enrollments", ingest.run_split_enrollments, ingest.SPLIT_ENROLLMENTS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_value_parsing(spark):
    values = ["76.0", "3.5", " 12\t", " NaN ", "None", "x12", "-0", "+5", "99999999999999999999", "1e3", None, "76."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean_text(F.col("v")).alias("c")).select(
        "c", parse_integer(F.col("c")).alias("i"), integer_ok(F.col("c")).alias("ok")
    ).collect()
    assert [(r.i, r.ok) for r in got] == [
        (76, True), (None, False), (12, True), (None, True), (None, True), (None, False),
        (0, True), (5, True), (None, False), (None, False), (None, True), (None, False),
    ]


def test_boolean_spellings(spark):
    values = ["True", "t", "1", "YES", "y", "on", "0", "no", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_boolean(clean_text(F.col("v")))).collect()]
    assert got == [True, True, True, True, True, False, False, False, None]


def test_normalize_is_idempotent(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/roster_upload.parquet")
    once = normalize_nulls(raw)
    twice = normalize_nulls(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_roster_rejects_and_conflicts(spark):
    # Made-up roster lines for the test.
    rows = [
        ("1", "Анна", "10", None, "a@x", None),
        ("1", "Анна ", "10.0", None, "a@x", "repeat"),
        ("2", "Борис", "10", None, None, None),
        ("2", "Борис", "11", None, None, None),
        ("x3", "Вера", "10", None, None, None),
        ("4", "Гена", "12.5", None, None, None),
        (" null ", "Дина", "10", None, None, None),
        ("5", "Ева", " NaN ", None, None, None),
        ("6", "Жора", "99", None, None, None),
    ]
    roster = spark.createDataFrame(rows, "user_id string, fio string, group_id string, phone string, email string, comment string")
    groups = spark.createDataFrame([(10,), (11,)], "group_id long")
    load = load_roster(roster, groups)
    acc = {r.user_id: r.group_id for r in load.accepted.collect()}
    assert acc == {1: 10, 5: None, 6: 99}
    reasons = sorted((r.user_id, r.reason) for r in load.rejected.collect())
    assert reasons == [(" null ", "null_id"), ("2", "conflict"), ("2", "conflict"), ("4", "bad_integer"), ("x3", "bad_integer")]
    assert [r.group_id for r in load.unknown_groups.collect()] == [99]


def test_roster_merge_is_idempotent(spark):
    as_of = dt.datetime(2026, 2, 1)
    accepted = spark.createDataFrame([(1, "a", 10, None, None), (2, "b", 11, None, None), (3, "c", 10, None, None)],
                                     "user_id long, fio string, group_id long, phone string, email string")
    groups = spark.createDataFrame([(10,), (11,)], "group_id long")
    enr = spark.createDataFrame(
        [(5, 1, 11, dt.datetime(2025, 1, 1), None), (6, 2, 11, dt.datetime(2025, 1, 1), None),
         (7, 3, 11, dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1))],
        "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    changes = ingest.roster_enrollment_changes(accepted, enr, groups, as_of)
    got = sorted((r.enrollment_id, r.student_id, r.group_id, r.change) for r in changes.collect())
    assert got == [(5, 1, 11, "closed"), (8, 1, 10, "opened"), (9, 3, 10, "opened")]
    after = ingest.apply_enrollment_changes(enr, changes)
    assert ingest.roster_enrollment_changes(accepted, after, groups, as_of).count() == 0


def test_replaced_tables_stay_in_place(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), str(tmp_path / "changes"))
    a = spark.createDataFrame([(1,), (2,)], "x long")
    first = store.replace("t", a)
    store.append("t", a)
    store.replace("t", spark.createDataFrame([(3,)], "x long"))
    store.append("t", a.limit(1))
    assert sorted(r.x for r in store["t"].collect()) == [1, 3]
    assert sorted(r.x for r in first.collect()) == [1, 2]


def test_strict_roster_load_refuses_rejects(spark, tmp_path):
    from lyceum.sources.roster import RosterRejected

    # Made-up roster lines for the test.
    roster = spark.createDataFrame([("1", "Анна", "10", None, None, None), ("x2", "Борис", "10", None, None, None)],
                                   "user_id string, fio string, group_id string, phone string, email string, comment string")
    groups = spark.createDataFrame([(10,)], "group_id long")
    enr = spark.createDataFrame([], "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    for name, table in (("roster_upload", roster), ("study_group", groups), ("student_group_enrollment", enr)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    store = TableStore(spark, str(tmp_path), str(tmp_path / "changes"))
    with pytest.raises(RosterRejected):
        ingest.store_roster_load(store, strict=True)
    assert "student" not in store
    for _ in range(2):
        assert [r.user_id for r in ingest.store_roster_load(store).collect()] == [1]
        assert [(r.enrollment_id, r.student_id, r.group_id) for r in store["student_group_enrollment"].collect()] == [(1, 1, 10)]
    assert [r.reason for r in store["roster_rejected"].collect()] == ["bad_integer"]


def test_csv_lines_that_disagree_are_rejected(spark, tmp_path):
    (tmp_path / "course.csv").write_text("course_id,name,direction,hours\n1,A,D,10\n1,A,D,10\n2,B,D,10\n2,B,D,12\n3,C,D,x\n")
    good, bad = load_file(spark, str(tmp_path), "course", dt.datetime(2026, 2, 1))
    assert [r.course_id for r in good.collect()] == [1]
    assert sorted(r.reason for r in bad.collect()) == ["bad_value:hours", "conflict", "conflict"]
