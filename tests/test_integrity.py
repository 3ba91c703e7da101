"""Integrity checks against DuckDB statements of the same rules, and on injected faults."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from lyceum.plans import integrity, integrity_sql
from lyceum.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    ("check_not_null", integrity.run_check_not_null, integrity_sql.CHECK_NOT_NULL_SQL),
    ("check_unique", integrity.run_check_unique, integrity_sql.CHECK_UNIQUE_SQL),
    ("check_partial_unique", integrity.run_check_partial_unique, integrity_sql.CHECK_PARTIAL_UNIQUE_SQL),
    ("check_foreign_keys", integrity.run_check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    ("check_ranges", integrity.run_check_ranges, integrity_sql.CHECK_RANGES_SQL),
    ("check_row_rules", integrity.run_check_row_rules, integrity_sql.CHECK_ROW_RULES_SQL),
    ("check_domains", integrity.run_check_domains, integrity_sql.CHECK_DOMAINS_SQL),
    ("check_schedule_conflicts", integrity.run_check_schedule_conflicts, integrity_sql.CHECK_SCHEDULE_CONFLICTS_SQL),
    ("integrity_report", integrity.run_integrity_report, integrity_sql.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def _faulty_tables(spark, data_dir):
    t = Tables(spark, data_dir)
    sg = t["study_group"]
    first = sg.orderBy("group_id").limit(2).collect()
    g1, g2 = first[0].group_id, first[1].group_id
    # Group g1 gets both curators; group g2 neither and a null capacity.
    bad_sg = sg.withColumn(
        "curator_staff_id", F.when(F.col("group_id") == g1, F.lit(5)).when(F.col("group_id") == g2, None).otherwise(F.col("curator_staff_id"))
    ).withColumn(
        "curator_teacher_id", F.when(F.col("group_id") == g1, F.lit(7)).when(F.col("group_id") == g2, None).otherwise(F.col("curator_teacher_id"))
    ).withColumn("capacity", F.when(F.col("group_id") == g2, None).otherwise(F.col("capacity")))
    si = t["schedule_item"]
    dup = si.orderBy("schedule_item_id").limit(1).withColumn("schedule_item_id", F.col("schedule_item_id") + 10**12)
    return t.with_table("study_group", bad_sg).with_table("schedule_item", si.unionByName(dup)), g1, g2


def test_injected_faults_found(spark, sf_small):
    t, g1, g2 = _faulty_tables(spark, sf_small)
    rows = {(r.table_name, r.rule, r.row_key) for r in integrity.integrity_report(t).collect()}
    assert ("study_group", "one_curator", str(g1)) in rows
    assert ("study_group", "one_curator", str(g2)) in rows
    assert ("study_group", "not_null:capacity", str(g2)) in rows
    kinds = {r[1] for r in rows if r[0] == "schedule_item"}
    assert {"clash:group", "clash:teacher", "clash:classroom"} <= kinds


def test_null_keys_never_collide(spark):
    acc = spark.createDataFrame(
        [(1, None, "TEACHER"), (2, None, "TEACHER"), (3, "a@x", "TEACHER"), (4, "a@x", "TEACHER"), (5, "a@x", "ADMIN")],
        "user_id long, email string, role string",
    )
    got = integrity._duplicates(acc.where(F.col("role") == "TEACHER"), "account", ["email"]).collect()
    assert [(r.row_key, r.n_rows) for r in got] == [("a@x", 2)]


def test_partition_count_does_not_matter(spark, sf_small):
    t = Tables(spark, sf_small)
    base = integrity.integrity_report(t)
    spread = integrity.integrity_report(Tables(spark, sf_small, {n: t[n].repartition(13) for n in integrity.CHECKED_TABLES}))
    assert base.exceptAll(spread).count() == 0 and spread.exceptAll(base).count() == 0


def test_strict_report_writes_then_refuses(spark, sf_small, tmp_path):
    t, _, _ = _faulty_tables(spark, sf_small)
    with pytest.raises(integrity.IntegrityViolations):
        integrity.write_integrity_report(t, str(tmp_path / "report"), strict=True)
    written = integrity.write_integrity_report(t, str(tmp_path / "report2"))
    assert written.where(F.col("rule") == "one_curator").count() == 2


def test_an_email_is_unique_within_a_role(spark, sf_small):
    t = Tables(spark, sf_small)
    people = [(-1, "TEACHER", "one@example.org"), (-2, "ADMIN", "one@example.org"), (-3, "TEACHER", "two@example.org"), (-4, "TEACHER", "two@example.org")]
    invented = spark.createDataFrame([(i, f"login{i}", r, e) for i, r, e in people], "user_id long, login string, role string, email string")
    t = t.with_table("account", t["account"].limit(0).unionByName(invented, allowMissingColumns=True))
    for check in (integrity.check_unique, integrity.integrity_report):
        found = check(t).where("table_name = 'account' and rule like 'unique:%'").collect()
        assert [(r.rule, r.row_key, r.n_rows) for r in found] == [("unique:teacher.email", "two@example.org", 2)]


def test_keys_of_larger_tables_go_to_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_TASK", 1000, raising=False)
    t = Tables(spark, sf_small)
    for name in integrity.CHECKED_TABLES:
        t = t.with_table(name, t[name].limit(0))
    few, many = (t.with_table("schedule_ack", spark.range(n).selectExpr("id div 2 as schedule_version_id", "0L as teacher_id")) for n in (10, 40_000))
    assert integrity.check_unique(few).rdd.getNumPartitions() == 1
    found = integrity.check_unique(many)
    assert found.rdd.getNumPartitions() == 41 and found.count() == 20_000
