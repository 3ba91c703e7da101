"""Plan checks: jobs stay JVM-side and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lyceum.plans import  integrity, payments, reports
from lyceum.sources.roster import load_roster
from lyceum.sources.tables import Tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def load_roster_lines(spark, data_dir):
    t = Tables(spark, data_dir)
    return load_roster(t["roster_upload"], t["study_group"]).accepted


def report_violations(spark, data_dir):
    return integrity.integrity_report(Tables(spark, data_dir))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(payments.run_cashier_activity(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,PAID\)", plan)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "payment.parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema.startswith("struct<payment_id:bigint,student_id:bigint,price:decimal(10,2)")
    assert "teacher_id" not in read_schema and "course_id" not in read_schema


@pytest.mark.parametrize("job", [reports.student_profile, reports.course_outcomes, reports.teacher_workload,
                                 payments.student_course_payments])
def test_partitioning_does_not_change_results(spark, sf_small, job):
    t = Tables(spark, sf_small)
    spread = Tables(spark, sf_small, {n: t[n].repartition(11) for n in
                                      ["account", "payment", "exam_grade", "student_group_enrollment", "schedule_item",
                                       "study_group", "teacher_course", "course", "schedule_version", "teacher_workslot"]})
    arg = (lambda tt: tt["payment"]) if job is payments.student_course_payments else (lambda tt: tt)
    a = sorted(map(tuple, job(arg(t)).collect()))
    b = sorted(map(tuple, job(arg(spread)).collect()))
    assert a == b


def _top_level_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed without a partition spec: after the window expressions comes only an
    ordering (or nothing), where a partitioned window prints its partition columns."""
    out = []
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            groups = _top_level_groups(line.split("Window ", 1)[1])
            if len(groups) == 2 and (groups[1] == "[]" or " ASC NULLS" in groups[1] or " DESC NULLS" in groups[1]):
                out.append(line)
    return out


def test_window_detector_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window

    df = spark.range(10).select((F.col("id") % 3).alias("g"), "id")
    assert len(unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))) == 1
    assert not unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))
    assert not unpartitioned_windows(_plan(df.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))))
