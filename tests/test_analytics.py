"""Estimates, samples and models checked against exact brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lyceum.plans import analytics
from tests.oracle import assert_same, duck


def auc(y, p) -> float:
    r = pd.Series(p).rank().values
    pos = pd.Series(y).astype(bool).values
    n1 = pos.sum()
    n0 = len(pos) - n1
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_distinct_payers_close_to_exact(spark, sf_mid):
    est = analytics.run_approx_distinct_payers(spark, sf_mid).toPandas()
    con = duck(sf_mid)
    exact = con.execute(
        "SELECT course_id, CAST(year(paid_at) AS INTEGER) AS pay_year, COUNT(DISTINCT student_id) AS n "
        "FROM payment WHERE status = 'PAID' GROUP BY 1, 2"
    ).df()
    m = exact.merge(est, on=["course_id", "pay_year"], how="outer")
    assert len(m) == len(exact) == len(est)
    assert ((m.payers - m.n).abs() <= 0.05 * m.n).all()


def test_grade_quantiles_rank_error(spark, sf_mid):
    got = analytics.run_approx_grade_quantiles(spark, sf_mid).toPandas().set_index("course_id")
    grades = spark.read.parquet(f"{sf_mid}/exam_grade.parquet").select("course_id", "grade_value").toPandas()
    for course, g in grades.groupby("course_id"):
        v = g.grade_value.values
        n = len(v)
        row = got.loc[course]
        assert row.n == n
        for q, col in zip(analytics.QUANTILES, ["p25", "p50", "p75", "p90"]):
            x = row[col]
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n and (v <= x).sum() >= q * n - 0.01 * n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(analytics.run_heavy_hitter_courses(spark, data_dir), duck(data_dir), analytics.HEAVY_HITTER_COURSES_SQL)


def test_payment_sample(spark, sf_mid):
    s1 = analytics.run_payment_sample(spark, sf_mid)
    s2 = analytics.payment_sample(spark.read.parquet(f"{sf_mid}/payment.parquet").repartition(5))
    ids1 = sorted(r.payment_id for r in s1.collect())
    assert ids1 == sorted(r.payment_id for r in s2.collect())
    assert len(ids1) == len(set(ids1))
    pay = spark.read.parquet(f"{sf_mid}/payment.parquet")
    m = pay.groupBy("course_id").agg(F.count_distinct("payment_id").alias("m")).toPandas().set_index("course_id").m
    kept = s1.groupBy("course_id").count().toPandas().set_index("course_id")["count"]
    for course, n in m.items():
        k = kept.get(course, 0)
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(k - 0.01 * n) <= 3.3 * sd + 1


def test_pass_prediction_quality(spark, sf_mid):
    pred = analytics.run_pass_prediction(spark, sf_mid)
    grades = spark.read.parquet(f"{sf_mid}/exam_grade.parquet")
    pdf = pred.join(grades.select("grade_id", "passed", "retake", "exam_date"), "grade_id").toPandas()
    expected = grades.where(F.col("retake").isNull() & (F.col("exam_date") >= F.lit("2024-09-01").cast("timestamp_ntz"))).count()
    assert len(pdf) == expected == pdf.grade_id.nunique()
    assert pdf.pass_probability.between(0, 1).all()
    assert auc(pdf.passed.values, pdf.pass_probability.values) >= 0.65
    assert abs(pdf.pass_probability.mean() - pdf.passed.mean()) <= 0.05


def test_history_features_use_only_earlier_rows(spark):
    import datetime as dt
    # Made-up records of one student for the test.
    grades = spark.createDataFrame(
        [(1, 7, 1, 1, dt.datetime(2024, 1, 1), 50, False, None), (2, 7, 1, 1, dt.datetime(2024, 2, 1), 90, True, None),
         (3, 7, 2, 1, dt.datetime(2024, 2, 1), 70, True, None)],
        "grade_id long, student_user_id long, course_id long, examiner_teacher_id long, exam_date timestamp_ntz, "
        "grade_value short, passed boolean, retake struct<retake_id:long>",
    )
    pays = spark.createDataFrame(
        [(1, 7, 1, 1, "10.00", dt.datetime(2024, 1, 15), "PAID", None)],
        "payment_id long, student_id long, teacher_id long, course_id long, price string, paid_at timestamp_ntz, status string, "
        "accepted_by_staff_user_id long",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    enr = spark.createDataFrame([(1, 7, 5, dt.datetime(2023, 12, 1), None)],
                                "enrollment_id long, student_id long, group_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    f = {r.grade_id: r for r in analytics.student_history_features(grades, pays, enr).collect()}
    assert (f[1].prior_attempts, f[1].prior_enrolments, f[1].prior_paid_n) == (0, 1, 0)
    assert (f[2].prior_attempts, f[2].prior_passes, f[2].prior_paid_n) == (1, 0, 1)
    assert f[3].prior_attempts == 1


def test_segments(spark, sf_small):
    seg = analytics.run_student_segments(spark, sf_small)
    students = spark.read.parquet(f"{sf_small}/account.parquet").where(F.col("role") == "STUDENT").count()
    rows = seg.select("student_id", "segment").collect()
    assert len(rows) == students == len({r.student_id for r in rows})
    assert 2 <= len({r.segment for r in rows}) <= 4
    again = {r.student_id: r.segment for r in analytics.run_student_segments(spark, sf_small).select("student_id", "segment").collect()}
    assert again == {r.student_id: r.segment for r in rows}
