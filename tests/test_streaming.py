"""Streaming jobs: final results equal the batch answer, also across stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lyceum.session import fresh_dir
from lyceum.streaming import jobs
from lyceum.streaming.io import append_updates, folder_stream, latest_rows
from tests.oracle import assert_same, duck

CASES = [
    ("payment_revenue_stream", jobs.run_payment_revenue_stream, jobs.PAYMENT_REVENUE_STREAM_SQL),
    ("payment_dedupe_stream", jobs.run_payment_dedupe_stream, jobs.PAYMENT_DEDUPE_STREAM_SQL),
    ("grade_pass_rate_stream", jobs.run_grade_pass_rate_stream, jobs.GRADE_PASS_RATE_STREAM_SQL),
    ("current_group_stream", jobs.run_current_group_stream, jobs.CURRENT_GROUP_STREAM_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_single_run_matches_batch(spark, sf_small, name, run, sql):
    assert_same(run(spark, sf_small), duck(sf_small), sql)


def _feed_in_pieces(spark, table, pieces, folder):
    """Writes the table as ``pieces`` files in row order, returning their write functions."""
    indexed = table.withColumn("_piece", F.floor(F.monotonically_increasing_id() % pieces))
    return [
        (lambda i=i: indexed.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder))
        for i in range(pieces)
    ]


@pytest.mark.parametrize("kind", ["revenue", "dedupe"])
def test_restart_without_double_counting(spark, odd_dir, kind):
    payment = spark.read.parquet(f"{odd_dir}/payment.parquet")
    base = fresh_dir(spark, "stream-test")
    feed = f"{base}/feed"
    writes = _feed_in_pieces(spark, payment, 3, feed)
    run = jobs.StreamRun(f"{base}/sink", f"{base}/checkpoint")
    start = jobs.start_payment_revenue if kind == "revenue" else jobs.start_payment_dedupe
    writes[0]()
    start(folder_stream(spark, feed, payment, 1), run).awaitTermination()
    writes[1]()
    writes[2]()
    writes[0]()  # the first piece redelivered after the restart
    start(folder_stream(spark, feed, payment, 1), run).awaitTermination()
    start(folder_stream(spark, feed, payment, 1), run).awaitTermination()
    if kind == "revenue":
        assert_same(jobs.read_payment_revenue(spark, run), duck(odd_dir), jobs.PAYMENT_REVENUE_STREAM_SQL)
    else:
        assert_same(jobs.read_payment_dedupe(spark, run), duck(odd_dir), jobs.PAYMENT_DEDUPE_STREAM_SQL)


def test_current_group_restart(spark, sf_small):
    enr = spark.read.parquet(f"{sf_small}/student_group_enrollment.parquet")
    base = fresh_dir(spark, "stream-test")
    feed = f"{base}/feed"
    writes = _feed_in_pieces(spark, enr, 2, feed)
    run = jobs.StreamRun(f"{base}/sink", f"{base}/checkpoint")
    writes[0]()
    jobs.start_current_group(folder_stream(spark, feed, enr), run).awaitTermination()
    writes[1]()
    jobs.start_current_group(folder_stream(spark, feed, enr), run).awaitTermination()
    assert_same(jobs.read_current_group(spark, run), duck(sf_small), jobs.CURRENT_GROUP_STREAM_SQL)


def test_empty_feed_reads_as_empty_result(spark, sf_small):
    payment = spark.read.parquet(f"{sf_small}/payment.parquet")
    base = fresh_dir(spark, "stream-test")
    feed = f"{base}/feed"
    payment.limit(0).write.parquet(feed)
    run = jobs.StreamRun(f"{base}/sink", f"{base}/checkpoint")
    jobs.start_payment_revenue(folder_stream(spark, feed, payment), run).awaitTermination()
    out = jobs.read_payment_revenue(spark, run)
    assert out.count() == 0 and out.columns == ["course_id", "day", "paid_amount", "n_payments"]


def test_replayed_batches_change_nothing(spark, tmp_path):
    rows = [spark.createDataFrame([(batch % 2, batch), (None, batch)], "k long, v long") for batch in range(4)]
    write = append_updates(rows[0], str(tmp_path))
    for batch in (0, 1, 2, 2, 3, 3):
        write(rows[batch], batch)
    append_updates(rows[0], str(tmp_path))  # a restart
    latest = latest_rows(spark, str(tmp_path), ["k"])
    assert latest.columns == ["k", "v"]
    assert {r.k: r.v for r in latest.collect()} == {0: 2, 1: 3, None: 3}
