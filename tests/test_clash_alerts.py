"""Clash alerts arrive with the row that causes them, once, also after a restart."""

from __future__ import annotations

from collections import defaultdict

from lyceum.session import fresh_dir
from lyceum.sources.tables import read_table
from lyceum.streaming.clashes import claims, clash_alerts, read_clash_alerts, run_clash_alerts_stream, start_clash_alerts
from lyceum.streaming.io import folder_stream, use_rocksdb_state
from lyceum.streaming.jobs import StreamRun

LESSON = "schedule_item_id long, schedule_version_id long, day_of_week smallint, pair_no smallint, group_id long, teacher_id long, classroom_id long"
ENROLMENT = "enrollment_id long, student_id long, group_id long, end_at timestamp_ntz"


def test_all_rows_of_the_tables(spark, sf_small):
    got = run_clash_alerts_stream(spark, sf_small).collect()
    rows = defaultdict(set)
    for r in claims(read_table(spark, sf_small, "schedule_item"), read_table(spark, sf_small, "student_group_enrollment")).collect():
        rows[r.kind, r.resource_id, r.slot].add(r.row_id)
    firsts = {(a.kind, a.resource_id, a.first_row_id) for a in got}
    for (kind, resource, _), ids in rows.items():
        alerts = [a for a in got if (a.kind, a.resource_id) == (kind, resource) and a.row_id in ids]
        assert len(alerts) == len(ids) - 1
        if alerts:
            assert {a.row_id for a in alerts} | {a.first_row_id for a in alerts} == ids and len({a.first_row_id for a in alerts}) == 1
    assert firsts


def test_alerts_come_at_once_and_once(spark):
    use_rocksdb_state(spark)
    base = fresh_dir(spark, "clash-test")
    run = StreamRun(f"{base}/sink", f"{base}/checkpoint")
    lessons, enrolments = spark.createDataFrame([], LESSON), spark.createDataFrame([], ENROLMENT)

    def arrive(lesson_rows, enrolment_rows):
        for rows, schema, name in ((lesson_rows, LESSON, "lessons"), (enrolment_rows, ENROLMENT, "enrolments")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        start_clash_alerts(folder_stream(spark, f"{base}/lessons", lessons), folder_stream(spark, f"{base}/enrolments", enrolments), run).awaitTermination()
        return sorted(tuple(r) for r in read_clash_alerts(spark, run).collect())

    assert arrive([(1, 1, 1, 1, 5, 6, 7)], [(1, 3, 5, None), (2, 4, 5, None)]) == []
    first = [("classroom", 7, 2, 1), ("student", 3, 9, 1), ("teacher", 6, 2, 1)]
    assert arrive([(2, 1, 1, 1, 8, 6, 7), (3, 2, 1, 1, 5, 6, 7)], [(9, 3, 6, None)]) == first
    assert arrive([(2, 1, 1, 1, 8, 6, 7), (1, 1, 1, 1, 5, 6, 7)], [(9, 3, 6, None)]) == first
    assert arrive([(4, 1, 1, 1, 8, 1, 7)], []) == sorted([*first, ("classroom", 7, 4, 1), ("group", 8, 4, 2)])


def test_claims_are_not_handled_one_by_one_in_python(spark, capsys):
    folder = fresh_dir(spark, "clash-plan")
    lessons, enrolments = spark.createDataFrame([], LESSON), spark.createDataFrame([], ENROLMENT)
    for rows, name in ((lessons, "lessons"), (enrolments, "enrolments")):
        rows.write.parquet(f"{folder}/{name}")
    clash_alerts(folder_stream(spark, f"{folder}/lessons", lessons), folder_stream(spark, f"{folder}/enrolments", enrolments)).explain()
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and "Pandas" not in plan
