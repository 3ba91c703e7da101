"""The whole load as a restartable sequence of stages.

Stages run in order.  Each reads the current tables from storage, writes the
tables it produces to a new folder, and then adds a row to the table of
finished stages, which names that folder.  A restarted run skips the finished
stages and does an interrupted one again, in another folder, so tables cut
short by a stop are never read.  Every stage is deterministic (seeded picks,
explicit ``as_of``), so a resumed run ends with the same tables as an
uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.merge import append_with_ids, insert_ignore
from lyceum.plans import derive
from lyceum.plans.changes import WORKSLOT_KEY
from lyceum.plans.params import DEFAULT_AS_OF, DEFAULT_SEED
from lyceum.plans.payments import PAYMENT_COLUMNS
from lyceum.plans.scheduling import build_timetable, latest_group_term
from lyceum.session import side_by_side
from lyceum.sources.centre_csv import assemble_centre_tables, load_csv_texts

EMPTY_TABLES = {
    "schedule_version": "schedule_version_id bigint, academic_year smallint, semester smallint, version_no smallint, "
                        "is_active boolean, created_at timestamp_ntz",
    "schedule_item": "schedule_item_id bigint, schedule_version_id bigint, day_of_week smallint, pair_no smallint, "
                     "group_id bigint, teacher_id bigint, course_id bigint, classroom_id bigint",
    "schedule_ack": "schedule_version_id bigint, teacher_id bigint, status string",
    "teacher_workslot": "workslot_id bigint, teacher_id bigint, academic_year smallint, semester smallint, "
                        "day_of_week smallint, pair_no smallint",
    "payment": "payment_id bigint, student_id bigint, teacher_id bigint, course_id bigint, price decimal(10,2), "
               "paid_at timestamp_ntz, status string, accepted_by_staff_user_id bigint",
    "exam_grade": "grade_id bigint, student_user_id bigint, course_id bigint, examiner_teacher_id bigint, "
                  "exam_date timestamp_ntz, grade_value smallint, passed boolean, retake struct<retake_id:bigint,"
                  "attempt_no:smallint,is_free:boolean,fee:decimal(10,2),pay_status:string,paid_at:timestamp_ntz,"
                  "taken_at:timestamp_ntz,examiner_teacher_id:bigint>",
}

STAGES = ("load", "timetable", "program_prices", "acknowledgements", "workslots", "bills", "entrance_exams",
          "grades", "retakes", "certificates", "audit")


class LoadRun:
    """One run of the whole load below ``run_dir``, resumable after a stop.

    ``files`` holds the source files, one a row: ``table_name`` (the kind of file) and ``content`` (its text).
    """

    def __init__(self, spark: SparkSession, files: DataFrame, run_dir: str, rooms: DataFrame, entrance: derive.EntranceTerms,
                 as_of: dt.datetime = DEFAULT_AS_OF, seed: int = DEFAULT_SEED):
        self.spark, self.files, self.run_dir = spark, files, run_dir.rstrip("/")
        self.rooms, self.entrance, self.as_of, self.seed = rooms, entrance, as_of, seed
        self._finish([])

    # ---- storage
    def _finish(self, stages: list[tuple[str, str, str]]) -> None:
        rows = self.spark.createDataFrame(stages, "stage string, table_name string, folder string")
        rows.coalesce(1).write.mode("append").parquet(f"{self.run_dir}/finished")

    def finished(self) -> dict[str, dict[str, str]]:
        """Finished stages, each with the folders of its tables."""
        stages: dict[str, dict[str, str]] = {}
        for row in self.spark.read.parquet(f"{self.run_dir}/finished").collect():
            stages.setdefault(row.stage, {})[row.table_name] = row.folder
        return stages

    def table(self, name: str) -> DataFrame:
        """A table as the latest finished stage left it (an empty table if none wrote it)."""
        return self._read(name, self.finished())

    def _read(self, name: str, finished: dict[str, dict[str, str]]) -> DataFrame:
        for stage in reversed(STAGES):
            if name in finished.get(stage, {}):
                return self.spark.read.parquet(finished[stage][name])
        if name in EMPTY_TABLES:
            return self.spark.createDataFrame([], EMPTY_TABLES[name])
        raise KeyError(f"no stage has written {name}")

    def tables(self) -> dict[str, DataFrame]:
        names = ["account", "course", "teacher_course", "study_group", "student_group_enrollment", "program_teacher",
                 *EMPTY_TABLES]
        finished = self.finished()
        return {n: self._read(n, finished) for n in names}

    def _write(self, stage: str, outputs: dict[str, DataFrame]) -> None:
        folder = f"{self.run_dir}/{stage}-{uuid.uuid4().hex}"
        side_by_side(self.spark, (partial(df.write.parquet, f"{folder}/{name}") for name, df in outputs.items()))
        self._finish([(stage, name, f"{folder}/{name}") for name in outputs])

    # ---- stages
    def _load(self, t) -> dict[str, DataFrame]:
        load = load_csv_texts(self.files, self.as_of)
        out = assemble_centre_tables(load, self.as_of)
        out["load_rejects"] = load.rejects
        return out

    def _timetable(self, t) -> dict[str, DataFrame]:
        tt = build_timetable(t, latest_group_term(t["study_group"]), self.rooms, self.seed, self.as_of)
        items = append_with_ids(t["schedule_item"], tt.lessons, "schedule_item_id", ["schedule_version_id", "group_id", "day_of_week", "pair_no"])
        return {
            "schedule_version": tt.versions,
            "schedule_item": t["schedule_item"].unionByName(items.select(*t["schedule_item"].columns)),
            "unplaced_groups": tt.unplaced,
        }

    def _program_prices(self, t) -> dict[str, DataFrame]:
        prices = derive.price_program_teachers(t["study_group"], t["schedule_item"], self.seed, t["program_teacher"])
        return {"program_teacher": prices}

    def _acknowledgements(self, t) -> dict[str, DataFrame]:
        acks = derive.acknowledge_schedule(t["schedule_version"], t["schedule_item"], t["schedule_ack"])
        new = acks.join(t["schedule_ack"], ["schedule_version_id", "teacher_id"], "left_anti")
        return {"schedule_ack": t["schedule_ack"].unionByName(new)}

    def _workslots(self, t) -> dict[str, DataFrame]:
        slots = derive.derive_workslots(t["schedule_version"], t["schedule_item"], seed=self.seed)
        fresh = insert_ignore(t["teacher_workslot"], slots, WORKSLOT_KEY)
        rows = append_with_ids(t["teacher_workslot"], fresh, "workslot_id", WORKSLOT_KEY)
        return {"teacher_workslot": t["teacher_workslot"].unionByName(rows.select(*t["teacher_workslot"].columns))}

    def _bills(self, t) -> dict[str, DataFrame]:
        bills = derive.bill_students(t, self.as_of).select(*PAYMENT_COLUMNS)
        return {"payment": t["payment"].unionByName(bills)}

    def _entrance_exams(self, t) -> dict[str, DataFrame]:
        return {"entrance_exam": derive.register_entrance_exams(t, self.entrance)}

    def _grades(self, t) -> dict[str, DataFrame]:
        new = derive.record_exam_grades(t, self.as_of).withColumn("retake", F.lit(None).cast(t["exam_grade"].schema["retake"].dataType))
        return {"exam_grade": t["exam_grade"].unionByName(new)}

    def _retakes(self, t) -> dict[str, DataFrame]:
        new = derive.retakes_as_grades(derive.record_retakes(t["exam_grade"], t["account"], self.as_of))
        return {"exam_grade": t["exam_grade"].unionByName(new.select(*t["exam_grade"].columns))}

    def _certificates(self, t) -> dict[str, DataFrame]:
        return {"certificate": derive.issue_certificates(t["exam_grade"], self.as_of)}

    def _audit(self, t) -> dict[str, DataFrame]:
        return {"audit_log": derive.derive_audit_log(t["account"], self.as_of)}

    def run(self, stop_after: str | None = None) -> list[str]:
        """Runs the stages not done yet, stopping after ``stop_after`` if given; returns the stages run."""
        steps: dict[str, Callable] = {
            "load": self._load, "timetable": self._timetable, "program_prices": self._program_prices,
            "acknowledgements": self._acknowledgements,
            "workslots": self._workslots, "bills": self._bills, "entrance_exams": self._entrance_exams,
            "grades": self._grades, "retakes": self._retakes, "certificates": self._certificates, "audit": self._audit,
        }
        ran, finished = [], self.finished()
        for stage in STAGES:
            if stage not in finished:
                t = self.tables() if stage != "load" else {}
                self._write(stage, steps[stage](t))
                ran.append(stage)
            if stage == stop_after:
                break
        return ran

    def summary(self) -> DataFrame:
        """(table_name, rows) of the current tables."""
        names = ["account", "course", "teacher_course", "study_group", "student_group_enrollment", "schedule_version",
                 "schedule_item", "schedule_ack", "teacher_workslot", "payment", "exam_grade"]
        finished = self.finished()
        extra = [n for n in ("entrance_exam", "certificate", "audit_log") if any(n in written for written in finished.values())]
        return reduce(DataFrame.unionByName, (
            self._read(n, finished).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names + extra))
