"""Table storage layout: one Parquet file or folder per table, named after it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lyceum.session import fresh_dir

TABLE_NAMES = (
    "account",
    "roster_upload",
    "course",
    "teacher_course",
    "study_group",
    "student_group_enrollment",
    "schedule_version",
    "schedule_item",
    "schedule_ack",
    "teacher_workslot",
    "exam_grade",
    "payment",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables(Mapping):
    """Name -> DataFrame view of a data folder; each table is scanned lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this view where ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.data_dir, frames)


def run_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments written to a new folder twice in replace mode, refunds appended, and the folder read back."""
    payment, folder = read_table(spark, data_dir, "payment"), fresh_dir(spark, "payments")
    payment.write.parquet(folder)
    payment.write.mode("overwrite").parquet(folder)
    payment.where("status = 'REFUND'").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


TABLE_ROUNDTRIP_SQL = "SELECT * FROM payment UNION ALL SELECT * FROM payment WHERE status = 'REFUND'"
