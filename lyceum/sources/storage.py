"""Tables as folders of immutable versions, and changes kept beside read-only tables.

Nothing is ever deleted or overwritten in place.  Replacing a table writes a
``version=<stamp>`` folder and appending writes a ``part=<stamp>`` folder; a
reader takes the newest version and the parts written after it.  Only folders
with Spark's ``_SUCCESS`` marker count, so a write that dies half-way is
skipped by readers and a retry simply writes again.  A table has one writer at
a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lyceum.session import fresh_dir
from lyceum.sources.tables import TABLE_NAMES, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write finished, in order of their paths."""
    fs, p = _fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(p) or [])


def _stamp(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


class TableStore(Mapping):
    """The tables of a data folder as changed by jobs, whose writes go to a folder of their own.

    The data folder is only read.  An append stores the new rows alone, however
    large the table is; a replaced table is stored whole.  Two stores over the
    same folders see the same tables, so a job can be run again on its result.
    """

    def __init__(self, spark: SparkSession, data_dir: str, changes_dir: str):
        self.spark, self.data_dir, self.changes_dir = spark, data_dir, changes_dir.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str, purpose: str) -> "TableStore":
        """A store without changes, which will go to a new folder below the shared checkpoint folder."""
        return cls(spark, data_dir, fresh_dir(spark, purpose))

    def _dir(self, name: str) -> str:
        return f"{self.changes_dir}/{name}"

    def _write(self, name: str, kind: str, rows: DataFrame) -> DataFrame:
        folder = f"{self._dir(name)}/{kind}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def __getitem__(self, name: str) -> DataFrame:
        base = committed_folders(self.spark, f"{self._dir(name)}/version=*")[-1:]
        since = _stamp(base[0]) if base else ""
        parts = [p for p in committed_folders(self.spark, f"{self._dir(name)}/part=*") if _stamp(p) > since]
        if not base and path_exists(self.spark, table_path(self.data_dir, name)):
            base = [table_path(self.data_dir, name)]
        if not base + parts:
            raise KeyError(name)
        table = self.spark.read.parquet((base + parts)[0])
        later = (base + parts)[1:]
        # Appended rows may carry further columns for their reader; the table has its own only.
        return table.unionByName(self.spark.read.schema(table.schema).parquet(*later)) if later else table

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores new rows of a table and returns them as stored."""
        return self._write(name, "part", rows)

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Stores a new version of a table and returns it as stored."""
        return self._write(name, "version", table)
