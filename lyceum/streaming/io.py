"""Stream sources over table files, and result tables that update-mode queries keep current."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table: its folder of Parquet files, or its single Parquet file.

    New files dropped into the folder are picked up in later micro-batches; the
    schema is taken from the table as it is now.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def folder_stream(spark: SparkSession, folder: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files shaped like ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def append_updates(result: DataFrame, path: str) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch`` of an update-mode query: appends each micro-batch to the Parquet folder ``path``.

    ``batch_id`` tells the batches apart.  A batch replayed after a stop carries the same rows again, since the
    checkpoint fixes its input, so :func:`latest_rows` reads the same table with or without the copies.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    # No rows, but the columns: a stream that has delivered nothing yet reads as an empty table.
    write(result.sparkSession.createDataFrame([], result.schema), -1)
    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch that touched it."""
    updates = spark.read.parquet(path)
    values = F.struct(*[c for c in updates.columns if c not in (*keys, "batch_id")])
    return updates.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("latest")).select(*keys, "latest.*")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed incrementally)."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
