"""SparkSession helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
JOBS_AT_ONCE = 8


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "lyceum") -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it, so
    that a lost executor never takes the only copy with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Runs jobs that don't depend on one another, up to ``JOBS_AT_ONCE`` at a time, and returns their results in order.

    Small tables take a task or two each, so writing them in turn would leave most of a cluster idle.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
