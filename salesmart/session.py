"""Session helpers: a tuned SparkSession for local runs and the shared scratch location.

Jobs that must cut lineage or write intermediate tables use the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a local
session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cpus: int | str = "*", app: str = "salesmart", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time, adaptive execution and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Java never compiles a method longer than 8,000 bytes, and the column rules together generate a longer one. Under this
# limit Spark evaluates such steps by many short methods instead, which takes less than half the time.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for what is written or started inside; afterwards the session has its own ones again."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only when the session lacks one.

    A cluster session must name ``spark.checkpoint.dir`` on shared storage. A local session
    without it gets a private temporary folder, which is safe because all its tasks run here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder name under the shared checkpoint location, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several uses inside: computed once, and kept on the executors' disks with its partitions in order."""
    with settings(df.sparkSession, SHORT_METHODS):
        df = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint location and read it back.

    This cuts the lineage like a checkpoint, but computes ``df`` a single time: later steps read
    the written files, so retried tasks or lost executors cannot change what they see.
    """
    path = run_folder(df.sparkSession, name)
    with settings(df.sparkSession, SHORT_METHODS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
