"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", partitions: int = 8, app: str = "pitwall") -> SparkSession:
    """A local session with UTC time, AQE and no web UI.

    When the environment names no checkpoint folder, the session gets a fresh private one,
    as a cluster would name a shared one in ``spark.checkpoint.dir``.
    """
    folder = os.environ.get("PITWALL_CHECKPOINT_DIR") or tempfile.mkdtemp(prefix="pitwall-ckpt-")
    _expose_package_to_workers()
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", folder)
        .config("spark.driver.memory", os.environ.get("PITWALL_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _expose_package_to_workers() -> None:
    """Let local Python workers import this package (a cluster installs it or ships it)."""
    parent = str(Path(__file__).resolve().parents[1])
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([parent, *paths])


def ensure_worker_imports(spark: SparkSession) -> None:
    """Let this session's Python workers import the package from where the driver has it.

    Adds the package's folder to the ``PYTHONPATH`` the session hands to new Python
    workers; an installed package (the cluster case) is found either way.
    """
    parent = str(Path(__file__).resolve().parents[1])
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join([parent, *paths])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session.  Only a local session without the setting gets a private
    folder, set once for that session; executors of a cluster could not share one.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_checkpoint_location(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint location for one streaming query, under the shared folder."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)  # tables of the innermost block


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete at the end of the block the tables that :func:`materialize` stored in it.

    The block gets the list of their folders, in the order of their making; what it takes off
    the list stays.  Nothing that reads a deleted table may be used afterwards.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, name: str, by: str | None = None):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    With ``by`` there is one folder for each value of that column, and a filter on it reads no other.

    Cuts the lineage of an expensive intermediate: later stages (and retried tasks after
    a lost executor) read the stored table instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = new_checkpoint_location(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    # Stored texts are read once or twice: the smaller file is worth its time.
    write = df.write.option("compression", "zstd")
    if by is None:
        write.parquet(path)
        return spark.read.parquet(path)
    write.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
