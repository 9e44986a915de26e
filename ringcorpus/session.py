"""Session helpers: building a session, shipping this package to Python
workers, and finding the shared folder for checkpoints and snapshots."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = _dt.timezone.utc

# The instant used for "now" when a job is not given one: the end of the
# period covered by the stores, so that reruns are reproducible.
DEFAULT_NOW = _dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=UTC)

_PACKAGE_SHIPPED = False


def ship_package() -> None:
    """Pickle this package by value into every Python UDF closure so that
    executors need not have it installed."""
    global _PACKAGE_SHIPPED
    if _PACKAGE_SHIPPED:
        return
    from pyspark import cloudpickle

    import ringcorpus

    cloudpickle.register_pickle_by_value(ringcorpus)
    _PACKAGE_SHIPPED = True


def build_session(master: str = "local[*]", app_name: str = "ringcorpus",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for this library: UTC clock, adaptive execution,
    Arrow batches for pandas UDFs and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package()
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session that names none (a test or a laptop run) gets a new
    private folder, registered as its checkpoint folder. On a cluster a
    machine-local folder would be lost with its executor, so a cluster
    session without the setting is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage; "
                             "jobs write snapshots and crawl rounds there")
        configured = tempfile.mkdtemp(prefix="ringcorpus-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from
    there: a table that several parts of one plan read is computed once,
    and a lost executor does not take it with it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Like ``materialize``, as a compressed Parquet table: for large tables whose partitioning does not matter."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
