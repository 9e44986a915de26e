"""Writing the stores: append-only tables, JSON Lines feeds, page messages,
samples for inspection and keyed stores kept as atomically switched
snapshots (plain Parquet has no transactions or MERGE)."""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.functions.columns import utc_day

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


class SnapshotStore:
    """A keyed store kept as immutable Parquet snapshots under
    ``<path>/snapshots/<id>``. Publishing renames a small marker file into
    ``<path>/published/`` under a new, time-ordered name; the store's current
    snapshot is the one named by the greatest marker. A snapshot is written
    completely before its marker appears, so readers never see a half-written
    store and a failed write changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> str | None:
        fs, p, jvm = _fs(self.spark, f"{self.path}/published")
        if not fs.exists(p):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith("_"))
        if not names:
            return None
        return names[-1].split("--", 1)[1]

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        name = self.current()
        if name is None:
            raise FileNotFoundError(f"no snapshot in {self.path}")
        return self.spark.read.parquet(f"{self.path}/snapshots/{name}")

    def stage(self, df: DataFrame, partition_by=None) -> str:
        """Write a complete new snapshot without publishing it; returns its id."""
        name = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path}/snapshots/{name}")
        return name

    def publish(self, name: str) -> None:
        """Make a staged snapshot current with one atomic rename."""
        fs, _, jvm = _fs(self.spark, self.path)
        tmp = f"{self.path}/published/_{uuid.uuid4().hex}"
        _write_text_file(self.spark, tmp, name)
        marker = f"{self.path}/published/{time.time_ns():020d}--{name}"
        ok = fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), jvm.org.apache.hadoop.fs.Path(marker))
        if not ok:
            raise IOError(f"could not publish snapshot {name} in {self.path}")

    def write(self, df: DataFrame, partition_by=None) -> DataFrame:
        """Stage and publish ``df``; returns the published snapshot."""
        self.publish(self.stage(df, partition_by))
        return self.read()


def append_partitioned_by_day(df: DataFrame, path: str, ts_col: str = "fetched_at") -> None:
    """Append rows to a table partitioned by the UTC date of ``ts_col``;
    existing rows are never rewritten or deduplicated."""
    df.withColumn("fetch_date", utc_day(F.col(ts_col))).write.mode("append").partitionBy("fetch_date").parquet(path)


def json_line(*cols) -> F.Column:
    """One JSON object per row with every field, nulls written as null."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def write_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write a one-column frame of text lines as UTF-8 text files."""
    lines.write.mode(mode).text(path)


def run_folder(root: str, run_time: _dt.datetime) -> str:
    """Folder of one run's feed, named by the run time."""
    return f"{root.rstrip('/')}/{run_time.astimezone(_dt.timezone.utc):%Y-%m-%dT%H-%M-%S}"
