"""Reading the stores.

Every store is a Parquet table named ``<root>/<name>.parquet``. Reads always
project the columns a job needs so that only those reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The size of a table split at Spark's default settings.
SPLIT_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan one store, keeping only ``columns`` when given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df


def scan_clean_docs(spark: SparkSession, root: str) -> DataFrame:
    """url and text of the clean-document store; a missing text reads as ''."""
    docs = read_table(spark, root, "clean_docs", ["url", "text"])
    return docs.select("url", F.coalesce("text", F.lit("")).alias("text"))


def spread(df: DataFrame, key=None) -> DataFrame:
    """Give CPU-heavy per-row work (HTML parsing, model calls) at least one
    partition per core. Inputs that the planner takes for large arrive in many
    splits and are left as they are, so this adds no shuffle at scale. Only the
    planner's estimate is read: nothing of ``df`` is executed."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate >= cores * SPLIT_BYTES:
        return df
    return df.repartition(cores, key) if key is not None else df.repartition(cores)
