"""Running Structured Streaming jobs over file sources.

Every streaming job here reads a Parquet table as a file stream, processes
whatever is available in one or more micro-batches (``availableNow``) and
keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ringcorpus.sources import sinks as S


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a glob that matches only that file."""
    fs, p, _ = S._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over the Parquet files at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A store table read as a stream, with the schema its files carry."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return file_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def run_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", name: str | None = None) -> None:
    """Run ``handler`` on every micro-batch of what is available now and
    wait for the end; a failed batch fails the job."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handler).trigger(availableNow=True).start()
    query.awaitTermination()
