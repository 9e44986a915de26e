"""Batch audits and repair of the page message topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ringcorpus.operators import messages as M
from ringcorpus.operators.raw import lost_pages
from ringcorpus.session import work_path
from ringcorpus.sources.sinks import json_line
from ringcorpus.sources.tables import read_table


def message_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: message count, offset range, out-of-order deliveries,
    redeliveries and the largest backward time gap."""
    return M.message_lag(read_table(spark, root, "html_messages", ["msg_id", "shard", "msg_offset", "msg_ts", "value"]))


def republish_lost_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the stored pages again whose message never arrived, one message (url, title, status, html) each, to the message
    folder ``out``/messages; returns their rows. A failed write fails the job."""
    folder = out or work_path(spark, "republished")
    raw = read_table(spark, root, "raw_pages", ["url", "title", "status", "html", "fetched_at"])
    found = f"{folder}/{uuid.uuid4().hex}"
    lost_pages(raw, read_table(spark, root, "page_receipts", ["url", "received_at"])).write.parquet(found)
    pages = spark.read.parquet(found)
    pages.select("url", json_line("url", "title", "status", "html").alias("value")).write.mode("append").parquet(f"{folder}/messages")
    return pages
