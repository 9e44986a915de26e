"""Streaming jobs over the page message topic, the clean-document store and
the request log.

Keyed results live in snapshot stores (see :class:`SnapshotStore`): every
micro-batch merges its rows into a new snapshot and publishes it, so the
stores are current after each batch, and replaying a batch after a restart
gives the same stores again. Dead letters and other per-batch outputs are
written to a folder per batch id, which a replay overwrites.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.functions import html_udfs as U
from ringcorpus.operators import messages as M
from ringcorpus.operators import traffic as TR
from ringcorpus.operators.chunks import INDEX_DIM
from ringcorpus.operators.upsert import replace_by_key, upsert_clean_docs, upsert_fields
from ringcorpus.plans.index import VectorIndex
from ringcorpus.session import DEFAULT_NOW, work_path
from ringcorpus.sources import sinks as S
from ringcorpus.sources.tables import read_table
from ringcorpus.streaming.runner import run_each_batch, table_stream

VERSION_KEY = ["msg_ts", "shard", "msg_offset"]


def _merge_into(store: S.SnapshotStore, rows: DataFrame, key) -> None:
    """Replace ``rows``' keys in the store's current snapshot (or start it)."""
    if store.exists():
        store.write(replace_by_key(store.read(), rows, key))
    else:
        store.write(rows)


# -- page messages -----------------------------------------------------------

def dead_letter_messages(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the page messages, writing the ones that fail parsing or
    validation to a dead-letter sink and the good ones to their own sink;
    returns the dead letters: msg_id, value, stage, error."""
    folder = out or work_path(spark, "dead_letters")
    parsed = M.parse_messages(table_stream(spark, root, "html_messages", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        M.dead_letters(batch).write.mode("overwrite").parquet(f"{folder}/dead_letters/batch_id={batch_id}")
        M.good_messages(batch).write.mode("overwrite").parquet(f"{folder}/good/batch_id={batch_id}")
        batch.unpersist()

    run_each_batch(parsed, handle, f"{folder}/_checkpoint")
    return _read_or_empty(spark, f"{folder}/dead_letters", "msg_id bigint, value string, stage string, error string")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(",")]
    if S.path_exists(spark, path):
        return spark.read.parquet(path).select(*cols)
    return spark.createDataFrame([], schema)


def dedup_redelivered_messages(spark: SparkSession, root: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming deduplication of redelivered messages: the first delivery
    of every distinct payload and its number of copies. The per-payload
    minimum and count are kept in the streaming state store; each batch's
    changed payloads are merged into the result store."""
    folder = out or work_path(spark, "first_deliveries")
    firsts = M.first_deliveries(table_stream(spark, root, "html_messages", max_files_per_trigger))
    store = S.SnapshotStore(spark, f"{folder}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_into(store, batch, "vkey")

    run_each_batch(firsts, handle, f"{folder}/_checkpoint", output_mode="update")
    if not store.exists():
        return spark.createDataFrame([], "msg_id bigint, shard int, msg_offset bigint, msg_ts timestamp, copies bigint")
    return store.read().select("msg_id", "shard", "msg_offset", "msg_ts", "copies")


class PageStores:
    """The clean-document and profile stores kept current from page
    messages, with the version (msg_ts, shard, msg_offset) each url holds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.docs = S.SnapshotStore(spark, f"{self.folder}/clean_docs")
        self.profiles = S.SnapshotStore(spark, f"{self.folder}/athlete_profiles")
        self.versions = S.SnapshotStore(spark, f"{self.folder}/versions")

    def ensure(self, docs: DataFrame, profiles: DataFrame) -> None:
        """Start the stores from the given tables unless they exist."""
        if not self.docs.exists():
            self.docs.write(docs.select("url", "text", "updated_at"))
        if not self.profiles.exists():
            self.profiles.write(profiles)
        if not self.versions.exists():
            self.versions.write(self.spark.createDataFrame(
                [], "url string, msg_ts timestamp, shard int, msg_offset bigint"))

    def apply(self, good: DataFrame, now: _dt.datetime, work: str) -> None:
        """Apply a batch of good messages: for every url whose newest message
        is newer than the version the stores hold, clean and extract the page
        once and upsert both stores. All three snapshots are written before
        any is published, and the versions go last, so a batch replayed
        after a failure finishes the same work."""
        latest = M.latest_versions(good)
        held = self.versions.read().select("url", F.struct(*VERSION_KEY).alias("_held"))
        newer = latest.join(held, "url", "left").filter(
            F.col("_held").isNull() | (F.struct(*VERSION_KEY) > F.col("_held")))
        parsed = newer.select("url", *VERSION_KEY,
                              U.page_text_and_profile(F.coalesce("html", F.lit(""))).alias("p"))
        parsed.write.mode("overwrite").parquet(work)
        winners = self.spark.read.parquet(work)
        docs = upsert_clean_docs(self.docs.read(), winners.select("url", F.col("p.text").alias("text")), now)
        prof_cols = [F.col(f"p.{f}").alias(f) for f in U.PROFILE_FIELDS] + [F.col("p.fights").alias("fights")]
        profiles = upsert_fields(self.profiles.read(), winners.select("url", *prof_cols), now)
        versions = replace_by_key(self.versions.read(), winners.select("url", *VERSION_KEY), "url")
        staged = [(self.docs, self.docs.stage(docs)), (self.profiles, self.profiles.stage(profiles)),
                  (self.versions, self.versions.stage(versions))]
        for store, name in staged:
            store.publish(name)


def stream_process_messages(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                            out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: page messages are parsed, bad ones go to dead letters,
    and the newest good version of every url is cleaned, extracted and
    upserted into the clean-document and profile stores. Returns the final
    clean-document store: url, text, updated (set by a message)."""
    folder = out or work_path(spark, "page_stream")
    stores = PageStores(spark, f"{folder}/stores")
    stores.ensure(read_table(spark, root, "clean_docs", ["url", "text", "updated_at"]),
                  read_table(spark, root, "athlete_profiles"))
    parsed = M.parse_messages(table_stream(spark, root, "html_messages", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        M.dead_letters(batch).write.mode("overwrite").parquet(f"{folder}/dead_letters/batch_id={batch_id}")
        stores.apply(M.good_messages(batch), now, f"{folder}/batches/{batch_id}")
        batch.unpersist()

    run_each_batch(parsed, handle, f"{folder}/_checkpoint")
    held = stores.versions.read().select("url", F.lit(True).alias("_set"))
    return stores.docs.read().join(held, "url", "left").select(
        "url", "text", F.coalesce("_set", F.lit(False)).alias("updated"))


# -- vector index ------------------------------------------------------------

def stream_index_documents(spark: SparkSession, root: str, embedder=None, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: every micro-batch of clean-document versions is
    chunked, embedded and swapped into the vector index in one snapshot
    switch (each url's old chunks replaced). Returns url, chunk_id, text of
    the final index."""
    folder = out or work_path(spark, "index_stream")
    index = VectorIndex(spark, f"{folder}/index", INDEX_DIM)
    index.ensure(read_table(spark, root, "doc_chunks", ["id", "url", "chunk_id", "text", "vector"]))
    docs = table_stream(spark, root, "clean_docs", max_files_per_trigger).select("url", "text", "updated_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("url").agg(F.max_by("text", "updated_at").alias("text"))
        index.replace_documents(latest, embedder)

    run_each_batch(docs, handle, f"{folder}/_checkpoint")
    return index.read().select("url", "chunk_id", "text")


# -- request quotas ----------------------------------------------------------

QUOTA_KEY = ["client", "route", "window_start"]


def _requests_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, root, "api_requests", max_files_per_trigger).select(
        "client", "route", F.col("ts").cast("timestamp").alias("ts"))


def _keep_windows(spark: SparkSession, windows: DataFrame, folder: str) -> DataFrame:
    """Keep the current state of each window of a stream in a store, one row per window."""
    store = S.SnapshotStore(spark, f"{folder}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_into(store, batch, QUOTA_KEY)

    run_each_batch(windows, handle, f"{folder}/_checkpoint", output_mode="update")
    return store.read() if store.exists() else spark.createDataFrame([], windows.schema)


def quota_windows(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-client, per-route, per-minute request counts with the
    excess over the limit. Counts live in the state store (no watermark, so
    late rows still count); each batch merges its changed windows into the
    result store."""
    windows = TR.quota_windows(_requests_stream(spark, root, max_files_per_trigger))
    return _keep_windows(spark, windows, out or work_path(spark, "quota_windows"))


def quota_alerts_stream(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per client, route and minute over the limit, with its count
    so far. However late a request arrives, it raises the alert of its
    window or updates it; no window has two alerts, also after a restart
    with more input."""
    alerts = TR.quota_alerts(TR.quota_windows(_requests_stream(spark, root, max_files_per_trigger)))
    return _keep_windows(spark, alerts, out or work_path(spark, "quota_alerts"))
