"""Streaming jobs give the batch result in one micro-batch or many, and a
restart after a stop ends in the same stores as an uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringcorpus.operators import messages as M
from ringcorpus.operators import traffic as TR
from ringcorpus.plans import index as index_jobs
from ringcorpus.streaming import jobs as S
from ringcorpus.sources.tables import read_table


def _split(src: str, dst_dir: str, parts: int, order: str, take=None) -> None:
    """Copy a table into ``parts`` files in ``order`` (or only the first ``take`` files)."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dst_dir, exist_ok=True)
    n = table.num_rows
    step = -(-n // parts)
    for i in range(parts if take is None else take):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


@pytest.fixture()
def root(sf001, scratch):
    """A store folder whose message, request and document tables are split into files."""
    base = os.path.join(scratch, "root")
    os.makedirs(base)
    for t in ["athlete_profiles", "doc_chunks"]:
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), os.path.join(base, f"{t}.parquet"))
    _split(os.path.join(sf001, "html_messages.parquet"), os.path.join(base, "html_messages.parquet"), 4, "msg_id")
    _split(os.path.join(sf001, "api_requests.parquet"), os.path.join(base, "api_requests.parquet"), 3, "req_id")
    _split(os.path.join(sf001, "clean_docs.parquet"), os.path.join(base, "clean_docs.parquet"), 3, "url")
    return base


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dead_letters_match_batch_validation(spark, root, scratch):
    got = S.dead_letter_messages(spark, root, out=f"{scratch}/dl", max_files_per_trigger=1)
    want = M.dead_letters(M.parse_messages(read_table(spark, root, "html_messages")))
    assert _rows(got, ["msg_id", "stage"]) == _rows(want, ["msg_id", "stage"])
    assert got.filter(F.col("stage") == "parse").count() > 0


def test_dedup_in_many_batches_equals_batch(spark, root, scratch):
    cols = ["msg_id", "shard", "msg_offset", "msg_ts", "copies"]
    got = S.dedup_redelivered_messages(spark, root, out=f"{scratch}/dd", max_files_per_trigger=1)
    want = M.first_deliveries(read_table(spark, root, "html_messages"))
    assert _rows(got, cols) == _rows(want, cols)


def test_quota_windows_stream_equals_batch(spark, root, scratch):
    cols = ["client", "route", "window_start", "requests", "excess"]
    got = S.quota_windows(spark, root, out=f"{scratch}/qw", max_files_per_trigger=1)
    want = TR.quota_windows(read_table(spark, root, "api_requests"))
    assert _rows(got, cols) == _rows(want, cols)


def test_late_requests_update_alerts_across_restarts(spark, scratch):
    """Made-up requests: 70 within a minute, then late ones, each lot read after a restart."""
    minute, folder = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc), f"{scratch}/late/api_requests.parquet"

    def alerts_after(*lots):
        rows = [(client, "/search", minute + dt.timedelta(hours=hours, seconds=i % 60)) for client, hours, n in lots for i in range(n)]
        spark.createDataFrame(rows, "client string, route string, ts timestamp").coalesce(1).write.mode("append").parquet(folder)
        return _rows(S.quota_alerts_stream(spark, f"{scratch}/late", out=f"{scratch}/alerts"), ["client", "requests", "excess"])

    assert alerts_after(("a", 0, 70), ("b", 0, 60), ("c", 11, 1)) == [("a", 70, 10)]
    assert alerts_after(("a", 0, 5), ("b", 0, 1)) == [("a", 75, 15), ("b", 61, 1)]
    assert alerts_after(("d", -11, 61)) == [("a", 75, 15), ("b", 61, 1), ("d", 61, 1)]


def test_process_messages_batches_and_restart(spark, root, scratch, sf001):
    cols = ["url", "text", "updated"]
    one = S.stream_process_messages(spark, root, out=f"{scratch}/one")
    many = S.stream_process_messages(spark, root, out=f"{scratch}/many", max_files_per_trigger=1)
    assert _rows(many, cols) == _rows(one, cols)
    assert one.filter("updated").count() > 0
    # Stop after half the messages, then restart on the whole topic.
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    for t in ["athlete_profiles", "clean_docs"]:
        src = os.path.join(root, f"{t}.parquet")
        dst = os.path.join(half, f"{t}.parquet")
        shutil.copytree(src, dst) if os.path.isdir(src) else shutil.copy(src, dst)
    _split(os.path.join(sf001, "html_messages.parquet"), os.path.join(half, "html_messages.parquet"), 4, "msg_id", take=2)
    S.stream_process_messages(spark, half, out=f"{scratch}/restart", max_files_per_trigger=1)
    _split(os.path.join(sf001, "html_messages.parquet"), os.path.join(half, "html_messages.parquet"), 4, "msg_id")
    restarted = S.stream_process_messages(spark, half, out=f"{scratch}/restart", max_files_per_trigger=1)
    assert _rows(restarted, cols) == _rows(one, cols)


def test_index_stream_equals_batch_index(spark, root, scratch):
    cols = ["url", "chunk_id", "text"]
    got = S.stream_index_documents(spark, root, out=f"{scratch}/ix", max_files_per_trigger=1)
    want = index_jobs.index_documents(spark, root, out=f"{scratch}/batch_ix")
    assert _rows(got, cols) == _rows(want, cols)
