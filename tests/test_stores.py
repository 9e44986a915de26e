"""Upserts, snapshots, chunking, embedding retries and index replacement."""

from __future__ import annotations

import datetime as dt

import pytest
from ringcorpus.operators.upsert import upsert_clean_docs, upsert_fields
from ringcorpus.sources.sinks import SnapshotStore

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_upsert_clean_docs_last_write_wins_and_keeps_others(spark):
    target = spark.createDataFrame([("a", "old", OLD), ("b", "keep", OLD)], "url string, text string, updated_at timestamp")
    updates = spark.createDataFrame([("a", "new"), ("c", "")], "url string, text string")
    once = upsert_clean_docs(target, updates, NOW)
    got = {r.url: (r.text, r.updated_at) for r in once.collect()}
    assert got["a"][0] == "new" and got["c"][0] == "" and got["b"][0] == "keep"
    assert got["b"][1] == OLD.replace(tzinfo=None) or got["b"][1].astimezone(dt.timezone.utc) == OLD
    twice = upsert_clean_docs(once, updates, NOW)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_field_upsert_writes_nulls_and_keeps_absent_fields(spark):
    target = spark.createDataFrame([("a", "Ana", "Nick", "BR", OLD)],
                                   "url string, name string, nickname string, country string, updated_at timestamp")
    updates = spark.createDataFrame([("a", "Ana R", None), ("b", "Bo", "Bull")], "url string, name string, nickname string")
    got = {r.url: r for r in upsert_fields(target, updates, NOW).collect()}
    assert got["a"].name == "Ana R" and got["a"].nickname is None and got["a"].country == "BR"
    assert got["b"].country is None


def test_snapshot_store_switches_whole_snapshots(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/docs")
    assert not store.exists()
    store.write(spark.createDataFrame([("a", 1)], "url string, v int"))
    staged = store.stage(spark.createDataFrame([("b", 2)], "url string, v int"))
    assert [r.url for r in store.read().collect()] == ["a"]
    store.publish(staged)
    assert [r.url for r in store.read().collect()] == ["b"]
