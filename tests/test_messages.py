"""Validation of page messages and folding of letters, on texts made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from ringcorpus.functions.columns import fold_diacritics
from ringcorpus.operators.messages import parse_messages
from ringcorpus.plans.messages import republish_lost_pages

MESSAGES = {
    '{"url":"a","status":200}': (None, 200),
    '{"url":"a","url":"b","status":1,"status":200}': (None, 200),
    '{"url":"a","status":1234567890123456789.0}': ("validate", None),
    '{"url":"a","status":200.0}': ("validate", None),
    '{"url":"a","status":2e2}': ("validate", None),
    '{"url":"a","status":' + "9" * 39 + "}": (None, None),
    '{"url":"a","status":1234567890123456789}': (None, None),
    '{"url":"a","status":true}': ("validate", None),
    '{"url":"a","status":"200","status":"x"}': ("validate", None),
    '{"url":" ","url":" "}': ("validate", None),
    '{"url":"a"} x': ("parse", None),
    '{"url":"a","x":NaN}': ("parse", None),
    "[1]": ("parse", None),
    "{bad": ("parse", None),
    "": ("parse", None),
    None: ("parse", None),
}


def test_messages_are_validated_by_their_text(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(MESSAGES)], "msg_id long, value string")
    found = {r.value: (r.stage, r.status) for r in parse_messages(rows).collect()}
    assert found == MESSAGES


@pytest.mark.parametrize("text", ["한글 값 가힣", "Ünï 한 é", "plain", "", None])
def test_folding_equals_canonical_decomposition(spark, text):
    found = spark.createDataFrame([(text,)], "t string").select(fold_diacritics(F.col("t"))).first()[0]
    assert found == (text and "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)))


def test_lost_pages_are_sent_once_more(spark, scratch):
    # pages and receipts made up for this test
    def at(minute):
        return dt.datetime(2026, 1, 1, 12, minute, tzinfo=dt.timezone.utc)

    pages = [("a", None, 200, "old", at(0)), ("a", None, 200, "new", at(30)), ("a", "t", None, None, at(30)), ("b", "t", 200, "x", at(30)), ("b", "t", 200, "x", at(30)), ("c", "t", 404, "y", at(5))]
    receipts = [("a", at(19)), ("b", at(20)), ("b", at(1)), ("other", at(40))]
    raw, seen = "url string, title string, status int, html string, fetched_at timestamp", "url string, received_at timestamp"
    spark.createDataFrame(pages, raw).write.parquet(f"{scratch}/1/raw_pages.parquet")
    spark.createDataFrame(receipts, seen).write.parquet(f"{scratch}/1/page_receipts.parquet")
    found = republish_lost_pages(spark, f"{scratch}/1", out=f"{scratch}/out").collect()
    assert sorted((r.url, r.title, r.status, r.html, r.last_received_at and r.last_received_at.minute) for r in found) == [("a", None, 200, "new", 19), ("c", "t", 404, "y", None)]
    sent = spark.read.parquet(f"{scratch}/out/messages")
    assert sorted((json.loads(r.value) for r in sent.collect()), key=lambda m: m["url"]) == [
        {"url": "a", "title": None, "status": 200, "html": "new"}, {"url": "c", "title": "t", "status": 404, "html": "y"}]
    spark.createDataFrame(pages, raw).write.parquet(f"{scratch}/2/raw_pages.parquet")
    spark.createDataFrame(receipts + [(r.url, at(45)) for r in sent.collect()], seen).write.parquet(f"{scratch}/2/page_receipts.parquet")
    assert republish_lost_pages(spark, f"{scratch}/2").count() == 0
