"""Serving requests from their own texts, and the ledger that keeps finished model calls."""

from __future__ import annotations

import os

import numpy as np
import pytest
from ringcorpus.plans import service

REQUESTS = "req_id long, route string, q string, k int"


def write_tables(spark, folder, requests, docs):
    """Requests and documents made up for a test."""
    spark.createDataFrame(requests, REQUESTS).write.parquet(f"{folder}/api_requests.parquet")
    spark.createDataFrame(docs, "url string, text string").write.parquet(f"{folder}/clean_docs.parquet")


def test_an_empty_log_serves_nothing(spark, scratch):
    write_tables(spark, scratch, [], [("a", "some text")])
    assert service.serve_requests(spark, scratch, out=f"{scratch}/out").count() == 0


def test_requests_without_documents_get_no_hits(spark, scratch):
    write_tables(spark, scratch, [(1, "/qa", "who", 3)], [])
    row = service.serve_requests(spark, scratch, out=f"{scratch}/out").first()
    assert row.hits == [] and row.answer == "I don't know."
