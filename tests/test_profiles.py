"""Fight outcomes per weight class, against a direct computation over
built profiles that include missing classes, empty fight lists, blank
methods and round texts without a number; and weight class moves across
profile versions, on built pages and against the version history."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ringcorpus.operators import profiles as P

SCHEMA = ("url string, weight_class string, "
          "fights array<struct<opponent:string, method:string, round:string, time:string>>")

PROFILES = [
    ("u1", "Division: Lightweight", [("Ana Ruiz", "KO/TKO", "Round 1", "4:20"),
                                     ("Bo Lee", "Decision - Split", "Round 3", "5:00"),
                                     ("Cy Dow", "Submission (Rear Naked Choke)", "R2", "1:10")]),
    ("u2", "Weight class: Lightweight ", [("Ana Ruiz", "TKO (Punches)", "Round 2", "0:59"),
                                          ("Di Fox", None, None, None),
                                          ("Ed Gil", "   ", "Round x", None)]),
    ("u3", None, [("Fa Hu", "DQ", "Round 1", "2:00"), ("Go Ito", "No Contest", "Round 2", "3:00"),
                  ("Ha Jo", "Ground and pound", "Round 5", "4:59"), ("Io Ku", "Overturned", "Round 4", "1:00")]),
    ("u4", "Division:  ", []),
    ("u5", "Lightweight", [("Bo Lee", "decision - unanimous", "Round 3", "5:00"),
                           ("Bo Lee", "decision - unanimous", "Round 3", "5:00")]),
]


def _expected():
    def clean(wc):
        if wc is None:
            return None
        wc = re.sub(r"(?i)^\s*(?:division|weight class)\s*:?\s*", "", wc).strip()
        return wc or None

    def klass(m):
        if m is None or m.strip() == "":
            return "unknown"
        for name, pattern in P.METHOD_CLASSES:
            if re.search(pattern, m, re.I):
                return name
        return "other"

    groups = defaultdict(list)
    for url, wc, fights in PROFILES:
        for _, method, rnd, _ in fights:
            digits = re.search(r"[0-9]+", rnd or "")
            groups[(clean(wc), klass(method))].append((url, int(digits.group()) if digits else None))
    totals = defaultdict(int)
    for (wc, _), rows in groups.items():
        totals[wc] += len(rows)
    out = set()
    for (wc, mc), rows in groups.items():
        rounds = [r for _, r in rows if r is not None]
        avg = round(sum(rounds) / len(rounds), 6) if rounds else None
        out.add((wc, mc, len(rows), len({u for u, _ in rows}), avg, round(len(rows) / totals[wc], 6)))
    return out


def test_finish_methods_match_direct_computation(spark):
    got = P.finish_methods(spark.createDataFrame(PROFILES, SCHEMA))
    rows = {tuple(r) for r in got.collect()}
    assert rows == _expected()
    light = {r.method_class: r for r in got.collect() if r.weight_class == "Lightweight"}
    assert light["ko_tko"].fights == 2 and light["ko_tko"].athletes == 2
    assert light["decision"].fights == 3 and light["unknown"].fights == 2
    none = {r.method_class for r in got.collect() if r.weight_class is None}
    assert none == {"disqualification", "no_contest", "ko_tko", "other"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weight_class_moves_match_the_version_history(spark, data_dir, scale):
    import os

    from ringcorpus.plans import stores

    root = os.path.join(data_dir, scale)
    history = stores.profile_history(spark, root).collect()

    def clean(wc):
        if wc is None:
            return None
        return re.sub(r"(?i)^\s*(?:division|weight class)\s*:?\s*", "", wc).strip() or None

    by_url = defaultdict(list)
    for r in history:
        if clean(r.weight_class) is not None:
            by_url[r.url].append((r.version, r.valid_from, clean(r.weight_class)))
    want = set()
    for url, rows in by_url.items():
        rows.sort()
        for (_, _, a), (_, ts, b) in zip(rows, rows[1:]):
            if a != b:
                want.add((url, ts, a, b))
    got = {tuple(r) for r in stores.weight_class_changes(spark, root)
           .select("url", "changed_at", "from_class", "to_class").collect()}
    assert got == want


def test_unlimited_listings_are_dealt_over_tasks(spark, monkeypatch):
    """Every request lists all profiles; no task lists them for all requests."""
    monkeypatch.setattr(P, "SHARE_ROWS", 1024)
    monkeypatch.setattr(P, "TASK_ROWS", 4096)
    requests = spark.range(64).selectExpr("id as req_id", "0 as page_limit", "0 as page_skip")
    profiles = spark.range(10).selectExpr("concat('u', id) as url", "concat('n', id) as name")
    rows = P.list_profiles(requests, profiles).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.req_id, r.pos, r.url, r.name) for r in rows) == [(i, j + 1, f"u{j}", f"n{j}") for i in range(64) for j in range(10)]
    assert max(Counter(r.task for r in rows).values()) < 320
