"""Refreshing and pruning the stores, merged athlete profiles and page rank, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringcorpus.functions import html as H
from ringcorpus.operators.profiles import athlete_master
from ringcorpus.plans import site, stores, upkeep


def day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


RAW = "url string, title string, status int, fetched_at timestamp, html string, source string"


def write_stores(spark, folder, raw, docs, chunks, profiles=()):
    """Pages, documents and chunks made up for a test, as store tables."""
    tables = {
        "raw_pages": ([(u, "", s, t, h, "scrapy") for u, s, t, h in raw], RAW),
        "clean_docs": (docs, "url string, text string, updated_at timestamp"),
        "doc_chunks": (chunks, "id string, url string, chunk_id int, text string, vector array<float>"),
        "athlete_profiles": (profiles, "url string, name string, nickname string, weight_class string, record string, stance string, reach string, height string, "
                                       "dob string, country string, fights array<struct<opponent:string,method:string,round:string,time:string>>, updated_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_failed_refresh_leaves_the_stores_as_they_were(spark, scratch):
    write_stores(spark, f"{scratch}/in", [("a", 200, day(5), "<p>text")], [], [])
    upkeep.refresh_corpus(spark, f"{scratch}/in", out=f"{scratch}/out")
    before = upkeep.current_stores(spark, f"{scratch}/out")

    def broken(texts):
        return [[1.0]] * len(texts)

    with pytest.raises(Exception, match="embedding has 1 values"):
        upkeep.refresh_corpus(spark, f"{scratch}/in", embedder=broken, out=f"{scratch}/out")
    assert upkeep.current_stores(spark, f"{scratch}/out") == before


def test_gone_pages_leave_all_stores(spark, scratch):
    raw = [("a", 200, day(1), ""), ("a", 404, day(2), ""), ("a", 404, day(2), ""), ("b", 404, day(1), ""), ("b", 500, day(2), ""), ("c", 410, day(2), ""), ("c", 200, day(2), ""),
           ("a/", 410, day(3), ""), ("d", None, day(3), ""), (None, 404, day(3), "")]
    docs = [(u, "t", day(1)) for u in ("a", "b", "c", "e", None)]
    write_stores(spark, f"{scratch}/in", raw, docs, [(str(i), u, i, "t", None) for i, u in enumerate(["a", "a", "b", None])])
    found = upkeep.prune_gone_pages(spark, f"{scratch}/in", out=f"{scratch}/out")
    assert sorted((r.url, r.documents, r.profiles, r.chunks) for r in found.collect()) == [("a", 1, 0, 2), ("a/", 0, 0, 0)]
    now = upkeep.current_stores(spark, f"{scratch}/out")
    assert {r.url for r in spark.read.parquet(f"{now}/clean_docs.parquet").collect()} == {"b", "c", "e", None}
    assert {r.id for r in spark.read.parquet(f"{now}/doc_chunks.parquet").collect()} == {"2", "3"}
    again = upkeep.prune_gone_pages(spark, f"{scratch}/in", stores=now, out=f"{scratch}/out")
    assert sorted((r.url, r.documents, r.profiles, r.chunks) for r in again.collect()) == [("a", 0, 0, 0), ("a/", 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stores_of_a_whole_crawl_are_up_to_date_after_one_run(spark, data_dir, folder, scratch):
    root = f"{data_dir}/{folder}"
    found = upkeep.refresh_corpus(spark, root, out=scratch).toPandas()
    assert found["url"].is_unique and (found["embedded"] <= found["new_chunks"]).all() and set(found["action"]) <= {"new", "same", "changed"}
    now = upkeep.current_stores(spark, scratch)
    assert upkeep.refresh_corpus(spark, root, stores=now, out=scratch).count() == 0
    due = set(found["url"])
    old = {r.url: r.text for r in spark.read.parquet(f"{root}/clean_docs.parquet").collect()}
    new = {r.url: r.text for r in spark.read.parquet(f"{now}/clean_docs.parquet").collect()}
    assert {u: t for u, t in old.items() if u not in due} == {u: t for u, t in new.items() if u not in due} and due <= set(new)


def merged_profiles(rows):
    """The newest known value of each field, page by page."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, (r.html or "").encode())):
        if r.url is None or r.status is None or not 200 <= r.status <= 299 or "/athlete/" not in r.url:
            continue
        url = re.sub(r"(?s)[?#].*", "", r.url).rstrip("/")
        parts = urlsplit(url)
        url = f"{parts.scheme}://{parts.netloc.lower()}{parts.path}" if parts.scheme else url
        one = found.setdefault(url, {"fights": []})
        profile = H.profile(H.parse(r.html))
        one["last_fetched_at"] = r.fetched_at
        for field, value in profile.items():
            if field == "fights":
                one["fights"] = [tuple(f[k] for k in ("opponent", "method", "round", "time")) for f in value] or one["fights"]
            elif value and value.strip():
                one[field] = value
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_athlete_master_equals_a_merge_in_python(spark, data_dir, folder):
    expected = merged_profiles(spark.read.parquet(f"{data_dir}/{folder}/raw_pages.parquet").collect())
    found = {r.url: r.asDict() for r in stores.athlete_master(spark, f"{data_dir}/{folder}").collect()}
    assert set(found) == set(expected)
    for url, row in found.items():
        row["fights"] = [tuple(f) for f in row["fights"]]
        assert {k: v for k, v in row.items() if v is not None and k != "url"} == expected[url]


def test_a_later_page_never_clears_a_field(spark):
    rows = [("HTTPS://Cage.test/athlete/A/?x=1", "", 200, day(1), "<h1>Ann</h1><p>Reach: 70 in</p>", ""), ("https://cage.test/athlete/A#top", "", 200, day(2), "<h1> </h1>", ""),
            ("https://cage.test/athlete/a", "", 200, day(2), None, ""), ("https://cage.test/athlete/A", "", 404, day(3), "<h1>Gone</h1>", "")]
    found = {r.url: r for r in athlete_master(spark.createDataFrame(rows, RAW)).collect()}
    one = found["https://cage.test/athlete/A"]
    assert len(found) == 2 and one.name == "Ann" and "70 in" in one.reach and one.fights == [] and one.last_fetched_at.day == 2


def direct_ranks(nodes, edges, followed=0.85):
    at = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        m[at[b], at[a]] = 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - followed * m, np.full(n, (1 - followed) / n)), out


def random_graph(seed):
    draw = np.random.default_rng(seed)
    return {tuple(x) for x in (draw.integers(0, 60, (250, 2)) ** 2 // 60).tolist() if x[0] != x[1] and x[0] % 7}


def test_page_rank_of_the_captured_site(spark, sf001):
    found = site.page_rank(spark, sf001).toPandas()
    edges = {(r.src, r.dst) for r in site.link_graph_edges(spark, sf001).collect() if r.src != r.dst}
    expected, _ = direct_ranks(found["url"].tolist(), edges)
    assert found["url"].is_unique and np.abs(found["rank"] / expected - 1).max() < 1e-6 and found["links_in"].sum() == len(edges)
    assert site.page_rank(spark, sf001).where(F.col("rank") < 0.15 / len(found)).count() == 0


def index_rows(index):
    return [sorted((tuple(map(str, r)) for r in rows.select(*columns).collect())) for rows, columns in
            ((index.documents, ["url", "text"]), (index.postings, ["term", "url", "tf", "doc_len", "places"]))]


def test_keyword_index_follows_changed_pages(spark, scratch):
    # pages and documents made up for this test
    raw = [("a", 200, day(9), "<p>guard guard sweep"), ("b", 200, day(9), None), ("new", 200, day(3), "<p>lock the sweep"), ("kept", 200, day(1), "<p>other")]
    docs = [("a", "guard punch", day(6)), ("b", "punch", day(6)), ("kept", "lock", day(2)), ("none", None, day(2))]
    write_stores(spark, f"{scratch}/in", raw + raw[:1], docs, [])
    found = upkeep.refresh_keyword_index(spark, f"{scratch}/in", out=f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [("guard", 1, 1, 1, 2), ("lock", 1, 2, 1, 2), ("punch", 2, 0, 2, 0), ("sweep", 0, 2, 0, 2)]
    now = upkeep.current_stores(spark, f"{scratch}/out")
    again = upkeep.refresh_keyword_index(spark, f"{scratch}/in", index=now, out=f"{scratch}/out")
    assert again.count() == 0
