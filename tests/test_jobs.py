"""Jobs without a SQL statement, checked against direct computations in
Python over the same tables or by reading their output back: the keyword
index, latency quantiles, feeds and messages, the clean-document sample,
exact duplicate groups, appended raw rows, unanswered searches, the link
graph, the crawl frontier, the batch upkeep of both page stores, an
unlimited crawl of the captured site, the extraction jobs, embeddings,
regex hits, exact vector hits, model answers and search tiers per day."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from ringcorpus.functions import html as H
from ringcorpus.plans import service, site, stores

SCALES = ["sf0.01", "odd"]


def _root(data_dir, scale):
    return os.path.join(data_dir, scale)


def _sql(root, table, query):
    return duckdb.sql(query.replace("{t}", f"'{os.path.join(root, table)}.parquet'")).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_latency_quantiles_are_group_values_near_the_exact_rank(spark, data_dir, scale):
    root = _root(data_dir, scale)
    groups = defaultdict(list)
    rows = _sql(root, "api_requests", "select cast(ts as date), route, latency_ms from {t}")
    for day, route, lat in rows:
        groups[(day, route)].append(lat)
    got = service.route_latency_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.day, r.route)])
        n = len(values)
        assert r.requests == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.day, r.route, q)
            # Ranks are whole numbers, so small groups are allowed one rank.
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def _items(root):
    rows = _sql(root, "site_archive",
                "select url, status, html, headers['date'] from {t} where status between 200 and 299")
    out = {}
    for url, status, html, date in rows:
        title = H.first_title(H.parse(html))
        out[url] = {"url": url, "title": title, "fetched_at": date or "", "status": status, "html": html}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_feed_lines_read_back_as_the_page_items(spark, data_dir, scale):
    root = _root(data_dir, scale)
    want = _items(root)
    got = stores.write_feed_jsonl(spark, root, out=os.path.join(_scratch(), "feeds")).collect()
    assert sorted(r.url for r in got) == sorted(want)
    for r in got:
        obj = json.loads(r.line)
        assert obj == want[r.url]
        assert all(c in r.line for c in set(obj["html"] or "") if ord(c) > 127)


@pytest.mark.parametrize("scale", SCALES)
def test_page_messages_read_back_as_the_raw_rows(spark, data_dir, scale):
    root = _root(data_dir, scale)
    rows = _sql(root, "raw_pages", "select url, title, status, html from {t}")
    want = Counter(json.dumps({"url": u, "title": t, "status": s, "html": h}, sort_keys=True) for u, t, s, h in rows)
    got = stores.publish_page_messages(spark, root, out=os.path.join(_scratch(), "topic")).collect()
    parsed = [json.loads(r.value) for r in got]
    assert all(set(p) == {"url", "title", "status", "html"} for p in parsed)
    assert all(p["url"] == r.url for p, r in zip(parsed, got))
    assert Counter(json.dumps(p, sort_keys=True) for p in parsed) == want


@pytest.mark.parametrize("scale", SCALES)
def test_clean_sample_is_the_first_urls_in_byte_order(spark, data_dir, scale):
    root = _root(data_dir, scale)
    rows = _sql(root, "clean_docs", "select url, text, updated_at from {t}")
    rows.sort(key=lambda r: r[0].encode("utf-8"))
    want = {}
    for url, text, ts in rows[:3]:
        iso = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        want[url] = {"url": url, "text": text, "updated_at": iso}
    got = stores.export_clean_sample(spark, root, out=os.path.join(_scratch(), "sample")).collect()
    assert {r.url: json.loads(r.line) for r in got} == want


@pytest.mark.parametrize("scale", SCALES)
def test_exact_duplicates_match_direct_grouping(spark, data_dir, scale):
    root = _root(data_dir, scale)
    rows = _sql(root, "raw_pages", "select url, fetched_at, html from {t}")
    latest = {}
    for url, ts, html in rows:
        latest.setdefault(url, []).append((ts, html))
    texts = {}
    for url, fetches in latest.items():
        top = max(ts for ts, _ in fetches)
        htmls = {h for ts, h in fetches if ts == top}
        if len(htmls) > 1:
            pytest.skip("a url has two different latest fetches at one instant")
        texts[url] = H.clean_text(H.parse(htmls.pop()))
    groups = defaultdict(list)
    for url, text in texts.items():
        if text != "":
            groups[text].append(url)
    want = {(u, min(us), len(us)) for us in groups.values() if len(us) >= 2 for u in us}
    got = {tuple(r) for r in stores.exact_duplicate_pages(spark, root).select("url", "group_url", "group_size").collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_appended_rows_carry_defaults_and_ingest_time(spark, data_dir, scale):
    root = _root(data_dir, scale)
    now = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    items = _items(root)
    out = os.path.join(_scratch(), "raw")
    first = stores.append_raw_pages(spark, root, now=now, out=out).collect()
    stores.append_raw_pages(spark, root, now=now, out=out)
    assert sorted(r.url for r in first) == sorted(items)
    for r in first:
        item = items[r.url]
        assert (r.title, r.status, r.html, r.source) == (item["title"], item["status"], item["html"] or "", "scrapy")
        assert r.fetched_at.replace(tzinfo=dt.timezone.utc) == now
    stored = spark.read.parquet(os.path.join(out, "raw_pages"))
    assert stored.count() == 2 * len(items)
    assert {r.fetch_date for r in stored.select("fetch_date").distinct().collect()} == {dt.date(2026, 3, 1)}


def test_unanswered_searches_grouped_by_normalised_text(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    answered = {r.req_id for r in service.search_requests(spark, root).select("req_id").distinct().collect()}
    rows = _sql(root, "api_requests",
                "select req_id, q, client, ts from {t} where route = '/search' and q is not null")
    ws = re.compile(r"\s+")
    groups = defaultdict(list)
    for rid, q, client, ts in rows:
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if rid not in answered:
            groups[ws.sub(" ", q).strip(" ").lower()].append((client, ts))
    want = {(qn, len(v), len({c for c, _ in v}), min(t for _, t in v), max(t for _, t in v)) for qn, v in groups.items()}
    got = {(r.qn, r.requests, r.clients, r.first_ts.replace(tzinfo=None), r.last_ts.replace(tzinfo=None))
           for r in service.zero_result_queries(spark, root).collect()}
    assert got == want


def _scratch():
    import tempfile

    return tempfile.mkdtemp(prefix="run-")


def _canonical(url):
    """Fragment dropped, scheme and authority lower-cased, query parameters
    sorted as whole strings."""
    from urllib.parse import urlsplit

    parts = urlsplit(url)
    head = f"{parts.scheme.lower()}:" + (f"//{parts.netloc.lower()}" if parts.netloc or url.split(":", 1)[1].startswith("//") else "")
    head += parts.path
    return head + ("?" + "&".join(sorted(parts.query.split("&"))) if parts.query else "")


def _archive_links(root):
    """(page url, resolved target) for every anchor of the 2xx pages."""
    from urllib.parse import urljoin

    rows = _sql(root, "site_archive", "select url, html from {t} where status between 200 and 299")
    out = []
    for url, html in rows:
        for href, _, _ in H.anchors(H.parse(html)):
            out.append((url, href.strip(" \t\n\r\x0c"), urljoin(url, href.strip(" \t\n\r\x0c"))))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_link_graph_and_broken_links_match_direct_counts(spark, data_dir, scale):
    from urllib.parse import urlsplit

    root = _root(data_dir, scale)
    status = dict(_sql(root, "site_archive", "select url, status from {t}"))
    counts = Counter()
    for src, _, target in _archive_links(root):
        host = (urlsplit(target).hostname or "").lower()
        if host == "cagehub.test" or host.endswith(".cagehub.test"):
            counts[(src, _canonical(target))] += 1
    want = {(s, d, n, status.get(d)) for (s, d), n in counts.items()}
    got = {tuple(r) for r in site.link_graph_edges(spark, root).select("src", "dst", "links", "dst_status").collect()}
    assert got == want
    broken = {e for e in want if e[3] is None or not 200 <= e[3] <= 299}
    got_broken = {tuple(r) for r in site.broken_links(spark, root).select("src", "dst", "links", "dst_status").collect()}
    assert got_broken == broken


@pytest.mark.parametrize("scale", SCALES)
def test_frontier_keeps_unseen_canonical_profile_links(spark, data_dir, scale):
    root = _root(data_dir, scale)
    seen = {_canonical(u) for (u,) in _sql(root, "raw_pages", "select url from {t}")}
    counts = Counter(_canonical(t) for _, href, t in _archive_links(root) if "/athlete/" in href)
    want = {(u, n) for u, n in counts.items() if u not in seen}
    got = {tuple(r) for r in site.dedup_frontier(spark, root).select("url", "sources").collect()}
    assert got == want



def _latest_html(root):
    """url -> html ('' for null) of its latest raw row; None when two
    different rows share the latest instant (either may win)."""
    fetches = defaultdict(list)
    for url, ts, html in _sql(root, "raw_pages", "select url, fetched_at, html from {t}"):
        fetches[url].append((ts, html or ""))
    out = {}
    for url, rows in fetches.items():
        top = max(ts for ts, _ in rows)
        htmls = {h for ts, h in rows if ts == top}
        out[url] = htmls.pop() if len(htmls) == 1 else None
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_processed_stores_equal_direct_upserts(spark, data_dir, scale):
    from ringcorpus.session import DEFAULT_NOW

    root = _root(data_dir, scale)
    now = DEFAULT_NOW.replace(tzinfo=None)
    latest = _latest_html(root)
    report = {}
    out = os.path.join(_scratch(), "processed")
    docs = {r.url: r for r in stores.process_raw_pages(spark, root, out=out, report=report).collect()}
    assert report["raw_rows"] == _sql(root, "raw_pages", "select count(*) from {t}")[0][0]
    old = {u: (t, ts) for u, t, ts in _sql(root, "clean_docs", "select url, text, updated_at from {t}")}
    assert set(docs) == set(old) | set(latest)
    for url, row in docs.items():
        if url in latest:
            assert row.updated_at.replace(tzinfo=None) == now
            if latest[url] is not None:
                assert row.text == H.clean_text(H.parse(latest[url]))
        else:
            assert row.text == old[url][0]
    from ringcorpus.sources.sinks import SnapshotStore

    profiles = {r.url: r for r in SnapshotStore(spark, os.path.join(out, "athlete_profiles")).read().collect()}
    old_names = dict(_sql(root, "athlete_profiles", "select url, name from {t}"))
    assert set(profiles) == set(old_names) | set(latest)
    for url, row in profiles.items():
        if url in latest and latest[url] is not None:
            want = H.profile(H.parse(latest[url]))
            assert (row.name, row.weight_class, row.country, len(row.fights)) == (
                want["name"], want["weight_class"], want["country"], len(want["fights"]))
        elif url not in latest:
            assert row.name == old_names[url]


def _in_domain(url):
    from urllib.parse import urlsplit

    host = (urlsplit(url).hostname or "").lower()
    return host == "cagehub.test" or host.endswith(".cagehub.test")


def _seed_url(url):
    u = url.strip()
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$", u)
    return _canonical(m.group(1).lower() + m.group(2).lower() + m.group(3)) if m else u



@pytest.mark.parametrize("scale", SCALES)
def test_extraction_jobs_equal_the_parser_page_by_page(spark, data_dir, scale):
    """Every extraction job returns, per captured page, what the parser
    gives for that page alone: the pandas UDF plumbing loses, reorders or
    mixes nothing."""
    root = _root(data_dir, scale)
    pages = {u: H.parse(h) for u, h in _sql(root, "site_archive", "select url, html from {t}")}
    profiles = {u: H.profile(p) for u, p in pages.items()}

    text = {r.url: r.text for r in site.clean_pages(spark, root).collect()}
    assert text == {u: H.clean_text(p) for u, p in pages.items()}
    names = {r.url: r.name for r in site.extract_headings(spark, root).collect()}
    assert names == {u: p["name"] for u, p in profiles.items()}
    country = {r.url: r.country for r in site.extract_country(spark, root).collect()}
    assert country == {u: p["country"] for u, p in profiles.items()}
    fields = ["nickname", "weight_class", "record", "stance", "reach", "height", "dob"]
    labels = {r.url: tuple(r[f] for f in fields) for r in site.extract_labels(spark, root).collect()}
    assert labels == {u: tuple(p[f] for f in fields) for u, p in profiles.items()}
    rows = {(r.url, r.pos, r.opponent, r.method, r.round, r.time) for r in site.extract_fight_rows(spark, root).collect()}
    assert rows == {(u, i, f["opponent"], f["method"], f["round"], f["time"])
                    for u, p in profiles.items() for i, f in enumerate(p["fights"])}
    full = {r.url: len(r.fights) for r in site.extract_profiles(spark, root).collect()}
    assert full == {u: len(p["fights"]) for u, p in profiles.items()}


def test_embedded_chunks_are_unit_vectors_one_per_chunk(spark, data_dir):
    import math

    from ringcorpus.plans import index

    root = _root(data_dir, "sf0.01")
    chunks = {(r.url, r.chunk_id) for r in index.chunk_documents(spark, root).collect()}
    first = {(r.url, r.chunk_id): list(r.vector) for r in index.embed_chunks(spark, root).collect()}
    again = {(r.url, r.chunk_id): list(r.vector) for r in index.embed_chunks(spark, root).collect()}
    assert set(first) == chunks and first == again
    for v in first.values():
        assert len(v) == 3072
        assert abs(math.sqrt(sum(x * x for x in v)) - 1.0) < 1e-4


@pytest.mark.parametrize("scale", SCALES)
def test_regex_hits_are_the_first_matching_urls(spark, data_dir, scale):
    """Patterns made of word characters, spaces and . * + ? mean the same
    in Java and Python; for those, each request's hits are the first k
    documents in url order whose text matches, ignoring case."""
    root = _root(data_dir, scale)
    docs = sorted(_sql(root, "clean_docs", "select url, text from {t} where text is not null"),
                  key=lambda r: r[0].encode("utf-8"))
    reqs = _sql(root, "api_requests",
                "select req_id, q, coalesce(k, 5) from {t} where route = '/search' and q is not null")
    simple = re.compile(r"^[\w .*+?]*$")
    want = {}
    for rid, q, k in reqs:
        if not simple.match(q) or re.search(r"[*+?]{2}|^[*+?]| [*+?]", q):
            continue
        rx = re.compile(q, re.IGNORECASE)
        want[rid] = [u for u, t in docs if rx.search(t)][:max(k, 0)]
    got = defaultdict(list)
    for r in service.regex_search(spark, root).filter("error is null").orderBy("req_id", "rank").collect():
        got[r.req_id].append(r.url)
    assert want
    for rid, urls in want.items():
        assert got.get(rid, []) == urls, rid


@pytest.mark.parametrize("scale", SCALES)
def test_vector_hits_equal_a_numpy_ranking(spark, data_dir, scale):
    import numpy as np

    root = _root(data_dir, scale)
    chunks = []
    for cid, url, n, vec in _sql(root, "doc_chunks", "select id, url, chunk_id, vector from {t}"):
        if vec is None or len(vec) != 3072:
            continue
        v = np.array([np.nan if x is None else x for x in vec], dtype=np.float64)
        if not np.all(np.isfinite(v)) or not np.any(v != 0):
            continue
        chunks.append((cid, url, n, v / np.linalg.norm(v)))
    ks = dict(_sql(root, "api_requests", "select req_id, k from {t}"))
    want = {}
    for rid, vec in _sql(root, "query_vectors", "select req_id, vector from {t}"):
        q = np.array(vec, dtype=np.float64)
        if len(q) != 3072 or not np.any(q != 0):
            continue
        q = q / np.linalg.norm(q)
        k = ks.get(rid) if ks.get(rid) is not None else 5
        scored = sorted(((-float(c[3] @ q), c[1], c[2], c[0]) for c in chunks))
        want[rid] = [(cid, round(-s, 6)) for s, _, _, cid in scored[:k]]
    got = defaultdict(list)
    for r in service.vector_search(spark, root).orderBy("req_id", "rank").collect():
        got[r.req_id].append((r.id, round(r.score, 6)))
    assert dict(got) == {r: v for r, v in want.items() if v}


def test_search_tiers_per_day_count_every_request_once(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    tier = {r.req_id: r.tier for r in service.search_requests(spark, root).select("req_id", "tier").distinct().collect()}
    rows = _sql(root, "api_requests",
                "select req_id, cast(ts as date) from {t} where route = '/search' and q is not null")
    want = Counter((day, tier.get(rid, "none")) for rid, day in rows)
    got = {(r.day, r.tier): r.requests for r in service.search_tiers_daily(spark, root).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(rows)
