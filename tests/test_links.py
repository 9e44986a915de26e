"""Link jobs over small built pages: profile links, next links, URL
resolution, allowed domains, canonical frontier, robots and archive fetches."""

from __future__ import annotations

from ringcorpus.operators import links as L

PAGE = "https://example.com/athletes/all?page=1"


def _pages(spark, html, url=PAGE, status=200):
    return spark.createDataFrame([(url, status, html)], "url string, status int, html string")


def test_extract_links_matches_the_raw_href_case_sensitively(spark):
    html = '<a href="/athlete/ana">a</a><a href="/athletes/all">b</a><a href="/Athlete/bo">c</a><!-- <a href="/athlete/x"> -->'
    rows = L.extract_links(_pages(spark, html)).collect()
    assert [(r.pos, r.href) for r in rows] == [(0, "/athlete/ana")]


def test_next_page_link_takes_the_first_marked_anchor(spark):
    html = '<a rel="next" href="?page=2">n</a><a class="pager__item--next" href="?page=3">m</a>'
    row = L.next_page_links(_pages(spark, html)).collect()[0]
    assert row.href == "?page=2"
    assert row.next_url == "https://example.com/athletes/all?page=2"


def test_resolve_links(spark):
    html = '<a href="../athlete/bo">1</a><a href="?page=2">2</a><a href="//cdn.example.net/athlete/x">3</a><a href=" mailto:a@b.c ">4</a>'
    got = [r.target for r in L.resolve_links(_pages(spark, html)).orderBy("pos").collect()]
    assert got == ["https://example.com/athlete/bo", "https://example.com/athletes/all?page=2",
                   "https://cdn.example.net/athlete/x", "mailto:a@b.c"]


def test_filter_allowed_domains(spark):
    df = spark.createDataFrame([("https://m.example.com/a",), ("https://notexample.com/a",), ("https://EXAMPLE.com/",),
                                ("mailto:x@example.com",)], "target string")
    got = sorted(r.target for r in L.filter_allowed_domains(df, ("example.com",)).collect())
    assert got == ["https://EXAMPLE.com/", "https://m.example.com/a"]


def test_dedup_frontier_ignores_fragment_and_parameter_order(spark):
    frontier = spark.createDataFrame([("https://e.com/a?x=1&y=2",), ("https://E.com/a?y=2&x=1#top",), ("https://e.com/b",)], "url string")
    seen = spark.createDataFrame([("https://e.com/b#f",)], "url string")
    rows = L.dedup_frontier(frontier, seen).collect()
    assert [(r.url, r.sources) for r in rows] == [("https://e.com/a?x=1&y=2", 2)]


def test_robots_longest_match_wins_and_no_file_allows(spark):
    robots = spark.createDataFrame([(
        "https://e.com",
        "# comment\r\nUser-agent: BadBot\nDisallow: /\n\nUser-agent: *\nDisallow: /a\nAllow: /a/b\nDisallow: /*?ref=\nAllow: /x$\nDisallow: /x\n",
    )], "origin string, body string")
    urls = ["https://e.com/a/x", "https://e.com/a/b", "https://e.com/c", "https://e.com/c?ref=1",
            "https://e.com/x", "https://e.com/xy", "https://other.com/a"]
    cands = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.allowed for r in L.filter_robots(cands, robots).collect()}
    assert got == {"https://e.com/a/x": False, "https://e.com/a/b": True, "https://e.com/c": True,
                   "https://e.com/c?ref=1": False, "https://e.com/x": True, "https://e.com/xy": False,
                   "https://other.com/a": True}


def test_robots_rules_groups(spark):
    robots = spark.createDataFrame([("https://e.com", "Disallow: /early\nUser-agent: A\nUser-agent: B\nDisallow: /p # c\nCrawl-delay: 2\nUser-agent: C\nAllow:\n")],
                                   "origin string, body string")
    got = sorted((r.line_no, r.agent, r.kind, r.path) for r in L.robots_rules(robots).collect())
    assert got == [(4, "a", "disallow", "/p"), (4, "b", "disallow", "/p"), (7, "c", "allow", "")]


def test_fetch_from_archive_follows_one_redirect_and_keeps_2xx(spark):
    archive = spark.createDataFrame([
        ("https://e.com/ok", 200, {}, "ok"), ("https://e.com/gone", 404, {}, "x"),
        ("https://e.com/moved", 301, {"location": "https://e.com/ok"}, ""),
    ], "url string, status int, headers map<string,string>, html string")
    reqs = spark.createDataFrame([("https://e.com/ok",), ("https://e.com/gone",), ("https://e.com/moved",), ("https://e.com/none",)], "url string")
    got = sorted((r.url, r.final_url, r.status) for r in L.fetch_from_archive(reqs, archive).collect())
    assert got == [("https://e.com/moved", "https://e.com/ok", 200), ("https://e.com/ok", "https://e.com/ok", 200)]
