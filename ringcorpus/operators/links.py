"""Link processing over tables of captured pages: anchors, resolution,
domain and robots filtering, canonical frontier deduplication, archive
fetches and the site's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringcorpus.functions import html_udfs as U
from ringcorpus.functions.columns import canonical_url, url_host
from ringcorpus.functions.urls import resolve_url, strip_ascii_ws
from ringcorpus.sources.tables import spread

PROFILE_MARKER = "/athlete/"
NEXT_CLASS = "pager__item--next"
NEXT_REL = "next"


def ok_status(status) -> F.Column:
    return F.col(status).between(200, 299) if isinstance(status, str) else status.between(200, 299)


def page_anchors(pages: DataFrame) -> DataFrame:
    """url and the array of anchors (href, classes, rel) of each 2xx page."""
    src = spread(pages.filter(ok_status("status")).select("url", "html"))
    return src.select("url", U.page_anchors(F.col("html")).alias("anchors"))


def extract_links(pages: DataFrame, contains: str = PROFILE_MARKER) -> DataFrame:
    """url, pos, href of every anchor whose raw href contains ``contains``."""
    anchors = page_anchors(pages)
    matching = F.filter("anchors", lambda a: F.contains(a["href"], F.lit(contains)))
    return anchors.select("url", F.posexplode(matching).alias("pos", "a")).select(
        "url", F.col("pos").cast("int").alias("pos"), F.col("a.href").alias("href")
    )


def next_from_anchors(anchors: DataFrame) -> DataFrame:
    """url, href of the first next-page anchor; an empty href gives no row."""
    marked = F.filter(
        "anchors",
        lambda a: F.array_contains(a["classes"], F.lit(NEXT_CLASS)) | F.coalesce(a["rel"] == F.lit(NEXT_REL), F.lit(False)),
    )
    first = F.get(marked, 0)
    return (
        anchors.select("url", first["href"].alias("href"))
        .filter(F.col("href").isNotNull() & (F.col("href") != ""))
    )


def next_page_links(pages: DataFrame) -> DataFrame:
    """url, href and resolved next_url of each page's next-page link."""
    nxt = next_from_anchors(page_anchors(pages))
    return nxt.select("url", "href", resolve_url(F.col("url"), F.col("href")).alias("next_url"))


def resolve_links(pages: DataFrame) -> DataFrame:
    """One edge per anchor: url, pos, trimmed href and the resolved target."""
    anchors = page_anchors(pages)
    edges = anchors.select("url", F.posexplode("anchors").alias("pos", "a")).select(
        "url", F.col("pos").cast("int").alias("pos"), strip_ascii_ws(F.col("a.href")).alias("href")
    )
    return edges.select("url", "pos", "href", resolve_url(F.col("url"), F.col("href")).alias("target"))


def in_domains(url_col, domains) -> F.Column:
    """True when the URL's lower-cased host is one of ``domains`` or a subdomain."""
    host = url_host(url_col)
    doms = F.array(*[F.lit(d.lower()) for d in domains])
    return F.exists(doms, lambda d: (host == d) | F.endswith(host, F.concat(F.lit("."), d)))


def filter_allowed_domains(targets: DataFrame, domains=("cagehub.test",), col: str = "target") -> DataFrame:
    """Keep rows whose ``col`` host is an allowed domain or its subdomain."""
    return targets.filter(in_domains(F.col(col), domains))


def dedup_frontier(frontier: DataFrame, seen: DataFrame) -> DataFrame:
    """Canonical frontier URLs not already requested: url, sources (frontier
    rows with that canonical form). Both sides shuffle on the canonical key;
    the count is pre-aggregated map-side so a hot URL costs one row per task."""
    canon = frontier.select(canonical_url(F.col("url")).alias("url"))
    counted = canon.groupBy("url").agg(F.count(F.lit(1)).alias("sources"))
    seen_c = seen.select(canonical_url(F.col("url")).alias("url")).distinct()
    return counted.join(seen_c, "url", "left_anti")


# -- robots.txt -------------------------------------------------------------

def _trimmed(text: F.Column) -> F.Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def robots_rules(robots: DataFrame) -> DataFrame:
    """origin, line_no, agent, kind, path: one row per Allow/Disallow line and
    user agent of its group. A group is a run of User-agent lines followed by
    rules, until a User-agent line that follows a rule."""
    lines = robots.select("origin", F.posexplode(F.split("body", r"\r?\n")).alias("i", "raw"))
    lines = lines.select(
        "origin",
        (F.col("i") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", "#.*$", "").alias("line"),
    )
    parsed = lines.select(
        "origin", "line_no",
        F.lower(_trimmed(F.regexp_extract("line", r"^([^:]*):", 1))).alias("field"),
        _trimmed(F.regexp_extract("line", r"^[^:]*:(.*)$", 1)).alias("value"),
        F.col("line").contains(":").alias("has_colon"),
    ).filter(F.col("has_colon") & F.col("field").isin("user-agent", "allow", "disallow"))
    w = Window.partitionBy("origin").orderBy("line_no")
    is_ua = F.col("field") == "user-agent"
    prev_field = F.lag("field").over(w)
    starts = is_ua & (prev_field.isNull() | (prev_field != "user-agent"))
    grouped = parsed.withColumn("group_id", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agents = (
        grouped.filter(is_ua)
        .groupBy("origin", "group_id")
        .agg(F.collect_set(F.lower("value")).alias("agents"))
    )
    rules = grouped.filter(~is_ua & (F.col("group_id") > 0)).select(
        "origin", "line_no", "group_id", F.col("field").alias("kind"), F.col("value").alias("path")
    )
    return rules.join(agents, ["origin", "group_id"]).select(
        "origin", "line_no", F.explode("agents").alias("agent"), "kind", "path"
    )


def _rule_regex(path: F.Column) -> F.Column:
    """robots path pattern as an anchored Java regex: '*' any run, final '$' end."""
    anchored = F.endswith(path, F.lit("$"))
    body = F.when(anchored, F.expr("substring(path, 1, length(path) - 1)")).otherwise(path)
    quoted = F.concat(F.lit("\\Q"), F.array_join(F.split(body, r"\*"), "\\E.*\\Q"), F.lit("\\E"))
    return F.concat(F.lit("^"), quoted, F.when(anchored, F.lit("$")).otherwise(F.lit("")))


def url_origin(url: F.Column) -> F.Column:
    scheme = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    return F.concat(scheme, F.lit("://"), url_host(url))


def url_path_query(url: F.Column) -> F.Column:
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(F.when(path == "", F.lit("/")).otherwise(path), query)


# Robots rules (of one agent, over all origins) broadcast to the candidates
# when there are at most this many.
BROADCAST_RULES = 1_000_000


def robots_verdicts(candidates: DataFrame, rules: DataFrame, agent: str = "*", col: str = "url",
                    small_rules: bool | None = None) -> DataFrame:
    """``col`` and ``allowed`` for every candidate URL under the rules of
    ``agent`` (longest matching rule wins, Allow wins ties, no rule allows).
    Candidates join their host's rules on origin. Most candidates of a crawl
    share one origin, so a shuffle join would put them in one task; the
    rules are broadcast when their counted size allows, and otherwise left
    to a shuffle join whose hot origin adaptive execution splits. A caller
    that has already sized the rules passes ``small_rules``."""
    r = rules.filter(F.col("agent") == agent).filter(F.col("path") != "").select(
        "origin", "kind", "path", F.length("path").alias("rule_len")
    ).withColumn("rx", _rule_regex(F.col("path")))
    c = candidates.select(F.col(col).alias("_u")).distinct().select(
        "_u", url_origin(F.col("_u")).alias("origin"), url_path_query(F.col("_u")).alias("_pq")
    )
    small = r.count() <= BROADCAST_RULES if small_rules is None else small_rules
    joined = c.join(F.broadcast(r) if small else r, "origin", "left")
    hit = F.col("rx").isNotNull() & F.coalesce(F.expr("_pq rlike rx"), F.lit(False))
    matched = F.when(hit, F.struct("rule_len", (F.col("kind") == "allow").alias("allow")))
    decided = joined.groupBy("_u").agg(F.max(matched).alias("best"))
    return decided.select(
        F.col("_u").alias(col),
        F.coalesce(F.col("best.allow"), F.lit(True)).alias("allowed"),
    )


def filter_robots(candidates: DataFrame, robots: DataFrame, agent: str = "*") -> DataFrame:
    """url, allowed for each distinct candidate URL."""
    return robots_verdicts(candidates, robots_rules(robots), agent)


# -- archive fetches ----------------------------------------------------------

def fetch_from_archive(requests: DataFrame, archive: DataFrame, col: str = "url", few: bool = False) -> DataFrame:
    """Answer each requested URL from the captured site: a 3xx with a
    ``location`` header is followed once; only 2xx answers pass.
    Returns the request columns plus final_url, status, html and the
    ``date`` header text of the final response.

    With ``few`` the requests are sent to the tasks that read the archive, so
    that its pages are neither shuffled nor collected for a broadcast."""
    def sent(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if few else rows

    pages = archive.select(
        F.col("url").alias("_page"), F.col("status").alias("_status"), F.col("html").alias("_html"),
        F.try_element_at("headers", F.lit("location")).alias("_location"),
        F.try_element_at("headers", F.lit("date")).alias("_date"),
    )
    names = requests.columns
    answer = [*names, "_page", "_status", "_html", "_date"]
    redirect = F.coalesce(F.col("_status").between(300, 399), F.lit(False)) & F.col("_location").isNotNull()
    first = pages.join(sent(requests), F.col("_page") == F.col(col))
    moved = first.filter(redirect).select(*names, F.col("_location").alias("_target"))
    second = pages.join(sent(moved), F.col("_page") == F.col("_target"))
    out = first.filter(~redirect).select(*answer).unionByName(second.select(*answer)).filter(ok_status("_status"))
    return out.select(*names, F.col("_page").alias("final_url"), F.col("_status").alias("status"),
                      F.col("_html").alias("html"), F.col("_date").alias("date"))


def canonical_edges(pages: DataFrame, domains=("cagehub.test",)) -> DataFrame:
    """src, dst, links: canonical in-domain link edges of 2xx pages."""
    edges = resolve_links(pages).select(F.col("url").alias("src"), canonical_url(F.col("target")).alias("dst"))
    edges = edges.filter(in_domains(F.col("dst"), domains))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def link_graph_edges(pages: DataFrame, domains=("cagehub.test",)) -> DataFrame:
    """src, dst, links, dst_status: the site's canonical in-domain link graph."""
    status = pages.select(F.col("url").alias("dst"), F.col("status").alias("dst_status"))
    return canonical_edges(pages, domains).join(status, "dst", "left").select("src", "dst", "links", "dst_status")


def broken_links(pages: DataFrame, domains=("cagehub.test",)) -> DataFrame:
    """Edges whose target is missing from the captured site or not 2xx."""
    g = link_graph_edges(pages, domains)
    return g.filter(F.col("dst_status").isNull() | ~ok_status(F.col("dst_status")))
