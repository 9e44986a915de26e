"""Jobs over the captured site (``site_archive``): page items, cleaning,
profile extraction and link analysis. Each job takes a session and the
folder holding the stores and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.functions.columns import canonical_url
from ringcorpus.functions.urls import resolve_url
from ringcorpus.operators import extract as X
from ringcorpus.operators import links as L
from ringcorpus.operators.authority import page_rank as rank_pages
from ringcorpus.session import materialize
from ringcorpus.sources.tables import read_table

ALLOWED_DOMAINS = ("cagehub.test",)


def _archive(spark: SparkSession, root: str, columns=("url", "status", "html")) -> DataFrame:
    return read_table(spark, root, "site_archive", list(columns))


def clean_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every captured page."""
    return X.clean_pages(_archive(spark, root, ("url", "html")))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Page items (url, title, date header text, status, html) of every response."""
    return X.page_records(_archive(spark, root, ("url", "headers", "status", "html")))


def extract_headings(spark: SparkSession, root: str) -> DataFrame:
    """Athlete name of every captured page."""
    return X.extract_headings(_archive(spark, root, ("url", "html")))


def extract_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled profile fields of every captured page."""
    return X.extract_labels(_archive(spark, root, ("url", "html")))


def extract_country(spark: SparkSession, root: str) -> DataFrame:
    """Country of every captured page."""
    return X.extract_country(_archive(spark, root, ("url", "html")))


def extract_fight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fight-history table rows of every captured page."""
    return X.extract_fight_rows(_archive(spark, root, ("url", "html")))


def extract_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One structured profile per captured page."""
    return X.extract_profiles(_archive(spark, root, ("url", "html")))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Profile links of the 2xx captured pages, in document order."""
    return L.extract_links(_archive(spark, root))


def next_page_links(spark: SparkSession, root: str) -> DataFrame:
    """Next-page link of every 2xx captured page that has one."""
    return L.next_page_links(_archive(spark, root))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of the 2xx captured pages resolved to an absolute target."""
    return L.resolve_links(_archive(spark, root))


def _distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    return L.resolve_links(_archive(spark, root)).select("target").filter(F.col("target").isNotNull()).distinct()


def filter_allowed_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link targets on the allowed domain or its subdomains."""
    return L.filter_allowed_domains(_distinct_targets(spark, root), ALLOWED_DOMAINS)


def filter_robots(spark: SparkSession, root: str) -> DataFrame:
    """Robots verdict for every distinct http(s) link target."""
    targets = _distinct_targets(spark, root).filter(F.lower(F.col("target")).rlike("^https?:"))
    robots = read_table(spark, root, "robots_files", ["origin", "body"])
    return L.filter_robots(targets.select(F.col("target").alias("url")), robots)


def robots_rules(spark: SparkSession, root: str) -> DataFrame:
    """Allow and Disallow rules per host and user agent."""
    return L.robots_rules(read_table(spark, root, "robots_files", ["origin", "body"]))


def dedup_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Profile links of the captured site that no raw page fetch has requested."""
    links = L.extract_links(_archive(spark, root))
    frontier = links.select(resolve_url(F.col("url"), F.col("href")).alias("url"))
    seen = read_table(spark, root, "raw_pages", ["url"])
    return L.dedup_frontier(frontier, seen)


def link_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Canonical in-domain link graph with target status."""
    return L.link_graph_edges(_archive(spark, root), ALLOWED_DOMAINS)


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """In-domain links whose target is missing or answers with an error."""
    return L.broken_links(_archive(spark, root), ALLOWED_DOMAINS)


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """Link authority of every page of the site, captured or only linked to."""
    pages = _archive(spark, root)
    edges = L.canonical_edges(pages, ALLOWED_DOMAINS).select(canonical_url(F.col("src")).alias("src"), "dst").distinct()
    own = pages.where(L.ok_status("status")).select(canonical_url(F.col("url")).alias("url"))
    edges = materialize(edges)
    return rank_pages(own.union(edges.select("dst")).distinct(), edges.where("src <> dst"))


def normalized_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct seed urls, trimmed, with the scheme and host lower-cased."""
    seeds = read_table(spark, root, "crawl_seeds", ["url"])
    u = F.trim(F.col("url"))
    rx = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"
    norm = F.when(
        u.rlike(rx),
        F.concat(F.lower(F.regexp_extract(u, rx, 1)), F.lower(F.regexp_extract(u, rx, 2)), F.regexp_extract(u, rx, 3)),
    ).otherwise(u)
    return seeds.select(norm.alias("url")).distinct()


def fetch_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Answer the normalised seed requests from the captured site."""
    archive = read_table(spark, root, "site_archive", ["url", "status", "headers", "html"])
    return L.fetch_from_archive(normalized_seeds(spark, root), archive).select("url", "final_url", "status", "html")
