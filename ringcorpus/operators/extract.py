"""Page cleaning and structured extraction over tables of pages.

Input tables carry ``url`` and ``html``. Each job parses a page once inside an
Arrow-batched UDF and projects what it needs with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.functions import html_udfs as U
from ringcorpus.sources.tables import spread

LABEL_FIELDS = ["nickname", "weight_class", "record", "stance", "reach", "height", "dob"]


def clean_pages(pages: DataFrame) -> DataFrame:
    """url, text: the whole document's visible text, scripts, styles,
    noscript blocks and comments dropped, white space collapsed."""
    return spread(pages.select("url", "html")).select("url", U.clean_text(F.col("html")).alias("text"))


def page_records(responses: DataFrame) -> DataFrame:
    """Page items from captured responses: url, untrimmed first title text
    (else ''), the ``date`` header text (else ''), status and html."""
    src = spread(responses.select("url", "headers", "status", "html"))
    return src.select(
        "url",
        U.page_title(F.col("html")).alias("title"),
        F.coalesce(F.try_element_at("headers", F.lit("date")), F.lit("")).alias("fetched_at"),
        "status",
        "html",
    )


def _profiles(pages: DataFrame) -> DataFrame:
    src = spread(pages.select("url", "html"))
    return src.select("url", U.page_profile(F.col("html")).alias("p"))


def extract_headings(pages: DataFrame) -> DataFrame:
    """url, name: text of the first h1 or ``.hero__headline`` element."""
    return _profiles(pages).select("url", F.col("p.name").alias("name"))


def extract_labels(pages: DataFrame) -> DataFrame:
    """url and the seven labelled fields, each the text of the element holding
    the first text that matches its pattern."""
    return _profiles(pages).select("url", *[F.col(f"p.{f}").alias(f) for f in LABEL_FIELDS])


def extract_country(pages: DataFrame) -> DataFrame:
    """url, country from the first matching selector in priority order."""
    return _profiles(pages).select("url", F.col("p.country").alias("country"))


def extract_profiles(pages: DataFrame) -> DataFrame:
    """One nested profile per page; unmatched fields are null, fights never null."""
    cols = [F.col(f"p.{f}").alias(f) for f in U.PROFILE_FIELDS]
    return _profiles(pages).select("url", *cols, F.col("p.fights").alias("fights"))


def explode_fights(profiles: DataFrame, pos_col: str = "pos") -> DataFrame:
    """One row per element of ``fights``: url, position and the four fields."""
    return profiles.select("url", F.posexplode("fights").alias(pos_col, "f")).select(
        "url",
        F.col(pos_col).cast("int").alias(pos_col),
        F.col("f.opponent").alias("opponent"),
        F.col("f.method").alias("method"),
        F.col("f.round").alias("round"),
        F.col("f.time").alias("time"),
    )


def extract_fight_rows(pages: DataFrame) -> DataFrame:
    """Fight-history table rows of each page as a flat table."""
    return explode_fights(_profiles(pages).select("url", F.col("p.fights").alias("fights")))
