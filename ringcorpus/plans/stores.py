"""Jobs over the page stores: raw page history, the batch processing job
that keeps the clean-document and profile stores current, and the store
sinks (raw page appends, feeds, page messages, samples).

Jobs that write take an output folder; when none is given they write under
the session's shared checkpoint folder. Written results are read back, so a
result is computed once and never recomputed by a later reader.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringcorpus.functions import html_udfs as U
from ringcorpus.operators import extract as X
from ringcorpus.operators import profiles as P
from ringcorpus.operators import raw as R
from ringcorpus.operators.upsert import upsert_clean_docs as _upsert_docs
from ringcorpus.operators.upsert import upsert_fields
from ringcorpus.session import DEFAULT_NOW, work_path
from ringcorpus.sources import sinks as S
from ringcorpus.sources.tables import read_table, scan_clean_docs as _scan_clean_docs, spread


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_pages", R.RAW_COLUMNS)


def scan_clean_docs(spark: SparkSession, root: str) -> DataFrame:
    """url and text of the clean-document store, null text read as ''."""
    return _scan_clean_docs(spark, root)


def compact_raw_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest fetch per url with its fetch count, written partitioned by fetch date."""
    out = out or work_path(spark, "raw_pages_compact")
    compact = R.compact_raw_pages(_raw(spark, root))
    compact.withColumn("fetch_date", F.to_date(F.col("fetched_at"))).write.mode("overwrite").partitionBy(
        "fetch_date").parquet(out)
    cols = R.RAW_COLUMNS + ["fetches", "first_fetched_at"]
    return spark.read.parquet(out).select(*cols)


def crawl_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per UTC day, host and status."""
    return R.crawl_status_daily(read_table(spark, root, "raw_pages", ["url", "status", "fetched_at", "html"]))


def page_change_history(spark: SparkSession, root: str) -> DataFrame:
    """How often each page's html changed between fetches."""
    return R.page_change_history(_raw(spark, root))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned profile history of every page."""
    return R.profile_history(_raw(spark, root))


def weight_class_changes(spark: SparkSession, root: str) -> DataFrame:
    """Athletes' moves between weight classes across their profile versions."""
    return R.weight_class_changes(R.profile_history(_raw(spark, root)))


def athlete_master(spark: SparkSession, root: str) -> DataFrame:
    """One profile per athlete with the newest known value of each field."""
    return P.athlete_master(_raw(spark, root))


def recrawl_candidates(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                       max_age_days: int = 14) -> DataFrame:
    """Pages whose latest fetch failed or is older than max_age_days."""
    return R.recrawl_candidates(_raw(spark, root), now, max_age_days)


def exact_duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose latest fetch cleans to the same text as another page's."""
    return R.exact_duplicate_pages(_raw(spark, root))


def latest_parsed_pages(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Latest fetch of every raw url parsed once into text and profile."""
    raw = _raw(spark, root)
    if observation is not None:
        raw = raw.observe(observation, F.count(F.lit(1)).alias("raw_rows"))
    last = R.latest_fetch(raw)
    src = spread(last.select("url", F.coalesce("html", F.lit("")).alias("html")))
    return src.select("url", U.page_text_and_profile(F.col("html")).alias("p"))


def _profile_cols():
    return [F.col(f"p.{f}").alias(f) for f in U.PROFILE_FIELDS] + [F.col("p.fights").alias("fights")]


def upsert_clean_docs(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                      out: str | None = None) -> DataFrame:
    """New clean-document snapshot with the cleaned latest raw fetches upserted."""
    last = R.latest_fetch(_raw(spark, root))
    updates = X.clean_pages(last.select("url", F.coalesce("html", F.lit("")).alias("html")))
    target = read_table(spark, root, "clean_docs", ["url", "text", "updated_at"])
    store = S.SnapshotStore(spark, out or work_path(spark, "clean_docs"))
    return store.write(_upsert_docs(target, updates, now))


def upsert_profiles(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                    out: str | None = None) -> DataFrame:
    """New profile snapshot with the extracted latest raw fetches upserted field by field."""
    last = R.latest_fetch(_raw(spark, root))
    updates = X.extract_profiles(last.select("url", F.coalesce("html", F.lit("")).alias("html")))
    target = read_table(spark, root, "athlete_profiles")
    store = S.SnapshotStore(spark, out or work_path(spark, "athlete_profiles"))
    return store.write(upsert_fields(target, updates, now))


def process_raw_pages(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                      out: str | None = None, report: dict | None = None) -> DataFrame:
    """Batch job: latest fetch per url, parsed once, upserted into both the
    clean-document and the profile store. Both snapshots are written before
    either is published. ``report['raw_rows']`` gets the raw rows read."""
    base = out or work_path(spark, "processed")
    obs = Observation("raw_pages_read")
    parsed_path = f"{base}/parsed"
    latest_parsed_pages(spark, root, obs).select("url", "p").write.mode("overwrite").parquet(parsed_path)
    if report is not None:
        report["raw_rows"] = obs.get.get("raw_rows")
    parsed = spark.read.parquet(parsed_path)
    docs_target = read_table(spark, root, "clean_docs", ["url", "text", "updated_at"])
    prof_target = read_table(spark, root, "athlete_profiles")
    docs_new = _upsert_docs(docs_target, parsed.select("url", F.col("p.text").alias("text")), now)
    prof_new = upsert_fields(prof_target, parsed.select("url", *_profile_cols()), now)
    docs_store = S.SnapshotStore(spark, f"{base}/clean_docs")
    prof_store = S.SnapshotStore(spark, f"{base}/athlete_profiles")
    docs_id = docs_store.stage(docs_new)
    prof_id = prof_store.stage(prof_new)
    docs_store.publish(docs_id)
    prof_store.publish(prof_id)
    return docs_store.read()


def _page_items(spark: SparkSession, root: str) -> DataFrame:
    archive = read_table(spark, root, "site_archive", ["url", "headers", "status", "html"])
    return X.page_records(archive.filter(F.col("status").between(200, 299)))


def raw_rows_from_items(items: DataFrame, now: _dt.datetime, source: str = "scrapy") -> DataFrame:
    """Raw-store rows from page items: defaults for title and html, the
    ingest time replacing the header date, and the source tag."""
    return items.select(
        "url",
        F.coalesce("title", F.lit("")).alias("title"),
        "status",
        F.lit(now).cast("timestamp").alias("fetched_at"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.lit(source).alias("source"),
    )


def append_raw_pages(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW,
                     out: str | None = None) -> DataFrame:
    """Append the archive's 2xx page items to a raw page store (partitioned by
    fetch date, no deduplication); returns the rows added."""
    base = out or work_path(spark, "raw_append")
    batch = f"{base}/batches/{now:%Y%m%dT%H%M%S%f}"
    raw_rows_from_items(_page_items(spark, root), now).write.mode("overwrite").parquet(batch)
    added = spark.read.parquet(batch)
    S.append_partitioned_by_day(added, f"{base}/raw_pages")
    return added


def write_feed_jsonl(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_NOW,
                     out: str | None = None) -> DataFrame:
    """Write the archive's 2xx page items as a JSON Lines feed under a folder
    named by the run time (appending; earlier feeds stay)."""
    items = _page_items(spark, root)
    lines = items.select("url", S.json_line("url", "title", "fetched_at", "status", "html").alias("line"))
    folder = S.run_folder(out or work_path(spark, "feeds"), run_time)
    own = f"{folder}/_staged-{uuid.uuid4().hex}"
    lines.write.parquet(own)
    staged = spark.read.parquet(own)
    S.write_lines(staged.select("line"), f"{folder}/items")
    return staged


def publish_page_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One JSON message (url, title, status, html) per raw page row, written
    to a message folder; any write failure fails the job."""
    raw = read_table(spark, root, "raw_pages", ["url", "title", "status", "html"])
    msgs = raw.select("url", S.json_line("url", "title", "status", "html").alias("value"))
    folder = out or work_path(spark, "html_topic")
    msgs.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def export_clean_sample(spark: SparkSession, root: str, n: int = 3, out: str | None = None) -> DataFrame:
    """The n clean documents with the smallest urls as JSON lines, written as
    one UTF-8 file. Times are ISO-8601 in UTC."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    docs = read_table(spark, root, "clean_docs", ["url", "text", "updated_at"])
    first = docs.orderBy("url").limit(n)
    utc = F.to_utc_timestamp("updated_at", tz)
    iso = F.when(
        F.unix_micros("updated_at") % 1_000_000 == 0, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    lines = first.select("url", S.json_line(F.col("url"), F.col("text"), iso.alias("updated_at")).alias("line"))
    folder = out or work_path(spark, "clean_sample")
    lines.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staged")
    staged = spark.read.parquet(f"{folder}/_staged")
    S.write_lines(staged.coalesce(1).select("line"), f"{folder}/sample", mode="overwrite")
    return staged


def near_duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of clean documents whose shingle sets are at least 80% alike."""
    from ringcorpus.operators.similar import near_duplicate_pairs

    return near_duplicate_pairs(read_table(spark, root, "clean_docs", ["url", "text"]))
