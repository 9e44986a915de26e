"""Jobs that keep the clean documents, the profiles, the vector index and the keyword index in step with the raw pages.

Each run writes a complete set of its stores into one new folder and then makes it current with one rename, so
readers see all of a run or nothing. ``stores`` is the folder that holds them (by default ``root``); the folder
of the current set can be passed as ``stores`` of the next run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.functions import html_udfs as U
from ringcorpus.operators import upkeep as K
from ringcorpus.operators.search import KeywordIndex, keyword_index
from ringcorpus.operators.upsert import upsert_clean_docs, upsert_fields
from ringcorpus.session import DEFAULT_NOW, materialize, work_path
from ringcorpus.sources.sinks import SnapshotStore
from ringcorpus.sources.tables import read_table, spread

STORES = ("clean_docs", "athlete_profiles", "doc_chunks")


def current_stores(spark: SparkSession, out: str) -> str:
    """The folder of the current set of stores under ``out``."""
    name = SnapshotStore(spark, out).current()
    if name is None:
        raise FileNotFoundError(f"no set of stores in {out}")
    return f"{out.rstrip('/')}/snapshots/{name}"


def _replace_stores(spark: SparkSession, out: str, report: DataFrame, **stores: DataFrame) -> DataFrame:
    """Write the stores and the run's report into one new folder, then make it current; returns the stored report."""
    name = uuid.uuid4().hex
    folder = f"{out.rstrip('/')}/snapshots/{name}"
    for table, rows in {**stores, "report": report}.items():
        rows.write.parquet(f"{folder}/{table}.parquet")
    SnapshotStore(spark, out).publish(name)
    return spark.read.parquet(f"{folder}/report.parquet")


def refresh_corpus(spark: SparkSession, root: str, stores: str | None = None, embedder=None, now: _dt.datetime = DEFAULT_NOW,
                   out: str | None = None) -> DataFrame:
    """Bring the stores up to date with pages fetched after their document was written: url, action (new, same or changed
    text), old_chunks, new_chunks and embedded, the chunks for which the model was asked. Pages are parsed once, and only
    those that are due; chunks of unchanged text keep their vectors."""
    raw = read_table(spark, root, "raw_pages", ["url", "fetched_at", "html"])
    docs, profiles, index = (read_table(spark, stores or root, name) for name in STORES)
    index = index.select(*K.INDEX_COLUMNS)
    due = materialize(K.due_pages(raw, docs))
    parsed = materialize(spread(K.pages_at(raw, due)).select("url", U.page_text_and_profile(F.col("html")).alias("page")).select("url", "page.*"))
    chunks = K.renewed_chunks(parsed.select("url", "text"), index.join(due.select("url"), "url", "left_semi"), embedder)
    fresh = chunks.groupBy("url").agg(F.count_if("fresh").alias("embedded"))
    report = K.counted(K.changes(due, parsed, docs), old_chunks=index, new_chunks=chunks).join(fresh, "url", "left")
    report = report.select("url", "action", "old_chunks", "new_chunks", F.coalesce("embedded", F.lit(0)).alias("embedded"))
    return _replace_stores(
        spark, out or work_path(spark, "corpus_stores"), report,
        clean_docs=upsert_clean_docs(docs, parsed, now),
        athlete_profiles=upsert_fields(profiles, parsed.drop("text"), now),
        doc_chunks=index.join(due.select("url"), "url", "left_anti").unionByName(chunks.drop("fresh")).select(*K.INDEX_COLUMNS))


def read_keyword_index(spark: SparkSession, folder: str) -> KeywordIndex:
    """A stored keyword index: the folder of the current set of stores of ``store_keyword_index`` or ``refresh_keyword_index``."""
    return KeywordIndex(*(read_table(spark, folder, name) for name in KeywordIndex._fields))


def store_keyword_index(spark: SparkSession, root: str, out: str, stop_words=None) -> KeywordIndex:
    """Build the keyword index of all clean documents, with postings sorted by term, and make it the current one in ``out``."""
    built = keyword_index(read_table(spark, root, "clean_docs", ["url", "text"]), stop_words)
    postings = built.postings.repartitionByRange("term").sortWithinPartitions("term", "url")
    _replace_stores(spark, out, spark.createDataFrame([], "term string"), documents=built.documents, postings=postings)
    return read_keyword_index(spark, current_stores(spark, out))


def refresh_keyword_index(spark: SparkSession, root: str, index: str | None = None, out: str | None = None, stop_words=None) -> DataFrame:
    """Bring the keyword index up to date with pages fetched after their document was written: one row per term whose number of
    documents or occurrences changes. ``index`` is the folder of a stored index, which is built first where there is none;
    with one, only the new texts of due pages are split into terms."""
    out = out or work_path(spark, "keyword_index")
    old = read_keyword_index(spark, index) if index else store_keyword_index(spark, root, out, stop_words)
    raw = read_table(spark, root, "raw_pages", ["url", "fetched_at", "html"])
    due = materialize(K.due_pages(raw, read_table(spark, root, "clean_docs", ["url", "text", "updated_at"])))
    texts = materialize(spread(K.pages_at(raw, due)).select("url", U.clean_text(F.col("html")).alias("text")))
    new = keyword_index(texts, stop_words)
    new = new._replace(postings=materialize(new.postings))
    return _replace_stores(spark, out, K.changed_terms(old, due, new), **K.refreshed_index(old, due, new)._asdict())


def prune_gone_pages(spark: SparkSession, root: str, stores: str | None = None, out: str | None = None) -> DataFrame:
    """Remove pages that the site no longer has from all three stores: url, last_fetched_at and the rows removed from each
    (documents, profiles, chunks). A page is gone when its latest fetch says so; other errors may pass."""
    gone = materialize(K.gone_pages(read_table(spark, root, "raw_pages", ["url", "fetched_at", "status"])))
    tables = {name: read_table(spark, stores or root, name) for name in STORES}
    report = K.counted(gone, **dict(zip(("documents", "profiles", "chunks"), tables.values())))
    kept = {name: rows.join(gone.select("url"), "url", "left_anti").select(*rows.columns) for name, rows in tables.items()}
    return _replace_stores(spark, out or work_path(spark, "corpus_stores"), report, **kept)
