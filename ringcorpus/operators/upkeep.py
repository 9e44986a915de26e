"""Keeping the clean documents, the profiles and the vector index in step with the raw pages.

What has to change is found from urls, times and statuses alone; pages are read and parsed for the
urls that are due, and texts whose vector is already stored are not embedded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.operators.chunks import INDEX_DIM, Embedder, chunk_documents, chunk_point_id, embed_column
from ringcorpus.operators.search import KeywordIndex, valid_vector
from ringcorpus.session import materialize
from ringcorpus.sources.tables import spread

GONE_STATUS = (404, 410)
#: Up to so many urls are sent to every task that reads pages; more are joined with the pages.
SENT_URLS = 200_000
INDEX_COLUMNS = ["id", "url", "chunk_id", "text", "vector"]


def due_pages(raw: DataFrame, docs: DataFrame) -> DataFrame:
    """url, fetched_at of the latest fetch, and the stored text (``known``: whether there is a row) of every
    url fetched after its clean document was written."""
    last = raw.where("url is not null").groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    stored = docs.groupBy("url").agg(F.max("updated_at").alias("updated_at"))
    due = last.join(stored.withColumn("known", F.lit(True)), "url", "left")
    due = due.where(F.col("known").isNull() | F.coalesce(F.col("updated_at") < F.col("fetched_at"), F.lit(False)))
    return due.select("url", "fetched_at", F.coalesce("known", F.lit(False)).alias("known"))


def pages_at(raw: DataFrame, due: DataFrame) -> DataFrame:
    """url, html of the given fetches (url, fetched_at); of several at one instant the greatest html, null read as ''."""
    keys = due.select("url", "fetched_at")
    keys = F.broadcast(keys) if keys.count() <= SENT_URLS else keys
    found = raw.select("url", "fetched_at", F.coalesce("html", F.lit("")).alias("html")).join(keys, ["url", "fetched_at"], "left_semi")
    return found.groupBy("url").agg(F.max("html").alias("html"))


def changes(due: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """url, action: new, same or changed text for every url that is due."""
    old = docs.groupBy("url").agg(F.max_by(F.coalesce("text", F.lit("")), F.coalesce(F.unix_micros("updated_at"), F.lit(-1))).alias("old"))
    both = due.select("url", "known").join(texts.select("url", "text"), "url").join(old, "url", "left")
    action = F.when(~F.col("known"), "new").when(F.col("old") == F.col("text"), "same").otherwise("changed")
    return both.select("url", action.alias("action"))


def renewed_chunks(texts: DataFrame, index: DataFrame, embedder: Embedder | None = None, dim: int = INDEX_DIM) -> DataFrame:
    """The index rows of these documents, and ``fresh``: whether the vector had to be computed. A chunk keeps the vector
    of a chunk of equal text of its url. The result is stored, so that no reader calls the model again."""
    chunks = chunk_documents(texts)
    usable = index.where(valid_vector(F.col("vector"), dim)).join(chunks.select("url", "text").distinct(), ["url", "text"], "left_semi")
    held = usable.groupBy("url", "text").agg(F.min_by("vector", "id").alias("vector"))
    found = materialize(chunks.join(held, ["url", "text"], "left"))
    fresh = spread(found.where("vector is null").select("url", "chunk_id", "text")).withColumn("vector", embed_column(F.col("text"), embedder, dim))
    every = found.where("vector is not null").withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
    return materialize(every.select(chunk_point_id(F.col("url"), F.col("chunk_id")).alias("id"), "url", "chunk_id", "text", "vector", "fresh"))


def refreshed_index(old: KeywordIndex, due: DataFrame, new: KeywordIndex) -> KeywordIndex:
    """``old`` with the entries of all urls in ``due`` replaced by those in ``new``. Postings stay sorted by term."""
    def merged(before: DataFrame, after: DataFrame) -> DataFrame:
        return before.join(due.select("url"), "url", "left_anti").unionByName(after).select(*after.columns)

    return KeywordIndex(merged(old.documents, new.documents), merged(old.postings, new.postings).sortWithinPartitions("term", "url"))


def changed_terms(old: KeywordIndex, due: DataFrame, new: KeywordIndex) -> DataFrame:
    """term, docs_before, docs_after, occurrences_before, occurrences_after of every term for which one of the two
    numbers changes. Only the postings of the urls in ``due`` are compared; totals are taken for changed terms alone."""
    gone = old.postings.join(due.select("url"), "url", "left_semi").select("term", F.lit(-1).alias("docs"), (-F.col("tf")).alias("tf"))
    come = new.postings.select("term", F.lit(1).alias("docs"), "tf")
    moved = gone.unionByName(come).groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("tf").alias("tf")).where("docs <> 0 or tf <> 0")
    totals = old.postings.join(moved.select("term"), "term", "left_semi").groupBy("term").agg(
        F.count("*").alias("docs_before"), F.sum("tf").alias("occurrences_before"))
    both = moved.join(totals, "term", "left").fillna(0, ["docs_before", "occurrences_before"])
    return both.select("term", "docs_before", (F.col("docs_before") + F.col("docs")).alias("docs_after"),
                       "occurrences_before", (F.col("occurrences_before") + F.col("tf")).alias("occurrences_after"))


def gone_pages(raw: DataFrame) -> DataFrame:
    """url, last_fetched_at of every url whose rows at its latest fetch all say that the page is gone."""
    here = ~F.coalesce(F.col("status").isin(*GONE_STATUS), F.lit(False))
    last = raw.where("url is not null").groupBy("url").agg(F.max(F.struct("fetched_at", here.alias("here"))).alias("last"))
    return last.where("not last.here").select("url", F.col("last.fetched_at").alias("last_fetched_at"))


def counted(keys: DataFrame, **stores: DataFrame) -> DataFrame:
    """``keys`` with the number of rows that each store has for their url."""
    for name, store in stores.items():
        rows = store.select("url").join(keys.select("url"), "url", "left_semi").groupBy("url").agg(F.count("*").alias(name))
        keys = keys.join(rows, "url", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return keys
