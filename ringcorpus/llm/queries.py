"""Jobs over the document tables: each takes (spark, root), the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.llm import ball_tree, byte_bpe, decontaminate, language_kernel, language_model, licenses, manifest, personal_data, repeated_bytes, repeated_text, shingle_join, toxicity, whitening
from ringcorpus.llm.documents import fold, read


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = language_kernel.train(docs.where(~held_out))
    found = language_kernel.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    encode, decode = byte_bpe.codec(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, root, "documents", "doc_id", "text").select("doc_id", encode(F.col("text")).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.token_digest(F.col("ids")).alias("ids_sha256"),
                       F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the least id it is linked with, directly or through others, by common shingles."""
    return shingle_join.similar_components(read(spark, root, "documents", "doc_id", "text"), words=4, percent=85)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of well-formed data by kind, and all spans to redact."""
    docs = read(spark, root, "documents", "doc_id", "text")
    find = personal_data.personal_spans(personal_data.train(docs))
    found = docs.select("doc_id", find(F.col("text")).alias("spans"))
    certain = F.filter("spans", lambda s: s["score"] == 1)
    kinds = F.transform(certain, lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *count, F.sha2(personal_data.span_text(certain), 256).alias("base_sha256"), personal_data.span_text(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item in a document: the words in common and where it stands."""
    find = decontaminate.benchmark_overlaps(read(spark, root, "benchmark", "item_id", "text"))
    docs = read(spark, root, "documents", "doc_id", "text")
    return docs.select("doc_id", F.explode(find(F.col("text"))).alias("passage")).select("doc_id", "passage.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    return ball_tree.nearest(read(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, and where their names stand."""
    found = licenses.license_places(read(spark, root, "documents", "doc_id", "text"))
    names = F.filter("places", lambda p: p["base"])
    starts = F.transform(names, lambda p: p["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs, part = read(spark, root, "documents", "doc_id", "text"), fold("doc_id", 5)
    labels = read(spark, root, "labels", "doc_id", "toxic").where(part != 0)
    find = toxicity.toxic_passages(toxicity.train(docs, labels, calibrates=part == 4))
    found = docs.select("doc_id", (part == 0).alias("held_out"), find(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.size("found.passages").alias("n_passages"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    left = repeated_text.without_repeats(read(spark, root, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is, by word counts and by the language model of six sevenths of them."""
    docs = read(spark, root, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    model, counts = language_model.train(docs.where(fold("id", 7) != 2))
    found = language_model.document_scores(docs, model, counts)
    return found.select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(int(model["tokens"])).cast("long").alias("train_tokens"), "base_score", "score")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle proof of every document, checked against a copy of the table that lost the line feeds of every other text."""
    docs = read(spark, root, "documents", "doc_id", "source", "lang", "n_chars", "text")
    damaged = F.when(fold("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))

    def digest(text: Column) -> Column:
        values = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text]
        return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)

    found = manifest.manifest(docs, "doc_id", "source", digest(F.col("text")), digest(damaged))
    return found.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in 32 uncorrelated components of equal variance."""
    return whitening.whitened(read(spark, root, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 200 bytes or more that stand anywhere else."""
    left = repeated_bytes.without_repeats(read(spark, root, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
