"""Jobs that build and audit the vector index of the clean documents."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringcorpus.operators import chunks as C
from ringcorpus.session import work_path
from ringcorpus.sources import sinks as S
from ringcorpus.sources.tables import read_table

INDEX_COLUMNS = ["id", "url", "chunk_id", "text", "vector"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clean_docs", ["url", "text"])


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-size, numbered chunks of every clean document."""
    return C.chunk_documents(_docs(spark, root))


def embed_chunks(spark: SparkSession, root: str, embedder=None, out: str | None = None) -> DataFrame:
    """A vector for every chunk, written once so readers never re-call the model."""
    vectors = C.embed_chunks(C.chunk_documents(_docs(spark, root)), embedder).select("url", "chunk_id", "vector")
    folder = out or work_path(spark, "chunk_vectors")
    vectors.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


class VectorIndex:
    """The vector index as a snapshot store with fixed dimension and cosine
    distance recorded in its settings file; created on first use."""

    def __init__(self, spark: SparkSession, path: str, dim: int = C.INDEX_DIM, distance: str = "cosine"):
        self.spark = spark
        self.store = S.SnapshotStore(spark, path)
        self.settings_path = f"{path.rstrip('/')}/settings.json"
        self.dim = dim
        self.distance = distance

    def ensure(self, seed: DataFrame | None = None) -> None:
        """Create the index (settings, first snapshot) if it is absent."""
        if not S.path_exists(self.spark, self.settings_path):
            S._write_text_file(self.spark, self.settings_path, json.dumps({"dim": self.dim, "distance": self.distance}))
        if not self.store.exists():
            empty = self.spark.createDataFrame([], "id string, url string, chunk_id int, text string, vector array<float>")
            self.store.write(seed if seed is not None else empty)

    def read(self) -> DataFrame:
        return self.store.read()

    def replace_documents(self, docs: DataFrame, embedder=None, report: dict | None = None) -> DataFrame:
        """Re-chunk and re-embed ``docs`` and swap them into the index in one
        snapshot switch; an empty document leaves no chunks. Skips the switch
        when there were no points before and are none now."""
        obs = Observation("documents_read")
        docs = docs.observe(obs, F.count(F.lit(1)).alias("documents"))
        new_index = C.index_rows(docs, self.read(), embedder, self.dim)
        staged = self.store.stage(new_index)
        if report is not None:
            report["documents"] = obs.get.get("documents")
        points = self.spark.read.parquet(f"{self.store.path}/snapshots/{staged}").limit(1).count()
        if points or self.read().limit(1).count():
            self.store.publish(staged)
        return self.read()


def index_documents(spark: SparkSession, root: str, embedder=None, out: str | None = None,
                    report: dict | None = None) -> DataFrame:
    """Batch job: chunk and embed every clean document and upsert it into
    the vector index (seeded from the existing index), replacing each
    document's old chunks."""
    index = VectorIndex(spark, out or work_path(spark, "vector_index"))
    index.ensure(read_table(spark, root, "doc_chunks", INDEX_COLUMNS))
    return index.replace_documents(_docs(spark, root), embedder, report)


def validate_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A verdict for every stored vector; bad points go to a quarantine table."""
    verdicts = C.validate_vectors(read_table(spark, root, "doc_chunks", ["id", "url", "chunk_id", "vector"]))
    folder = out or work_path(spark, "vector_verdicts")
    verdicts.write.mode("overwrite").parquet(f"{folder}/verdicts")
    result = spark.read.parquet(f"{folder}/verdicts")
    bad = result.filter(F.col("verdict") != "ok")
    chunks = read_table(spark, root, "doc_chunks", INDEX_COLUMNS)
    chunks.join(bad.select("id", "verdict"), "id").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return result


def index_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the vector index against the clean-document store."""
    return C.index_consistency(read_table(spark, root, "clean_docs", ["url", "text"]),
                               read_table(spark, root, "doc_chunks", ["id", "url", "chunk_id", "text"]))
