"""The search and profile service as batch jobs over its request log:
every request of a route is answered in one plan, and the log itself is
analysed for traffic, latency, popular terms and quota use."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.operators import answers as A
from ringcorpus.operators import profiles as P
from ringcorpus.operators import search as Q
from ringcorpus.operators import traffic as TR
from ringcorpus.operators.chunks import chunk_documents
from ringcorpus.operators.serve import serve
from ringcorpus.session import DEFAULT_NOW, materialize, work_path
from ringcorpus.sources.tables import read_table, scan_clean_docs

REQUEST_COLUMNS = ["req_id", "ts", "client", "route", "q", "k", "url", "page_limit", "page_skip",
                   "http_status", "latency_ms"]


def _requests(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "api_requests", columns or REQUEST_COLUMNS)


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "athlete_profiles")


# -- profiles ------------------------------------------------------------------

def list_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every profile-listing request served as a page of profiles by url."""
    reqs = _requests(spark, root, ["req_id", "route", "page_limit", "page_skip"]).filter(F.col("route") == "/fighters")
    return P.list_profiles(reqs, _profiles(spark, root).select("url", "name"))


def lookup_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every profile lookup request answered by exact url match."""
    reqs = _requests(spark, root, ["req_id", "route", "url"]).filter(
        (F.col("route") == "/fighter") & F.col("url").isNotNull())
    return P.lookup_profiles(reqs, _profiles(spark, root))


def fight_history_flat(spark: SparkSession, root: str) -> DataFrame:
    """Stored fight lists flattened to one row per fight."""
    return P.fight_history_flat(_profiles(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Each stored fight linked to its opponent's profile when unambiguous."""
    return P.head_to_head(_profiles(spark, root))


def profile_completeness(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Missing fields, fight count and staleness of every stored profile."""
    return P.profile_completeness(_profiles(spark, root), now)


def profile_records(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and draws parsed from every stored record text."""
    return P.profile_records(_profiles(spark, root))


def finish_methods_by_class(spark: SparkSession, root: str) -> DataFrame:
    """How listed fights ended (KO/TKO, submission, decision, ...) per
    weight class, from the stored profiles' fight lists."""
    return P.finish_methods(read_table(spark, root, "athlete_profiles", ["url", "weight_class", "fights"]))


def roster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored athletes per cleaned weight class and country."""
    return P.roster_counts(_profiles(spark, root))


# -- request log ---------------------------------------------------------------

def route_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct clients per UTC day, route and status."""
    return TR.route_traffic_daily(_requests(spark, root, ["ts", "route", "http_status", "client"]))


def route_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per route and UTC day."""
    return TR.route_latency_quantiles(_requests(spark, root, ["ts", "route", "latency_ms"]))


def distinct_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per UTC day and route."""
    return TR.distinct_clients_daily(_requests(spark, root, ["ts", "route", "client"]))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-client sessions of the request log (30 minutes of inactivity
    ends a session) with their size, searches and routes."""
    return TR.client_sessions(_requests(spark, root, ["client", "ts", "req_id", "route"]))


def top_query_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n query terms used by most search and QA requests."""
    return TR.top_query_terms(_requests(spark, root, ["route", "q", "client"]), n)


def quota_windows_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-client, per-route, per-minute request counts against the limit."""
    return TR.quota_windows(_requests(spark, root, ["client", "route", "ts"]))


def quota_offenders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per day, the clients most over the per-minute limit."""
    return TR.quota_offenders(quota_windows_batch(spark, root), n)


# -- search and answers --------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clean_docs", ["url", "text"])


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_chunks", ["id", "url", "chunk_id", "text", "vector"])


def _embedded(spark: SparkSession, root: str, route: str) -> DataFrame:
    """Requests of ``route`` with a query text and a cached query vector."""
    reqs = Q.search_requests_of(_requests(spark, root, ["req_id", "route", "q", "k"]), route)
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    return reqs.join(vecs, "req_id")


def term_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyword index of the clean documents, stored sorted by term."""
    postings = Q.term_postings(_docs(spark, root))
    folder = out or work_path(spark, "postings")
    postings.repartitionByRange("term").sortWithinPartitions("term", "url").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def text_search(spark: SparkSession, root: str, index: Q.KeywordIndex | None = None) -> DataFrame:
    """Keyword (BM25) top-k documents for every search request, from a stored index where one is given."""
    reqs = Q.search_requests_of(_requests(spark, root, ["req_id", "route", "q", "k"]))
    return Q.text_search(reqs, index or _docs(spark, root))


def regex_search(spark: SparkSession, root: str) -> DataFrame:
    """Regex matches (first k by url) for every search request."""
    reqs = Q.search_requests_of(_requests(spark, root, ["req_id", "route", "q", "k"]))
    return Q.regex_search(reqs, _docs(spark, root))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-k chunks for every cached query vector."""
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    ks = _requests(spark, root, ["req_id", "k"])
    queries = vecs.join(ks, "req_id", "left").select("req_id", "vector", F.coalesce("k", F.lit(Q.DEFAULT_K)).alias("k"))
    return Q.vector_search(queries, _chunks(spark, root))


def tiered_search(requests: DataFrame, vectors: DataFrame, docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """req_id, tier, rank, score, url, chunk_id, text: vector hits for
    embedded requests (final even when empty), else keyword hits, else regex
    hits (invalid patterns give nothing)."""
    embedded = requests.join(vectors, "req_id")
    vec_hits = Q.vector_search(embedded.select("req_id", "vector", "k"), chunks).select(
        "req_id", F.lit("vector").alias("tier"), "rank", "score", "url", "chunk_id", "text")
    rest = requests.join(vectors.select("req_id"), "req_id", "left_anti")
    # Keyword hits are both returned and used to find the unanswered
    # requests. Their ranking is stored by the search, so no text is stored here.
    text_hits = Q.text_search(rest, docs).select(
        "req_id", F.lit("text").alias("tier"), "rank", "score", "url",
        F.lit(None).cast("int").alias("chunk_id"), "text")
    unanswered = rest.join(text_hits.select("req_id").distinct(), "req_id", "left_anti")
    regex_hits = Q.regex_search(unanswered, docs, with_errors=False).select(
        "req_id", F.lit("regex").alias("tier"), "rank", "score", "url",
        F.lit(None).cast("int").alias("chunk_id"), "text")
    return vec_hits.unionByName(text_hits).unionByName(regex_hits)


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every search request answered by the tiered search."""
    reqs = Q.search_requests_of(_requests(spark, root, ["req_id", "route", "q", "k"]))
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    return tiered_search(reqs, vecs, _docs(spark, root), _chunks(spark, root))


def search_tiers_daily(spark: SparkSession, root: str) -> DataFrame:
    """day, tier, requests: per UTC day, the search requests answered by the
    vector, text or regex tier, and those answered by none ('none')."""
    from ringcorpus.functions.columns import utc_day

    log = _requests(spark, root, ["req_id", "ts", "route", "q", "k"])
    reqs = Q.search_requests_of(log)
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    tiers = tiered_search(reqs, vecs, _docs(spark, root), _chunks(spark, root)).select("req_id", "tier").distinct()
    days = log.filter((F.col("route") == "/search") & F.col("q").isNotNull()).select("req_id", utc_day(F.col("ts")).alias("day"))
    return days.join(tiers, "req_id", "left").groupBy("day", F.coalesce("tier", F.lit("none")).alias("tier")).agg(
        F.count(F.lit(1)).alias("requests"))


def zero_result_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search queries the tiered search cannot answer, by normalised text."""
    log = _requests(spark, root, ["req_id", "ts", "client", "route", "q", "k"])
    reqs = log.filter((F.col("route") == "/search") & F.col("q").isNotNull())
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    hits = tiered_search(Q.search_requests_of(log), vecs, _docs(spark, root), _chunks(spark, root))
    missed = reqs.join(hits.select("req_id").distinct(), "req_id", "left_anti")
    from ringcorpus.functions.columns import collapse_ws

    qn = F.lower(collapse_ws(F.col("q")))
    return missed.groupBy(qn.alias("qn")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One grounded prompt per embedded question."""
    questions = _embedded(spark, root, "/qa")
    hits = Q.vector_search(questions.select("req_id", "vector", "k"), _chunks(spark, root))
    return A.build_prompts(questions, hits)


def answer_questions(spark: SparkSession, root: str, generator=None, out: str | None = None) -> DataFrame:
    """Model answers with citations for every embedded question. Answers are
    written once and read back, so a later reader never calls the model;
    finished calls are kept beside them, so neither does a repeated task."""
    questions = _embedded(spark, root, "/qa")
    hits = Q.vector_search(questions.select("req_id", "vector", "k"), _chunks(spark, root))
    folder = out or work_path(spark, "answers")
    answers = A.generate_answers(A.build_prompts(questions, hits), hits, f"{folder.rstrip('/')}-calls", generator)
    answers.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def serve_requests(spark: SparkSession, root: str, embedder=None, generator=None, out: str | None = None) -> DataFrame:
    """Passages for every logged search and question, found by the request's own text, and an answer to each question.
    A run with the ``out`` folder of a stopped one goes on from its finished model calls."""
    folder = out or work_path(spark, "served")
    requests = _requests(spark, root, ["req_id", "route", "q", "k"]).where(F.col("route").isin("/search", "/qa") & (F.col("q") != ""))
    requests = requests.select("req_id", "q", F.coalesce("k", F.lit(5)).alias("k"), (F.col("route") == "/qa").alias("asks"))
    served = serve(requests, chunk_documents(_docs(spark, root)), f"{folder}/calls", embedder, generator)
    served.write.mode("overwrite").parquet(f"{folder}/served")
    return spark.read.parquet(f"{folder}/served")


def extractive_answers(spark: SparkSession, root: str) -> DataFrame:
    """Model-free answers from keyword hits for every question."""
    questions = Q.search_requests_of(_requests(spark, root, ["req_id", "route", "q", "k"]), "/qa")
    docs = _docs(spark, root)
    hits = Q.text_search(questions, docs)
    return A.extractive_answers(questions, hits, docs)


def approximate_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Nearest chunks for every cached query vector from the byte-quantised
    index scan with exact rescoring."""
    vecs = read_table(spark, root, "query_vectors", ["req_id", "vector"])
    ks = _requests(spark, root, ["req_id", "k"])
    queries = vecs.join(ks, "req_id", "left").select("req_id", "vector", F.coalesce("k", F.lit(Q.DEFAULT_K)).alias("k"))
    return Q.approximate_vector_search(queries, _chunks(spark, root))
