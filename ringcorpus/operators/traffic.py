"""Request-log analytics for the search and profile service: daily traffic,
latency percentiles, distinct clients, popular query terms and the
per-client, per-minute request quota.

All of these are partial aggregations: a hot client (one address sends a
fifth of the log) is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringcorpus.functions.columns import tokens, utc_day
from ringcorpus.operators.ordered import PIECES, ROWS_PER_RANGE, OrderedGroups

LIMITED_ROUTES = ("/fighters", "/fighter", "/search", "/qa")
QUOTA_LIMIT = 60
QUOTA_WINDOW = "1 minute"


def route_traffic_daily(requests: DataFrame) -> DataFrame:
    """day, route, http_status, requests, clients (exact distinct)."""
    src = requests.select(utc_day(F.col("ts")).alias("day"), "route", "http_status", "client")
    return src.groupBy("day", "route", "http_status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients")
    )


def route_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """day, route, exact request count and p50/p95/p99 latency from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    src = requests.select(utc_day(F.col("ts")).alias("day"), "route", "latency_ms")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = src.groupBy("day", "route").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.select("day", "route", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """day, route, clients estimated with HyperLogLog++ (mergeable sketch)."""
    src = requests.select(utc_day(F.col("ts")).alias("day"), "route", "client")
    return src.groupBy("day", "route").agg(F.approx_count_distinct("client", rsd).alias("clients"))


def top_query_terms(requests: DataFrame, n: int = 100) -> DataFrame:
    """rank, term, requests, clients for the n terms used by most search and
    QA requests (a term counts once per request). Global top-n is a
    per-partition top-n followed by a merge of n rows per partition."""
    src = requests.filter(F.col("route").isin("/search", "/qa") & F.col("q").isNotNull())
    terms = src.select("client", F.explode(F.array_distinct(tokens(F.col("q")))).alias("term"))
    agg = terms.groupBy("term").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"))
    top = agg.orderBy(F.desc("requests"), F.asc("term")).limit(n)
    w = Window.orderBy(F.desc("requests"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "requests", "clients")


def quota_windows(requests: DataFrame, limit: int = QUOTA_LIMIT, size: str = QUOTA_WINDOW,
                  routes=LIMITED_ROUTES) -> DataFrame:
    """client, route, window_start, window_end, requests, excess for every
    epoch-aligned tumbling window of a limited route. Works on batch and
    streaming inputs alike."""
    src = requests.filter(F.col("route").isin(*routes)).select("client", "route", "ts")
    agg = src.groupBy("client", "route", F.window("ts", size).alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    return agg.select(
        "client", "route", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", F.greatest(F.col("requests") - F.lit(limit), F.lit(0)).cast("long").alias("excess"),
    )


def quota_alerts(windows: DataFrame, limit: int = QUOTA_LIMIT) -> DataFrame:
    """One alert per window over the limit: client, route, window_start, requests, excess."""
    return windows.filter(F.col("requests") > limit).select("client", "route", "window_start", "requests", "excess")


def quota_offenders(windows: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the n clients with the greatest positive excess:
    day, rank, client, excess, windows_over, requests."""
    per = windows.groupBy(utc_day(F.col("window_start")).alias("day"), "client").agg(
        F.sum("excess").cast("long").alias("excess"),
        F.count(F.when(F.col("excess") > 0, F.lit(1))).alias("windows_over"),
        F.sum("requests").cast("long").alias("requests"),
    ).filter(F.col("excess") > 0)
    w = Window.partitionBy("day").orderBy(F.desc("excess"), F.asc("client"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "client", "excess", "windows_over", "requests")


SESSION_GAP_MINUTES = 30
SEARCH_ROUTES = ("/search", "/qa")


def client_sessions(requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                    rows_per_range: int = ROWS_PER_RANGE, pieces: int = PIECES) -> DataFrame:
    """client, session (1-based), session_start, session_end, requests,
    searches (search and QA requests), routes (distinct), duration_s: the
    request log cut into sessions per client, a new session starting at a
    client's first request and after every pause of ``gap_minutes`` or more.
    Requests are ordered by ts, then req_id.

    One address sends a large share of the log, so each client's requests
    are scanned in ranges of time (``OrderedGroups``): the session starts
    are marked against the previous request and numbered by a running
    count, and sessions are then plain partial aggregates."""
    src = requests.select("client", "ts", "req_id", "route")
    scan = OrderedGroups.split(src, "client", ["ts", "req_id"], F.unix_micros("ts"),
                               rows_per_range=rows_per_range, pieces=pieces).previous("ts", "prev_ts")
    gap = F.lit(gap_minutes * 60_000_000)
    starts = scan.df.withColumn("_start", (
        F.col("prev_ts").isNull() | (F.unix_micros("ts") - F.unix_micros("prev_ts") >= gap)).cast("long"))
    numbered = scan.with_table(starts).running_sum("_start", "session").result()
    sessions = numbered.groupBy("client", "session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("route").isin(*SEARCH_ROUTES), F.lit(1))).alias("searches"),
        F.count_distinct("route").alias("routes"),
    )
    return sessions.select(
        "client", F.col("session").cast("int").alias("session"), "session_start", "session_end", "requests",
        "searches", "routes",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)).alias("duration_s"),
    )

