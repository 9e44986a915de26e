"""Fetching pages through a caller-supplied function.

Requests are hash-partitioned by host, so one task talks to one host at a
time and can keep the per-host delay; inside the task each batch of a host's
urls goes to the fetch function with bounded retries. A fetch function takes
a list of urls and returns one ``(status, headers, body)`` answer per url,
``None`` for a url it could not reach.
"""

from __future__ import annotations

import time
from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringcorpus.functions.columns import url_host
from ringcorpus.session import ship_package

Answer = tuple  # (status: int, headers: dict[str, str], body: str)
FetchFunction = Callable[[Sequence[str]], Sequence["Answer | None"]]

# Statuses worth another attempt.
RETRY_STATUSES = frozenset((408, 429, 500, 502, 503, 504, 522, 524))


def fetch_with_retries(fetch: FetchFunction, urls: list[str], attempts: int, backoff_s: float) -> list:
    """Answers for ``urls``; urls whose answer is missing, raised or has a
    retryable status are tried again, up to ``attempts`` times in all."""
    answers: list = [None] * len(urls)
    pending = list(range(len(urls)))
    for attempt in range(attempts):
        if not pending:
            break
        if attempt:
            time.sleep(backoff_s * (2 ** (attempt - 1)))
        try:
            got = list(fetch([urls[i] for i in pending]))
        except Exception:
            got = [None] * len(pending)
        retry = []
        for i, ans in zip(pending, got):
            answers[i] = ans
            if ans is None or int(ans[0]) in RETRY_STATUSES:
                retry.append(i)
        pending = retry
    return answers


def function_fetcher(fetch: FetchFunction, delay_s: float = 0.8, attempts: int = 4, batch: int = 8,
                     backoff_s: float = 1.0, partitions: int | None = None):
    """A crawl fetcher around ``fetch``: at most ``batch`` urls of one host
    per call, ``delay_s`` seconds between calls to a host, a 3xx answer with
    a location followed once, and only 2xx answers kept."""
    ship_package()

    def fetch_partition(frames):
        from urllib.parse import urljoin

        for pdf in frames:
            if pdf.empty:
                continue
            rows = []
            for _, group in pdf.groupby("_host", sort=False):
                urls = group["url"].tolist()
                for start in range(0, len(urls), batch):
                    part = urls[start:start + batch]
                    answers = fetch_with_retries(fetch, part, attempts, backoff_s)
                    for url, ans in zip(part, answers):
                        final = url
                        if ans is not None and 300 <= int(ans[0]) <= 399 and (ans[1] or {}).get("location"):
                            final = urljoin(url, ans[1]["location"])
                            ans = fetch_with_retries(fetch, [final], attempts, backoff_s)[0]
                        if ans is None or not 200 <= int(ans[0]) <= 299:
                            continue
                        rows.append((url, final, int(ans[0]), ans[2], (ans[1] or {}).get("date")))
                    if delay_s:
                        time.sleep(delay_s)
            if rows:
                got = pd.DataFrame(rows, columns=["url", "final_url", "status", "html", "date"])
                yield pdf.drop(columns=["_host"]).drop_duplicates("url").merge(got, on="url")

    def fetcher(requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        n = partitions or spark.sparkContext.defaultParallelism
        keyed = requests.withColumn("_host", url_host(F.col("url"))).repartition(n, "_host")
        schema = T.StructType(
            [f for f in requests.schema.fields]
            + [T.StructField("final_url", T.StringType()), T.StructField("status", T.IntegerType()),
               T.StructField("html", T.StringType()), T.StructField("date", T.StringType())]
        )
        return keyed.mapInPandas(fetch_partition, schema)

    return fetcher
