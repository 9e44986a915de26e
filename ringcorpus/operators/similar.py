"""Near-duplicate documents by shingle Jaccard similarity.

Candidates come from MinHash signatures split into bands (Broder, 1997;
Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", ch. 3): two
documents become a candidate pair when all rows of some band agree. Every
candidate is then checked with its exact Jaccard similarity, so no pair
below the threshold is reported. Signatures are built with built-in
array expressions (JVM-side, no Python).

Exact copies are collapsed to one representative before banding, so a text
repeated many times costs one signature and one bucket entry; its copies
are paired with each other, and with the representative's near
duplicates, by equi-joins on the copy group afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.functions.columns import TOKEN_PATTERN

SHINGLE_TOKENS = 5
THRESHOLD = 0.8
BANDS = 20
ROWS_PER_BAND = 5
_PRIME = 2147483647  # 2^31 - 1, modulus of the universal hash family


def _hash_params(n: int, seed: int = 7) -> list[tuple[int, int]]:
    """n (a, b) pairs for the hash family h(x) = (a * x + b) mod p."""
    import random

    rnd = random.Random(seed)
    return [(rnd.randrange(1, _PRIME), rnd.randrange(0, _PRIME)) for _ in range(n)]


def shingle_hashes(text: F.Column, size: int = SHINGLE_TOKENS) -> F.Column:
    """Distinct 64-bit hashes of the text's shingles: every run of ``size``
    consecutive tokens (lower-cased letter and digit runs); a text with
    fewer tokens is one shingle of all its tokens."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    n = F.size(toks)
    runs = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.array_join(F.slice(toks, i + 1, size), " "))
    shingles = F.when(n >= size, runs).otherwise(F.array(F.array_join(toks, " ")))
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def minhash_signature(hashes: F.Column, params) -> F.Column:
    """Array of MinHash values, one per (a, b) of ``params``."""
    base = F.transform(hashes, lambda h: F.pmod(h, F.lit(_PRIME)))

    def family_member(a: int, b: int):
        return lambda x: F.pmod(x * F.lit(a) + F.lit(b), F.lit(_PRIME))

    return F.array(*[F.array_min(F.transform(base, family_member(a, b))) for a, b in params])


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(docs: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS_PER_BAND) -> DataFrame:
    """url_a < url_b, similarity: every pair of non-empty texts whose
    shingle sets have Jaccard similarity of at least ``threshold``, found
    through banded MinHash candidates and checked exactly."""
    params = _hash_params(bands * rows)
    src = docs.filter(F.col("text").isNotNull() & (F.col("text") != "")).select(
        "url", F.sha2("text", 256).alias("copy"), "text")
    copies = src.select("url", "copy")
    reps = src.groupBy("copy").agg(F.min_by("text", "url").alias("text"))
    shingled = reps.select("copy", shingle_hashes(F.col("text")).alias("sh"))
    signed = shingled.select("copy", "sh", minhash_signature(F.col("sh"), params).alias("sig")).cache()
    band_keys = signed.select(
        "copy",
        F.posexplode(F.array(*[
            F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)
        ])).alias("band", "bkey"),
    )
    left = band_keys.select(F.col("copy").alias("copy_a"), "band", "bkey")
    right = band_keys.select(F.col("copy").alias("copy_b"), "band", "bkey")
    cand = left.join(right, ["band", "bkey"]).filter(F.col("copy_a") < F.col("copy_b")).select(
        "copy_a", "copy_b").distinct()
    sa = signed.select(F.col("copy").alias("copy_a"), F.col("sh").alias("sh_a"))
    sb = signed.select(F.col("copy").alias("copy_b"), F.col("sh").alias("sh_b"))
    checked = cand.join(sa, "copy_a").join(sb, "copy_b").select(
        "copy_a", "copy_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity")
    ).filter(F.col("similarity") >= threshold)
    # Pairs of distinct texts, expanded to their copies, plus copies of one text.
    ca = copies.select(F.col("copy").alias("copy_a"), F.col("url").alias("u1"))
    cb = copies.select(F.col("copy").alias("copy_b"), F.col("url").alias("u2"))
    across = checked.join(ca, "copy_a").join(cb, "copy_b").select("u1", "u2", "similarity")
    c1 = copies.select(F.col("copy"), F.col("url").alias("u1"))
    c2 = copies.select(F.col("copy"), F.col("url").alias("u2"))
    within = c1.join(c2, "copy").filter(F.col("u1") < F.col("u2")).select("u1", "u2", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("u1", "u2").alias("url_a"), F.greatest("u1", "u2").alias("url_b"), "similarity"
    )
