"""Serving and auditing the athlete profile store: listing pages, lookups,
fight histories, opponent linking and field quality."""

from __future__ import annotations

import datetime as _dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringcorpus.functions.columns import MICROS_PER_DAY, WHITESPACE_CLASS, collapse_ws
from ringcorpus.functions.html_udfs import FIGHTS, PROFILE_FIELDS, page_profile
from ringcorpus.operators.extract import explode_fights
from ringcorpus.operators.links import PROFILE_MARKER
from ringcorpus.operators.raw import ordered_fetches
from ringcorpus.session import materialize, ship_package

PROFILE_TEXT_FIELDS = ["name", "nickname", "weight_class", "record", "stance", "reach", "height", "dob", "country"]

# Positions are matched to request windows in blocks of this many profiles.
POSITION_BLOCK = 1024
# About how many listed profiles one share of a block's requests gives, and one task.
SHARE_ROWS, TASK_ROWS = 1_000_000, 4_000_000


def ordered_positions(df: DataFrame, order_col: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Attach 1-based consecutive positions in ``order_col`` order without a
    single-partition window: rows are range-partitioned and sorted, each
    partition is numbered locally, and a small table of per-partition counts
    (one row per partition) supplies the offsets."""
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    )
    local = materialize(local)  # counts and rows must come from one and the same partitioning
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("long").alias(pos_col)
    )


def list_profiles(requests: DataFrame, profiles: DataFrame, default_limit: int = 20) -> DataFrame:
    """req_id, pos, url, name for every listing request (limit 0 means no
    limit). Profiles are numbered once in url order; each request is expanded
    into the position blocks its window covers and equi-joined on the block,
    so no request is paired with profiles outside its window's blocks. The
    requests of a block are dealt into shares, and tasks are as many as the
    listed profiles need: requests without a limit list all of them."""
    profiles = profiles.select("url", "name")
    total = F.lit(profiles.count()).cast("long")
    numbered = ordered_positions(profiles, "url", "gpos")
    numbered = numbered.withColumn("block", F.floor((F.col("gpos") - 1) / POSITION_BLOCK))
    req = requests.select(
        "req_id",
        F.coalesce("page_limit", F.lit(default_limit)).cast("long").alias("lim"),
        F.coalesce("page_skip", F.lit(0)).cast("long").alias("skip"),
    )
    last = F.when(F.col("lim") == 0, total).otherwise(F.least(F.col("skip") + F.col("lim"), total))
    req = req.withColumn("last", last).filter(F.col("last") > F.col("skip"))
    blocks = req.select(
        "req_id", "skip", "last",
        F.explode(F.sequence(F.floor(F.col("skip") / POSITION_BLOCK), F.floor((F.col("last") - 1) / POSITION_BLOCK))).alias("block"),
    )
    shares = materialize(blocks.groupBy("block").agg(F.count("*").alias("requests")))
    listed = (shares.agg(F.sum("requests")).first()[0] or 0) * POSITION_BLOCK
    tasks = max(requests.sparkSession.sparkContext.defaultParallelism, -(-listed // TASK_ROWS))
    shares = F.broadcast(shares.select("block", F.ceil(F.col("requests") * POSITION_BLOCK / SHARE_ROWS).alias("shares")))
    blocks = blocks.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("req_id"), F.col("shares"))).drop("shares")
    numbered = numbered.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    blocks, numbered = (x.repartition(tasks, "block", "share") for x in (blocks, numbered))
    hits = blocks.join(numbered, ["block", "share"]).filter((F.col("gpos") > F.col("skip")) & (F.col("gpos") <= F.col("last")))
    return hits.select("req_id", (F.col("gpos") - F.col("skip")).cast("int").alias("pos"), "url", "name")


def lookup_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Exact url lookup: req_id, url, found and four profile fields."""
    p = profiles.select(
        "url", F.lit(True).alias("_hit"), "name", "weight_class", "country", "updated_at"
    )
    return requests.select("req_id", "url").join(p, "url", "left").select(
        "req_id", "url", F.coalesce("_hit", F.lit(False)).alias("found"), "name", "weight_class", "country", "updated_at"
    )


def fight_history_flat(profiles: DataFrame) -> DataFrame:
    """One row per stored fight: url, pos and the four fields as stored."""
    return explode_fights(profiles.select("url", "fights"))


def _name_key_series(names: pd.Series) -> pd.Series:
    out = []
    for s in names:
        if not isinstance(s, str):
            out.append(None)
            continue
        key = unicodedata.normalize("NFC", re.sub(r"\s+", "", s)).lower()
        out.append(key or None)
    return pd.Series(out, dtype=object)


def name_key(c: F.Column) -> F.Column:
    """Match key of a person's name: white space removed, NFC, lower case."""
    ship_package()
    return F.pandas_udf(_name_key_series, T.StringType())(c)


def head_to_head(profiles: DataFrame) -> DataFrame:
    """Each fight with the count of stored profiles whose name key equals the
    opponent's, and the opponent's url when exactly one does. The profile
    side is reduced to one row per key before the join."""
    fights = fight_history_flat(profiles).select("url", "pos", "opponent")
    keyed_fights = fights.withColumn("k", name_key(F.col("opponent")))
    names = profiles.select("url", name_key(F.col("name")).alias("k")).filter(F.col("k").isNotNull())
    per_key = names.groupBy("k").agg(F.count(F.lit(1)).alias("candidates"), F.min("url").alias("_one"))
    out = ["url", "pos", "opponent", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
           F.when(F.col("candidates") == 1, F.col("_one")).alias("opponent_url")]
    # Fights without an opponent name match nothing; they skip the join so
    # that a common blank name does not gather in one task.
    named = keyed_fights.filter(F.col("k").isNotNull()).join(per_key, "k", "left").select(*out)
    unnamed = keyed_fights.filter(F.col("k").isNull()).select(
        "url", "pos", "opponent", F.lit(0).cast("long").alias("candidates"),
        F.lit(None).cast("string").alias("opponent_url"))
    return named.unionByName(unnamed)


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_CLASS + "+", "") == "")


def profile_completeness(profiles: DataFrame, now: _dt.datetime) -> DataFrame:
    """url, missing (null or blank fields of nine), fights, stale_days."""
    missing = sum(_blank(F.col(f)).cast("int") for f in PROFILE_TEXT_FIELDS)
    stale = F.floor((F.unix_micros(F.lit(now)) - F.unix_micros("updated_at")) / F.lit(MICROS_PER_DAY))
    return profiles.select(
        "url", missing.cast("int").alias("missing"), F.size("fights").cast("int").alias("fights"),
        stale.cast("int").alias("stale_days"),
    )


def profile_records(profiles: DataFrame) -> DataFrame:
    """url, record and the wins, losses and draws of its first W-L-D run."""
    rx = r"([0-9]+)-([0-9]+)-([0-9]+)"
    parts = [F.regexp_extract("record", rx, i) for i in (1, 2, 3)]
    nums = [F.when(p != "", p.try_cast("int")) for p in parts]
    return profiles.select("url", "record", nums[0].alias("wins"), nums[1].alias("losses"), nums[2].alias("draws"))


def clean_weight_class(c: F.Column) -> F.Column:
    """Weight class text without its label ('Division:', 'Weight class')
    and outer white space; null when nothing is left."""
    ws = WHITESPACE_CLASS
    wc = F.regexp_replace(c, rf"(?i)^{ws}*(?:division|weight class){ws}*:?{ws}*", "")
    wc = F.regexp_replace(wc, rf"^{ws}+|{ws}+$", "")
    return F.when(wc != "", wc)


def roster_counts(profiles: DataFrame) -> DataFrame:
    """Athletes per cleaned weight class and country (nulls are groups)."""
    ws = WHITESPACE_CLASS
    country = F.regexp_replace("country", rf"^{ws}+|{ws}+$", "")
    src = profiles.select(
        clean_weight_class(F.col("weight_class")).alias("weight_class"), F.when(country != "", country).alias("country")
    )
    return src.groupBy("weight_class", "country").agg(F.count(F.lit(1)).alias("athletes"))


# How a fight ended, from its free-text method: (class, case-insensitive
# pattern), tried in this order; a method matching none is 'other', and a
# missing or blank one 'unknown'.
METHOD_CLASSES = [
    ("no_contest", r"no contest|\bnc\b"),
    ("disqualification", r"\bdq\b|disqualif"),
    ("decision", r"decision"),
    ("submission", r"submission|choke|armbar|triangle|kimura|guillotine"),
    ("ko_tko", r"\bt?ko\b|knockout|punch|kick|strike|elbow|knee|ground and pound|stoppage"),
]


def method_class(method: F.Column) -> F.Column:
    """Class of a fight's method text (see ``METHOD_CLASSES``)."""
    blank = method.isNull() | (F.regexp_replace(method, WHITESPACE_CLASS + "+", "") == "")
    out = F.when(blank, F.lit("unknown"))
    for name, pattern in METHOD_CLASSES:
        out = out.when(method.rlike(f"(?i){pattern}"), F.lit(name))
    return out.otherwise(F.lit("other"))


def finish_methods(profiles: DataFrame) -> DataFrame:
    """weight_class, method_class, fights, athletes, avg_round, share: how
    the fights listed on stored profiles ended, per cleaned weight class.
    ``athletes`` counts profiles listing such a fight, ``avg_round`` is the
    mean of the first number in the round text, and ``share`` is the part
    of the class's listed fights. Aggregated map-side first, so a large
    class costs no more than a small one."""
    fights = profiles.select(
        "url", clean_weight_class(F.col("weight_class")).alias("weight_class"), F.explode("fights").alias("f"))
    rnd = F.regexp_extract(F.col("f.round"), r"([0-9]+)", 1)
    src = fights.select(
        "url", "weight_class", method_class(F.col("f.method")).alias("method_class"),
        F.when(rnd != "", rnd.try_cast("int")).alias("rnd"),
    )
    per = src.groupBy("weight_class", "method_class").agg(
        F.count(F.lit(1)).alias("fights"),
        F.count_distinct("url").alias("athletes"),
        F.avg("rnd").alias("avg_round"),
    )
    total = F.sum("fights").over(Window.partitionBy("weight_class"))
    return per.select(
        "weight_class", "method_class", "fights", "athletes", F.round("avg_round", 6).alias("avg_round"),
        F.round(F.col("fights") / total, 6).alias("share"),
    )


def athlete_url(url: Column) -> Column:
    """The common form of an athlete page's url: no fragment, query or trailing slashes, scheme and host in lower case."""
    page = F.regexp_replace(F.regexp_replace(url, r"(?s)[?#].*$", ""), "/+$", "")
    form = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)(.*)$"
    return F.when(page.rlike(form), F.concat(F.lower(F.regexp_extract(page, form, 1)), F.regexp_extract(page, form, 2))).otherwise(page)


def athlete_master(raw: DataFrame) -> DataFrame:
    """One profile per athlete from all successful fetches under any spelling of the url: each field from the newest
    fetch that has it, so a later page that lacks a field does not clear it. Pages are parsed where they are read;
    only their profiles are shuffled, and collected before."""
    pages = raw.where(F.col("status").between(200, 299) & F.contains("url", F.lit(PROFILE_MARKER)))
    fetches = ordered_fetches(pages.withColumn("url", athlete_url(F.col("url"))), {"p": page_profile(F.coalesce("html", F.lit("")))})

    def newest(field: str, present: Column) -> Column:
        last = F.max(F.when(present, F.struct("fetched_at", "tie", F.col(f"p.{field}").alias("value"))))
        return last["value"]

    fields = [newest(f, collapse_ws(F.col(f"p.{f}")) != "").alias(f) for f in PROFILE_FIELDS]
    fights = F.coalesce(newest("fights", F.size("p.fights") > 0), F.array().cast(FIGHTS)).alias("fights")
    return fetches.groupBy("url").agg(*fields, fights, F.max("fetched_at").alias("last_fetched_at"))
