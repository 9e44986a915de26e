"""Page messages from the broker: parsing and validation with dead letters,
redelivery detection, delivery-order metrics and the latest good version of
each page. Every function works on batch and streaming frames alike unless
noted."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.operators.ordered import PIECES, ROWS_PER_RANGE, OrderedGroups
from ringcorpus.session import ship_package

#: How the parser types whole numbers, and numbers of which it no longer tells whether they were written as whole ones.
INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
UNCLEAR_TYPES = r"^(DECIMAL\((19|[23]\d),0\)|DOUBLE|FLOAT)$"


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON")


def _rewritten(value: str | None) -> str | None:
    """A JSON object with each key once (the last counts) and a short status of the same kind; null for anything else."""
    try:
        found = json.loads(value, parse_constant=_refuse) if value else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    if type(found.get("status")) in (int, float):
        status = found["status"]
        found["status"] = 0.5 if isinstance(status, float) else status if abs(status) < 10**17 else 10**17
    return json.dumps(found)


def _parsed_again(value: F.Column, unclear: F.Column) -> F.Column:
    """The few values that the parser refuses or leaves unclear, read in Python."""
    ship_package()
    rewrite = F.arrow_udf(lambda values: pa.array([_rewritten(v) for v in values.to_pylist()], pa.string()), "string").asNondeterministic()
    return rewrite(F.when(unclear, value))


def _v(value: F.Column) -> F.Column:
    """The JSON value that makes up the whole text, or null.

    The parser stops at the end of the first value. So the text is parsed as the first of two
    elements, and the second, a digest that the text cannot hold, must be found in its place."""
    digest = F.md5(value)
    pair = F.call_function("try_parse_json", F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')))
    return F.when(_field(pair, "$[1]", "string") == digest, _field(pair, "$[0]"))


def _field(v: F.Column, path: str, typ: str = "variant") -> F.Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(typ))


def _kind(c: F.Column) -> F.Column:
    return F.call_function("schema_of_variant", c)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Message columns plus ``stage`` (null for good messages, 'parse' or
    'validate'), ``error`` and the parsed url, title, status and html."""
    columns = messages.columns
    messages, v = messages.withColumn("_parsed", _v(F.col("value"))), F.col("_parsed")
    unclear = v.isNull() | F.coalesce(_kind(_field(v, "$.status")).rlike(UNCLEAR_TYPES), F.lit(False))
    messages = messages.withColumn("_unclear", unclear).withColumn("_again", _parsed_again(F.col("value"), F.col("_unclear")))
    messages = messages.withColumn("_parsed", F.when(F.col("_unclear"), F.call_function("try_parse_json", F.col("_again"))).otherwise(v))
    is_object = F.coalesce(F.startswith(_kind(v), F.lit("OBJECT")), F.lit(False))
    url_kind = _kind(_field(v, "$.url"))
    status_kind = _kind(_field(v, "$.status"))
    url = _field(v, "$.url", "string")
    title_kind = _kind(_field(v, "$.title"))
    html_kind = _kind(_field(v, "$.html"))
    stage = (
        F.when(~is_object, F.lit("parse"))
        .when(url_kind.isNull() | (url_kind != "STRING"), F.lit("validate"))
        .when(url.rlike(r"^\s*$"), F.lit("validate"))
        .when(status_kind.isNotNull() & ~status_kind.rlike(INTEGER_TYPES), F.lit("validate"))
    )
    error = (
        F.when(~is_object, F.lit("value is not a JSON object"))
        .when(url_kind.isNull(), F.lit("url is missing"))
        .when(url_kind != "STRING", F.concat(F.lit("url is not a string: "), url_kind))
        .when(url.rlike(r"^\s*$"), F.lit("url is empty"))
        .when(status_kind.isNotNull() & ~status_kind.rlike(INTEGER_TYPES),
              F.concat(F.lit("status is not an integer: "), status_kind))
    )
    text_or_null = lambda kind, path: F.when(kind == "STRING", _field(v, path, "string"))
    return messages.select(
        *columns,
        stage.alias("stage"),
        error.alias("error"),
        url.alias("page_url"),
        text_or_null(title_kind, "$.title").alias("title"),
        F.when(status_kind.rlike(INTEGER_TYPES), _field(v, "$.status", "int")).alias("status"),
        text_or_null(html_kind, "$.html").alias("html"),
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """msg_id, value, stage, error of every message that failed."""
    return parsed.filter(F.col("stage").isNotNull()).select("msg_id", "value", "stage", "error")


def good_messages(parsed: DataFrame) -> DataFrame:
    """Valid page messages: ordering columns plus url, title, status, html."""
    return parsed.filter(F.col("stage").isNull()).select(
        "msg_id", "shard", "msg_offset", "msg_ts", F.col("page_url").alias("url"), "title", "status", "html"
    )


def value_key(value: F.Column) -> F.Column:
    """Fixed-size digest of a message payload, byte for byte."""
    return F.sha2(value, 256)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct payload: the first delivery's msg_id, shard,
    msg_offset, msg_ts (least msg_ts, then msg_id) and the number of copies.
    A partial aggregate keyed by the payload digest, so it also runs as a
    stateful streaming aggregation."""
    agg = messages.groupBy(value_key(F.col("value")).alias("vkey")).agg(
        F.min(F.struct("msg_ts", "msg_id", "shard", "msg_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "vkey", F.col("first.msg_id").alias("msg_id"), F.col("first.shard").alias("shard"),
        F.col("first.msg_offset").alias("msg_offset"), F.col("first.msg_ts").alias("msg_ts"), "copies",
    )


def message_lag(messages: DataFrame, rows_per_range: int = ROWS_PER_RANGE, pieces: int = PIECES) -> DataFrame:
    """Per shard: messages, first/last offset, out-of-order messages (older
    than an earlier offset's newest time), redelivered messages and the
    largest backward time gap in seconds (batch only).

    A shard holds a large share of the stream, so the running newest time is
    scanned in ranges of offsets. A message is redelivered unless it is the
    first delivery of its payload, so a shard's redeliveries are its
    messages less the first deliveries it carries; no per-message join."""
    src = messages.select("msg_id", "shard", "msg_offset", "msg_ts")
    scan = OrderedGroups.split(src, "shard", ["msg_offset", "msg_id"], F.col("msg_offset"),
                               rows_per_range=rows_per_range, pieces=pieces)
    with_prev = scan.preceding_max("msg_ts", "prev_max").result()
    late = F.col("prev_max").isNotNull() & (F.col("msg_ts") < F.col("prev_max"))
    gap = F.when(late, (F.unix_micros("prev_max") - F.unix_micros("msg_ts")) / F.lit(1e6))
    per_shard = with_prev.groupBy("shard").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.when(late, F.lit(1))).alias("out_of_order"),
        F.coalesce(F.max(gap), F.lit(0.0)).cast("double").alias("max_delay_s"),
    )
    firsts = first_deliveries(messages).groupBy("shard").agg(F.count(F.lit(1)).alias("_firsts"))
    return per_shard.join(firsts, "shard", "left").select(
        "shard", "messages", "first_offset", "last_offset", "out_of_order",
        (F.col("messages") - F.coalesce("_firsts", F.lit(0))).alias("redelivered"), "max_delay_s",
    )


def latest_versions(good: DataFrame) -> DataFrame:
    """The kept version of every url: greatest (msg_ts, shard, msg_offset).
    Redelivered copies carry the same payload and so change nothing."""
    agg = good.groupBy("url").agg(
        F.max_by(F.struct("title", "status", "html", "msg_ts", "shard", "msg_offset"),
                 F.struct("msg_ts", "shard", "msg_offset")).alias("v")
    )
    return agg.select("url", "v.title", "v.status", "v.html", "v.msg_ts", "v.shard", "v.msg_offset")
