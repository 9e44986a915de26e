"""Keyed upserts into the clean-document, profile and vector stores.

Each upsert is a join on the key: target rows whose key is not updated pass
through unchanged (anti join), updated keys take the new values. Nothing is
ever deleted, and re-applying the same updates with the same ``now`` gives
the same store.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_clean_docs(target: DataFrame, updates: DataFrame, now: _dt.datetime) -> DataFrame:
    """url, text, updated_at: updated urls take the new text (even '') and
    ``now``; every other row keeps its text and time. ``updates`` holds one
    row per url."""
    fresh = updates.select("url", "text", F.lit(now).cast("timestamp").alias("updated_at"))
    kept = target.select("url", "text", "updated_at").join(updates.select("url"), "url", "left_anti")
    return kept.unionByName(fresh)


def upsert_fields(target: DataFrame, updates: DataFrame, now: _dt.datetime, key: str = "url",
                  stamp: str = "updated_at") -> DataFrame:
    """Field-level upsert: for an updated key every field present in
    ``updates`` overwrites the old value, even with null; fields absent from
    ``updates`` keep their old value; the stamp becomes ``now``."""
    fields = [c for c in target.columns if c not in (key, stamp)]
    t = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in fields], F.col(stamp).alias("_old_stamp"))
    supplied = [c for c in fields if c in updates.columns]
    u = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in supplied], F.lit(True).alias("_upd"))
    extra = [c for c in updates.columns if c not in fields and c != key and c != stamp]
    if extra:
        raise ValueError(f"update fields not in the store: {extra}")
    both = t.join(u, key, "full_outer")
    upd = F.col("_upd").isNotNull()
    cols = []
    for c in fields:
        if c in supplied:
            cols.append(F.when(upd, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            cols.append(F.col(f"_old_{c}").alias(c))
    stamp_col = F.when(upd, F.lit(now).cast("timestamp")).otherwise(F.col("_old_stamp")).alias(stamp)
    return both.select(key, *cols, stamp_col)


def replace_by_key(target: DataFrame, fresh: DataFrame, key="url") -> DataFrame:
    """Rows of ``target`` whose key (a column or a list of columns) occurs in
    ``fresh`` are replaced by all of ``fresh``'s rows for that key. Null is a
    key like any other."""
    cols = [key] if isinstance(key, str) else list(key)
    keys = fresh.select(*(F.col(c).alias(f"_key_{c}") for c in cols)).distinct()
    same = reduce(and_, (target[c].eqNullSafe(keys[f"_key_{c}"]) for c in cols))
    return target.join(keys, same, "left_anti").unionByName(fresh.select(*target.columns))
