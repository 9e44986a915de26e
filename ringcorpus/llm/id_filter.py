"""A small filter of a set of ids, so that a join with it moves few of the other rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each id, and the most bits in all. Beyond that more rows pass in vain; none is lost.
BITS, MOST = 16, 1 << 28
#: Bits in one bitmap of Spark's bitmap functions.
BUCKET = 1 << 15


def maybe_among(ids: DataFrame, key: str = "id"):
    """A column function of an id: true for every id in column ``key`` of ``ids`` and for few others. A null id is in no set."""
    bits = min(MOST, max(BUCKET, 1 << (BITS * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    maps = ids.where(F.col(key).isNotNull()).select(place.alias("place")).groupBy(F.expr("place div 32768").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits"))
    held = np.zeros((bits // BUCKET, BUCKET // 8), np.uint8)
    for bucket, found in maps.toLocalIterator():
        held[bucket] = np.frombuffer(found, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(held.ravel())

    def find(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    test = F.arrow_udf(find, "boolean")
    return lambda column: column.isNotNull() & test(F.pmod(F.xxhash64(column.cast("long")), F.lit(bits)))
