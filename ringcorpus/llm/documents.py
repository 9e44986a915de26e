"""The document table, its folds and bounded samples of its labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringcorpus.session import ship_package
from ringcorpus.sources.tables import read_table

BUCKETS = 1 << 20


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Columns of a table; also makes this package known to the Python workers."""
    ship_package()
    return read_table(spark, root, name, columns)


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows in all, as many of each label as there are, up to an equal share.

    Rows are taken by a hash of their key, so the sample is the same however the table is
    partitioned. Rows without a label are left out."""
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = [F.lit(x) for k, n in counts.items() for x in (k, min(BUCKETS, -(-BUCKETS * size // (n * len(counts)))))]
    return rows.where(F.pmod(F.xxhash64(key), F.lit(BUCKETS)) < F.element_at(F.create_map(*share), F.col(label)))


def chunks(texts: list, rows: int = 128, size: int = 500_000) -> Iterator[list]:
    """Consecutive parts of a list of texts, each of few rows and of bounded size but for single long texts."""
    part, held = [], 0
    for text in texts:
        if part and (len(part) == rows or held + len(text or "") > size):
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text or "")
    if part:
        yield part
