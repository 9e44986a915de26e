"""Embedding whitening: uncorrelated components of equal variance.

1. Vectors become whole numbers (STEP to a unit). Their sums, and the sums of products of their deviations
   from the rounded mean, are added up on Spark in whole numbers, so the covariance has no rounding error
   from its size or from the order in which rows arrive.
2. Single-precision eigenvectors of the covariance are refined in double precision by the matrix-multiplication
   iteration of Ogita and Aishima, which squares the error in each round. Within a cluster of eigenvalues too close
   for it, a small eigenproblem over the cluster's own subspace sets the vectors apart.
3. Each vector's deviation from the mean is projected on the components and divided by their standard deviations.

Vectors that are null or hold a null or non-finite entry take no part, and neither do those whose length is not the most
frequent one (the greatest of several). Repeated rows count as often as they stand there. Components without
variance are left out, so equal vectors, a single one or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP, SHIFT = 64, 1_000_000
#: Most rounds of refinement; three take single precision to double.
ROUNDS = 8
#: Eigenvalues closer than this share of the greatest are a cluster; rounding would bend their vectors towards each other.
LEAST_GAP = 1e-7


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One round: better eigenvectors of ``a`` than the columns of ``x``, their eigenvalues, which pairs of
    eigenvalues are too close for the round to tell apart, and the size of the correction."""
    ax = a @ x
    r, s = np.eye(len(a)) - x.T @ x, x.T @ ax
    values = np.diag(s) / (1 - np.diag(r))
    error = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r)) + LEAST_GAP * np.abs(values).max()
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= error
    step = np.where(close, r / 2, (s + values * r) / np.where(close, 1, gaps))
    return x + x @ step, values, close, float(np.abs(step).max())


def clusters(values: np.ndarray, close: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of two or more eigenvalues, each close to the next."""
    order = np.argsort(values)
    ends = np.flatnonzero(~close[order[:-1], order[1:]]) + 1
    return (group for group in np.split(order, ends) if len(group) > 1)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the greatest down, and unit eigenvectors as columns, to double precision."""
    size = max(float(np.abs(a).max(initial=0)), 1e-300)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    for _ in range(ROUNDS):
        x, values, close, change = refine(a, x)
        for group in clusters(values, close):
            # Orthonormal within the subspace, and shifted by the cluster's centre, so that small gaps keep their digits.
            base = np.linalg.qr(x[:, group])[0]
            inner = base.T @ (a @ base - values[group].mean() * base)
            x[:, group] = base @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if change < 1e-14:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return values[order] * size, x[:, order]


def whole_vectors(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vectors that count as whole numbers, one matrix for each length (or for ``width`` alone), and their rows."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = np.nan_to_num(np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False), float), nan=0).astype(np.int64)
    rows, found = [], []
    for n in [width] if width else np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == n)
        entries = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), n)
        good = np.isfinite(entries).all(axis=1)
        rows.append(at[good])
        found.append(np.floor(STEP * entries[good]).astype(np.int64) + SHIFT)
    return rows, found


def added_up(parts: DataFrame) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """Sums over tasks of ``n`` and of the whole numbers in ``sums``, for each (width, at)."""

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64).astype(object) for x in group["sums"].to_pylist())
        text = ",".join(map(str, total))
        return pa.table({"width": group["width"][:1], "at": group["at"][:1], "n": [sum(group["n"].to_pylist())], "sums": [text]})

    rows = parts.groupBy("width", "at").applyInArrow(add, "width int, at int, n long, sums string").collect()
    return {(r["width"], r["at"]): (r["n"], np.array([int(x) for x in r["sums"].split(",")], object)) for r in rows}


PARTS = "width int, at int, n long, sums binary"


def parts_of(width: int, n: int, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"width": width, "at": i, "n": n, "sums": row.astype(np.int64).tobytes()} for i, row in enumerate(rows)],
                                      pa.schema([("width", pa.int32()), ("at", pa.int32()), ("n", pa.int64()), ("sums", pa.binary())]))


def totals(rows: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors count, and their sums."""

    def add(batches):
        held = {}
        for batch in batches:
            for x in whole_vectors(batch["vector"])[1]:
                n, total = held.get(x.shape[1], (0, 0))
                held[x.shape[1]] = n + len(x), total + x.sum(axis=0)
        for width, (n, total) in held.items():
            yield parts_of(width, n, total[None])

    found = added_up(rows.mapInArrow(add, PARTS))
    return max(((n, width, total) for (width, _), (n, total) in found.items()), key=lambda x: x[:2], default=(0, 0, np.zeros(0, object)))[::2]


def products(rows: DataFrame, width: int, middle: np.ndarray) -> np.ndarray:
    """Sums of products of the vectors' deviations from ``middle`` (whole numbers), without rounding."""

    def add(batches):
        n, total = 0, np.zeros((width, width), np.int64)
        for batch in batches:
            x = whole_vectors(batch["vector"], width)[1][0] - middle
            if np.abs(x).max(initial=0) ** 2 * max(len(x), 1) < 2**53:
                total += (x.T.astype(float) @ x.astype(float)).astype(np.int64)  # exact, as every sum stays below 2**53
            else:
                total += x.T @ x
            n += len(x)
        if n:
            yield parts_of(width, n, total)

    found = added_up(rows.mapInArrow(add, PARTS))
    return np.array([found[width, i][1] for i in range(width)])


def whitened(rows: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """For every vector that counts and each of the first ``components``: ``key``, component (from 1), n (vectors that count),
    deviation (the sum of squares of n times the distance from the mean, null where it exceeds a long), whitened,
    explained (the component's share of the variance) and identity_error (how far the covariance of all
    whitened values is from the identity, at most)."""
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    n, total = totals(rows)
    width, values, axes, shares = len(total), np.zeros(0), np.zeros((len(total), 0)), np.zeros(0)
    if n:
        middle = np.array([round(int(s) / n) for s in total], np.int64)
        rest = total - n * middle.astype(object)
        covariance = (n * products(rows, width, middle) - np.outer(rest, rest)) / n**2  # whole numbers up to the division
        values, axes = eigenvectors(covariance.astype(float))
        has = np.flatnonzero(values > max(values[0], 0) * width * 1e-15)[:components]
        shares, values, axes = values[has] / max(float(np.trace(covariance)), 1e-300), values[has], axes[:, has]
    count, sums, scaled = int(n), total.astype(np.int64), axes / np.sqrt(values)

    def project(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, x = (part[0] for part in whole_vectors(batch["vector"], width))
        away = count * x - sums
        return at, away, away / count @ scaled

    def spread(batches):
        seen, mean, square = 0, np.zeros(len(values)), np.zeros((len(values), len(values)))
        for batch in batches:
            z = project(batch)[2]
            seen, mean, square = seen + len(z), mean + z.sum(axis=0), square + z.T @ z
        yield pa.RecordBatch.from_pylist([{"at": i, "sums": row.tolist()} for i, row in enumerate(np.vstack((square, mean)))])

    def result(batches):
        for batch in batches:
            at, away, z = project(batch)
            size = (away.astype(float) ** 2).sum(axis=1)
            squares = pa.array((away**2).sum(axis=1), mask=size > 9.2e18)
            every = pa.array(np.repeat(np.arange(len(at)), len(values)))
            numbers = np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(at))
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(at)).take(every), pa.array(numbers), pa.array(np.full(len(every), count)), squares.take(every),
                                              pa.array(z.ravel()), pa.array(np.tile(shares, len(at)))], ["key", "component", "n", "deviation", "whitened", "explained"])

    if not len(values):
        return rows.sparkSession.createDataFrame([], schema + ", identity_error double").withColumnRenamed("key", key)
    sums_of = rows.mapInArrow(spread, "at long, sums array<double>").select("at", F.posexplode("sums").alias("column", "x")).groupBy("at", "column").agg(F.sum("x").alias("x"))
    found = np.zeros((len(values) + 1, len(values)))
    for r in sums_of.collect():
        found[r["at"], r["column"]] = r["x"]
    mean = found[-1] / n
    error = float(np.abs(found[:-1] / n - np.outer(mean, mean) - np.eye(len(values))).max())
    return rows.mapInArrow(result, schema).withColumn("identity_error", F.lit(error)).withColumnRenamed("key", key)
