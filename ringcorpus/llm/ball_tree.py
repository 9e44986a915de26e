"""Exact search for the vectors of largest inner product.

Vectors are dealt to shards of bounded size, each with a ball tree: every node knows the centre and
radius of the ball around its vectors, so no inner product below it exceeds that with the centre plus
the query's length times the radius. A query opens nodes in order of that bound and stops when the next
bound is below its k-th best score. The first shard is searched before the others; its k-th best scores
go to all other shards, which then open few nodes. Queries are dealt in blocks, so no task holds
more than a shard and a block.

Components x count as floor(256 * x). Vectors that are null, empty, or hold a null or non-finite
component take no part; vectors of different lengths are never compared. Every row is a candidate, also
where ids repeat, but for rows with the query's own id; a query id that repeats asks once, with its least
vector. Equal scores are ranked by the smaller id. A query with fewer candidates than k gets all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringcorpus.session import materialize

SHARD, BLOCK, LEAF = 8192, 2048, 64
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Vectors in leaf order, and for each node its ball, its range of vectors and its children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.values = vectors.astype(np.float64)
        self.centres, self.radii, self.nodes = [], [], []
        self._grow(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _grow(self, start: int, end: int) -> int:
        own = self.values[self.order[start:end]]
        centre = own.mean(axis=0)
        away = ((own - centre) ** 2).sum(axis=1)
        node = len(self.nodes)
        self.centres.append(centre)
        self.radii.append(np.sqrt(away.max()))
        self.nodes.append((start, end, -1, -1))
        if end - start > LEAF:
            far = own[away.argmax()]
            other = own[((own - far) ** 2).sum(axis=1).argmax()]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own @ (other - far), middle)]
            self.nodes[node] = (start, end, self._grow(start, start + middle), self._grow(start + middle, end))
        return node

    def search(self, queries: np.ndarray, own_ids: np.ndarray, known: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each query its best (score, -id), without its own id; ``known`` are scores that its k-th best reaches."""
        values = queries.astype(np.float64)
        bounds = values @ self.centres.T + np.sqrt((values**2).sum(axis=1))[:, None] * self.radii
        bounds += 0.5 + 1e-9 * np.abs(bounds)  # scores are whole numbers
        out = []
        for query, own, least, bound in zip(queries, own_ids, known, bounds.tolist()):
            best: list[tuple[int, int]] = []
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= least:
                start, end, left, right = self.nodes[heapq.heappop(waiting)[1]]
                if left >= 0:
                    heapq.heappush(waiting, (-bound[left], left))
                    heapq.heappush(waiting, (-bound[right], right))
                    continue
                scores = self.vectors[start:end] @ query
                for i in np.flatnonzero(scores >= least).tolist():
                    if (vec := int(self.ids[start + i])) != own:
                        heapq.heappush(best, (int(scores[i]), -vec))
                        if len(best) > k:
                            heapq.heappop(best)
                if len(best) == k:
                    least = max(least, best[0][0])
            out.append(best)
        return out


def whole_numbers(vector: Column) -> Column:
    """floor(256 * x) of each component; null where the vector takes no part."""
    fine = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def rows_of(vectors: pa.ChunkedArray) -> dict[int, tuple]:
    """The rows of a group by the length of their vectors: positions and a matrix."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    ends = np.cumsum(sizes)
    return {int(n): (on := np.flatnonzero(sizes == n), flat[(ends[on] - n)[:, None] + np.arange(n)]) for n in np.unique(sizes)}


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` best rows for every row of ``vectors`` where ``queries`` holds: query_id, rank, vec_id, score."""
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), queries.alias("asks"), whole_numbers(F.col(vector)).alias("vector"))
    rows = materialize(rows.where("vector is not null"))
    n, asking = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-asking // BLOCK))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asks = rows.where("asks").groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("wanted"))
    asks = asks.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            here = rows_of(left["vector"])
            for size, (on, wanted) in rows_of(right["wanted"]).items():
                if size in here:
                    tree = BallTree(left["id"].to_numpy()[here[size][0]], here[size][1])
                    own = right["query_id"].to_numpy()[on]
                    for query, best in zip(own.tolist(), tree.search(wanted, own, right["known"].to_numpy()[on], k)):
                        found += [(query, -vec, score) for score, vec in best]
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("query_id", "vec_id", "score"))})

    def meet(candidates: DataFrame, asked: DataFrame, first: int, last: int) -> DataFrame:
        left = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
        right = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last)))).groupBy("shard", "block")
        return left.cogroup(right).applyInArrow(search, FOUND)

    lowest = F.lit(-(2**63)).cast("long")
    found = meet(rows.where("shard = 0"), asks.withColumn("known", lowest), 0, 0)
    if shards > 1:
        found = materialize(found)
        known = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(lowest).alias("known"))
        asks = asks.join(known, "query_id", "left").withColumn("known", F.coalesce("known", lowest))
        found = found.union(meet(rows.where("shard > 0"), asks, 1, shards - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
