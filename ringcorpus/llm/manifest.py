"""A Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it belongs.

Leaves are ordered within their group and hashed in runs of ``FAN`` (the last run may be shorter) until
one node is left, the group's root; the groups' roots, in the groups' order, give the root of the dataset in
the same way. Digests are hashed as hexadecimal text, so a child fills exactly one block of SHA-256. A parent
keeps the hash state from before each child's block. To fold a changed leaf, its parent goes on from the state
before that leaf's slot with the new digest and the siblings to its right; those to its left are never hashed again.

Subtrees of ``DEPTH`` levels are built side by side, then the subtrees over their tops, so a group of any
size is spread over many tasks and the number of rounds grows with the logarithm of the table.

A null key or group comes first. Rows that repeat each other are leaves of their own with equal digests. An
empty table gives an empty manifest; a single row is its own root and has no siblings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringcorpus.session import materialize

FAN, DEPTH = 3, 7
BLOCK = f"at div {FAN**DEPTH}"  # the subtree of a node
HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), np.uint16)
PRIMES = [n for n in range(2, 312) if all(n % k for k in range(2, n))]


def _root_bits(n: int, power: int) -> int:
    """The first 32 bits after the point of a root of ``n``, from which SHA-256 takes its constants."""
    low, high = 0, n << 32
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle**power <= n << 32 * power else (low, middle)
    return low & 0xFFFFFFFF


ROUND_KEYS = np.array([_root_bits(p, 3) for p in PRIMES], np.uint32)
EMPTY = np.array([_root_bits(p, 2) for p in PRIMES[:8]], np.uint32)


def turn(x: np.ndarray, n: int) -> np.ndarray:
    return x >> np.uint32(n) | x << np.uint32(32 - n)


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Many SHA-256 states (8 words each) after one more block (16 words each)."""
    w = list(np.ascontiguousarray(blocks.T))
    for i in range(16, 64):
        a, b = w[i - 15], w[i - 2]
        w.append(w[i - 16] + w[i - 7] + (turn(a, 7) ^ turn(a, 18) ^ a >> np.uint32(3)) + (turn(b, 17) ^ turn(b, 19) ^ b >> np.uint32(10)))
    start = np.ascontiguousarray(states.T)
    a, b, c, d, e, f, g, h = start
    for key, word in zip(ROUND_KEYS, w):
        new = h + (turn(e, 6) ^ turn(e, 11) ^ turn(e, 25)) + (e & f ^ ~e & g) + key + word
        a, b, c, d, e, f, g, h = new + (turn(a, 2) ^ turn(a, 13) ^ turn(a, 22)) + (a & b ^ a & c ^ b & c), a, b, c, d + new, e, f, g
    return (start + np.stack((a, b, c, d, e, f, g, h))).T


def as_text(digests: np.ndarray) -> np.ndarray:
    """Digests as the blocks of their hexadecimal text."""
    return HEX[np.ascontiguousarray(digests.astype(">u4")).view(np.uint8)].view(">u4").astype(np.uint32)


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests of messages of ``blocks`` whole blocks that led to these states."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0] = 1 << 31
    last[:, 14], last[:, 15] = blocks >> 23, blocks << 9
    return absorb(states, last)


def from_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.uint32).reshape(len(column), -1)


def to_binary(rows: np.ndarray) -> pa.Array:
    """Rows of numbers as binary values."""
    data = np.ascontiguousarray(rows.astype(">u4"))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * data.shape[1]), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def parents(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parents of all runs of ``nodes``. Each keeps its number of children, the children's digests and the
    state before each child's block, in a row of numbers."""
    n = -(-len(nodes) // FAN)
    children = np.zeros((n * FAN, 8), np.uint32)
    children[: len(nodes)] = nodes
    children = children.reshape(n, FAN, 8)
    held = np.minimum(FAN, len(nodes) - FAN * np.arange(n))
    state, before = np.tile(EMPTY, (n, 1)), []
    for slot in range(FAN):
        before.append(state)
        state = np.where((held > slot)[:, None], absorb(state, as_text(children[:, slot])), state)
    return finish(state, held), np.concatenate((held[:, None], children.reshape(n, -1), *before), axis=1).astype(np.uint32)


def fold(parent: np.ndarray, slot: np.ndarray, values: np.ndarray, proof: np.ndarray, siblings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What parents become with other ``values`` in the given slots; ``proof`` is the state after the siblings so far."""
    held, rest = parent[:, 0], parent[:, 1:].reshape(len(parent), 2, FAN, 8)
    values = absorb(rest[np.arange(len(parent)), 1, slot], as_text(values))
    for other in range(FAN):
        block = as_text(rest[:, 0, other])
        right, beside = np.flatnonzero((other > slot) & (other < held)), np.flatnonzero((other != slot) & (other < held))
        values[right] = absorb(values[right], block[right])
        proof[beside] = absorb(proof[beside], block[beside])
        siblings = siblings + ((other != slot) & (other < held))
    return finish(values, held), proof, siblings


def levels(size: int) -> int:
    """How many levels lie above ``size`` nodes."""
    n = 0
    while size > 1:
        size, n = -(-size // FAN), n + 1
    return n


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place in the order of these columns from 0 on, and stored."""
    tie = F.monotonically_increasing_id()
    rows = rows.withColumn("_tie", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    rows = materialize(rows.withColumn("_part", F.spark_partition_id()).withColumn("number", tie.bitwiseAND((1 << 33) - 1)))
    first, offsets = 0, []
    for part, n in sorted(rows.groupBy("_part").count().collect()):  # one row for each partition
        offsets.append((part, first))
        first += n
    offsets = rows.sparkSession.createDataFrame(offsets, "_part int, _first long")
    return rows.join(F.broadcast(offsets), "_part").withColumn("number", F.col("number") + F.col("_first")).drop("_part", "_first")


def tops(nodes: DataFrame) -> DataFrame:
    """The roots of the subtrees over ``nodes`` (tree, at, size, digest), as nodes again."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        size, nodes = group["size"][0].as_py(), from_binary(group["digest"])
        for _ in range(min(DEPTH, levels(size))):
            nodes = parents(nodes)[0]
        return pa.table({"tree": group["tree"][:1], "at": [group["at"][0].as_py() // FAN**DEPTH], "size": [-(-size // FAN**DEPTH)], "digest": to_binary(nodes)})

    return nodes.select("tree", "at", "size", "digest", F.expr(BLOCK).alias("block")).groupBy("tree", "block").applyInArrow(build, "tree long, at long, size long, digest binary")


def paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``path``: their slot and parent at every level up to the root. ``above`` has the path and ``subroot`` of each subtree's top."""

    def collect(group: pa.Table, top: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        held, at = from_binary(group["digest"]), np.arange(len(group))
        own = []
        for _ in range(min(DEPTH, levels(group["size"][0].as_py()))):
            held, kept = parents(held)
            own += [(at % FAN)[:, None], kept[at // FAN]]
            at = at // FAN
        rest = top["path"][0].as_py()
        found = [x + rest for x in to_binary(np.concatenate(own, axis=1)).to_pylist()] if own else [rest] * len(group)
        return pa.table({"tree": group["tree"], "at": group["at"], "path": pa.array(found, pa.binary()), "subroot": pa.array(top["subroot"].to_pylist() * len(group), pa.binary())})

    return _beside(nodes, above).applyInArrow(collect, "tree long, at long, path binary, subroot binary")


def _beside(nodes: DataFrame, above: DataFrame):
    """Subtrees of nodes, each with the row of ``above`` for its top."""
    below = nodes.select("*", F.expr(BLOCK).alias("block")).groupBy("tree", "block")
    return below.cogroup(above.select("tree", F.col("at").alias("block"), "path", "subroot").groupBy("tree", "block"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the nodes on top of them, subtree by subtree, until every tree has one node."""
    stages = [nodes]
    while stages[-1].where("size > 1").limit(1).count():
        stages.append(materialize(tops(stages[-1])))
    return stages


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, changed: Column) -> DataFrame:
    """For each row: ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the hash of all siblings on its
    way up) and ``folded``, the root that follows from the digest ``changed`` in place of ``leaf``. Digests are hexadecimal."""
    rows = rows.select(F.col(key).alias("key"), F.concat(F.lit("="), F.col(group)).alias("group"), F.unhex(leaf).alias("digest"), F.unhex(changed).alias("changed"))
    rows = numbered(rows.fillna("", ["group"]), "group", "key", "digest")
    groups = numbered(rows.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size")), "group").withColumnRenamed("number", "tree")
    leaves = rows.join(groups, "group").select("key", "digest", "changed", "tree", "size", (F.col("number") - F.col("first")).alias("at"))
    stages = climb(leaves)
    n_groups = groups.count()
    subroots = stages[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).cast("long").alias("size"), "digest")
    over = climb(materialize(subroots))
    root = over[-1].first()
    top = over[-1].select("tree", "at", F.lit(b"").alias("path"), F.lit(b"").alias("subroot"))
    for nodes in reversed(over[:-1]):
        top = paths(nodes, top)
    top = top.join(subroots.select("at", "digest"), "at").select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"))
    for nodes in reversed(stages[1:-1]):
        top = paths(nodes, top)

    def check(group: pa.Table, top: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        held, values, at = from_binary(group["digest"]), from_binary(group["changed"]), np.arange(len(group))
        proof, siblings = np.tile(EMPTY, (len(group), 1)), np.zeros(len(group), np.int64)
        for _ in range(min(DEPTH, levels(group["size"][0].as_py()))):
            held, kept = parents(held)
            values, proof, siblings = fold(kept[at // FAN], at % FAN, values, proof, siblings)
            at = at // FAN
        width = 2 + 16 * FAN
        for parent in np.frombuffer(top["path"][0].as_py(), ">u4").astype(np.uint32).reshape(-1, width):
            every = np.tile(parent, (len(group), 1))
            values, proof, siblings = fold(every[:, 1:], every[:, 0].astype(np.int64), values, proof, siblings)
        return pa.table({"key": group["key"], "leaf": group["digest"], "subroot": top["subroot"].to_pylist() * len(group), "proof": to_binary(finish(proof, siblings)), "folded": to_binary(values)})

    found = _beside(leaves, top).applyInArrow(check, f"key {rows.schema['key'].dataType.simpleString()}, leaf binary, subroot binary, proof binary, folded binary")
    names = ["leaf", "subroot", "proof", "folded"]
    return found.select(F.col("key").alias(key), *(F.lower(F.hex(c)).alias(c) for c in names), F.lit(bytes(root["digest"]).hex() if root else None).alias("root"))
