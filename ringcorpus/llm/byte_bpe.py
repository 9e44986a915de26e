"""Byte-level BPE: whole texts to token ids and back.

Texts are cut by the usual split pattern of byte-level vocabularies (English
contractions, runs of letters, of numbers, of other signs, white space; one
leading space belongs to the run). Each distinct piece is merged once. Pieces
of similar length lie in one padded matrix, a row each; every round merges the
leftmost pair of lowest rank in each row, closes the gap, and sets finished
rows aside. Pair ranks come from an open-addressed hash table, so a round is a
few NumPy calls for thousands of pieces.

Null texts count as empty and have no tokens. Texts of any length, repeated
rows and other columns of the table need no care: the functions here work on
columns and return one value for each row.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ringcorpus.llm.ragged import gather, mix, starts_of
from ringcorpus.llm.words import slices

NONE = np.int32(2**31 - 1)
#: Pieces longer than this many bytes are merged through a heap, in the same order.
MATRIX_WIDTH = 256
#: A worker forgets its pieces when it holds this many.
REMEMBERED = 250_000
#: Bytes of text encoded and ids decoded at a time; the working arrays are many times larger.
ENCODED, DECODED = 1_000_000, 1 << 18
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
BEYOND = re.compile("[\U00010000-\U0010ffff]")
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"


def _ranges(kind: str, end: int) -> str:
    """The characters below ``end`` of a Unicode category's first letter, as a regex class."""
    has = np.array([unicodedata.category(chr(i))[0] == kind for i in range(end)] + [False])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], has)).astype(np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


def splitter(end: int = sys.maxunicode + 1) -> re.Pattern:
    """The split pattern for texts whose characters lie below ``end``."""
    classes = {"{L}": _ranges("L", end), "{N}": _ranges("N", end), "{S}": WHITE_SPACE}
    pattern = PATTERN
    for name, chars in classes.items():
        pattern = pattern.replace(name, chars)
    return re.compile(pattern)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file (base64 token and rank on each line), read through Spark."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0])}


def tables(ranks: dict[bytes, int]) -> dict:
    """The vocabulary as arrays: token bytes by id, and the hash table from pairs to merged ids."""
    size = max(ranks.values()) + 1
    by_id = [b""] * size
    for token, rank in ranks.items():
        by_id[rank] = token
    pairs, merged = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                pairs.append(a << 32 | b)
                merged.append(rank)
    keys, values = np.array(pairs, np.uint64), np.array(merged, np.int32)
    bits = max(4, int(len(keys)).bit_length() + 1)
    slots, ids = np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, NONE)
    waiting, at = np.arange(len(keys)), (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)
    while len(waiting):
        free = slots[at] == ~np.uint64(0)
        slots[at[free]] = keys[waiting[free]]  # of several keys for one slot, the last stays
        placed = slots[at] == keys[waiting]
        ids[at[placed]] = values[waiting[placed]]
        waiting, at = waiting[~placed], (at[~placed] + 1) & ((1 << bits) - 1)
    lengths = np.array([len(x) for x in by_id], np.int64)
    return {"ranks": ranks, "slots": slots, "ids": ids, "bits": bits, "lengths": lengths, "starts": starts_of(lengths)[:-1],
            "bytes": np.frombuffer(b"".join(by_id), np.uint8),
            "single": np.array([ranks[bytes([i])] for i in range(256)], np.int32)}


def merged_ids(t: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of ids the id it merges into, or NONE. Ids below 0 are padding."""
    key = (left.astype(np.int64).astype(np.uint64) << np.uint64(32)) | (right.astype(np.int64) & 0xFFFFFFFF).astype(np.uint64)
    at = (mix(key) >> np.uint64(64 - t["bits"])).astype(np.int64)
    found, out = t["slots"][at], t["ids"][at]
    open_ = np.flatnonzero((found != key) & (found != ~np.uint64(0)))
    out[found != key] = NONE
    while len(open_):
        at[open_] = (at[open_] + 1) & (len(t["slots"]) - 1)
        found = t["slots"][at[open_]]
        hit = found == key[open_]
        out[open_[hit]] = t["ids"][at[open_[hit]]]
        open_ = open_[~hit & (found != ~np.uint64(0))]
    out[(left < 0) | (right < 0)] = NONE
    return out


def merge_matrix(t: dict, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces of similar length, end to end, and how many each has."""
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max())
    ids = np.full((len(pieces), width + 1), -1, np.int32)
    inside = np.arange(width + 1) < lengths[:, None]
    ids[inside] = t["single"][np.frombuffer(b"".join(pieces), np.uint8)]
    rank = merged_ids(t, ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
    rank = np.concatenate((rank, np.full((len(pieces), 1), NONE)), axis=1)
    out = np.full_like(ids, -1)
    row = np.arange(len(pieces))
    columns = np.arange(width + 1)
    while len(row):
        at = rank.argmin(axis=1)
        best = rank[np.arange(len(row)), at]
        done = best == NONE
        if done.any():
            out[row[done]] = ids[done]
            keep = ~done
            row, ids, rank, at, best = row[keep], ids[keep], rank[keep], at[keep], best[keep]
            if not len(row):
                break
        every = np.arange(len(row))
        ids[every, at] = best
        source = np.minimum(columns + (columns > at[:, None]), width)
        ids, rank = np.take_along_axis(ids, source, 1), np.take_along_axis(rank, source, 1)
        ids[:, -1], rank[:, -1] = -1, NONE
        rank[every, at] = merged_ids(t, ids[every, at], ids[every, np.minimum(at + 1, width)])
        before = np.maximum(at - 1, 0)
        rank[every, before] = np.where(at > 0, merged_ids(t, ids[every, before], ids[every, at]), rank[every, before])
    return out[out >= 0], (out >= 0).sum(axis=1)


def merge_long(t: dict, piece: bytes) -> np.ndarray:
    """The same merges for one long piece, its pairs kept in a heap by rank and position."""
    ranks, tokens = t["ranks"], [piece[i: i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    heap = [(r, i, 1, 1) for i in range(len(piece) - 1) if (r := ranks.get(piece[i: i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if len(tokens[i]) != a or j >= len(piece) or len(tokens[j]) != b:
            continue
        tokens[i], tokens[j], after[i] = tokens[i] + tokens[j], b"", after[j]
        if after[i] < len(piece):
            before[after[i]] = i
        for x in (before[i], i):
            if x >= 0 and (y := after[x]) < len(piece) and (r := ranks.get(tokens[x] + tokens[y])) is not None:
                heapq.heappush(heap, (r, x, len(tokens[x]), len(tokens[y])))
    return np.array([ranks[x] for x in tokens if x], np.int32)


def merge_pieces(t: dict, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids in any order, and where each piece's begin and how many it has.

    A piece that is a token of the vocabulary stays whole; others are merged."""
    starts, lengths = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
    known = np.fromiter((t["ranks"].get(p, -1) for p in pieces), np.int32, len(pieces))
    whole = np.flatnonzero(known >= 0)
    starts[whole] = np.arange(len(whole))
    tokens, total = [known[whole]], len(whole)
    buckets: dict[int, list[int]] = {}
    for i in np.flatnonzero(known < 0).tolist():
        size = len(pieces[i])
        buckets.setdefault((size - 1) // 2 if size <= 32 else 16 + size.bit_length() if size <= MATRIX_WIDTH else -1 - i, []).append(i)
    for kind, members in buckets.items():
        for k in range(0, len(members), 16384):
            part = members[k: k + 16384]
            if kind < 0:
                ids = merge_long(t, pieces[part[0]])
                counts = np.array([len(ids)])
            else:
                ids, counts = merge_matrix(t, [pieces[i] for i in part])
            starts[part], lengths[part] = total + starts_of(counts)[:-1], counts
            tokens.append(ids)
            total += len(ids)
    return np.concatenate(tokens), starts, lengths


class Pieces(dict):
    """Numbers the pieces in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []
        self.tokens, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.new.append(piece)
        return code

    def learn(self, t: dict) -> None:
        """Encode the pieces met since the last call."""
        if self.new:
            ids, starts, lengths = merge_pieces(t, [p.encode() for p in self.new])
            self.starts = np.concatenate((self.starts, starts + len(self.tokens)))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.tokens = np.concatenate((self.tokens, ids))
            self.new = []


def encode_texts(t: dict, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids end to end, and how many each has. ``t`` keeps patterns and pieces for later calls."""
    pieces = t.get("pieces")
    if pieces is None or len(pieces) > REMEMBERED:
        pieces = t["pieces"] = Pieces()
    codes, counts, patterns = [], [], t.setdefault("patterns", {})
    for text in texts:
        end = sys.maxunicode + 1 if BEYOND.search(text or "") else 0x10000
        if end not in patterns:
            patterns[end] = splitter(end)
        found = patterns[end].findall(text or "")
        codes.append(np.fromiter(map(pieces.__getitem__, found), np.int64, len(found)))
        counts.append(len(found))
    pieces.learn(t)
    flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
    lengths = pieces.lengths[flat]
    ends = starts_of(lengths)
    return gather(pieces.tokens, pieces.starts[flat], lengths), np.diff(ends[starts_of(np.array(counts, np.int64))])


def decode_ids(t: dict, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows of ids end to end, and how many each row has."""
    rows, data, total = starts_of(counts), [np.zeros(0, np.uint8)], 0
    ends = np.zeros(len(rows), np.int64)
    for k in range(0, len(ids), DECODED):
        part = ids[k: k + DECODED]
        lengths = t["lengths"][part]
        data.append(gather(t["bytes"], t["starts"][part], lengths))
        first, last = np.searchsorted(rows, k), np.searchsorted(rows, k + len(part), "right")
        ends[first:last] = total + starts_of(lengths)[rows[first:last] - k]
        total += len(data[-1])
    return np.concatenate(data), np.diff(ends)


def codec(spark: SparkSession, path: str):
    """Two column functions for a rank file: text to ids (array<int>), and ids to bytes.

    The vocabulary (a file of some hundred kilobytes) is sent to each executor once."""
    shared = spark.sparkContext.broadcast(tables(read_ranks(spark, path)))

    def encode(texts: pa.Array) -> pa.Array:
        ids, starts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, some in slices(texts, ENCODED):
            part, counts = encode_texts(shared.value, some.to_pylist())
            ids.append(part)
            starts.append(starts[-1][-1] + np.cumsum(counts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(ids)))

    def decode(rows: pa.Array) -> pa.Array:
        counts = np.diff(rows.offsets.to_numpy())
        data, lengths = decode_ids(shared.value, rows.flatten().to_numpy(), counts)
        offsets = starts_of(lengths).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    # Not deterministic for the planner, so that it never runs the encoder twice for one row.
    to_ids = F.arrow_udf(encode, "array<int>").asNondeterministic()
    to_bytes = F.arrow_udf(decode, "binary").asNondeterministic()
    return (lambda text: to_ids(text)), (lambda ids: to_bytes(ids))


def round_trip(spark: SparkSession, path: str):
    """A column function for a rank file: text to (ids, lossless), the latter telling whether the ids decode to the text.

    Both ways are taken in one function, so that a task keeps one worker with one vocabulary."""
    shared = spark.sparkContext.broadcast(tables(read_ranks(spark, path)))

    def run(texts: pa.Array) -> pa.Array:
        ids, sizes, same = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for _, some in slices(texts, ENCODED):
            held = some.to_pylist()
            part, counts = encode_texts(shared.value, held)
            data, lengths = decode_ids(shared.value, part, counts)
            ends = starts_of(lengths)
            ids.append(part)
            sizes.append(counts)
            same.append(np.array([data[a:b].tobytes() == (t or "").encode() for t, a, b in zip(held, ends, ends[1:])]))
        lists = pa.ListArray.from_arrays(pa.array(starts_of(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(np.concatenate(same))], ["ids", "lossless"])

    function = F.arrow_udf(run, "struct<ids:array<int>,lossless:boolean>").asNondeterministic()
    return lambda text: function(text)


def token_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
