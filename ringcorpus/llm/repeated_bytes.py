"""Removing every byte string that stands anywhere else, in another document or in the same one.

A byte goes if ``length`` bytes over it also start at another place; overlapping occurrences count, and all are
judged on the input. Only the order of suffixes by their first ``length`` bytes matters, so equal ones are
brought together by hash, from few to many:

1. Sampled suffixes. Each run of ``length`` bytes holds a sample: the place in its first part from which the next
   bytes hash lowest. Equal runs hold equal samples, and only about one place in twenty-five is sampled.
2. Samples are sorted by name (the hash of what follows) and context (the hash of all runs that hold the sample). Where a
   neighbour has the same name and context, all these runs stand elsewhere too.
3. Where a name has several contexts, some runs may be equal and others not. One place of each context sends its
   remaining suffixes, which are sorted and compared in the same way.

Places that repeat within a batch are settled there and send one row on, so a string in very many documents makes few
rows in any task. What was found is sent to the texts if it is small, and joined with them otherwise.

Null and empty texts have no bytes; texts shorter than ``length`` stay whole. Rows that repeat an id and its
text are one document; rows without an id are compared with nothing and stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringcorpus.llm.ragged import mix, starts_of
from ringcorpus.llm.words import BASE, INVERSE, powers, slices
from ringcorpus.session import materialize

#: Rows on their way: a place in the text of ``id`` and how many follow it; settled ones are known to stand elsewhere too.
ROWS = "name long, other long, id long, first int, more int, settled boolean"
#: Up to so many places (of four bytes each) are sent to all executors.
SENT = 4_000_000


class Hashes:
    """Hashes of any part of some bytes."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 8))[data] * powers(BASE, len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        self.scale = powers(INVERSE, len(data) + 1)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.scale[begins])

    def all(self, length: int) -> np.ndarray:
        """The hash of ``length`` bytes from each place on."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.scale[:n])


def extreme(take, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``take``) of each ``width`` consecutive values."""
    held, out, n = 1, values, len(values) - width + 1
    while 2 * held <= width:
        out = take(out[:-held], out[held:])
        held *= 2
    return take(out[:n], out[width - held: width - held + n])


class Batch:
    """Some texts end to end."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, length: int):
        held = [t or b"" for t in texts.to_pylist()]
        self.ids, self.length, self.data = ids, length, np.frombuffer(b"".join(held), np.uint8)
        self.starts = starts_of(np.array([len(t) for t in held], np.int64))
        self.text = np.repeat(np.arange(len(held)), np.diff(self.starts))
        self.whole = np.arange(len(self.data)) + length <= self.starts[1:][self.text]  # from where a run lies within its text

    def samples(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, names and contexts of all samples, each the least of ``width`` places."""
        hashes = Hashes(self.data)
        names = hashes.all(self.length - width + 1) | np.uint64(1)
        if not self.whole.any():
            return np.zeros(0, np.int64), names[:0], names[:0]
        least, edge = np.where(self.whole[: len(names) - width + 1], extreme(np.minimum, names, width), 0), np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(extreme(np.maximum, np.concatenate((edge, least, edge)), width) == names)
        begins, ends = np.maximum(at - width + 1, self.starts[self.text[at]]), np.minimum(at + self.length, self.starts[self.text[at] + 1])
        return at, names[at], mix(hashes.of(begins, ends) + (at - begins).astype(np.uint64))

    def rows(self, names: np.ndarray, others: np.ndarray, first: np.ndarray, last: np.ndarray, settled: bool) -> pa.RecordBatch:
        places = [pa.array(x.astype(np.int32)) for x in (first - self.starts[self.text[first]], last - first)]
        values = [pa.array(names.view(np.int64)), pa.array(others.view(np.int64)), pa.array(self.ids[self.text[first]]), *places, pa.array(np.full(len(first), settled))]
        return pa.RecordBatch.from_arrays(values, ["name", "other", "id", "first", "more", "settled"])

    def settle(self, at: np.ndarray, names: np.ndarray, others: np.ndarray, width: int):
        """Rows for the stretches of places that repeat within the batch, and for one place of each name and context."""
        ids, place = self.ids[self.text[at]], at - self.starts[self.text[at]]
        order = np.lexsort((place, ids, others, names))
        names, others, ids, place, sorted_at = names[order], others[order], ids[order], place[order], at[order]
        same = (names[1:] == names[:-1]) & (others[1:] == others[:-1])
        away = same & ((ids[1:] != ids[:-1]) | (place[1:] != place[:-1]))
        found = np.sort(sorted_at[np.concatenate(([False], away)) | np.concatenate((away, [False]))]) if len(at) else at
        if len(found):
            new = np.concatenate(([True], (np.diff(found) > width) | (np.diff(self.text[found]) > 0)))
            first, last = found[new], found[np.concatenate((new[1:], [True]))]
            salt = mix(first.astype(np.uint64) + self.ids[self.text[first]].astype(np.uint64) * np.uint64(BASE))
            yield self.rows(salt, salt, first, last, True)
        new = np.concatenate(([True], ~same)) if len(at) else at
        yield self.rows(names[new], others[new], sorted_at[new], sorted_at[new], False)


def compared(rows: DataFrame, width: int) -> DataFrame:
    """Rows of runs that stand elsewhere too (``settled``), and of places whose name has other contexts (``asks``, one place
    of each), from ``first`` to ``last`` run."""
    group = Window.partitionBy("name")
    order = group.orderBy("other", "id", "first")
    twin = F.lit(False)
    for near in (F.lag, F.lead):
        away = (near("id").over(order) != F.col("id")) | (near("first").over(order) != F.col("first"))
        twin = twin | F.coalesce((near("other").over(order) == F.col("other")) & away, F.lit(False))
    leads = F.coalesce(F.lag("other").over(order) != F.col("other"), F.lit(True))
    asks = leads & (F.min("other").over(group) != F.max("other").over(group))
    found = rows.select("id", F.greatest(F.col("first") - (width - 1), F.lit(0)).alias("first"), (F.col("first") + F.col("more")).alias("last"), (F.col("settled") | twin).alias("settled"), asks.alias("asks"))
    return found.where("settled or asks")


def joined(rows: DataFrame, gap: int) -> DataFrame:
    """Per id the stretches (``first``, ``last``) of its rows, those at most ``gap`` apart made one."""

    def join(batches):
        for batch in batches:
            counts = batch["first"].value_lengths().to_numpy().astype(np.int64)
            shift = np.repeat(np.arange(len(counts)) << 33, counts)
            first, last = (batch[c].flatten().to_numpy() + shift for c in ("first", "last"))
            order = np.argsort(first)
            first, last, shift = first[order], np.maximum.accumulate(last[order]), shift[order]
            new = np.concatenate(([True], first[1:] > last[:-1] + gap))
            ends = starts_of(np.bincount(shift[new] >> 33, minlength=len(counts))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in ((first - shift)[new], (last - shift)[np.concatenate((new[1:], [True]))])]
            yield pa.RecordBatch.from_arrays([batch["id"], *lists], ["id", "first", "last"])

    lists = rows.groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    return materialize(lists.mapInArrow(join, "id long, first array<int>, last array<int>"))


def beside(docs: DataFrame, found: DataFrame, how: str, sent: int) -> DataFrame:
    """Texts with the stretches found in them. Where these are too many to send, texts are shuffled, compressed."""
    if (found.agg(F.sum(2 * F.size("first") + 8)).first()[0] or 0) <= sent:
        return docs.join(F.broadcast(found), "id", how)
    pack = F.arrow_udf(lambda texts: pa.array([pa.compress(t or b"", "zstd", asbytes=True) for t in texts.to_pylist()], pa.binary()), "binary").asNondeterministic()
    unpack = F.arrow_udf(lambda texts, sizes: pa.array([pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(texts.to_pylist(), sizes.to_pylist())], pa.binary()), "binary").asNondeterministic()
    packed = docs.select("id", pack("text").alias("packed"), F.coalesce(F.length("text"), F.lit(0)).alias("size")).join(found, "id", how)
    return packed.select("id", unpack("packed", "size").alias("text"), "first", "last")


def without_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", sent: int = SENT) -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining bytes) for each document."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    width = max(1, length // 4)

    def parts(batches):
        """Texts of some megabytes at a time, with the places where stretches found in them begin and end."""
        for batch in batches:
            for at, part in slices(batch["text"]):
                part = batch.slice(at, len(part))
                texts, found = Batch(part["id"].to_numpy(zero_copy_only=False), part["text"], length), ()
                if "first" in batch.schema.names:
                    counts = part["first"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    of = np.repeat(np.arange(len(counts)), counts)
                    first, last = (part[c].flatten().to_numpy() + texts.starts[of] for c in ("first", "last"))
                    found = first, np.minimum(last + length, texts.starts[of + 1])
                yield part, texts, found

    def covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0

    def sample(batches):
        for _, texts, _ in parts(batches):
            yield from texts.settle(*texts.samples(width), width)

    def remaining(batches):
        for _, texts, (first, end) in parts(batches):
            places = np.flatnonzero(covered(len(texts.data), first, end - length + 1))
            names, others = (Hashes(texts.data, seed).all(length)[places] for seed in (1, 2))
            yield from texts.settle(places, names, others >> np.uint64(32), 1)

    def remove(batches):
        for part, texts, found in parts(batches):
            gone = covered(len(texts.data), *found)
            before = np.concatenate(([False], gone[:-1]))[: len(gone)] & (np.arange(len(gone)) != texts.starts[texts.text])
            removed, spans = (np.bincount(texts.text[x], minlength=len(part)) for x in (gone, gone & ~before))
            sizes = np.diff(texts.starts)
            ends, data = starts_of(sizes - removed).astype(np.int32), np.ascontiguousarray(texts.data[~gone])
            kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, (sizes, removed, spans)), kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    long = docs.where(F.col("id").isNotNull() & (F.length("text") >= length))
    sampled = materialize(compared(long.mapInArrow(sample, ROWS), width))
    rest = compared(beside(docs, joined(sampled.where("asks"), 1), "inner", sent).mapInArrow(remaining, ROWS), 1)
    found = joined(sampled.where("settled").union(rest.where("settled")), length)
    return beside(docs, found, "left", sent).mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
