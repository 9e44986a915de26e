"""Removing passages that stand in an earlier document already.

A window is ``length`` consecutive words of one document; words are runs of anything but ASCII white
space, compared as they are. A word goes if a window over it also starts in a document of smaller id.
All windows are judged on the input, not on what is left.

1. Every window has an anchor: the least hash among its runs of ten words. Equal windows have equal
   anchors, and neighbouring windows mostly share theirs, so documents have few. Anchors of two or more
   documents are marked in a bit table of bounded size, which is sent to all executors. A full table
   lets more windows through to the next step but changes no result.
2. Windows under a marked anchor are looked up among each other by hash: the least document id wins.
   Copies within a batch are settled there, so a passage in very many documents makes few rows.
3. The spans found are joined to the texts.

Null and empty texts have no words; texts shorter than a window stay whole. Rows that repeat an id and
its text get equal results; rows without an id are compared with nothing and stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringcorpus.llm.ragged import mix, starts_of
from ringcorpus.llm.words import BASE, INVERSE, Words, powers, slices, split_words
from ringcorpus.session import materialize

RUN = 10
MOST_BITS = 27


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` consecutive words from each word on."""
    n = len(hashes)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, n), dtype=np.uint64)))
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, n)[: n - length + 1]) if n >= length else hashes[:0]


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor, text and first word (within its text) of each window."""
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    place = np.arange(len(row)) - starts_of(words.counts)[row]
    at = np.flatnonzero(place <= words.counts[row] - length)
    least, held, wanted = rolling(words.hashes, RUN), 1, length - RUN + 1
    while 2 * held <= wanted:
        least = np.minimum(least[:-held], least[held:]) if len(least) > held else least[:0]
        held *= 2
    anchors = np.minimum(least[at], least[at + wanted - held]) if len(at) else least[:0]
    return rolling(words.hashes, length)[at], mix(anchors), row[at], place[at]  # mixed, as minima are all small


def spans(rows: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of the joined windows, which are sorted by text and place."""
    if not len(rows):
        return rows, places, places
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (places[1:] > places[:-1] + length)))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(rows)])) - 1
    return rows[first], places[first], places[last] + length - places[first]


def marked_anchors(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """The bit table of anchors that two or more documents have, one byte for eight, and the bits of an index."""

    def anchors(batches):
        for batch in batches:
            for at, part in slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy()
                _, found, row, _ = windows(split_words(part), length)
                new = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])))) if len(found) else row
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(ids[row[new]], pa.int64())], ["anchor", "id"])

    shared = docs.mapInArrow(anchors, "anchor long, id long").groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    shared = materialize(shared.where("a < b").select("anchor"))
    bits = min(MOST_BITS, max(10, (8 * shared.count()).bit_length()))
    place = F.shiftrightunsigned("anchor", 64 - bits)
    table = np.zeros(1 << (bits - 3), np.uint8)
    for at, value in shared.groupBy(F.shiftright(place, 3)).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(anchor, {64 - bits}) & 7 as int))"))).toLocalIterator():
        table[at] = value
    return table, bits


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """For each row its id, ``n_words``, ``n_removed`` and ``kept``: the words that stay, joined by spaces, as UTF-8."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    named = docs.where("id is not null and text is not null")
    table, bits = marked_anchors(named, length)
    marks = docs.sparkSession.sparkContext.broadcast(table)

    def lookups(batches):
        for batch in batches:
            for at, part in slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy()
                found, anchors, row, place = windows(split_words(part), length)
                slot = (anchors >> np.uint64(64 - bits)).astype(np.int64)
                on = np.flatnonzero(marks.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                found, row, place = found[on], row[on], place[on]
                order = np.lexsort((place, ids[row], found))
                first = np.concatenate(([True], found[order][1:] != found[order][:-1])) if len(order) else order
                least = ids[row[order]][np.flatnonzero(first)][np.cumsum(first) - 1] if len(order) else order
                settled = np.sort(order[ids[row[order]] > least])
                asked = order[ids[row[order]] == least]
                r, start, many = spans(row[settled], place[settled], length)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((found[asked], mix(ids[r].astype(np.uint64)))).view(np.int64)), pa.array(np.concatenate((ids[row[asked]], ids[r])), pa.int64()),
                                                  pa.array(np.concatenate((place[asked], start)), pa.int32()), pa.array(np.concatenate((np.zeros(len(asked)), many)), pa.int32())], ["key", "id", "start", "settled"])

    asked = named.mapInArrow(lookups, "key long, id long, start int, settled int").withColumn("first", F.min(F.when(F.col("settled") == 0, F.col("id"))).over(Window.partitionBy("key")))
    found = asked.where("settled > 0 or id > first").select("id", F.struct("start", F.when(F.col("settled") > 0, F.col("settled")).otherwise(length).alias("many")).alias("span"))
    found = found.groupBy("id").agg(F.collect_set("span").alias("spans"))

    def keep(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for words, cut in zip(texts.cast(pa.binary()), removed):
            words = (words.as_py() or b"").split()
            stays = np.ones(len(words), bool)
            for span in cut.as_py() or ():
                stays[span["start"]: span["start"] + span["many"]] = False
            total.append(len(words))
            gone.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if not gone[-1] else [words[i] for i in np.flatnonzero(stays)]))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())], ["n_words", "n_removed", "kept"])

    left = F.arrow_udf(keep, "n_words long, n_removed long, kept binary").asNondeterministic()(F.col("text"), F.col("spans"))
    return docs.join(found, "id", "left").select(F.col("id").alias(key), left.alias("left")).select(key, "left.*")
