"""Similarity join of documents on their word shingles (n-gram Jaccard).

A document's set holds its distinct shingles of ``words`` consecutive words; A to Z are lower-cased.
Documents link when the common shingles are at least ``percent`` hundredths of all shingles of both.

1. Partition. Each set is cut into parts by its shingles' hashes. Two sets that link differ in few
   shingles, so some part is equal in both; parts are made so many that missing this has a chance
   below one in 10^8 for a pair at the very threshold. Equal parts tie documents into groups.
   Equal sets link at once, and only the first document of each goes on.
2. Token-group matrix. Within such a group, similar documents lie together in small groups, and a
   matrix holds the union of shingles of each. The overlap of a document with that union bounds its
   overlap with any member, so only groups whose bound reaches the threshold are opened and compared
   exactly. A group that is already connected with the document stays closed.
3. Links are joined to components. Copies are never expanded into pairs.

Special rows: documents without words (or with a null text) have 0 shingles and link with nothing;
with fewer words than a shingle needs, the whole sequence is one. Repeated rows get equal results.
Rows without an id cannot be linked and get null.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ringcorpus.llm.components import connected
from ringcorpus.llm.id_filter import maybe_among
from ringcorpus.llm.ragged import distinct, mix, starts_of
from ringcorpus.llm.words import runs, slices, split_words
from ringcorpus.session import materialize

OWN, EQUAL, ALIKE = 0, 1, 2
#: Bounds of what one task compares at once; larger groups are compared part by part.
PART_DOCUMENTS, PART_SHINGLES = 3000, 1_000_000
#: Least documents in a small group, and most cells of a token-group matrix.
GROUP, CELLS = 16, 50_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text after text, and how many each has."""
    found = [distinct(*runs(split_words(part, lower=True), words, short=True)) for _, part in slices(texts)]
    return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, (np.uint64, np.int64)[i])]) for i in (0, 1))


def size_classes(percent: int, most: int) -> list[tuple[int, int, int]]:
    """For each class of set sizes: its least size, and into how many parts, how many times over, sets
    of this and the next class are cut to be compared. Sets that link lie in one class or two neighbours."""
    t, out, least = percent / 100, [], 1
    while least <= most:
        end = max(least + 1, math.ceil(least / t))
        small = end - 1
        differ = math.floor((1 - t) / (1 + t) * (small + math.floor(small / t)) + 1e-9)
        parts = differ + 1
        if differ > 60:  # parts that none of the differing shingles falls in: 20 or more are expected
            parts = next(m for m in range(differ // 8, differ + 2) if m > differ or m * math.exp(-differ / m) >= 20)
        out.append((least, parts, 1 if not differ or differ >= 12 else 2 if differ >= 6 else 3 if differ >= 4 else 5))
        least = end
    return out


def part_signatures(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set's parts, and the row of each."""
    classes = size_classes(percent, int(counts.max(initial=1)))
    own = np.searchsorted([c[0] for c in classes], counts, "right") - 1
    signatures, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    table = np.array([c[1:] for c in classes], np.int64)
    for shared in (own, own - 1):  # with the next larger class, and with the next smaller
        for again in range(5):
            on = np.flatnonzero((shared >= 0) & (counts > 0) & (table[shared, 1] > again))
            if not len(on):
                continue
            parts = np.zeros(len(counts), np.int64)
            parts[on] = table[shared[on], 0]
            base = starts_of(parts)
            held = hashes if len(on) == len(counts) else hashes[np.repeat(parts > 0, counts)]
            row = np.repeat(on, counts[on])
            value = mix(held + np.uint64(again + 1))
            slot = base[row] + ((value >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            value = mix(value + np.uint64(7))
            low = np.bincount(slot, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), base[-1]).astype(np.uint64)
            high = np.bincount(slot, (value >> np.uint64(32)).astype(np.float64), base[-1]).astype(np.uint64)
            of = np.repeat(np.arange(len(counts)), parts)
            place = (np.arange(base[-1]) - base[of]) + (shared[of] * 8 + again << 32)
            full = np.flatnonzero(low + high)
            signatures.append(mix(low + (high << np.uint64(32)) + mix(place.astype(np.uint64)))[full])
            rows.append(of[full])
    return np.concatenate(signatures), np.concatenate(rows)


def set_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A key for each set that depends on its shingles only."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(99)), dtype=np.uint64)))
    ends = starts_of(counts)
    return mix(sums[ends[1:]] - sums[ends[:-1]] + counts.astype(np.uint64))


def first_of_each(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its least id, then the pairs (least id, other id) that share a key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    least = ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else ids
    pairs = np.unique(np.stack((least, ids), 1)[~new & (least != ids)], axis=0)
    return keys[new], ids[new], pairs[:, 0], pairs[:, 1]


def batch_keys(ids: np.ndarray, texts: pa.Array, words: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (key, id, tag) of a batch: rows with one key belong together. The tag holds the kind and,
    for a document's own row, its number of shingles. Within the batch each key is sent once."""
    hashes, counts = shingle_sets(texts, words)
    some = np.flatnonzero(counts)
    keys, first, a, b = first_of_each(set_keys(hashes, counts)[some], ids[some])
    out = [(mix(ids.astype(np.uint64) + np.uint64(3)), ids, OWN + 4 * counts), (keys, first, EQUAL)]
    pair = mix(a.astype(np.uint64) + mix(b.astype(np.uint64)))
    out += [(pair, a, EQUAL), (pair, b, EQUAL)]
    leads = ~np.isin(ids, b) & (counts > 0)
    signatures, rows = part_signatures(hashes[np.repeat(leads, counts)], counts[leads], percent)
    keys, first, a, b = first_of_each(signatures, ids[leads][rows])
    pair = mix(a.astype(np.uint64) + mix(b.astype(np.uint64) + np.uint64(1)))
    out += [(keys, first, ALIKE), (pair, a, ALIKE), (pair, b, ALIKE)]
    return tuple(np.concatenate([np.broadcast_to(x[i], len(x[0])).astype(kind) for x in out]) for i, kind in enumerate((np.uint64, np.int64, np.int64)))


def linked_pairs(ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents of one group as all their links would, by a token-group matrix."""
    order = np.argsort([hashes[a:b].min(initial=0) for a, b in zip(starts_of(counts), np.cumsum(counts))])
    starts = starts_of(counts)
    names, tokens = np.unique(hashes, return_inverse=True)
    sets = [tokens[starts[i]: starts[i + 1]] for i in order]
    size = max(GROUP, -(-len(sets) * len(names) // CELLS))
    groups = [range(k, min(k + size, len(sets))) for k in range(0, len(sets), size)]
    union = np.zeros((len(names), len(groups)), bool)
    for g, members in enumerate(groups):
        for i in members:
            union[sets[i], g] = True
    joined = [np.concatenate([sets[i] for i in members]) for members in groups]
    cuts = [starts_of(np.array([len(sets[i]) for i in members]))[:-1] for members in groups]
    sizes = np.array([len(s) for s in sets])
    root, links, held = np.arange(len(sets)), [], np.zeros(len(names), np.int64)
    for i, own in enumerate(sets):
        bound = np.count_nonzero(union[own], axis=0)
        held[own] = 1
        for g in np.flatnonzero(100 * bound >= percent * len(own)):
            members = np.arange(groups[g].start, groups[g].stop)
            if members[-1] <= i or (root[members] == root[i]).all():
                continue
            common = np.add.reduceat(held[joined[g]], cuts[g])
            for j in members[(100 * common >= percent * (sizes[members] + len(own) - common)) & (members > i)]:
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    links.append((int(ids[order[i]]), int(ids[order[j]])))
        held[own] = 0
    return links


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``, the least id it reaches by links."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    unknown = docs.where("id is null").select("id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    docs = docs.where("id is not null")

    def keys(batches):
        for batch in batches:
            for at, part in slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy()
                found = batch_keys(ids, part, words, percent)
                for k in range(0, len(found[0]), 1 << 18):
                    yield pa.RecordBatch.from_arrays([pa.array(x[k: k + (1 << 18)].view(np.int64)) for x in found], ["key", "id", "tag"])

    shared = docs.mapInArrow(keys, "key long, id long, tag long").withColumn("first", F.min("id").over(Window.partitionBy("key")))
    found = materialize(shared.where((F.col("tag") % 4 == OWN) | (F.col("id") != F.col("first"))).select("id", "first", "tag"))
    rows = found.where(F.col("tag") % 4 == OWN).select("id", F.expr("tag div 4").alias("n_shingles"))
    edges = found.where(F.col("tag") % 4 != OWN).select(F.col("id").alias("a"), F.col("first").alias("b"), "tag").distinct()
    equal = edges.where(F.col("tag") == EQUAL).select("a", "b")
    tied = connected(edges.select("a", "b"))
    tied = tied.union(tied.select("component", "component").distinct()).toDF("id", "component")
    leads = tied.join(equal.select(F.col("a").alias("id")).distinct(), "id", "left_anti").join(rows.distinct(), "id")
    whole = connected(equal.union(compare(docs, leads, words, percent)))
    joined = rows.join(whole.withColumnRenamed("node", "id"), "id", "left")
    return joined.select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")).union(unknown).withColumnRenamed("id", key)


def compare(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within the groups of ``groups`` (id, component, n_shingles).

    A group beyond what one task should hold is cut into parts, and every two parts meet in a task."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / PART_DOCUMENTS, F.col("shingles") / PART_SHINGLES))
    groups = materialize(groups.join(sizes.select("component", parts.alias("parts")), "component"))
    docs = docs.where(maybe_among(groups)(F.col("id")))  # texts without a group stay where they are
    groups = groups.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = groups.select("id", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    dealt = docs.join(groups, "id").repartition("task").sortWithinPartitions("task", "id")  # links depend on the order, so a task run again must see the same

    def links(batches):
        for table in whole_groups(batches, "task"):
            task = table["task"].to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            while len(cuts) > 1:  # some hundred rows, or one larger group, at a time
                many = max(1, int(np.searchsorted(cuts, cuts[0] + 500, "right")) - 1)
                part, own, cuts = table.slice(cuts[0], cuts[many] - cuts[0]), [c - cuts[0] for c in cuts[: many + 1]], cuts[many:]
                hashes, counts = shingle_sets(part["text"].combine_chunks(), words)
                ids, starts = part["id"].to_numpy(), starts_of(counts)
                found = [x for a, b in zip(own, own[1:]) for x in linked_pairs(ids[a:b], hashes[starts[a]: starts[b]], counts[a:b], percent)]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return dealt.select("task", "id", "text").mapInArrow(links, "a long, b long")


def whole_groups(batches, by: str):
    """Tables that hold the rows of one or more whole groups, from batches sorted by ``by``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[by].to_numpy()
        if not len(keys):
            continue
        if held and keys[0] != held[-1][by][-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.flatnonzero(keys == keys[-1])[0])
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
