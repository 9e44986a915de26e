"""Finding passages of benchmark items in training texts, words changed or not.

Case and punctuation are ignored. Spaced seeds: a mask covers twelve consecutive words but hashes only
some of them, so a changed word spoils few seeds. Hashes of the benchmark's seeds are looked up at
every position of every text under the same masks. Each hit names an alignment of text and item, and
that alignment is compared word by word: a word in common counts 1, another -3. Every stretch that no longer
or shorter one beats is a passage if it has ``least_words`` words in common (all words of an item that has fewer).

An item shorter than a mask must occur unchanged; one of fewer than five words matches nothing, nor do
null or empty texts and items. A text that holds an item several times reports each place; of passages
that overlap, the one with the most words in common. Equal items are reported each, repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringcorpus.llm.ragged import gather, mix, starts_of
from ringcorpus.llm.toxicity import segments
from ringcorpus.llm.words import Words, runs, slices, split_words

#: Which of twelve consecutive words a seed looks at.
MASKS = ("111011011000", "110100110101", "101101001011", "100111100110", "111111000000", "000000111111")
SPAN = 12
SHORTEST = 5
#: What one broadcast part of the benchmark holds at most: items, and characters (or one longer item).
PART_ITEMS, PART_CHARS = 5000, 4_000_000


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word (counted over all texts) of each masked run of words."""
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    at = np.flatnonzero(np.arange(len(row)) - starts_of(words.counts)[row] <= words.counts[row] - SPAN)
    out = []
    for n, mask in enumerate(MASKS):
        value = np.full(len(at), n + 1, np.uint64)
        for k in range(SPAN):
            if mask[k] == "1":
                value = (value + words.hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mix(value))
    return np.concatenate(out), np.tile(row[at], len(MASKS)), np.tile(at, len(MASKS))


def index(items: list[tuple]) -> dict:
    """What texts are compared with: the words of (id, text) items and where their seeds lie."""
    words = split_words(pa.array([t for _, t in items], pa.string()), plain=True)
    keys, _, at = seeds(words)
    row = np.repeat(np.arange(len(items)), words.counts)
    starts = starts_of(words.counts)
    short = [n for n in range(SHORTEST, SPAN) if (words.counts == n).any()]
    for n in short:
        found, counts = runs(words, n)
        keys = np.concatenate((keys, found[np.repeat(words.counts == n, counts)]))
        at = np.concatenate((at, starts[:-1][words.counts == n]))
    order = np.argsort(keys, kind="stable")
    bits = max(12, int(len(keys) * 16).bit_length())
    filter_ = np.zeros(1 << bits, bool)
    filter_[(keys >> np.uint64(64 - bits)).astype(np.int64)] = True
    return {"ids": [i for i, _ in items], "keys": keys[order], "at": at[order], "row": row, "starts": starts, "counts": words.counts, "hashes": words.hashes,
            "filter": filter_, "bits": bits, "short": short}


def stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Words in common, start and end of the best stretch of an alignment."""
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -3))))
    low = np.minimum.accumulate(total)
    end = int((total - low).argmax())
    start = int(np.flatnonzero(total[: end + 1] == low[end])[-1])
    return int(same[start:end].sum()), start, end


def apart(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of stretches (words in common, start, end) that overlap, the one with the most words in common; in order of start."""
    kept: list[tuple[int, int, int]] = []
    for common, start, end in sorted(found, key=lambda x: (-x[0], x[1:])):
        if all(end <= a or start >= b for _, a, b in kept):
            kept.append((common, start, end))
    return sorted(kept, key=lambda x: x[1])


def matches(bench: dict, texts: pa.Array, least_words: int) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
    """For (text, item) every stretch in common: the words shared, and its start and end in the text's words."""
    words = split_words(texts, plain=True)
    starts = starts_of(words.counts)
    keys, row, at = seeds(words)
    for n in bench["short"]:
        found, counts = runs(words, n)
        of = np.repeat(np.arange(len(counts)), counts)
        keys, row = np.concatenate((keys, found)), np.concatenate((row, of))
        at = np.concatenate((at, np.arange(len(found)) - starts_of(counts)[of] + starts[of]))
    on = np.flatnonzero(bench["filter"][(keys >> np.uint64(64 - bench["bits"])).astype(np.int64)])
    first, last = np.searchsorted(bench["keys"], keys[on]), np.searchsorted(bench["keys"], keys[on], "right")
    places = gather(bench["at"], first, last - first)
    row, at = np.repeat(row[on], last - first), np.repeat(at[on], last - first)
    every: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for text, item, shift in np.unique(np.stack((row, bench["row"][places], at - places), 1), axis=0).tolist():
        a, size = bench["starts"][item], bench["counts"][item]
        begin, end = max(a + shift, starts[text]), min(a + shift + size, starts[text + 1])
        same, least = words.hashes[begin:end] == bench["hashes"][begin - shift: end - shift], min(least_words, size)
        if stretch(same)[0] < least:
            continue
        at = np.flatnonzero(same)
        for first, last, _ in segments([1.0] * len(at), at.tolist(), 3.0):
            if (common := int(same[first: last + 1].sum())) >= least:
                every.setdefault((text, item), []).append((common, int(begin - starts[text] + first), int(begin - starts[text] + last + 1)))
    return {pair: apart(found) for pair, found in every.items()}


def benchmark_overlaps(benchmark: DataFrame, key: str = "item_id", text: str = "text", least_words: int = 12):
    """A column function: text to its passages of benchmark items, an array of
    (item_id, common_words, item_words, start, end).

    The benchmark is sent to the executors in parts of bounded size, and every text is compared with
    each part."""
    kind = "array<struct<item_id:long,common_words:int,item_words:int,start:int,end:int>>"
    items = benchmark.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    n, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(1, -(-n // PART_ITEMS), -(-chars // PART_CHARS))

    def finder(bench):
        def run(texts: pa.Array) -> pa.Array:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for at, part in slices(texts):
                for (row, item), passages in sorted(matches(bench.value, part, least_words).items()):
                    out[at + row] += [{"item_id": bench.value["ids"][item], "common_words": common, "item_words": int(bench.value["counts"][item]), "start": start, "end": end}
                                      for common, start, end in passages]
            return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), *((c, pa.int32()) for c in ("common_words", "item_words", "start", "end"))])))

        return F.arrow_udf(run, kind).asNondeterministic()

    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        found.append(finder(benchmark.sparkSession.sparkContext.broadcast(index([tuple(r) for r in rows]))))

    def overlaps(column: Column) -> Column:
        return F.concat(*(find(column) for find in found))

    return overlaps
