"""Log-likelihood of whole documents under a gated recurrent language model.

Words are runs of anything but ASCII white space, A to Z in lower case; every text ends with an end
token. Word counts cover every training text. The most frequent words make the network's vocabulary; it
is fitted to every training text and reads each document from first word to last. For a
word outside the vocabulary it predicts that such a word follows; which one it is has a chance by its
count among those words. Counts of frequent words travel with the model (a bounded table); those of
rare words are joined.

Null and empty texts consist of the end token. Repeated rows get equal results, but rows must not share
an id unless they share the text. Without training texts, all counts are 0 and the network is untrained.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.llm import gated_network
from ringcorpus.llm.ragged import distinct, mix, starts_of
from ringcorpus.llm.words import slices, split_words
from ringcorpus.session import materialize

#: Ids 0 and 1 of the vocabulary stand for any other word and for the end of a text.
OTHER, END = 0, 1
CLASSES, WIDTH, HIDDEN = 48, 48, 32
#: Words that make up at least one in so many travel with the model, so there are at most as many.
FREQUENT = 1_000_000
#: Training text is dealt into parts of about PART_WORDS words, which are fitted side by side; a part is read BLOCK words
#: at a time. Parameters are averaged after each pass, first within LOTS lots of parts, SLICE numbers in a row.
PART_WORDS, BLOCK, PASSES, SLICE, LOTS = 1_000_000, 400_000, 3, 1 << 14, 64


def word_counts(rows: DataFrame) -> DataFrame:
    """How often each word (by hash) stands in the texts."""

    def count(batches):
        for batch in batches:
            for _, part in slices(batch["text"], 8_000_000):
                words, counts = np.unique(split_words(part, lower=True).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_ids(model: dict, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the table of frequent words (-1: none) and its id in the vocabulary."""
    at = np.minimum(np.searchsorted(model["words"], hashes), max(len(model["words"]) - 1, 0))
    if not len(model["words"]):
        return np.full(len(hashes), -1), np.full(len(hashes), OTHER)
    at = np.where(model["words"][at] == hashes, at, -1)
    return at, np.where(at >= 0, model["ids"][at], OTHER)


def with_ends(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.insert(ids, starts_of(counts)[1:], END)


def train(rows: DataFrame, part_words: int = PART_WORDS) -> tuple[dict, DataFrame]:
    """The model, and the counts of all words."""
    counts = materialize(word_counts(rows))
    texts, (kinds, total) = rows.count(), counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = sorted(counts.where(F.col("n") * FREQUENT >= total).where("n > 1").collect(), key=lambda r: (-r[1], r[0]))
    words, seen = np.array([int(r[0]) % 2**64 for r in top], np.uint64), np.array([r[1] for r in top], np.int64)
    ids = np.where(np.arange(len(words)) < CLASSES * WIDTH - 2, np.arange(len(words)) + 2, OTHER)
    inside = int(seen[ids != OTHER].sum())
    order = np.argsort(words)
    model = {"words": words[order], "seen": seen[order], "ids": ids[order], "texts": texts, "tokens": total + texts, "kinds": kinds + (texts > 0),
             "others": total - inside + kinds - int((ids != OTHER).sum()) + 1}

    def encode(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts):
            words = split_words(part, lower=True)
            tokens, ends = with_ends(word_ids(model, words.hashes)[1], words.counts).astype(np.int16), starts_of(words.counts + 1)
            out += [tokens[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.binary())

    parts = int(max(1, model["tokens"] // part_words))
    tokens = rows.select("id", F.arrow_udf(encode, "binary")(F.col("text")).alias("tokens"))
    tokens = tokens.repartition(parts, F.xxhash64("id")).sortWithinPartitions(F.xxhash64("id", F.lit(1)), "id").select("tokens")
    model["network"] = fit_network(materialize(tokens))
    return model, counts


def fit_network(tokens: DataFrame) -> dict[str, np.ndarray]:
    """The network fitted to all ``tokens`` (word ids of two bytes each), the untrained one without any. In each pass every partition goes on
    from the same parameters with its own texts; their mean, weighted by words, is where the next pass starts."""
    p = gated_network.new_parameters(CLASSES, WIDTH, HIDDEN)
    state = (p, gated_network.new_squares(p))
    for _ in range(PASSES):
        shared = tokens.sparkSession.sparkContext.broadcast(state)

        def fit(batches):
            p, seen = ({k: v.copy() for k, v in x.items()} for x in shared.value)
            held, words = [np.full(1, END, np.int16)], 0
            for batch in batches:
                for _, part in slices(batch["tokens"]):
                    held.append(np.frombuffer(b"".join(part.to_pylist()), np.int16))
                    if sum(map(len, held)) >= BLOCK:
                        text = np.concatenate(held)
                        whole = len(text) // BLOCK * BLOCK
                        for at in range(0, whole, BLOCK):
                            gated_network.fit(p, seen, text[at: at + BLOCK].astype(np.int64))
                        held, words = [text[whole:]], words + whole
            text = np.concatenate(held)
            gated_network.fit(p, seen, text.astype(np.int64))
            values = np.concatenate([v.ravel() for x in (p, seen) for v in x.values()])
            for at in range(0, len(values), SLICE):
                yield pa.RecordBatch.from_pylist([{"at": at, "words": words + len(text), "values": values[at: at + SLICE].tobytes()}])

        def mean(group: pa.Table) -> pa.Table:
            group = group.sort_by([("words", "ascending"), ("values", "ascending")])
            total = sum(n * np.frombuffer(v, np.float32).astype(float) for n, v in zip(group["words"].to_pylist(), group["values"].to_pylist()))
            words = sum(group["words"].to_pylist())
            return pa.table({"at": group["at"][:1], "words": [words], "values": [(total / words).astype(np.float32).tobytes()]})

        kind = "at long, words long, values binary"
        fitted = tokens.mapInArrow(fit, kind).withColumn("lot", F.spark_partition_id() % LOTS)
        fitted = fitted.groupBy("at", "lot").applyInArrow(mean, kind).groupBy("at").applyInArrow(mean, kind)
        found = sorted(fitted.collect())
        if not found:
            break
        values, at = np.frombuffer(b"".join(r["values"] for r in found), np.float32), 0
        for x in state:
            for k, v in x.items():
                x[k] = values[at: at + v.size].reshape(v.shape)
                at += v.size
    return state[0]


def document_scores(docs: DataFrame, model: dict, counts: DataFrame) -> DataFrame:
    """For each id of ``docs`` (id, text): n_tokens, n_known (seen in training), base_score (log10 chance by
    word counts alone) and score (log10 chance by the model)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ["word", "id", "times", "tokens", "known", "others", "common", "common_others", "network"]
    kinds = [np.int64] * 6 + [np.float64] * 3

    def score(batches):
        m = shared.value
        logs = np.log10(m["seen"] + 1.0)
        for batch in batches:
            tokens, sizes = [], []
            for at, part in slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy()
                words = split_words(part, lower=True)
                row = np.repeat(np.arange(len(part)), words.counts)
                place, vocabulary = word_ids(m, words.hashes)
                tokens.append(with_ends(vocabulary, words.counts).astype(np.int16))
                sizes.append(words.counts + 1)
                value = np.where(place >= 0, logs[place] if len(logs) else 0.0, 0.0)
                total = [np.bincount(row, x, len(part)) for x in (place >= 0, vocabulary == OTHER, value, value * (vocabulary == OTHER))]
                rare, many = distinct(words.hashes[place < 0], np.bincount(row[place < 0], minlength=len(part)))
                of = np.repeat(np.arange(len(part)), many)
                times = repeats(words.hashes[place < 0], row[place < 0], rare, of)
                zero = np.zeros(len(rare))
                yield batch_of(columns, kinds, [rare.view(np.int64), ids[of], times, zero, zero, zero, zero, zero, zero])
                zero = np.zeros(len(part))
                yield batch_of(columns, kinds, [mix(ids.astype(np.uint64)).view(np.int64), ids, zero, words.counts + 1, total[0], total[1], total[2], total[3], zero])
            if tokens:
                ids, zero = batch["id"].to_numpy(), np.zeros(len(batch))
                found = gated_network.log_likelihoods(m["network"], np.concatenate(tokens), np.concatenate(sizes), END) / np.log(10)
                yield batch_of(columns, kinds, [mix(ids.astype(np.uint64)).view(np.int64), ids, zero, zero, zero, zero, zero, zero, found])

    parts = docs.select("id", "text").mapInArrow(score, ", ".join(f"{c} {'long' if k is np.int64 else 'double'}" for c, k in zip(columns, kinds)))
    parts = parts.join(counts, "word", "left")
    rare = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))
    found = parts.groupBy("id").agg(rare.alias("rare"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"), *(F.sum(c).alias(c) for c in columns[3:]))
    end = float(np.log10(model["texts"] + 1.0))
    base = F.col("common") + F.col("rare") + end - F.col("tokens") * float(np.log10(model["tokens"] + model["kinds"] + 1))
    return found.select("id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.col("seen") + int(model["texts"] > 0)).alias("n_known"), base.alias("base_score"),
                        (F.col("network") + F.col("common_others") + F.col("rare") - F.col("others") * float(np.log10(model["others"]))).alias("score"))


def batch_of(names: list[str], kinds: list, values: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v.astype(k, copy=False)) for v, k in zip(values, kinds)], names)


def repeats(hashes: np.ndarray, row: np.ndarray, distinct_hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How often each of a row's distinct hashes stands in it."""
    key = np.sort(mix(hashes + row.astype(np.uint64)))
    wanted = mix(distinct_hashes + of.astype(np.uint64))
    return np.searchsorted(key, wanted, "right") - np.searchsorted(key, wanted)
