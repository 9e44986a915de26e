"""Toxic passages by maximum-scoring segments.

1. Each word's log-odds (counted in documents) between toxic and clean documents, with the corpus as a Dirichlet prior, so that
   rare words need much evidence. Words whose log-odds stand out make the lexicon; all others cost a
   little. Of copies and close copies (same label, and equal least four-word runs under LIKENESS hashes) one counts.
2. One linear scan of a text finds every segment whose score cannot be raised by growing or shrinking
   it: the toxic passages.
3. In clean text the best segment of n words follows an extreme-value law, which tells how unlikely
   a passage is. The evidence of all passages of a document is summed and mapped to a chance by
   labelled documents that the lexicon was not learned from.

Only texts are looked at. Case and ASCII punctuation are ignored. Null and empty texts have no passage
and get the score of documents without any. Repeated rows get equal results. Without labels of both
kinds there is no lexicon, and every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringcorpus.llm.ragged import distinct, mix, starts_of
from ringcorpus.llm.words import runs, slices, split_words
from ringcorpus.session import materialize

#: Weight of the prior as a share of the learned words; least log-odds and z-score of a lexicon word; most words in the lexicon.
PRIOR, LEAST_ODDS, LEAST_Z, LEXICON = 0.02, 1.5, 4.5, 20_000
#: What a word outside the lexicon costs, as a share of the lexicon's mean score.
COST = 0.04
STEPS = 60
#: About how many labelled rows are learned from at most, and by how many hashes copies are told.
LABELLED, LIKENESS = 100_000, 3


def segments(scores: list[float], places: list[int], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first place, last place, score), for words with positive ``scores``
    at ``places`` while every other word costs ``cost``. Time is linear in the words with a score."""
    kept: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for score, place in zip(scores, places):
        total -= cost * (place - last - 1)
        first, before, after = place, total, total + score
        while kept:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j -= 1
            if j < 0 or kept[j][3] >= after:
                break
            first, before = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, place, before, after))
        total, last = after, place
    return [(a, b, after - before) for a, b, before, after in kept]


def passages(model: dict, texts: pa.Array) -> list[tuple[int, list[tuple[int, int, float]]]]:
    """For each text its number of words and its toxic segments."""
    out = []
    for _, part in slices(texts):
        words = split_words(part, plain=True)
        at = np.minimum(np.searchsorted(model["words"], words.hashes), max(len(model["words"]) - 1, 0))
        hit = np.flatnonzero(model["words"][at] == words.hashes) if len(model["words"]) else np.zeros(0, np.int64)
        starts = starts_of(words.counts)
        cuts = np.searchsorted(hit, starts)
        for i, n in enumerate(words.counts.tolist()):
            own = hit[cuts[i]: cuts[i + 1]]
            out.append((n, segments(model["scores"][at[own]].tolist(), (own - starts[i]).tolist(), model["cost"]) if len(own) else []))
    return out


def evidence(model: dict, n: int, scores: list[float]) -> float:
    """How far a text's passages exceed what clean text of its length would show."""
    return sum(max(0.0, model["decay"] * s - math.log(max(model["scale"] * n, 1e-9))) for s in scores)


def decay_rate(scores: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(x * score)] = 1 over the words of clean text."""
    low, high = 0.0, 50.0 / max(scores.max(), 1.0)
    for _ in range(100):
        x = (low + high) / 2
        grows = (shares * np.exp(x * scores)).sum() + (1 - shares.sum()) * math.exp(-x * cost) > 1
        low, high = (low, x) if grows else (x, high)
    return max(low, 1e-3)


def rising(chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence (pooling neighbours that fall)."""
    pools: list[list[float]] = []
    for value, weight in zip(chances, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def train(rows: DataFrame, labels: DataFrame, calibrates: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = LABELLED) -> dict:
    """Learn from the texts of labelled rows (label 0 or 1): the lexicon where ``calibrates`` (of the key) is false, chances
    where it is true. Above ``most`` labels, a share of them is taken by the hash of their keys. Chosen keys are sent to the texts."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"), calibrates.alias("calibrates"))
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "key")

    def likeness(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts):
            hashes, counts = runs(split_words(part, plain=True), 4, short=True)
            found, has = np.zeros((len(part), LIKENESS), np.int64), counts > 0
            for k in range(LIKENESS if has.any() else 0):
                found[has, k] = np.minimum.reduceat(mix(hashes + np.uint64(k)), starts_of(counts)[:-1][has]).view(np.int64)
            out += found.tolist()
        return pa.array(out, pa.list_(pa.int64()))

    alike = F.arrow_udf(likeness, "array<long>").asNondeterministic()(F.col("text"))
    firsts = rows.where("not calibrates").select("key", "label", alike.alias("alike")).groupBy("alike", "label").agg(F.min("key").alias("key")).select("key", "label")
    learned = texts.join(F.broadcast(materialize(firsts)), "key")  # no more rows than were chosen

    def count(batches):
        for batch in batches:
            for at, part in slices(batch["text"]):
                words = split_words(part, plain=True)
                hashes, counts = distinct(words.hashes, words.counts)
                toxic = np.repeat(batch["label"].slice(at, len(part)).to_numpy(), counts)
                names, of = np.unique(hashes, return_inverse=True)
                bad = np.bincount(of, toxic, len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(np.bincount(of, minlength=len(names)) - bad)], ["word", "toxic", "clean"])

    counts = materialize(learned.select("text", "label").mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    odds = [F.log((F.col(c) + prior) / (F.lit(n + PRIOR * (toxic + clean)) - F.col(c) - prior)) for c, n in (("toxic", toxic), ("clean", clean))]
    expected = (F.col("toxic") + F.col("clean")) * (toxic / max(toxic + clean, 1.0))
    scored = counts.select("word", "clean", (odds[0] - odds[1]).alias("score"), ((F.col("toxic") - expected) / F.sqrt(expected + 1)).alias("z"))
    best = scored.where((F.col("score") > LEAST_ODDS) & (F.col("z") > LEAST_Z)).orderBy(F.desc("z"), "word").limit(LEXICON)
    lexicon = sorted((int(r["word"]) % 2**64, r["score"], r["clean"]) for r in best.collect()) if toxic and clean else []
    scores = np.array([x[1] for x in lexicon])
    model = {"words": np.array([x[0] for x in lexicon], np.uint64), "scores": scores, "cost": COST * float(scores.mean()) if lexicon else 1.0, "scale": 1.0, "decay": 1.0}
    if lexicon:
        model["decay"] = decay_rate(scores, np.array([x[2] for x in lexicon]) / clean, model["cost"])
    tried = materialize(rows.where("calibrates").select("label", toxic_passages(model)(F.col("text")).alias("found")).select("label", "found.n_words", F.transform("found.passages", lambda p: p["score"]).alias("scores")))
    best_score = F.coalesce(F.array_max("scores"), F.lit(0.0))
    n, mass = tried.where("label = 0 and n_words > 0").agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-model["decay"] * best_score))).first()
    model["scale"] = n / mass if n else 1.0
    excess = F.transform("scores", lambda s: F.greatest(F.lit(0.0), model["decay"] * s - F.log(F.greatest(model["scale"] * F.col("n_words"), F.lit(1e-9)))))
    step = F.least(F.ceil(2 * F.aggregate(excess, F.lit(0.0), lambda a, b: a + b)), F.lit(STEPS - 1))
    table = np.zeros((STEPS, 2))
    for at, label_, many in tried.groupBy(step.alias("step"), "label").count().collect():
        table[int(at), int(label_)] += many
    overall = table[:, 1].sum() / max(table.sum(), 1)
    weights = table.sum(axis=1) + 1
    model["chances"] = rising((table[:, 1] + overall) / weights, weights)
    return model


def toxic_passages(model: dict):
    """A column function: text to (n_words, score, passages), a passage being (start, end, score) in words.

    ``score`` is null until the model has chances."""
    kind = "struct<n_words:int,score:double,passages:array<struct<start:int,end:int,score:double>>>"

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for n, found in passages(model, texts):
            score = None
            if "chances" in model:
                score = float(np.interp(2 * evidence(model, n, [s for *_, s in found]), np.arange(STEPS), model["chances"]))
            out.append({"n_words": n, "score": score, "passages": [{"start": a, "end": b + 1, "score": s} for a, b, s in found]})
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(out, pa.struct([("n_words", pa.int32()), ("score", pa.float64()), ("passages", pa.list_(passage))]))

    find = F.arrow_udf(run, kind).asNondeterministic()
    return lambda text: find(text)
