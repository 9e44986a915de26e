"""Language identification by string kernels.

Two texts are as alike as the character n-grams (one to three characters) that both hold:
for each length, the number of common n-grams over the geometric mean of the two counts. An
n-gram counts once however often it occurs. The kernel against a few landmark texts (Nyström
approximation) feeds a ridge regression for each language against the rest. Scoring is a matrix
product over a batch of texts: kernel and regression are linear in the n-grams a text holds, so
both are folded into one weight for each n-gram and language.

Results for special rows: a null text and a text without any letter get ``und`` and score 0. With
no labelled text to learn from, every row does. Equal scores go to the language first in order.
Repeated rows get equal results; texts are read whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.llm.documents import chunks, labelled_sample
from ringcorpus.llm.ragged import mix

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bins that the n-grams of one, two and three characters are hashed to.
BINS = (1 << 12, 1 << 14, 1 << 15)


def presence(texts: list[str | None]) -> np.ndarray:
    """One row of bins for each text: which n-grams it holds. Case is ignored."""
    out = np.zeros((len(texts), sum(BINS)), bool)
    joined = "\0\0".join((t or "").lower().replace("\0", " ") for t in texts) + "\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    row = np.minimum(np.cumsum(codes == 0) // 2, len(texts) - 1)
    offset, gram = 0, np.zeros(len(codes), np.uint64)
    for n, bins in enumerate(BINS):
        gram = gram[: len(codes) - n] * np.uint64(1 << 21) + codes[n:]
        whole = codes[n:] != 0
        for k in range(n):
            whole &= codes[k: len(codes) - n + k] != 0
        out[row[: len(codes) - n][whole], offset + (mix(gram[whole]) & np.uint64(bins - 1)).astype(np.int64)] = True
        gram = gram[:-1] if len(gram) else gram
        offset += bins
    return out


def unit_rows(held: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that a product of two rows is their kernel."""
    out, offset = held.astype(np.float32), 0
    for bins in BINS:
        part = out[:, offset: offset + bins]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(BINS))
        offset += bins
    return out


def fit(packed: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> dict:
    """Weights for each bin and language, and the sharpness that fits the labels best.

    ``packed`` has the presence rows as bits; few of them are spread out at a time."""
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])

    def spread(bits: np.ndarray) -> np.ndarray:
        return unit_rows(np.unpackbits(bits, axis=1).view(bool))

    chosen = spread(packed[np.random.default_rng(0).permutation(len(packed))[:landmarks]])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([spread(packed[k: k + 128]) @ chosen.T for k in range(0, len(packed), 128)]) @ root
    signs = np.where(target[:, None] == np.arange(len(names)), 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ signs)
    margins = features @ weights

    def loss(sharpness: float) -> float:
        return -np.log(softmax(margins * sharpness)[np.arange(len(target)), target] + 1e-12).mean()

    return {"names": names, "weights": (chosen.T @ (root @ weights)).astype(np.float32), "sharpness": min((1, 2, 3, 5, 8), key=loss)}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(model: dict | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's language and its score from 0 to 1."""
    names, scores = [], np.zeros(len(texts))
    for part in chunks(texts):
        if model:
            chance = softmax(unit_rows(presence(part)) @ model["weights"] * model["sharpness"])
        for i, text in enumerate(part):
            if model and LETTER.search(text or ""):
                best = int(chance[i].argmax())
                scores[len(names)] = chance[i, best]
                names.append(model["names"][best])
            else:
                names.append(UNKNOWN)
    return names, scores


def train(rows: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", fit_rows: int = 3000, landmarks: int = 256, ridge: float = 0.1) -> dict | None:
    """Learn from a bounded sample of the labelled rows: about ``fit_rows`` of them, balanced
    over the languages. Only their presence rows (some 7 kB each) come to the driver."""

    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([bits.tobytes() for part in chunks(texts.to_pylist()) for bits in np.packbits(presence(part), axis=1)], pa.binary())

    sample = labelled_sample(rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where(F.col("text").rlike(r"\p{L}")), "label", "key", fit_rows)
    found = sorted((r[0], bytes(r[1])) for r in sample.select("label", F.arrow_udf(packed, "binary")("text")).collect())
    if not found:
        return None
    held = np.frombuffer(b"".join(bits for _, bits in found), np.uint8).reshape(len(found), -1)
    return fit(held, [label for label, _ in found], landmarks, ridge)


def identify(rows: DataFrame, model: dict | None, text: str = "text", out: str = "language") -> DataFrame:
    """``rows`` with a struct column ``out`` of name and score."""

    def run(texts: pa.Array) -> pa.Array:
        names, scores = predict(model, texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return rows.withColumn(out, F.arrow_udf(run, "name string, score double").asNondeterministic()(F.col(text)))
