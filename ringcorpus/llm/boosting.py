"""Gradient-boosted decision trees, fitted to whole tables of examples.

Examples stay in their partitions. For each level of a tree every task sums up its own examples, and only these sums are
merged. They are whole numbers, so the trees do not depend on how the examples are dealt."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import RDD

#: Features are whole numbers below VALUES. Slopes are summed in steps of 1 / UNIT, scores are told apart in steps of 1 / STEPS.
VALUES, UNIT, STEPS, REACH = 128, 1 << 20, 128, 16


class Examples(NamedTuple):
    """Examples of one kind; each kind has trees of its own."""

    kind: int
    x: np.ndarray  # a row of bytes for each feature
    y: np.ndarray  # labels, 0 or 1
    fitted: np.ndarray  # how often each example counts for the trees
    held: np.ndarray  # and for the least score to select


def leaves(x: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
    """The node that each example reaches by these splits, level after level."""
    leaf, first = np.zeros(x.shape[1], np.uint8), 0
    while first < len(splits):
        right = np.zeros(len(leaf), bool)
        for node in range(first + 1):
            feature, cut = splits[first + node]
            right |= (leaf == node) & (x[feature] > cut)
        leaf, first = 2 * leaf + right, 2 * first + 1
    return leaf


class Boosted:
    """Logistic loss; the score of an example is the sum of its leaves' values."""

    def __init__(self, base: float):
        self.base, self.trees = base, []

    def scores(self, x: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[1], self.base)
        for splits, values in self.trees:
            out += np.array(values)[leaves(x, splits)]
        return out

    def chance(self, x: list[int]) -> float:
        """The chance of label 1 for one example."""
        score = self.base
        for splits, values in self.trees:
            at = 0
            while at < len(splits):
                feature, cut = splits[at]
                at = 2 * at + 1 + (x[feature] > cut)
            score += values[at - len(splits)]
        return float(1 / (1 + np.exp(-score)))


def merged(blocks: RDD, sums) -> dict[int, np.ndarray]:
    """The arrays that ``sums`` yields as (kind, array), added up for each kind over all blocks."""

    def add(a: dict, b: dict) -> dict:
        return a | {k: a[k] + v if k in a else v for k, v in b.items()}

    def run(part):
        total = {}
        for block in part:
            total = add(total, {block.kind: sums(block)})
        yield total

    return blocks.mapPartitions(run).treeReduce(add)


def best_split(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[tuple[int, int], list[float]]:
    """The feature and cut of greatest gain, and the steps to take on both sides. Sums are given for each feature and value."""
    g, h = slope.cumsum(axis=1) / UNIT, weight.cumsum(axis=1) / UNIT
    all_g, all_h = g[:, -1:], h[:, -1:]
    gain = g**2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least) - all_g**2 / (all_h + least)
    feature, cut = divmod(int(gain.argmax()), VALUES) if gain.max() > 1e-9 else (0, VALUES - 1)
    left, size = g[feature, cut], h[feature, cut]
    return (feature, cut), [float(left / (size + least)), float((all_g[feature, 0] - left) / (all_h[feature, 0] - size + least))]


def fit(blocks: RDD, trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 1.0) -> dict[int, Boosted]:
    """For each kind trees fitted to all its ``blocks`` of Examples; each tree splits ``depth`` times down."""
    models = {}
    for kind, (n, known) in merged(blocks, lambda b: np.array([b.fitted.sum(), b.fitted[b.y == 1].sum()])).items():
        chance = np.clip(known / max(n, 1), 1e-3, 1 - 1e-3)
        models[kind] = Boosted(float(np.log(chance / (1 - chance))))
    for _ in range(trees):
        splits = {kind: [] for kind in models}
        for level in range(depth):

            def sums(b: Examples) -> np.ndarray:
                p = 1 / (1 + np.exp(-models[b.kind].scores(b.x)))
                slopes = [np.rint(b.fitted * v * UNIT) for v in (b.y - p, p * (1 - p))]
                node = leaves(b.x, splits[b.kind]).astype(np.int64) * VALUES
                cells = [node + row for row in b.x]
                found = [[np.bincount(c, s, VALUES << level) for c in cells] for s in slopes]
                return np.array(found).astype(np.int64).reshape(2, len(b.x), 1 << level, VALUES)

            steps = {}
            for kind, (slope, weight) in merged(blocks, sums).items():
                found = [best_split(slope[:, node], weight[:, node], least) for node in range(1 << level)]
                splits[kind] = splits[kind] + [split for split, _ in found]
                steps[kind] = [rate * step for _, both in found for step in both]
        for kind, model in models.items():
            model.trees.append((splits[kind], steps[kind]))
    return models


def least_chances(blocks: RDD, models: dict[int, Boosted], precision: float) -> dict[int, float]:
    """For each kind the least chance at which so large a part of the held examples from there on has label 1; kinds without one are left out."""

    def sums(b: Examples) -> np.ndarray:
        cell = np.clip((models[b.kind].scores(b.x) + REACH) * STEPS, 0, 2 * REACH * STEPS - 1).astype(np.int64)
        return np.array([np.bincount(cell, b.held * (b.y == label), 2 * REACH * STEPS) for label in (0, 1)]).astype(np.int64)

    out = {}
    for kind, counts in merged(blocks, sums).items():
        wrong, right = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        good = np.flatnonzero((right >= precision * (right + wrong)) & (counts[1] > 0))
        if len(good):
            out[kind] = float(1 / (1 + np.exp(REACH - good[0] / STEPS)))
    return out
