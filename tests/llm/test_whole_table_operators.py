"""Manifest, whitening and byte-string removal on small rows made up for these tests, against direct computations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringcorpus.llm import manifest, repeated_bytes, whitening


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected_manifest(leaves, changed):
    """``leaves`` maps a group to its digests in order; the same tree built and folded one row at a time."""
    paths = {}

    def root_of(nodes):
        while len(nodes) > 1:
            runs = [nodes[i: i + 3] for i in range(0, len(nodes), 3)]
            for run in runs:
                for slot, (_, rows) in enumerate(run):
                    for row in rows:
                        paths.setdefault(row, []).append((slot, [d for d, _ in run]))
            nodes = [(sha(d for d, _ in run), [r for _, rows in run for r in rows]) for run in runs]
        return nodes[0]

    subroots = [root_of([(d, [(g, i)]) for i, d in enumerate(digests)]) for g, digests in sorted(leaves.items(), key=lambda x: (x[0] is not None, x[0]))]
    root, out = root_of(subroots)[0], []
    for digest, rows in subroots:
        for g, i in rows:
            value, siblings = changed[g][i], []
            for slot, run in paths.get((g, i), []):
                siblings += run[:slot] + run[slot + 1:]
                value = sha(run[:slot] + [value] + run[slot + 1:])
            out.append((leaves[g][i], digest, sha(siblings), value, root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 1, "a": 3, "é": 4}, {"a": 2300, "b": 10, None: 2}])
def test_manifest_equals_a_tree_built_row_by_row(spark, sizes):
    rows = [(i, g, f"{g}{i}", f"{g}{i % 5 and i}") for g, n in sizes.items() for i in range(n)]
    rows += [(None, "b", "x", "y"), (None, "b", "x", "y")] if "b" in sizes else []
    docs = spark.createDataFrame(rows, "doc_id long, tree string, leaf string, at string").repartition(3)
    found = manifest.manifest(docs, "doc_id", "tree", F.sha2("leaf", 256), F.sha2("at", 256))
    leaves, changed = {}, {}
    for i, g, leaf, other in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        leaves.setdefault(g, []).append(sha([leaf]))
        changed.setdefault(g, []).append(sha([other]))
    assert sorted(map(tuple, found.select("leaf", "subroot", "proof", "folded", "root").collect())) == expected_manifest(leaves, changed)
    assert manifest.manifest(docs.limit(0), "doc_id", "tree", F.sha2("leaf", 256), F.sha2("at", 256)).count() == 0


def test_hash_states_equal_the_library():
    digests = np.random.default_rng(0).integers(0, 1 << 32, (5, 8), np.uint32)
    texts = ["".join(f"{x:08x}" for x in row) for row in digests.tolist()]
    tops, _ = manifest.parents(digests)
    assert ["".join(f"{x:08x}" for x in row) for row in tops.tolist()] == [sha(texts[:3]), sha(texts[3:])]


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3 + 1e-9, 1, 1e-3, 0, 0], list(range(1, 40)), [1] * 20, [1, 1 + 1e-13, 2]])
def test_eigenvectors_of_clustered_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    a = q * np.array(values) @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-12 and np.abs(a @ x - x * found).max() < 1e-12


def test_whitened_vectors_equal_a_direct_solution(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0], vectors[0], vectors[0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "n long, at array<double>").withColumn("component", F.lit("x")).repartition(4)
    found = whitening.whitened(rows, "n", "at", components=4)
    counted = vectors + odd[-2:]
    whole = np.floor(64 * np.array(counted)).astype(int) + 1_000_000
    away = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(whole))
    table = found.toDF("key", "component", "n", "deviation", "whitened", "explained", "identity_error").toPandas()
    ids = list(range(200)) + [206, 207]
    got = table.pivot(index="key", columns="component", values="whitened").loc[ids].to_numpy()
    direct = (away @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert len(table) == 4 * len(ids) and np.allclose(got * np.sign((got * direct).sum(axis=0)), direct, atol=1e-9)
    assert table.groupby("key")["deviation"].first().loc[ids].tolist() == [sum(int(x) ** 2 for x in len(whole) * row - whole.sum(axis=0)) for row in whole]
    assert table["identity_error"].max() < 1e-9 and np.allclose(table.groupby("component")["explained"].first(), (values / values.sum())[::-1][:4])
    for few in (rows.limit(0), rows.where("n = 3"), rows.where("n in (0, 206, 207)"), rows.where("at is null")):
        assert whitening.whitened(few, "n", "at").count() == 0


@pytest.mark.parametrize("length, sent", [(7, 0), (20, 10**6), (33, 0), (200, 10**6)])
def test_repeated_bytes_equal_a_count_of_all_strings(spark, length, sent):
    draw = random.Random(0)
    passages = ["".join(f"w{draw.randrange(300)} " for _ in range(draw.randrange(2, 40))) for _ in range(40)]
    texts = [None, "", "a" * 500, "a" * 20, "ab" * 100, "é" * 30]
    texts += ["".join(draw.choices(passages, k=draw.randrange(1, 5)) + [f"w{draw.randrange(300)} "]) for _ in range(150)]
    held = [(t or "").encode() for t in texts]
    counts = Counter(t[i: i + length] for t in held for i in range(len(t) - length + 1))
    expected = []
    for i, t in enumerate(held):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - length + 1):
            if counts[t[at: at + length]] > 1:
                gone[at: at + length] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected.append((i, len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("first", F.lit("x")).repartition(5)
    found = repeated_bytes.without_repeats(docs, length, sent=sent).orderBy("doc_id").collect()
    assert [(*r[:4], bytes(r[4])) for r in found] == expected


def test_rows_that_repeat_an_id_are_one_document(spark):
    text = "".join(f"w{i} " for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text[:150])], "doc_id long, text string")
    found = repeated_bytes.without_repeats(docs, 200).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert repeated_bytes.without_repeats(docs.limit(0)).count() == 0
