"""Near-duplicate pairs against a brute-force Jaccard over built texts."""

from __future__ import annotations

import itertools
import random
import re

from ringcorpus.operators.similar import near_duplicate_pairs


def _shingles(text):
    toks = re.findall(r"[^\W_]+", text.lower())
    if len(toks) < 5:
        return {" ".join(toks)}
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def _corpus():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for i in range(40):
        base = [rnd.choice(words) for _ in range(120)]
        docs.append((f"doc{i:03d}", " ".join(base)))
        if i % 4 == 0:
            edited = list(base)
            edited[rnd.randrange(len(edited))] = "CHANGED"
            docs.append((f"doc{i:03d}-near", " ".join(edited)))
        if i % 5 == 0:
            docs.append((f"doc{i:03d}-copy", " ".join(base)))
        if i % 7 == 0:
            docs.append((f"doc{i:03d}-half", " ".join(base[:60] + [rnd.choice(words) for _ in range(60)])))
    docs += [("short-a", "one two"), ("short-b", "One, two!"), ("blank", ""), ("none", None)]
    return docs


def test_pairs_match_brute_force(spark):
    docs = _corpus()
    want = {}
    usable = [(u, _shingles(t)) for u, t in docs if t]
    for (u1, a), (u2, b) in itertools.combinations(usable, 2):
        j = len(a & b) / len(a | b)
        if j >= 0.8:
            want[(min(u1, u2), max(u1, u2))] = round(j, 6)
    df = spark.createDataFrame(docs, "url string, text string")
    got = {(r.url_a, r.url_b): round(r.similarity, 6) for r in near_duplicate_pairs(df).collect()}
    assert all(s >= 0.8 for s in got.values())
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    assert all(got[k] == want[k] for k in got)
    assert ("short-a", "short-b") in got
