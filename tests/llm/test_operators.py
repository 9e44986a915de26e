"""The training-data operators on small rows made up for these tests, against brute force."""

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringcorpus.llm import ball_tree, byte_bpe, decontaminate, gated_network, id_filter, language_kernel, language_model, licenses, personal_data, repeated_text, shingle_join, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, component string"


def table(spark, texts, langs=None):
    """Documents with columns whose names clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, None, None, "x", "y") for i, t in enumerate(texts)], DOCS)


def sentence(seed, n, words=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(words)}" for _ in range(n)]


def test_tokens_equal_the_tiktoken_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "it's  two\n\n words ", "é²½ 日本 😀𝒳 \x1c\x85", "ab" * 3000, " " * 400, "x\x00y", "same", "same"]
    encode, decode = byte_bpe.codec(spark, path)
    rows = table(spark, texts).withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids"))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        assert row["ids"] == known.encode_ordinary(text or "") and bytes(row["back"]) == (text or "").encode()
    both = table(spark, texts).select("doc_id", byte_bpe.round_trip(spark, path)(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [(r["found"]["ids"], r["found"]["lossless"]) for r in both] == [(r["ids"], True) for r in rows]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, words, percent):
    texts = [None, "", "one two", "One TWO", "one two"]
    for base in range(12):
        first = sentence(base, 30 + 40 * base)
        for copy in range(6):
            other, draw = list(first), random.Random(100 * base + copy)
            for _ in range(copy):
                other[draw.randrange(len(other))] = "new"
            texts.append(" ".join(other))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i: i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = shingle_join.similar_components(table(spark, texts), words=words, percent=percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))]
    assert shingle_join.similar_components(table(spark, ["a"]).limit(0)).count() == 0


def test_repeated_passages_equal_a_direct_scan(spark):
    shared = sentence(1, 80)
    texts = [None, "", " ".join(shared), " ".join(sentence(2, 30) + shared[10:70] + sentence(3, 9)), " ".join(shared[:49]), " ".join(shared + shared), " ".join(shared)]
    seen, expected = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        starts = [k for k in range(len(words) - 49) if seen.setdefault(tuple(words[k: k + 50]), i) < i]
        kept = [w for p, w in enumerate(words) if not any(k <= p < k + 50 for k in starts)]
        expected.append((i, len(words), len(words) - len(kept), " ".join(kept).encode()))
    found = repeated_text.without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r[0], r[1], r[2], bytes(r[3])) for r in found] == expected


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = sentence(5, 40)
    changed = [w if i not in (9, 22, 31) else "other" for i, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b c d e f")], "item_id long, text string")
    texts = [" ".join(sentence(6, 50) + item), " ".join(changed).upper(), " ".join(sentence(7, 200)), None, "", "x A, b c. d e f y", "a b c d e g"]
    find = decontaminate.benchmark_overlaps(items)
    found = table(spark, texts).select("doc_id", F.explode(find(F.col("text"))).alias("p")).select("doc_id", "p.item_id", "p.common_words").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 40), (1, 1, 37), (5, 4, 6)]


def test_every_passage_of_a_benchmark_item_is_found(spark):
    """Two copies of an item, and an item whose middle was replaced, give two passages each."""
    item = sentence(5, 60)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [" ".join(item + sentence(6, 30) + item), " ".join(item[:20] + ["other"] * 15 + item[35:]), " ".join(item[:8] + ["other"] * 40 + item[48:])]
    find = decontaminate.benchmark_overlaps(items)
    found = table(spark, texts).select("doc_id", F.explode(find(F.col("text"))).alias("p")).select("doc_id", "p.common_words", "p.start", "p.end").collect()
    assert sorted(map(tuple, found)) == [(0, 60, 0, 60), (0, 60, 90, 150), (1, 20, 0, 20), (1, 25, 35, 60), (2, 12, 48, 60)]


def test_nearest_vectors_equal_all_scores(spark):
    draw = np.random.default_rng(0)
    vectors = [draw.integers(-3, 4, 6).astype(float).tolist() for _ in range(300)] + [None, [None] * 6, [float("nan")] * 6, [1.0], []]
    rows = spark.createDataFrame([(i, v, 7) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in ball_tree.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(256 * np.array(vectors[:300])).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert found.pop(q) == [(i, scores[i]) for i in best]
    assert not found


def test_each_repeated_row_is_a_candidate(spark):
    """Row 2 stands twice and is found twice; row 50 asks once and does not find its own copy."""
    rows = [(1, [1.0]), (2, [3.0]), (2, [3.0]), (3, [2.0]), (50, [1.0]), (50, [1.0])]
    found = ball_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=3)
    want = [(50, 1, 2, 3 * 256 * 256), (50, 2, 2, 3 * 256 * 256), (50, 3, 3, 2 * 256 * 256)]
    assert sorted(map(tuple, found.collect())) == want


def test_personal_data_formats_and_redaction(spark):
    text = "é a.b@c.example x@y 1.2.3.4 1.2.3.400, 4012888888881881, +1 (743) 555-3824, " + "9" * 5000
    spans = personal_data.certain_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in spans] == [("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("card", "4012888888881881"), ("phone", "+1 (743) 555-3824")]
    docs = table(spark, ["mail a@b.example now", None, "", "clean"])
    find = personal_data.personal_spans(personal_data.train(docs))
    found = docs.withColumn("s", find(F.col("text"))).select(personal_data.redacted(F.col("text"), F.col("s"))).collect()
    assert [r[0] for r in found] == ["mail [EMAIL] now", None, "", "clean"]


def test_personal_data_is_learned_from_every_text(spark, monkeypatch):
    """Numbers made up for this test, in more texts than fit into a sample; each proposal counts once, for the trees or for the threshold."""
    texts = [f"call +1 743 555 {1000 + i % 7000} for order {i % 100}.{i % 9000}.{i % 77}.1" for i in range(35_000)]
    blocks, fit = [], personal_data.boosting.fit
    monkeypatch.setattr(personal_data.boosting, "fit", lambda rows: blocks.extend(rows.collect()) or fit(rows, trees=2))
    personal_data.train(table(spark, texts))
    want = [0] * len(personal_data.KINDS)
    for text in texts:
        for kind, label, _ in personal_data.examples(text):
            want[kind] += label != personal_data.RESPELLED
    found = [sum(int((b.fitted + b.held).sum()) for b in blocks if b.kind == kind) for kind in range(len(want))]
    assert found[1] == want[1] > 30_000 and found[3] == want[3] > 30_000


def test_other_spellings_of_rare_personal_data(spark):
    """Ten addresses and ten phone numbers, made up for this test, among texts with other numbers."""
    draw = random.Random(3)

    def number(n):
        return "".join(draw.choice("123456789") for _ in range(n))

    plain = [f"{' '.join(sentence(i, 8))} in {1900 + i % 99}, {number(3)} of {number(5)} parts, order {number(8)}/{number(4)} {' '.join(sentence(-i, 5))}" for i in range(400)]
    held = [f"{' '.join(sentence(i, 6))} {'n' * (i + 3)}.{number(2)}@host{i}.example or +1 {number(3)} {number(3)} {number(4)} {' '.join(sentence(i, 4))}" for i in range(10)]
    model = personal_data.train(table(spark, plain + held))
    long = "x" * 100
    texts = ["write to ana.ruiz (at) site.example soon", f"write to {long} [at] site.example soon", "write to ana soon, order 12345678/1234", None, ""]
    found = table(spark, texts).withColumn("s", personal_data.personal_spans(model)(F.col("text"))).orderBy("doc_id").collect()
    assert [[(s["kind"], r["text"][s["start"]: s["end"]]) for s in r["s"]] for r in found] == [
        [("email", "ana.ruiz (at) site.example")], [("email", f"{long} [at] site.example")], [], [], []]
    assert not [s for r in table(spark, plain).select(personal_data.personal_spans(model)(F.col("text")).alias("s")).collect() for s in r["s"]]


def test_license_names_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ["Under the MIT License. mit license", notice, "CC BY-NC 4.0", None, "", "license mit"]
    found = licenses.license_places(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(p["start"], p["label"]) for p in r["places"]] for r in found] == [[(2, "mit"), (4, "mit")], [(0, "mit")], [(0, "cc-by"), (0, "cc-by-nc")], [], [], []]


def test_license_notices_with_other_words(spark):
    """Each word outside the key phrase changed, dropped or followed by another, in a corpus that lacks it."""
    words = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files".split()
    for i in (0, 3, 9, 16, 18):
        texts = [" ".join(words[:i] + new + words[i + 1:]) for new in (["other"], [], [words[i], "other"])] + ["free of charge to any person"]
        found = licenses.license_places(table(spark, texts)).orderBy("doc_id").collect()
        assert [[p["label"] for p in r["places"]] for r in found] == [["mit"]] * 3 + [[]]


def test_license_disclaimers_and_tags(spark):
    texts = ['THIS SOFTWARE IS PROVIDED BY THE REGENTS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
             "x // SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: CC-BY-SA-4.0", "Eclipse Public License - v 2.0", "the license identifier of spdx, gpl", "purposes are disclaimed"]
    found = licenses.license_places(table(spark, texts)).orderBy("doc_id").collect()
    assert [sorted({p["label"] for p in r["places"]}) for r in found] == [["bsd"], ["gpl"], ["cc-by", "cc-by-sa"], ["epl"], [], []]


def test_license_names_equal_plain_search(spark):
    """Names of licences in random word orders, against a search at every place."""
    draw = random.Random(5)
    parts = ["gnu", "General", "public", "license", "apache", "License,", "cc", "BY", "mit", "é", "x-1"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(60)] + [None, "", "MIT License " * 400]
    for row in licenses.license_places(table(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate({c: c + 32 for c in range(65, 91)}))
        want = [(i, label) for i in range(len(words)) for label, name in licenses.NAMES if words[i:][: len(name.split())] == name.split()]
        assert [(p["start"], p["label"]) for p in row["places"] if p["base"]] == want and row["n_words"] == len(words)


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "cdefg"}
    draw = random.Random(0)
    langs = [draw.choice(["aa", "bb"]) for _ in range(200)]
    texts = [" ".join("".join(draw.choices(letters[x], k=5)) for _ in range(30)) for x in langs]
    model = language_kernel.train(table(spark, texts[:150], langs[:150]))
    names, scores = language_kernel.predict(model, texts[150:] + [None, "", "12 3"])
    assert np.mean([a == b for a, b in zip(names, langs[150:])]) > 0.95 and names[-3:] == ["und"] * 3 and scores[-1] == 0
    assert language_kernel.train(table(spark, texts[:3])) is None


def test_segments_equal_the_recursive_definition():
    """The best segment first, then the same to its left and to its right."""

    def best(scores, at=0):
        sums = [(round(sum(scores[i:j]), 9), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, size, start = max(sums)
        i, j = -start, -start - size
        return best(scores[:i], at) + [(at + i, at + j - 1)] + best(scores[j:], at + j)

    draw = random.Random(3)
    for _ in range(200):
        scores = [draw.uniform(0.5, 3) if draw.random() < 0.4 else -0.7 for _ in range(14)]
        places = [i for i, s in enumerate(scores) if s > 0]
        assert [s[:2] for s in toxicity.segments([scores[i] for i in places], places, 0.7)] == best(scores)


def test_network_chances_sum_to_one_and_learn_a_cycle():
    text = np.tile(np.arange(2, 8), 400)
    p = gated_network.train(text, classes=3, width=4, hidden=8, lanes=8)
    h = np.zeros((12, 8), np.float32)
    assert abs(np.exp(gated_network.log_chances(p, h, np.arange(12))).sum() - 1) < 1e-4
    assert gated_network.log_likelihoods(p, text[:60], np.array([60]), 7)[0] / 60 > -0.5


def test_likelihoods_of_odd_texts(spark):
    docs = table(spark, ["a b a", None, "", "A zz"]).drop("id").withColumnRenamed("doc_id", "id")
    model, counts = language_model.train(docs.where("id < 3"))
    found = {r["id"]: r for r in language_model.document_scores(docs, model, counts).collect()}
    assert [(found[i]["n_tokens"], found[i]["n_known"]) for i in range(4)] == [(4, 4), (1, 1), (1, 1), (3, 2)]
    tokens, kinds = 6, 3
    assert abs(found[3]["base_score"] - np.log10([3 / (tokens + kinds + 1), 1 / (tokens + kinds + 1), 4 / (tokens + kinds + 1)]).sum()) < 1e-9


def test_the_network_learns_from_every_text(spark):
    """The text that comes last, after 420,000 words of noise, is the only one with its pattern."""
    *_, last = (r["id"] for r in spark.range(3).orderBy(F.xxhash64("id", F.lit(1))).collect())
    noise, cycle = [" ".join(sentence(seed, 210_000, 20)) for seed in (1, 2)], "a b c d e f " * 10_000
    docs = spark.createDataFrame([(i, cycle if i == last else noise.pop()) for i in range(3)], "id long, text string")
    for part_words in (10**6, 150_000):
        model, counts = language_model.train(docs, part_words=part_words)
        found = language_model.document_scores(spark.createDataFrame([(0, "a b c d e f " * 50)], "id long, text string"), model, counts).first()
        assert found["score"] / found["n_tokens"] > -0.3


def test_an_empty_table_gives_an_untrained_model(spark):
    docs = spark.createDataFrame([], "id long, text string")
    model, counts = language_model.train(docs)
    assert language_model.document_scores(docs, model, counts).count() == 0
    found = language_model.document_scores(spark.createDataFrame([(1, "a b")], docs.schema), model, counts).first()
    assert (found["n_tokens"], found["n_known"]) == (3, 0) and found["score"] < 0


def test_toxic_words_are_learned_from_texts_with_one_label_each(spark):
    """Texts made up for this test; "blarg" stands for an insult. Copies of one toxic text labelled clean must not hide the others."""
    texts = [" ".join(sentence(i, 60) + (["blarg"] * 3 if i % 4 == 0 else [])) for i in range(400)]
    docs = table(spark, texts + [None, ""] + texts[:1] * 3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(400, 0), (401, None), (402, 0), (403, 0), (404, 2), (999, 1)], "doc_id long, toxic int")
    for most in (10**6, 300):
        model = toxicity.train(docs, labels, calibrates=F.col("doc_id") % 3 == 0, most=most)
        found = docs.select("doc_id", toxicity.toxic_passages(model)(F.col("text")).alias("f")).select("doc_id", "f.score").collect()
        toxic = {r["doc_id"]: r["score"] for r in found if r["doc_id"] % 4 == 0 and r["doc_id"] < 400 or r["doc_id"] > 401}
        assert min(toxic.values()) > max(r["score"] for r in found if r["doc_id"] not in toxic)
    assert toxicity.train(docs.limit(0), labels.limit(0), calibrates=F.lit(True))["chances"].max() == 0


def test_id_filter_finds_all_ids_and_few_others(spark):
    ids = spark.createDataFrame([(i * 7 - 50_000,) for i in range(20_000)] + [(None,)], "id long")
    among = id_filter.maybe_among(ids)
    assert ids.where(among(F.col("id"))).count() == 20_000
    assert spark.range(1_000_000, 1_020_000).where(among(F.col("id"))).count() < 2_000


def test_texts_without_similar_ones_are_not_moved(spark, capsys):
    """Whole texts are filtered by id before they are dealt to the tasks that compare them."""
    docs = table(spark, [" ".join(sentence(i, 400)) for i in range(30)] + [" ".join(sentence(7, 400))])
    groups = spark.createDataFrame([(7, 7, 397), (30, 7, 397)], "id long, component long, n_shingles long")
    links = shingle_join.compare(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), groups, 4, 85)
    assert [sorted(r) for r in links.collect()] == [[7, 30]]
    links.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
