"""Ranked search, hard negatives and fingerprints against plain versions; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyshop.llm import hard_negatives, lexical, syncmers

WORDS = ["über", "Tea", "tea", "x1", "the", "THE", "der", "café", "東京", "wolf", "fox", "owl"]


def best_documents(texts, item, count):
    """The ranking rule for one item, word by word."""
    split = lambda t: re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    terms = [(i, Counter(split(t))) for i, t in texts]
    used = [c for _, c in terms if c]
    documents, length = len(used), sum(c.total() for c in used)
    scores = []
    for i, c in terms:
        score = 0
        for t in split(item):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in u for u in used) + 1)))
            score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * documents // length))) if c[t] else 0
        if score and i is not None:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]


def test_ranked_search_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lexical, "_TERMS", 5)
    monkeypatch.setattr(lexical, "_DOCUMENTS", 7)
    draw = random.Random(3)
    texts = [(i, draw.choice(", ; \n . - \x00 ' ".split(" ")).join(draw.choices(WORDS, k=draw.randint(0, 30)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "?!"), (63, "wolf " * 100_000), (None, "wolf fox"), (64, texts[5][1]), (65, texts[5][1])]
    items = [(1, "The wolf, the fox"), (2, None), (3, "absent"), (4, "tea TEA über 東京 x1 owl der café"), (None, "fox"), (5, "wolf"), (5, "owl"), (5, "owl"), (6, "owl " * 200_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, place int")
    expected = [(i, *row) for i, t in {1: items[0][1], 4: items[3][1], None: "fox", 5: "owl wolf"}.items() for row in best_documents(texts, t, 4)]
    expected += [(6, rank, i, 200_000 * score) for rank, i, score in best_documents(texts, "owl", 4)]
    for tile in (1, 256):
        found = lexical.search(docs, asked, count=4, tile=tile).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert lexical.search(docs.limit(0), asked).count() == lexical.search(docs, asked.limit(0)).count() == 0


def hard_pairs(rows, anchors, count, band):
    """Positives and negatives by comparing each anchor with all rows."""
    score = lambda a, b: int(sum(x * y for x, y in zip(a, b, strict=True)))
    found = []
    for i, label, v in (r for r in rows if r[0] in anchors):
        others = sorted((-score(v, w), j, other == label) for j, other, w in rows if j != i)
        for s, j, _ in [o for o in others if o[2]][:count]:
            near = [(k, t) for t, k, same in others if not same and band * -s <= 100 * -t <= 100 * -s][:count]
            found += [(i, j, rank, k, -s, -t) for rank, (k, t) in enumerate(near, 1)]
    return found


@pytest.mark.parametrize("block", [40, 8192])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "_TILE", 16)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 6)) + draw.normal(size=(4, 6)).repeat(100, axis=0)
    vectors[100:220] = vectors[100]
    vectors[[0, 33]] = 0
    rows = [(i, int(draw.integers(3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(400, None, [1.0] * 6), (403, 1, None), (406, 1, [None] * 6), (409, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), rows[3], rows[4]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, cluster int").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 3 == 0, block=block).collect()
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, found)) == sorted(hard_pairs(whole, range(0, 400, 3), 5, 80))
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == hard_negatives.mine(table, F.lit(False)).count() == 0


def test_anchors_depend_on_nothing_around_them(spark):
    draw = random.Random(9)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passage, before, after = words(300), words(50), words(80)
    texts = [passage, f"{before} {passage}\n{after}", words(300), None, " \n", "one two", "two one", "the " * 50_000, "東京" * 30, passage]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", syncmers.anchors(F.col("text")).alias("a"))
    found = {r.i: r.a for r in rows.collect()}
    inside = {(a.place + 50, a.hash) for a in found[0]}
    assert inside <= {(a.place, a.hash) for a in found[1]}
    assert {(a.place, a.hash) for a in found[1] if 50 <= a.place <= 342} == inside
    assert 60 < len(inside) < 120
    assert [len(found[i]) for i in (3, 4, 5, 6)] == [0, 0, 1, 1]
    pairs = rows.alias("x").join(rows.alias("y")).select("x.i", F.col("y.i").alias("j"), syncmers.likeness(F.col("x.a.hash"), F.col("y.a.hash")).alias("l"))
    like = {(r.i, r.j): r.l for r in pairs.collect()}
    assert all(like[i, i] == 1 for i in range(len(texts)))
    assert like[0, 9] == like[3, 4] == 1
    assert like[0, 2] == like[5, 6] == like[0, 3] == 0
    assert 0.7 < like[0, 1] < 0.9
    prints = {r.i: r.f for r in rows.select("i", syncmers.fingerprint(F.col("a.hash")).alias("f")).collect()}
    assert prints[0] == prints[9] == "".join(f"{a.hash & 0xFFFFFFFF:08X}" for a in found[0])
