"""Document operators on small tables built here; all texts and personal data are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyshop.llm import mixing, packing, personal_data, repeats, repetition, sharding, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, kept int, slot string"


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long_text = sentence(7, 30_000)
    texts = [
        sentence(1),
        sentence(1),
        sentence(1).upper(),
        sentence(2) + "\n" + sentence(2),
        None,
        "",
        " \n\t",
        "one two",
        long_text,
        "é ü 中文 " * 40,
        "a" * 900,
        sentence(3) + " " + sentence(1),
    ]
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else f"s{i % 2}", 0, 1, "x") for i, t in enumerate(texts)]
    rows += [(None, sentence(4), "en", "s1", 0, 1, "x"), (0, sentence(1), "en", "s0", 0, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repetition_matches_brute_force(docs):
    judged = repetition.judge_repetition(docs).collect()
    assert len(judged) == docs.count()
    for row in judged:
        words = (row.text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        stats = row.repetition
        assert (stats.n_words, stats.n_repeat_words) == (len(words), len(repeated))
        assert stats.word_chars == len(b"".join(words).decode())
        assert stats.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (stats.base_failed and stats.kept)
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 8, 11, None}


def test_longest_repeat_spans_whole_lines():
    text = (sentence(5, 20) + "\n" + sentence(6, 20) + "\n" + sentence(5, 20)).encode()
    assert repetition.repetition_stats([text], 8)[0, 5:].tolist() == [40, 20]


def test_near_duplicates_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(r.doc_id, r.fingerprint & (2**64 - 1), r.component) for r in rows]
    assert len(rows) == docs.count()
    assert all(p == simhash.text_fingerprint((t or "").encode()) for i, p, _ in prints if i for t in [docs.where(F.col("doc_id") == i).first().text])
    for _, fingerprint, component in prints:
        group, size = {fingerprint}, 0
        while len(group) > size:
            size = len(group)
            group |= {p for _, p, _ in prints if any((p ^ g).bit_count() <= 3 for g in group)}
        ids = [i for i, p, _ in prints if p in group and i is not None]
        assert component == (min(ids) if ids else None)
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).where("text IS NOT NULL AND doc_id < 3").collect()) == [0]


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(None, sentence(1)), (None, sentence(2)), (5, sentence(3)), (5, sentence(4)), (5, sentence(4)), (6, sentence(1))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(sentence(i) for i in range(1, 5))
    assert sorted(str(r.doc_id) for r in kept) == ["5", "5", "6", "None"]


def test_bucket_search_finds_chains():
    prints = np.array([0, 0b111, 0b111111, 1 << 63, (1 << 63) | 0b11111111], np.uint64)
    groups = {frozenset(p) for p in simhash.bucket_links(prints, 3)}
    assert groups == {frozenset((0, 1)), frozenset((0, 2)), frozenset((0, 4)), frozenset((0, 3))}


def test_removed_bytes_match_brute_force(docs):
    length = 100
    texts = [((r.doc_id, r.text), (r.text or "").encode()) for r in docs.collect()]
    windows = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for (key, _), text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0
        expected.append((str(key), len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length=length).collect()]
    assert sorted(found) == sorted(expected)


def test_repeated_starts_match_brute_force():
    draw = random.Random(5)
    for length in [1, 3, 7, 12, 33, 40] * 30:
        letters = draw.choice([b"a", b"ab", b"abc", bytes(range(1, 256))])
        base = bytes(draw.choices(letters, k=draw.randint(1, 150)))
        segments = [base[draw.randint(0, len(base)) :] + base[: draw.randint(0, len(base))] for _ in range(draw.randint(1, 6))]
        counts = Counter(s[i : i + length] for s in segments for i in range(len(s) - length + 1))
        wanted = [[i for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1] for s in segments]
        assert [found.tolist() for found in repeats.repeated_starts(segments, length)] == wanted


def test_windows_of_large_names_are_counted_exactly(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(repeats, "_MAX_GROUP_BYTES", 300)
    texts = [b"x" * i + sentence(9).encode()[:150] for i in range(5)]
    batch = pa.RecordBatch.from_arrays([pa.array([1] * 5), pa.array(range(5)), pa.array(texts)], ["name", "segment", "text"])
    rows = [r for b in repeats._index(100)(iter([batch])) for r in b.to_pylist()]
    assert len(rows) == sum(len(t) - 99 for t in texts)
    assert all(r["spans"] is None for r in rows)


def test_personal_data_patterns_and_model():
    text = "Mail a.b+c@mail.example.com, from 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (212) 555-0187."
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b+c@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0187"),
    ]
    assert personal_data.replace_spans(text, spans) == "Mail <email>, from <ip> or 10.0.0.256, card <card>, call <phone>."


def test_personal_data_model_on_held_out_snippets():
    model = personal_data.default_model()
    hits = found = wanted = 0
    for text, truth in personal_data.labelled_snippets(300, seed=42):
        best = set(model.best(text, 0, len(text), 2.0))
        hits, found, wanted = hits + len(best & set(truth)), found + len(best), wanted + len(truth)
    assert hits / found > 0.95
    assert hits / wanted > 0.95


def test_personal_data_columns(spark, docs):
    found = docs.select("doc_id", personal_data.personal_spans(docs.text).alias("s"))
    assert found.where(F.size("s") > 0).count() == 0
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    assert clean.exceptAll(docs).count() == 0
    one = spark.createDataFrame([("reach me: jane [at] mail.org or x@y.example",)], "text string")
    assert personal_data.redact(one).first().text == "reach me: <email> or <email>"


def test_packing_covers_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    plan = packing.PackingPlan(capacity=256, window_tokens=2000)
    pieces = packing.pack_documents(docs, path, plan=plan).collect()
    expected = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.update((row.doc_id, i, t) for i, t in enumerate(ids))
    got = Counter()
    sequences = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        got.update((p.doc_id, p.start + i, t) for i, t in enumerate(ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or (end < 256 and end.bit_count() == 1)


def test_word_tokenizer_equals_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["It's (fine)!! DON'T", "ΣΑΣ İx é ́b ﬁ", "x²y_1 <|endoftext|> \x0b\x85z", "A.B,c--D 12 日本 ß", "", " \n", "don<|endoftext|>'t (<|startoftext|>)  <|END|>", None]
    words = packing.WordTokenizer(path, max_words=3)
    for _ in range(2):
        assert [i.tolist() for i in words.encode(pa.array(texts))] == [e.ids for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_shards(spark, docs):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = spark.range(20_000)
    tree = [sharding.Shard(0, "a", "r"), sharding.Shard(1, "a", "r", 3.0), sharding.Shard(2, "b", "r"), sharding.Shard(3, "b", "s")]
    heavier = [*tree[:3], sharding.Shard(3, "b", "s", 2.0)]
    both = keys.select(sharding.shard_of(keys.id, tree).alias("a"), sharding.shard_of(keys.id, heavier).alias("b"))
    counts = {r.a: r["count"] / 20_000 for r in both.groupBy("a").count().collect()}
    assert [round(counts[i] * 6, 1) for i in range(4)] == pytest.approx([1, 3, 1, 1], abs=0.15)
    moved = {(r.a, r.b) for r in both.where("a <> b").distinct().collect()}
    assert all(b in (2, 3) for _, b in moved)
    grown = keys.select(sharding.shard_of(keys.id, sharding.regular_tree(24)).alias("a"), sharding.shard_of(keys.id, sharding.regular_tree(25)).alias("b"))
    assert {r.b for r in grown.where("a <> b").distinct().collect()} == {24}


def test_mix_reaches_its_targets(spark, docs):
    table = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'big', concat('s', id % 7)) AS source", "if(id % 5 = 0, NULL, 'en') AS lang", "concat('word', id % 11, ' text') AS text")
    mixed = mixing.mix(table).toPandas()
    assert len(mixed) == 3000
    mixed["weight"] = mixed.tokens * mixed.probability
    for column in ("source", "lang", "topic"):
        want = mixed.groupby(column, dropna=False).tokens.sum() ** 0.75
        got = mixed.groupby(column, dropna=False).weight.sum()
        assert np.allclose(got / got.sum(), want / want.sum(), atol=1e-3)
    assert abs(mixed.sampled.sum() - mixed.probability.sum()) < 120
    assert mixing.sample_mix(docs).columns == docs.columns
    assert mixing.mix(docs).count() == docs.count()


def test_a_rare_source_does_not_shrink_the_mix(spark):
    common = spark.range(2000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "'en' AS lang", "repeat(concat('word', id % 11, ' text '), 200) AS text")
    rare = spark.range(2000, 2001).selectExpr("id AS doc_id", "'new' AS source", "'en' AS lang", "'word1 text' AS text")
    mixed = mixing.mix(common.unionByName(rare)).toPandas()
    assert (mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() == pytest.approx(0.65, abs=1e-3)
    assert mixed.sampled.mean() == pytest.approx(0.65, abs=0.05)
    assert mixed[mixed.source == "new"].sampled.all()
    assert mixed.probability.max() <= 1


def test_mix_follows_given_shares(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text", "if(id % 10 = 0, 'rare', 'common') AS source", "'en' AS lang", "1 AS cell_rate", "2 AS cell_0")
    wanted = spark.createDataFrame([("rare", 0.3), ("common", 0.7)], "value string, share double")
    mixed = mixing.mix(rows, share=0.2, targets={"source": wanted})
    assert mixed.columns[: len(rows.columns)] == rows.columns
    counts = {r.source: r["count"] for r in mixed.where("sampled").groupBy("source").count().collect()}
    assert abs(counts["rare"] - 240) < 50 and abs(counts["common"] - 560) < 80


def test_empty_table(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        repetition.judge_repetition(none),
        simhash.near_duplicates(none),
        repeats.remove_repeats(none),
        personal_data.redact(none),
        packing.pack_documents(none, path),
        sharding.assign_shards(none, 3),
        mixing.mix(none),
    ]
    assert [r.count() for r in results] == [0] * 7


def test_digest_of_an_untouched_text(spark):
    text = sentence(12)
    row = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).select(F.sha2("kept", 256).alias("h")).first()
    assert row.h == hashlib.sha256(text.encode()).hexdigest()
