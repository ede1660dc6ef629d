"""Operators that compare texts or learn from them, against brute force or held-out texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import repeated_text
from marquee.llm.components import connected_components
from marquee.llm.language_model import build_vocabulary, score_texts
from marquee.llm.markov import PIECE, Model, expected_counts, log10_likelihood
from marquee.llm.near_duplicates import PrefixTree, near_duplicate_groups, part_pairs
from marquee.llm.suffixes import SuffixArray
from marquee.llm.text_quality import fit_quality_model, score_quality
from marquee.llm.text_quality import score_texts as score_block
from marquee.llm.texts import TextBlock, fold_of
from marquee.llm.toxicity import score_toxicity
from marquee.llm.training import LabelledTexts
from tests.llm.conftest import WORDS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_suffix_array():
    strings = [b"banana", b"", b"ananas", b"banana", b"b" * 40, bytes([255, 0, 1]), b"a"]
    array = SuffixArray(strings)
    suffixes = [s[i:] for s in strings for i in range(len(s) + 1)]
    order = sorted(range(len(suffixes)), key=lambda i: (suffixes[i], i))
    assert array.order.tolist() == order
    shared = [0] + [next((k for k, (a, b) in enumerate(
        itertools.zip_longest(suffixes[i], suffixes[j])) if a != b), len(suffixes[i]))
        for i, j in zip(order, order[1:])]
    got = array.common_prefixes()
    assert [g for g, i in zip(got, order) if suffixes[i]] == [s for s, i in zip(shared, order) if suffixes[i]]


@pytest.mark.parametrize("depth", [1, 3, 16, 45])
def test_suffixes_ordered_no_deeper_than_needed(depth):
    strings = [b"banana" * 9, b"", b"ananas", b"x" + b"banana" * 8, b"b" * 50, bytes(range(256)),
               bytes(range(99, 160)), b"a"]
    array = SuffixArray(strings, depth)
    starts: dict[bytes, list[int]] = {}
    for first, s in zip(array.start.tolist(), strings):
        for i in range(len(s) - depth + 1):
            starts.setdefault(s[i:i + depth], []).append(first + i)
    assert np.flatnonzero(array.repeated).tolist() == sorted(i for x in starts.values() if len(x) > 1 for i in x)


@pytest.mark.parametrize("stretches", [1024, 2])
def test_repeated_text(odd_docs, no_docs, odd_texts, monkeypatch, stretches):
    monkeypatch.setattr(repeated_text, "SHARD_STRETCHES", stretches)
    length, data = 60, [(t or "").encode() for t in [*odd_texts, "no id here at all"]]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    rows = repeated_text.remove_repeated_text(odd_docs, length=length).collect()
    assert len(rows) == len(data)
    for row in rows:
        text = (row.text or "").encode()
        gone = {k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1
                for k in range(i, i + length)}
        assert bytes(row.kept_bytes) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert {k for s in row.removed_spans for k in range(s.start, s.end)} == gone
    assert repeated_text.remove_repeated_text(no_docs).count() == 0


def groups(texts: dict[int, str | None], k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + k]) for j in range(max(len(words) - k + 1, 1))} if words else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("k", "percent", "part"), [(4, 85, 1 << 19), (5, 80, 1 << 19), (2, 70, 120)])
def test_near_duplicates(spark, odd_texts, monkeypatch, k, percent, part):
    monkeypatch.setattr("marquee.llm.near_duplicates.PART", part)
    rng, texts = random.Random(5), list(odd_texts)
    for n in (3, 8, 15, 40, 90):
        words = [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n)]
        for _ in range(8):
            for _ in range(rng.randrange(3)):
                words[rng.randrange(n)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumn("set_id", F.lit("x"))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(docs, words=k, percent=percent).collect()}
    assert got == groups(rows, k, percent)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [60, 80])
def test_prefix_tree_of_near_copies_and_unrelated_sets_with_a_common_passage(percent):
    rng = np.random.default_rng(3)
    for _ in range(40):
        common, sets = rng.integers(0, 1 << 62, rng.integers(1, 12)), []
        for _ in range(8):
            own = rng.integers(0, 1 << 62, rng.integers(15, 30))
            for _ in range(rng.integers(1, 5)):
                copy = own.copy()
                copy[rng.integers(0, len(own), rng.integers(0, 4))] = rng.integers(0, 1 << 62)
                sets.append(np.unique(np.concatenate([common, copy])).astype(np.uint64))
        alike = {(a, b) for a, b in itertools.permutations(range(len(sets)), 2)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
        half = len(sets) // 2
        across = [(a, b) for a, b in alike if a < half <= b]
        links = set(PrefixTree(sets, percent, half).links())
        assert links <= alike and all(a >= half > b for a, b in links)
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        assert all(label[a] == label[b] for a, b in across)
        links = set(PrefixTree(sets, percent).links())
        assert links <= alike
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        assert all(label[a] == label[b] for a, b in alike)


def test_parts_of_a_large_group_meet_in_turns_with_few_copies_at_a_time(spark):
    members = spark.range(41).selectExpr("0L AS root", "id AS set_id", "binary('') AS items", "41 AS parts", "int(id) AS part")
    met = set()
    for low in range(0, 21, 4):
        rows = part_pairs(members, range(low, low + 4)).collect()
        assert len(rows) <= 41 * 8
        cells = {}
        for r in rows:
            cells.setdefault((r.stored, r["shift"]), []).append(r.set_id)
        assert all(len(c) <= 2 for c in cells.values())
        met |= {frozenset(c) for c in cells.values()}
    assert met == {frozenset((a, b)) for a in range(41) for b in range(41)}


def test_near_duplicates_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "")],
                                 "doc_id long, text string")
    assert sorted(near_duplicate_groups(docs).collect(), key=str) == sorted(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None)], key=str)


def test_components(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(99, 60), (60, 60), (99, 60), (70, 99)]
    found = dict(connected_components(spark.createDataFrame(path, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 60: 60, 70: 60, 99: 60}


@pytest.mark.parametrize("piece", [PIECE, 2, 1])
def test_hidden_markov_model_equals_all_paths(monkeypatch, piece):
    monkeypatch.setattr("marquee.llm.markov.PIECE", piece)
    rng = np.random.default_rng(1)
    model = Model(np.array([0.3, 0.7]), np.array([[0.6, 0.4], [0.1, 0.9]]), rng.dirichlet(np.ones(3), 2))
    symbols, total = np.array([0, 2, 1, 1, 0]), np.zeros(2 + 4 + 6)
    chance = 0.0
    for path in itertools.product(range(2), repeat=5):
        p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])]) * np.prod(
            [model.emit[s, x] for s, x in zip(path, symbols)])
        chance += p
        uses = np.zeros_like(total)
        uses[path[0]] += 1
        np.add.at(uses, [2 + 2 * a + b for a, b in zip(path, path[1:])], 1)
        np.add.at(uses, [6 + 3 * s + x for s, x in zip(path, symbols)], 1)
        total += p * uses
    assert np.allclose(log10_likelihood(symbols, np.array([0, 5, 5]), model), [math.log10(chance), 0])
    assert np.allclose(expected_counts(symbols, np.array([0, 5]), model), total / chance)
    long = rng.integers(0, 3, 3 * PIECE + 7)
    vector, logs = model.start * model.emit[:, long[0]], 0.0
    for x in long[1:]:
        logs, vector = logs + math.log10(vector.sum()), vector / vector.sum() @ model.move * model.emit[:, x]
    assert np.isclose(log10_likelihood(long, np.array([0, len(long)]), model)[0],
                      logs + math.log10(vector.sum()))


def test_language_model_scores(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs.where("doc_id > 8").withColumn("doc_id", F.col("doc_id") + 100))
    scored = score_texts(docs, fold_of("doc_id") != 1).collect()
    texts = docs.select("text", (fold_of("doc_id") != 1).alias("t")).collect()
    split = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts: dict[str | None, int] = {}
    for row in texts:
        for word in split(row.text) if row.t else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    expected = sorted((len(w), sum(x in counts for x in w), round(sum(
        math.log10((counts.get(x, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w), 6))
        for w in (split(r.text) for r in texts))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in scored)
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(odd_docs, F.lit(False)).where("n_known = 0").count() == odd_docs.count()


def test_words_with_a_symbol_of_their_own_grow_with_the_vocabulary(spark):
    counts = spark.range(1, 100_001).select(F.col("id").alias("word"), (F.col("id") % 1024).cast("int").alias("ending"),
                                            F.lit(3).cast("bigint").alias("n"))
    assert len(build_vocabulary(counts).own) == 6250


def test_a_rare_language_gets_a_state_of_its_own(spark):
    # Made-up texts: one in 200 is in a language with words of its own, each word in one of two topics.
    rng = random.Random(6)
    topics = [[f"{a}{b}x" for b in range(30)] for a in "pqrs"]
    texts = [" ".join(rng.choices(topics[2 + i // 200 % 2 if i % 200 == 0 else i % 2], k=40)) for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gain = {r.doc_id: r.score - r.base_score for r in score_texts(docs, F.lit(True)).collect()}
    rare = [gain[i] for i in range(0, 4000, 200)]
    assert min(rare) > 40


def _accuracy(scored, truth: dict[int, int]) -> float:
    rows = [r for r in scored.where(fold_of("doc_id") == 0).collect()]
    assert all(0 <= r.score <= 1 for r in rows)
    return np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in rows])


def test_toxicity_of_unseen_spellings(spark, odd_docs, no_docs):
    # Made-up insults: a stem with endings that differ from text to text.
    rng = random.Random(2)
    texts = {i: prose(1000 + i, 80) + (f" grumblo{rng.choice(WORDS)} vexxi{rng.choice(WORDS)} " * 2 if i % 3 == 0 else "")
             for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    truth = {i: int(i % 3 == 0) for i in texts}
    labels = spark.createDataFrame([*truth.items(), (None, 1), (5, None)], "doc_id long, toxic int")
    assert _accuracy(score_toxicity(docs, docs, labels), truth) > 0.95
    assert score_toxicity(odd_docs, docs, labels).where("score between 0 and 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, no_docs, labels).count() == 0


def test_quality_of_unseen_texts(spark, odd_docs, no_docs):
    texts = {i: prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ") for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    truth = {i: int(i % 3 != 0) for i in texts}
    labels = spark.createDataFrame([*truth.items(), (None, 1), (5, None)], "doc_id long, quality int")
    assert _accuracy(score_quality(docs, docs, labels), truth) > 0.95
    assert score_quality(odd_docs, docs, labels).where("score between 0 and 1").count() == odd_docs.count()
    assert score_quality(no_docs, no_docs, labels).count() == 0


def test_quality_depends_on_vocabulary():
    # Made-up texts of plain lower-case words; those of either label differ only in which words they prefer.
    rng, letters = random.Random(4), "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=6)) for _ in range(400)]
    labels = np.arange(1500) % 2
    texts = [" ".join(rng.choice(words[200 * y:200 * y + 200] if rng.random() < 0.4 else words) for _ in range(60))
             for y in labels.tolist()]
    model = fit_quality_model(LabelledTexts([TextBlock.of(texts[:1000])], labels[:1000].astype(float), 0.5))
    assert np.mean((score_block(TextBlock.of(texts[1000:]), model) >= 0.5) == labels[1000:]) > 0.9


def test_repeated_text_report_at_its_full_length(spark, tmp_path):
    shared, near = prose(1, 80), prose(2, 80)
    texts = [None, "", shared, "x" + shared, prose(3, 90) + near[:399] + prose(4, 20), near[:399], near[:400] + "é" + prose(5, 70),
             "ü" + near[:400], "ab" * 300, prose(6, 500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    data, places = [(t or "").encode() for t in texts], {}
    for d, text in enumerate(data):
        for i in range(len(text) - 399):
            places.setdefault(text[i:i + 400], []).append((d, i))
    removed = [bytearray(len(text)) for text in data]
    for d, i in (p for found in places.values() if len(found) > 1 for p in found):
        removed[d][i:i + 400] = b"\1" * 400
    expected = [(d, len(text), sum(gone), len(re.findall(b"\1+", gone)),
                 hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
                for d, (text, gone) in enumerate(zip(data, removed))]
    report = repeated_text.repeated_text_report(spark, str(tmp_path))
    assert sorted(report.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()) == expected
    assert sum(e[2] > 0 for e in expected) == 5
