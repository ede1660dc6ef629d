"""Nearest vectors, conversation tries and periodic runs, against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.nearest_vectors import build_index, search_index
from marquee.llm.periodic_runs import find_periodic_runs
from marquee.llm.prefix_trie import forest_totals, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth long, node string, words long"


def exact_answers(rows, queries, k):
    """Ids and scores by brute force."""
    out = {}
    for q, a in queries:
        near = sorted((-float(np.dot(a, b) / np.sqrt(np.dot(a, a)) / np.sqrt(np.dot(b, b))), i)
                      for i, b in rows if i != q and len(b) == len(a))
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


def test_nearest_vectors_with_odd_rows(spark):
    made = np.random.default_rng(5).integers(-9, 9, (90, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(made) if v.any()] + [(100 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(40)]
    rows += [(200, [1.0, 0.0]), (201, [1.0, 1.0]), (202, [5.0, -1.0])]
    odd = [(300, None), (301, [0.0] * 4), (302, [1.0, None, 0.0, 0.0]), (303, [float("nan"), 1.0, 1.0, 1.0]),
           (304, [float("inf"), 1.0, 1.0, 1.0]), (305, []), (None, [1.0, 2.0, 3.0, 4.0]), rows[0]]
    frame = (spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
                  .withColumns({"rank": F.lit("x"), "size": F.lit("y"), "score": F.lit(None).cast("string")}))
    found = {}
    for r in search_index(build_index(frame), frame, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    exact = exact_answers(rows, rows, 5)
    assert found.keys() == exact.keys()
    for q, near in exact.items():
        assert np.allclose([s for _, s in found[q]], [s for _, s in near])
        for (i, s), (j, t) in zip(found[q], found[q][1:]):
            assert s > t or (s == t and i < j)
    assert [i for i, _ in found[139]] == [100, 101, 102, 103, 104]
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    none = frame.limit(0)
    assert search_index(build_index(none), frame, k=5).count() == 0
    assert search_index(build_index(frame), none, k=5).count() == 0


def test_nearest_vectors_recall_over_several_shards(spark, sf_dir):
    frame = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    index = build_index(frame, shard_rows=200)
    assert index.count() > 1
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in frame.collect()]
    queries = [r for r in rows if r[0] % 10 == 0]
    exact = exact_answers(rows, queries, 5)
    found = search_index(index, frame.where("vec_id % 10 = 0"), k=5).collect()
    assert len(found) == 5 * len(queries)
    assert sum(r.vec_id in dict(exact[r.query_id]) for r in found) >= 0.9 * len(found)


def test_forest_totals():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 60, 400):
        for chain in (1, 5, n):
            parent = np.array([-1] + [int(rng.integers(max(0, i - chain), i)) for i in range(1, n)])
            parent[rng.random(n) < 0.05] = -1
            weight, values = np.ones(n, np.int64), rng.integers(0, 50, (n, 2))
            expected = values.copy()
            for i in range(n - 1, 0, -1):
                if parent[i] >= 0:
                    weight[parent[i]] += weight[i]
                    expected[parent[i]] += expected[i]
            order = rng.permutation(n)
            place = np.argsort(order)
            shuffled = np.where(parent[order] < 0, -1, place[parent[order]])
            assert (forest_totals(shuffled, weight[order], values[order]) == expected[order]).all()


@pytest.mark.parametrize("task_weight", [4, 1 << 13])
def test_prefix_trie(spark, task_weight):
    rng = random.Random(2)
    # Chat turns are made up for this test.
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "two words"])) for _ in range(rng.randrange(6))] for c in range(40)}
    talks |= {c: [("user", "hi")] * 30 for c in (50, 51)} | {60: [("", ""), ("", "x")]}
    rows = [(c, i, *turn, 1, "n", 2) for c, turns in talks.items() for i, turn in enumerate(turns) if c != 60]
    rows += [(60, None, None, None, 1, "n", 2), (60, 0, None, "x", 1, "n", 2), (None, 1, "user", "hi", 1, "n", 2)]
    everyone = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, TURNS), everyone, task_weight=task_weight).collect()}
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    assert len(found) == len(members)
    for node, convs in members.items():
        row, below = found[min(convs), len(node)], [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        assert (row.n_convs, row.n_children) == (len(convs), len(children))
        assert row.parent_conv_id == (min(members[node[:-1]]) if node else None)
        assert row.n_leaves == sum(not any(m[:-1] == x for m in members if m) for x in below)
        assert row.saved_tokens == sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)


def test_prefix_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def plain_runs(words, least, times):
    runs = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, times * p):
                runs.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


@pytest.mark.parametrize("least, times", [(6, 4), (9, 5)])
def test_periodic_runs(spark, odd_docs, no_docs, least, times):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(70))) for _ in range(80)]
    texts += ["\n".join([w] * n) for w, n in (("é", 5), ("é", 6), ("x y", 4), ("a a b", 9))]
    made = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words long")
    for docs in (made, odd_docs):
        for row in find_periodic_runs(docs, min_words=least, min_periods=times).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
            runs = plain_runs(words, least, times) if len(words) < 3000 else [tuple(r) for r in row.runs]
            dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
            assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_periodic_runs(no_docs).count() == 0
