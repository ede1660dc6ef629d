"""Find benchmark passages in documents by winnowed fingerprints.

Of every window of ten words, both sides keep the smallest hash among its
five-word runs. Two equal windows keep equal hashes, so every shared span of
ten words or more shares a fingerprint. A document's fingerprints are joined
with the benchmark's, and each hit is extended to the whole windows around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import (ALPHANUMERIC, TextBlock, Words, gather_ranges, lists, map_blocks,
                               member, true_runs)
from marquee.sources.files import read_table

GRAM = 5
FOUND = ("n_words bigint, hit_spans array<struct<start: int, end: int>>, "
         "item_ids array<string>")


@dataclass
class Windows:
    """Benchmark windows of ``size`` words: ordered hashes and the items that hold each."""

    size: int
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


@dataclass
class Index:
    """One block of the benchmark, ready to be looked up."""

    ids: list[str | None]
    prints: np.ndarray
    windows: list[Windows]


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint (the smallest run hash) of every window."""
    first, starts = words.run_starts(window), words.run_starts(GRAM)
    runs = np.zeros(len(words.hash), np.uint64)
    runs[starts] = words.run_hashes(starts, GRAM)
    least = runs[first]
    for j in range(1, window - GRAM + 1):
        least = np.minimum(least, runs[first + j])
    return first, least


def build_index(ids: list[str | None], texts: list[str | None], window: int) -> Index:
    """Index the windows of benchmark items; an item with fewer words is one window."""
    words = TextBlock.of(texts).words(ALPHANUMERIC, lower=True)
    count, item_of, found = np.diff(words.bounds), words.text_of(), []
    for size in sorted({min(int(n), window) for n in count if n}):
        first = words.run_starts(size)
        if size < window:
            first = first[count[item_of[first]] == size]
        pairs = np.unique(np.stack([words.run_hashes(first, size),
                                    item_of[first].astype(np.uint64)]), axis=1)
        hashes, at = np.unique(pairs[0], return_index=True)
        found.append(Windows(size, hashes, np.append(at, pairs.shape[1]),
                             pairs[1].astype(np.int64)))
    return Index(ids, np.unique(fingerprints(words, window)[1]), found)


def find_windows(words: Words, index: Index, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in an occurrence of a benchmark window; pairs of text and item."""
    edge, text = np.zeros(len(words.hash) + 1, np.int64), words.text_of()
    pairs = [np.zeros((2, 0), np.int64)]
    for known in index.windows:
        if known.size == window:
            first, least = fingerprints(words, window)
            first = first[member(least, index.prints)[0]]
        else:
            first = words.run_starts(known.size)
        hit, at = member(words.run_hashes(first, known.size), known.hashes)
        first, at = first[hit], at[hit]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + known.size, -1)
        n = known.bounds[at + 1] - known.bounds[at]
        pairs.append(np.stack([np.repeat(text[first], n),
                               known.items[gather_ranges(known.bounds[at], n)]]))
    return np.cumsum(edge[:-1]) > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


def _search(index: Broadcast[Index], window: int):
    """Add the hits of one block of the benchmark to those that the rows already have."""
    def compute(block: TextBlock, rows: pa.RecordBatch) -> list[pa.Array]:
        words, known = block.words(ALPHANUMERIC, lower=True), index.value
        hit, pairs = find_windows(words, known, window)
        names = [set(x or ()) for x in rows.column("item_ids").to_pylist()]
        for text, item in pairs.T:
            if known.ids[item] is not None:
                names[text].add(known.ids[item])
        for first, spans in zip(words.bounds, rows.column("hit_spans").to_pylist()):
            for span in spans or ():
                hit[first + span["start"]:first + span["end"]] = True
        start, end = true_runs(hit, words.bounds)
        bounds = np.searchsorted(start, words.bounds)
        first = np.repeat(words.bounds[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [pa.array((start - first).astype(np.int32)), pa.array((end - first).astype(np.int32))],
            ["start", "end"])
        return [pa.array(np.diff(words.bounds)), lists(bounds, spans),
                pa.array([sorted(x) for x in names], pa.list_(pa.string()))]
    return compute


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            window: int = 10, index_bytes: int = 16 << 20) -> DataFrame:
    """Add what each document shares with the benchmark.

    Adds ``n_words``, ``hit_spans`` (word ranges covered by benchmark windows)
    and ``item_ids`` (ordered ids of the items found). Words are runs of
    digits, letters and non-ASCII characters, with A-Z in lower case.

    The benchmark is looked up in blocks of about ``index_bytes`` of text,
    each broadcast in turn, so a large benchmark costs more work per document
    and not more memory. Documents are not shuffled.

    NULL and empty texts have no words and no hits. Repeated items count once.
    A passage of an item without an id is marked but adds no id. Columns of
    ``docs`` named like an added column are replaced.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"),
                             F.col(item_text_col).alias("text")).where("text != ''").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(1, -(-size // index_bytes))
    found = docs.withColumns({"hit_spans": F.lit(None).cast("array<struct<start:int,end:int>>"),
                              "item_ids": F.lit(None).cast("array<string>")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = build_index([r["id"] for r in rows], [r["text"] for r in rows], window)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found = map_blocks(found, text_col, FOUND, _search(shared, window))
    return found


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in benchmark passages, items found and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
