"""Remove lines that recur across the documents of a host, and reject what is left too thin.

Navigation, notices and other boilerplate show as lines that many documents
of one host share. Lines are compared by a hash of their words in lower case.
A line's count is the number of different documents that hold it. A document is
named by the smallest hash among its word triples outside the lines that many
rows share, edited ones included; without such words, by all its lines. Copies
with small edits mostly share their name, so a widely copied text doesn't count
as boilerplate, while pages that differ in a few words of their own do count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import (SMALL_BLOCK, TextBlock, byte_set, lists, map_blocks, mix, range_hashes, repeats,
                               small_enough, sums_by_text, true_runs)
from marquee.session import job_dir
from marquee.sources.files import read_table

#: The characters # * $ % & | < >
SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
NEWLINE = 0x0A
WINDOW = 8
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_frequent_words bigint, clean_text string")


def _lines(block: TextBlock):
    """Lines with a word: start, end, text, and range of words in lower case."""
    words = block.words(lower=True)
    start, end = true_runs(block.data != NEWLINE, block.offsets)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    use = first < last
    start, end, first, last = start[use], end[use], first[use], last[use]
    text = np.searchsorted(block.offsets, start, "right") - 1
    return words, start, end, text, first, last


def _line_sketches(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
    """Per text: a hash of all its lines' sketches, and the hash and sketch of each different line.

    A line's sketch is the smallest hash of the word triples that start in it.
    """
    words, _, _, text, first, last = _lines(block)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    triples = np.full(len(words.hash), top)
    runs = words.run_starts(3)
    triples[runs] = words.run_hashes(runs, 3)
    line = range_hashes(words.hash, first, last)
    least = np.minimum.reduceat(triples, first) if len(first) else triples[:0]
    least = np.where(least == top, line, least)
    order = np.lexsort([least, line, text])
    new = np.ones(len(order), bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (line[order][1:] != line[order][:-1])
    order = order[new]
    bounds = np.searchsorted(text[order], np.arange(len(block) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(line[order].view(np.int64)),
                                        pa.array(least[order].view(np.int64))], ["line", "sketch"])
    return [pa.array(sums_by_text(mix(least[order]).view(np.int64), bounds)), lists(bounds, pairs)]


def frequent_lines(docs: DataFrame, text_col: str, host_col: str, max_share: float,
                   min_docs: int) -> DataFrame:
    """Per host, the hashes of lines found in too many different documents.

    There are at most ``lines per document / max_share`` such lines in a host.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "line_sketches")
    host = F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")
    (map_blocks(docs.select(host, F.col(text_col).alias("text")), "text",
                "whole bigint, lines array<struct<line: bigint, sketch: bigint>>", _line_sketches, SMALL_BLOCK)
        .drop("text").where(F.size("lines") > 0).withColumn("row", F.monotonically_increasing_id())
        .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    sketches = rows.select("row", "host", F.explode(F.array_distinct("lines.sketch")).alias("sketch"))
    (sketches.groupBy("host", "sketch").count().where(F.col("count") >= min_docs)
             .select("host", "sketch").write.parquet(f"{path}/common"))
    common = small_enough(spark.read.parquet(f"{path}/common"), 48)
    own = sketches.join(common, ["host", "sketch"], "left_anti").groupBy("row").agg(F.min("sketch").alias("own"))
    named = rows.join(own, "row", "left").select("host", F.coalesce("own", "whole").alias("name"), "lines.line")
    seen = named.select("host", "name", F.explode("line").alias("line")).distinct()
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = named.select("host", "name").distinct().groupBy("host").agg(F.count("*").alias("docs"))
    return (counts.where(F.col("n") >= min_docs).join(sizes, "host")
                  .where(F.col("n") > max_share * F.col("docs"))
                  .groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("frequent")))


def _measure(block: TextBlock, rows: pa.RecordBatch) -> list[pa.Array]:
    """Word, symbol and repetition counts of each text, and the text without frequent lines."""
    data, words = block.data, block.words()
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    lower, start, end, text, first, last = _lines(block)
    lines = np.searchsorted(start, block.offsets)
    _, again = repeats(text, block.span_hashes(start, end))
    runs = words.run_starts(WINDOW)
    often, _ = repeats(words.text_of()[runs], words.run_hashes(runs, WINDOW))
    edge = np.zeros(len(words.hash) + 1, np.int64)
    edge[runs[often]] += 1
    edge[runs[often] + WINDOW] -= 1

    hashes = range_hashes(lower.hash, first, last).view(np.int64)
    removed, whole, clean = np.zeros(len(start), bool), data.tobytes(), []
    for d, frequent in enumerate(rows.column("_frequent").to_pylist()):
        own = slice(lines[d], lines[d + 1])
        removed[own] = np.isin(hashes[own], frequent or [])
        at, parts = block.offsets[d], []
        for k in np.flatnonzero(removed[own]) + lines[d]:
            parts.append(whole[at:start[k]])
            at = min(end[k] + 1, block.offsets[d + 1])
        clean.append(b"".join([*parts, whole[at:block.offsets[d + 1]]]).decode())
    return [pa.array(x) for x in (
        np.diff(words.bounds),
        sums_by_text(letters[words.end] - letters[words.start], words.bounds),
        sums_by_text(SYMBOLS[data], block.offsets),
        sums_by_text(again, lines),
        sums_by_text(np.cumsum(edge[:-1]) > 0, words.bounds),
        sums_by_text((last - first) * removed, lines), clean)]


def judge_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                max_share: float = 0.05, min_docs: int = 20, min_left: float = 0.3,
                min_words: int = 20, max_repeated_percent: int = 30,
                broadcast_bytes: int = 8 << 20) -> DataFrame:
    """Measure every document, drop its host's frequent lines and decide whether to keep it.

    A line is frequent if more than ``max_share`` of its host's different
    documents, and at least ``min_docs``, hold it. ``clean_text`` is the text
    without those lines. ``base_failed`` marks documents of fewer than
    ``min_words`` words or with more than ``max_repeated_percent`` of them in
    repeated windows of eight; ``kept`` also needs ``min_left`` of the words to be left.

    Words are separated by ASCII spaces. NULL and empty texts have no words
    and fail. A missing host is a host of its own. Repeated rows are judged
    alike. Columns of ``docs`` named like an added column are replaced.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "frequent_lines")
    frequent_lines(docs, text_col, host_col, max_share, min_docs).write.parquet(path)
    hosts = spark.read.parquet(path).toDF("_host", "_frequent")
    size = hosts.agg(F.sum(F.octet_length("_host") + 8 * F.size("_frequent") + 32)).first()[0]
    host = F.coalesce(docs[host_col].cast("string"), F.lit(""))
    judged = map_blocks(
        docs.join(F.broadcast(hosts) if (size or 0) <= broadcast_bytes else hosts,
                  host == F.col("_host"), "left").drop("_host"),
        text_col, MEASURES, _measure, SMALL_BLOCK).drop("_frequent")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_frequent_words")
    return judged.withColumns({"base_failed": failed,
                               "kept": ~failed & (left >= min_left * F.col("n_words"))})


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judge_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "n_frequent_words", "base_failed", "kept")
