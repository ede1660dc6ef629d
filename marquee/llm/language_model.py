"""Score texts by a hidden Markov language model trained on the corpus itself.

Words are counted over all training texts. The most frequent words are symbols
of their own; the others share a symbol by their ending. Latent states emit
symbols and are trained by Baum-Welch: each task adds up the expected counts of
its texts, Spark sums them, and the sums of all parts of the corpus give the next
model. A word's
probability is that of its symbol in the sequence times its share of the
symbol, so the probabilities of all texts add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.markov import Model, expected_counts, log10_likelihood
from marquee.llm.texts import (TextBlock, blocks, fold_of, gather_ranges, lists, map_blocks, member, mix, ship_package,
                               sums_by_text)
from marquee.session import job_dir
from marquee.sources.files import read_table

ENDINGS = 1024
#: One word in so many has a symbol of its own, but at least ``OWN_SYMBOLS`` words.
WORDS_PER_SYMBOL, OWN_SYMBOLS = 16, 4096
#: Words whose counts every task holds; only these can have a symbol of their own.
HELD_COUNTS = 1 << 18
#: Parts of the corpus after which the model is updated, and tokens counted at once.
PARTS, STEP_TOKENS = 8, 1 << 18
#: Symbols whose counts travel together.
SYMBOL_RANGE = 4096
#: The hash that stands for the end of a text.
END = 0


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every word, an end after each text's words, and the bounds."""
    words = block.words(lower=True)
    letters = np.arange(256, dtype=np.uint64)
    letters[0x41:0x5B] += 0x20
    letters, ending = letters[block.data], np.zeros(len(words.end), np.uint64)
    for j in range(1, 4):
        at = words.end - j
        ending = ending << np.uint64(8) | np.where(at >= words.start, letters[at], 0).astype(np.uint64)
    n = len(words.bounds) - 1
    place = np.arange(len(words.hash)) + words.text_of()
    hashes = np.full(len(words.hash) + n, END, np.int64)
    classes = np.full(len(hashes), ENDINGS, np.int64)
    hashes[place] = words.hash.view(np.int64)
    classes[place] = (mix(ending) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, classes, words.bounds + np.arange(n + 1)


@dataclass
class Vocabulary:
    """Counts of frequent words, and what each symbol stands for.

    Symbols are the words in ``own``, then the endings, then the end of a text.
    ``rest[e]`` is the number of training tokens that share ending ``e``, plus
    one half for each such word and for an unknown one.
    """

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    rest: np.ndarray

    def symbols(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The symbol of each token."""
        known, at = member(hashes, self.own)
        return np.where(known, at, len(self.own) + classes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, added up over several blocks before they leave the task."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        pairs = np.concatenate(held, axis=1)
        held.clear()
        word, at, count = np.unique(pairs[0], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(word), pa.array(pairs[1][at].astype(np.int32)), pa.array(count)],
            ["word", "ending", "n"])

    for batch in batches:
        for _, _, block in blocks(batch.column(0)):
            held.append(np.stack(tokens(block)[:2]))
            if sum(h.shape[1] for h in held) > 3_000_000:
                yield flush()
    if held:
        yield flush()


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect the words that are held by every task, at most ``HELD_COUNTS``, and the ending totals."""
    words = counts.where(F.col("word") != END)
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, 1 << 30
    for row in sizes:
        total += row["count"]
        if total > HELD_COUNTS:
            break
        least = row["size"]
    held = words.where(size >= least).toArrow()
    word, ending, n = (held.column(c).to_numpy() for c in ("word", "ending", "n"))
    own = max(OWN_SYMBOLS, sum(row["count"] for row in sizes) // WORDS_PER_SYMBOL)
    frequent = np.lexsort([word, -n])[:own]
    rest = np.full(ENDINGS, 0.5)
    for row in words.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        rest[row["ending"]] += row["n"]
    np.subtract.at(rest, ending[frequent], n[frequent] + 0.5)
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], np.sort(word[frequent]), np.maximum(rest, 0.5))


def _symbols(vocabulary):
    """The symbols of the texts, dealt to the parts of the corpus, and the length of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = [[] for _ in range(PARTS)], [[] for _ in range(PARTS)]

        def flush(part: int) -> pa.RecordBatch:
            row = [pa.array([part], pa.int32()), pa.array([np.concatenate(held[part]).tobytes()], pa.binary()),
                   pa.array([np.concatenate(sizes[part]).tobytes()], pa.binary())]
            held[part].clear()
            sizes[part].clear()
            return pa.RecordBatch.from_arrays(row, ["part", "symbols", "sizes"])

        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                hashes, classes, bounds = tokens(block)
                symbols, size = vocabulary.value.symbols(hashes, classes).astype(np.int32), np.diff(bounds)
                part = np.arange(len(size)) % PARTS
                for k in range(PARTS):
                    own = np.flatnonzero(part == k)
                    held[k].append(symbols[gather_ranges(bounds[:-1][own], size[own])])
                    sizes[k].append(size[own])
                    if sum(len(x) for x in held[k]) > STEP_TOKENS:
                        yield flush(k)
        for k in range(PARTS):
            if held[k]:
                yield flush(k)
    return run


def _count_uses(model, states: int):
    """Expected uses of states and symbols, packed by ranges of symbols; range -1 has starts and moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, uses = np.zeros(states * (states + 1)), None
        for batch in batches:
            for symbols, sizes in zip(batch.column(0), batch.column(1)):
                bounds = np.append(0, np.cumsum(np.frombuffer(sizes.as_py(), np.int64)))
                counts = expected_counts(np.frombuffer(symbols.as_py(), np.int32), bounds, model.value)
                head += counts[:states * (states + 1)]
                emitted = counts[states * (states + 1):].reshape(states, -1)
                uses = emitted if uses is None else uses + emitted
        if uses is None:
            return
        used = np.flatnonzero(uses.any(axis=0))
        cut = np.searchsorted(used, np.arange(0, uses.shape[1] + SYMBOL_RANGE, SYMBOL_RANGE))
        rows = [(-1, b"", head.tobytes())]
        rows += [(i, used[a:b].astype(np.int32).tobytes(), uses[:, used[a:b]].astype(np.float32).tobytes())
                 for i, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                         ["range", "symbols", "uses"])
    return run


def _add_uses(states: int):
    """Add up the packed uses of each range of symbols."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, symbols, uses in zip(*(column.to_pylist() for column in batch.columns)):
                if number < 0:
                    total[number] = total.get(number, 0) + np.frombuffer(uses)
                else:
                    at = np.frombuffer(symbols, np.int32) - number * SYMBOL_RANGE
                    total.setdefault(number, np.zeros((states, SYMBOL_RANGE)))[:, at] += np.frombuffer(uses, np.float32).reshape(states, -1)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         ["range", "uses"])
    return run


def train(texts: DataFrame, vocabulary: Vocabulary, ends: int, states: int, passes: int) -> Model:
    """Incremental Baum-Welch over all texts.

    The corpus is dealt to ``PARTS`` parts. After each one the model is made
    anew from the latest counts of all parts, so it improves several times in a
    pass. Every text counts in each of the ``passes``.
    """
    held = dict(zip(vocabulary.words.tolist(), vocabulary.counts.tolist()))
    background = np.concatenate([[held[w] for w in vocabulary.own.tolist()], vocabulary.rest,
                                 [ends + 0.5]])
    background = background / background.sum()
    size, model = len(background), Model.random(states, background)
    if not ends:
        return model
    spark, path = texts.sparkSession, job_dir(texts.sparkSession, "symbols")
    context = spark.sparkContext
    known = context.broadcast(vocabulary)
    (texts.mapInArrow(_symbols(known), "part int, symbols binary, sizes binary")
          .write.partitionBy("part").parquet(path))
    known.unpersist()
    sequences = spark.read.schema("symbols binary, sizes binary, part int").parquet(path)
    latest = np.zeros((PARTS, states * (states + 1 + size)), np.float32)
    for turn in range(passes * PARTS):
        current, part = context.broadcast(model), turn % PARTS
        uses = (sequences.where(F.col("part") == part).select("symbols", "sizes")
                         .mapInArrow(_count_uses(current, states), "range int, symbols binary, uses binary")
                         .repartition("range").mapInArrow(_add_uses(states), "range int, uses binary").collect())
        if uses:
            emitted = np.zeros((states, -(-size // SYMBOL_RANGE) * SYMBOL_RANGE))
            for row in uses:
                if row["range"] < 0:
                    latest[part, :states * (states + 1)] = np.frombuffer(row["uses"])
                else:
                    emitted[:, row["range"] * SYMBOL_RANGE:][:, :SYMBOL_RANGE] = np.frombuffer(row["uses"]).reshape(states, -1)
            latest[part, states * (states + 1):] = emitted[:, :size].ravel()
            model = Model.from_counts(latest.sum(axis=0, dtype=np.float64), states, background)
        current.destroy()
    return model


SCORED = ("n_tokens bigint, n_known bigint, held_logs double, sequence_score double, "
          "rare array<struct<word: bigint, n: int>>")


def _score(vocabulary, model):
    """What a task can tell of each text, and the words whose counts it does not hold."""
    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        known = vocabulary.value
        hashes, classes, bounds = tokens(block)
        symbols = known.symbols(hashes, classes)
        ending = symbols - len(known.own)
        share = np.zeros(len(symbols))
        share[(ending >= 0) & (ending < ENDINGS)] = -np.log10(
            known.rest[ending[(ending >= 0) & (ending < ENDINGS)]])
        held, at = member(hashes, known.words)
        logs = np.zeros(len(hashes))
        logs[held] = np.log10(known.counts[at[held]] + 0.5)
        score = log10_likelihood(symbols, bounds, model.value)
        score += sums_by_text(share + np.where(ending >= 0, logs, 0), bounds)
        text = np.repeat(np.arange(len(block)), np.diff(bounds))
        rare = ~held & (hashes != END)
        order = np.lexsort([hashes[rare], text[rare]])
        word, owner = hashes[rare][order], text[rare][order]
        cut = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1]))
                             ) if len(word) else np.zeros(0, np.int64)
        rows = pa.StructArray.from_arrays(
            [pa.array(word[cut]), pa.array(np.diff(np.append(cut, len(word))).astype(np.int32))], ["word", "n"])
        return [pa.array(np.diff(bounds)), pa.array(sums_by_text(held, bounds)),
                pa.array(sums_by_text(logs, bounds)), pa.array(score),
                lists(np.searchsorted(owner[cut], np.arange(len(block) + 1)), rows)]
    return compute


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", states: int = 6,
                passes: int = 5) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens found in
    training), ``train_tokens``, ``base_score`` (each token by its smoothed
    share of the training tokens) and ``score`` (the model), both as log10
    probabilities of the whole text. The text itself is left out.

    Words are separated by ASCII spaces, with A-Z in lower case. NULL and
    empty texts are an end alone. Repeated rows count each time. Without
    training rows every word is unknown. Columns of the same names are replaced.
    """
    ship_package()
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "language_model")
    texts = docs.where(training).select(F.coalesce(text_col, F.lit("")).alias("text"))
    (texts.mapInArrow(_count_words, "word bigint, ending int, n bigint").groupBy("word")
          .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{path}/words"))
    counts = spark.read.parquet(f"{path}/words")
    size = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v"),
                      F.sum(F.when(F.col("word") == END, F.col("n"))).alias("ends")).first()
    total, ends = size["n"] or 0, size["ends"] or 0
    vocabulary = build_vocabulary(counts)
    model = train(texts, vocabulary, ends, states, passes)

    context = spark.sparkContext
    compute = _score(context.broadcast(vocabulary), context.broadcast(model))
    (map_blocks(docs, text_col, SCORED, compute).drop(text_col)
        .withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")
    rare = (scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.*")
                  .join(counts.select("word", F.col("n").alias("c")), "word", "left")
                  .groupBy("_row").agg(
                      F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("_logs"),
                      F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("_found")))
    logs = F.coalesce("_logs", F.lit(0.0))
    one = float(np.log10(total + 0.5 * (size["v"] + 1)))
    end = float(np.log10(ends + 0.5))
    return (scored.join(rare, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_found", F.lit(0)) + int(ends > 0),
        "train_tokens": F.lit(total).cast("bigint"),
        "base_score": F.col("held_logs") + logs + end - F.col("n_tokens") * one,
        "score": F.col("sequence_score") + logs})
        .drop("_row", "_logs", "_found", "held_logs", "sequence_score", "rare"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fold in five is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, fold_of("doc_id") != 1)
    return scored.select("doc_id", (fold_of("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
