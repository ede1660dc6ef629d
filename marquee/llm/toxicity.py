"""Score toxicity by subword embeddings averaged into a linear softmax.

Every word, with a space on either side, gives its byte n-grams. Each n-gram
has an embedding; a passage of a few words is the average of its n-grams'
embeddings, and a linear softmax turns that into log-odds. A text follows its
most toxic passages, so that one insult is not lost in a long text. Embeddings
and softmax are fitted together. A misspelt or inflected insult shares most
n-grams with known ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import SPACES, TextBlock, byte_codes, fold_of, map_blocks, mix
from marquee.llm.training import Adam, LabelledTexts, labelled_sample, sigmoid
from marquee.sources.files import read_table

SIZES = (4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Words of a passage.
PASSAGE = 4
#: How much a text follows its most toxic passages: 0 gives their mean, more comes near their maximum.
SHARPNESS = 8
#: An n-gram counts if it is in one of so many texts at least.
TEXTS_PER_COMMON = 375


@dataclass
class SubwordModel:
    """``slopes[b]``: what n-gram bucket ``b`` adds to a passage's log-odds when averaged."""

    slopes: np.ndarray
    bias: float


def subwords(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passage and bucket of every n-gram of a block, and the bounds of each text's passages."""
    size = np.diff(block.offsets)
    padded = np.full(len(block.data) + len(size) + 1, 0x20, np.uint8)
    padded[np.arange(len(block.data)) + np.repeat(np.arange(len(size)), size) + 1] = block.data
    space = SPACES[padded]
    begins = np.append(False, space[:-1] & ~space[1:])
    words = np.concatenate([[0], np.cumsum(begins)])[block.offsets + np.arange(len(size) + 1)]
    bounds = np.concatenate([[0], np.cumsum(-(-np.diff(words) // PASSAGE))])
    owner = np.repeat(np.arange(len(size)), np.diff(words))
    passage = bounds[owner] + (np.arange(len(owner)) - words[owner]) // PASSAGE
    word = np.cumsum(begins) - 1
    codes = byte_codes(lower=True)
    codes[SPACES] = codes[0x20]
    codes, spaces = codes[padded], np.concatenate([[0], np.cumsum(space)])
    passages, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in SIZES:
        last = max(len(padded) - n + 1, 0)
        first = np.flatnonzero(spaces[n - 1:n - 1 + last] == spaces[1:last + 1])
        total = np.zeros(len(first), np.uint64)
        for j in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[first + j]
        passages.append(passage[word[first + 1]])
        buckets.append((mix(total) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(passages), np.concatenate(buckets), bounds


def pool(odds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of each text from those of its passages, and the share each passage has in them."""
    count, pooled = np.diff(bounds), np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(count)
    if not len(filled):
        return pooled, np.zeros(0)
    first, count = bounds[filled], count[filled]
    top = np.maximum.reduceat(odds, first)
    share = np.exp(SHARPNESS * (odds - np.repeat(top, count)))
    total = np.add.reduceat(share, first)
    pooled[filled] = top + np.log(total / count) / SHARPNESS
    return pooled, share / np.repeat(total, count)


def fit_subword_model(sample: LabelledTexts | None, steps: int = 60, rate: float = 0.02,
                      decay: float = 0.006, seed: int = 7) -> SubwordModel:
    """Fit embeddings and softmax together by gradient steps over the whole sample.

    Both labels weigh the same, so a rare toxic text still reaches one half.
    N-grams that are in less than one of ``TEXTS_PER_COMMON`` texts count for
    nothing. Without a sample every text scores one half.
    """
    if sample is None:
        return SubwordModel(np.zeros(BUCKETS), 0.0)
    texts, counts = np.zeros(BUCKETS, np.int64), [np.zeros(1, np.int64)]
    for block in sample.blocks:
        own, found, bounds = subwords(block)
        owner = np.repeat(np.arange(len(block)), np.diff(bounds))
        texts += np.bincount(np.unique(owner[own] * BUCKETS + found) % BUCKETS, minlength=BUCKETS)
        counts.append(np.diff(bounds))
    common = np.flatnonzero(texts >= len(sample.labels) / TEXTS_PER_COMMON)
    number = np.full(BUCKETS, -1, np.int32)
    number[common] = np.arange(len(common))
    # The n-grams are cut out a second time, so that only the common ones are ever held.
    passages, buckets, weights, first = [], [], [], 0
    for block in sample.blocks:
        own, found, bounds = subwords(block)
        size = np.bincount(own, minlength=bounds[-1])
        known = number[found] >= 0
        pair, count = np.unique(own[known] * BUCKETS + found[known], return_counts=True)
        own, found = pair // BUCKETS, pair % BUCKETS
        passages.append((own + first).astype(np.int32))
        buckets.append(number[found])
        weights.append((PASSAGE * count / size[own]).astype(np.float32))
        first += bounds[-1]
    bounds, parts = np.cumsum(np.concatenate(counts)), []
    for pieces in (passages, buckets, weights):
        parts.append(np.concatenate(pieces))
        pieces.clear()
    passage, bucket, weight = parts

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.001, (len(common), DIMENSIONS))
    softmax, bias = random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(1)
    adam, ones = Adam([embeddings, softmax, bias], rate), sample.labels.mean()
    balance = np.where(sample.labels == 1, 0.5 / ones, 0.5 / (1 - ones)) / len(sample.labels)
    for _ in range(steps):
        direction = softmax[:, 1] - softmax[:, 0]
        odds, share = pool(np.bincount(passage, weight * (embeddings @ direction)[bucket], first), bounds)
        error = (sigmoid(odds + bias[0]) - sample.labels) * balance
        blame = np.repeat(error, np.diff(bounds)) * share
        pull = np.bincount(bucket, weight * blame[passage], len(common))
        turn = embeddings.T @ pull
        adam.step([np.outer(pull, direction) + decay * embeddings, np.stack([-turn, turn], axis=1),
                   np.array([error.sum()])])
    slopes = np.zeros(BUCKETS)
    slopes[common] = PASSAGE * (embeddings @ (softmax[:, 1] - softmax[:, 0]))
    return SubwordModel(slopes, float(bias[0]))


def score_texts(block: TextBlock, model: SubwordModel) -> np.ndarray:
    """The probability of label 1 for each text."""
    passage, bucket, bounds = subwords(block)
    total = np.bincount(passage, model.slopes[bucket], bounds[-1])
    odds, _ = pool(total / np.maximum(np.bincount(passage, minlength=bounds[-1]), 1), bounds)
    return sigmoid(odds + model.bias)


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                   per_label: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    The model is fitted on about ``per_label`` texts of each label from
    ``labelled`` that are outside fold 0, then scores every whole text.
    NULL and empty texts get the score of the model's bias alone. A column
    named ``score`` is replaced.
    """
    model = fit_subword_model(labelled_sample(labelled, labels, label_col, per_label,
                                              id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(score_texts(block, shared.value))]

    return map_blocks(docs, text_col, "score double", compute)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of every document; fold 0 is held out from fitting."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
