"""Score text quality from random-indexing word vectors and a small neural network.

Every word, in lower case, owns a random index vector. Its word vector is that
plus the average index vector of the words next to it in the fitted texts; a
word that is not in them has its index vector alone. Words also have a form:
runs of capitals, small letters and digits shrink to one character, and a word
that repeats the one before it has a form of its own. Forms get vectors in the
same way. A text is the average of its words' and of their forms' vectors,
which a two-layer network turns into a probability. A temperature fitted on texts kept aside calibrates it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import TextBlock, fold_of, map_blocks, member, mix
from marquee.llm.training import Adam, LabelledTexts, labelled_sample, sigmoid
from marquee.sources.files import read_table

FORMS = 4096
DIMENSIONS = 96
HIDDEN = 24
#: Word vectors that are added up at a time.
STEP = 1 << 16


@dataclass
class QualityModel:
    """Vectors of words and forms, the network's weights, and the temperature and prior of its output.

    ``words`` are the ordered hashes of the fitted words, ``contexts`` the average index vectors
    around them. Features are shifted by ``centre`` and divided by ``spread``.
    """

    words: np.ndarray
    contexts: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    shift: float


def word_forms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The form of every word, and the bounds of each text's words."""
    shapes = np.arange(256, dtype=np.uint8)
    shapes[0x30:0x3A], shapes[0x41:0x5B], shapes[0x61:0x7B] = ord("0"), ord("A"), ord("a")
    shapes[0x80:] = ord("a")
    shapes = shapes[block.data]
    keep = np.ones(len(shapes), bool)
    keep[1:] = shapes[1:] != shapes[:-1]
    starts = block.offsets[:-1][block.offsets[:-1] < len(shapes)]
    keep[starts] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[block.offsets]
    words = TextBlock(shapes[keep], offsets).words()
    forms = 1 + (words.hash % np.uint64(FORMS - 1)).astype(np.int64)
    exact, text = block.words(), words.text_of()
    forms[1:][(exact.hash[1:] == exact.hash[:-1]) & (text[1:] == text[:-1])] = 0
    return forms, words.bounds


def index_vectors(words: np.ndarray) -> np.ndarray:
    """The random index vector of each word, of ones and minus ones drawn from its hash."""
    bits = np.stack([mix(words), mix(~words)], axis=1).view(np.uint8)[:, :DIMENSIONS // 8]
    return 2 * np.unpackbits(bits, axis=1).astype(np.int8) - 1


def add_vectors(total: np.ndarray, owner: np.ndarray, item: np.ndarray, vectors: np.ndarray) -> None:
    """Add the vectors of each owner's items to its total; owners are in order."""
    for low in range(0, len(owner), STEP):
        part = owner[low:low + STEP]
        cut = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        total[part[cut]] += np.add.reduceat(vectors[item[low:low + STEP]].astype(np.float32), cut, axis=0)


def average_vectors(owner: np.ndarray, item: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """The average of the vectors of each owner's items; owners are in order."""
    total = np.zeros((n, vectors.shape[1]), np.float32)
    add_vectors(total, owner, item, vectors)
    return total / np.maximum(np.bincount(owner, minlength=n), 1).astype(np.float32)[:, None]


def neighbours(items: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every item that has one beside it in its text, in order, and that neighbour."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = np.flatnonzero(text[1:] == text[:-1])
    owner, beside = np.concatenate([items[left], items[left + 1]]), np.concatenate([items[left + 1], items[left]])
    order = np.argsort(owner, kind="stable")
    return owner[order], beside[order]


def word_contexts(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, and the average index vector of the words next to each.

    ``texts`` has the word hashes and bounds of each block, which are taken one after another.
    """
    words = np.unique(np.concatenate([np.unique(hashes) for hashes, _ in texts]))
    index, total, count = index_vectors(words), np.zeros((len(words), DIMENSIONS), np.float32), np.zeros(len(words), np.int64)
    for hashes, bounds in texts:
        owner, beside = neighbours(np.searchsorted(words, hashes).astype(np.int32), bounds)
        add_vectors(total, owner, beside, index)
        count += np.bincount(owner, minlength=len(words))
    total /= np.maximum(count, 1).astype(np.float32)[:, None]
    return words, total.astype(np.float16)


def pool_words(hashes: np.ndarray, bounds: np.ndarray, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The average word vector of each text."""
    used, item = np.unique(hashes, return_inverse=True)
    vectors = index_vectors(used).astype(np.float32)
    known, at = member(used, words)
    vectors[known] += contexts[at[known]]
    return average_vectors(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), item, vectors, len(bounds) - 1)


def pool(forms: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The average form vector of each text, and the logarithm of its number of words."""
    n, size = len(bounds) - 1, np.diff(bounds)
    used, column = np.unique(forms, return_inverse=True)
    cell = np.repeat(np.arange(n), size) * len(used) + column
    counts = np.bincount(cell, minlength=n * len(used)).reshape(n, len(used))
    mean = counts @ vectors[used] / np.maximum(size, 1)[:, None]
    return np.concatenate([mean, np.log1p(size)[:, None] / 5], axis=1)


def index_forms(texts: list[tuple[np.ndarray, np.ndarray]], random: np.random.Generator) -> np.ndarray:
    """Random-indexing vectors: a form's own index vector plus the average of its neighbours'."""
    index = random.choice([-1.0, 0.0, 0.0, 0.0, 1.0], (FORMS, DIMENSIONS))
    context, total = np.zeros((FORMS, DIMENSIONS)), np.zeros(FORMS)
    for forms, bounds in texts:
        owner, beside = neighbours(forms, bounds)
        pairs, count = np.unique(owner * FORMS + beside, return_counts=True)
        np.add.at(context, pairs // FORMS, index[pairs % FORMS] * count[:, None])
        total += np.bincount(owner, minlength=FORMS)
    return index + context / np.maximum(total, 1)[:, None]


def log_odds(features: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """The network's output before calibration."""
    first, first_bias, second, second_bias = layers
    return np.tanh(features @ first + first_bias) @ second + second_bias[0]


def fit_quality_model(sample: LabelledTexts | None, steps: int = 600, rate: float = 0.01,
                      seed: int = 7) -> QualityModel | None:
    """Build word vectors, fit the network on four fifths of the sample, calibrate on the rest."""
    if sample is None:
        return None
    random = np.random.default_rng(seed)
    forms = [word_forms(block) for block in sample.blocks]
    vectors = index_forms(forms, random)
    texts = [(found.hash, found.bounds) for found in (block.words(lower=True) for block in sample.blocks)]
    words, contexts = word_contexts(texts)
    features = np.concatenate([np.concatenate([pool_words(*text, words, contexts), pool(*form, vectors)], axis=1)
                               for text, form in zip(texts, forms)])
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    features = (features - centre) / spread
    labels, aside = sample.labels, random.random(len(sample.labels)) < 0.2
    layers = [random.normal(0, 0.1, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, 0.1, HIDDEN), np.zeros(1)]
    adam, x, y = Adam(layers, rate), features[~aside], labels[~aside]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    for _ in range(steps):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (sigmoid(hidden @ layers[2] + layers[3][0]) - y) * balance
        back = np.outer(error, layers[2]) * (1 - hidden * hidden)
        adam.step([x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2],
                   np.array([error.sum()])])
    raw = log_odds(features[aside], layers)
    truth = labels[aside]

    def loss(temperature: float) -> float:
        p = np.clip(sigmoid(raw / temperature), 1e-9, 1 - 1e-9)
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    temperature = min(np.geomspace(0.25, 8, 41), key=loss) if aside.any() else 1.0
    return QualityModel(words, contexts, vectors, centre, spread, layers, float(temperature),
                        float(np.log(sample.share / (1 - sample.share))))


def score_texts(block: TextBlock, model: QualityModel | None) -> np.ndarray:
    """The calibrated probability of label 1 for each text; one half without a model."""
    if model is None:
        return np.full(len(block), 0.5)
    words = block.words(lower=True)
    features = np.concatenate([pool_words(words.hash, words.bounds, model.words, model.contexts),
                               pool(*word_forms(block), model.vectors)], axis=1)
    odds = log_odds((features - model.centre) / model.spread, model.layers)
    return sigmoid(odds / model.temperature + model.shift)


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                  per_label: int = 3000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is of good quality.

    The model is fitted on about ``per_label`` texts of each label from
    ``labelled`` that are outside fold 0, then scores every whole text. NULL
    and empty texts are scored as texts without words. A column named
    ``score`` is replaced.
    """
    model = fit_quality_model(labelled_sample(labelled, labels, label_col, per_label,
                                              id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(score_texts(block, shared.value))]

    return map_blocks(docs, text_col, "score double", compute)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of every document; fold 0 is held out from fitting."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
