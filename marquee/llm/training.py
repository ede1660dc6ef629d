"""Labelled texts for fitting small models on the calling process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import TextBlock, blocks, fold_of


@dataclass
class LabelledTexts:
    """Sampled texts in blocks, their labels, and the share of label 1 among all usable rows."""

    blocks: list[TextBlock]
    labels: np.ndarray
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> LabelledTexts | None:
    """Collect about ``per_label`` texts of each label, 0 and 1; None if either is missing.

    Rows of fold 0 are left out, so that they can test the model. Rows are
    chosen by a hash of their id, which gives the same sample on every run.
    NULL ids, labels and texts are skipped; a repeated id counts once.
    """
    usable = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                    .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)
                           & (fold_of("id") != 0)).dropDuplicates(["id"]))
    counts = dict(usable.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    turn = F.pmod(F.xxhash64("id"), F.when(F.col("label") == 1, counts[1]).otherwise(counts[0]))
    chosen = usable.where(turn < per_label)
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .where(F.col("text").isNotNull()).join(F.broadcast(chosen), "id")
                 .dropDuplicates(["id"]).orderBy("id").select("text", "label").toArrow())
    truth = found.column("label").to_numpy().astype(np.float64)
    if not 0 < truth.sum() < len(truth):
        return None
    texts = [block for chunk in found.column("text").chunks for _, _, block in blocks(chunk)]
    return LabelledTexts(texts, truth, counts[1] / sum(counts.values()))


class Adam:
    """Gradient steps scaled by running averages, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (self.rate * m / (1 - 0.9 ** self.steps)
                  / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
