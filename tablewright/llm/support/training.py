"""Bounded training samples, and the optimiser shared by the small NumPy models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tablewright.operators.relational.joins import materialize_lookup


def sample_balanced_excerpts(
    df: DataFrame, text: Column, label: Column, rows: int, chars: int
) -> tuple[pa.Array, list]:
    """Sample at most ``rows`` distinct excerpts of at most ``chars`` characters, and return them with their labels.

    Sampling is stratified: each label gets an equal share, limited by its row count. Rows without a label or text
    are excluded. A hash of the text selects both the rows and the excerpt offset, so the sample does not depend on
    partitioning.
    """
    labelled = df.select(label.alias("label"), text.alias("text")).filter(
        isnotnull("label")
    )
    label_counts = materialize_lookup(labelled.groupBy("label").count())
    text_hash = shiftrightunsigned(xxhash64("text"), 11)
    start = 1 + text_hash % greatest(length("text") - chars + 1, lit(1))
    sample = (
        labelled.join(label_counts, "label")
        .withColumn("turn", text_hash / 2.0**53 * col("count"))
        .filter(
            (col("turn") < rows / max(label_counts.count(), 1)) & (col("text") != "")
        )
        .select(
            "turn", "label", substring("text", start.cast("int"), chars).alias("text")
        )
        .distinct()
        .orderBy("turn", "label", "text")
        .limit(rows)
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates named weight arrays in place."""

    def __init__(
        self, weights: dict[str, np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        step_size = (
            learning_rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
