"""Convert raw model outputs to probabilities, classes and losses, without overflow for large logits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    when,
    zip_with,
)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _shifted_exp(scores: Column) -> Column:
    max_scores = array_repeat(array_max(scores), size(scores))
    return zip_with(scores, max_scores, lambda score, max_score: exp(score - max_score))


def softmax(scores: Column) -> Column:
    exp_scores = _shifted_exp(scores)
    return zip_with(
        exp_scores,
        array_repeat(array_sum(exp_scores), size(scores)),
        lambda x, total: x / total,
    )


def binary_cross_entropy(logit: Column, label: Column) -> Column:
    return greatest(logit, lit(0.0)) - logit * label + log1p(exp(-F.abs(logit)))


def cross_entropy(scores: Column, label: Column) -> Column:
    """Return the log-sum-exp of the scores minus the score at index ``label``."""
    return (
        array_max(scores)
        - get(scores, label.try_cast("int"))
        + log(array_sum(_shifted_exp(scores)))
    )


def squared_error(estimate: Column, label: Column) -> Column:
    return (estimate - label) * (estimate - label)


def f1_score(true_positives: Column, errors: Column) -> Column:
    """Compute F1, where ``errors`` is false positives plus false negatives; 0 if there are no true positives."""
    return when(
        true_positives > 0, 2 * true_positives / (2 * true_positives + errors)
    ).otherwise(0.0)


def squared_distance(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, squared_error))
