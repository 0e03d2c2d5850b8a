"""Train a binary classifier under demographic parity constraints.

The constraints are enforced by reweighting, following Jiang and Nachum (2020): each sensitive group has a
multiplier that shifts weight between its positive and negative examples. The model is refitted, and
the multipliers are updated to reduce each group's remaining gap, until all gaps are within the tolerance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, log, sqrt, zeroifnull

from tablewright.functions.core import coalesce_unknown
from tablewright.functions.scoring import sigmoid
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import (
    TaskModel,
    Trainer,
    encode_examples,
    fit_model,
)
from tablewright.operators.learning.targets import Target
from tablewright.operators.quality.bias import compute_positive_rates
from tablewright.operators.relational.joins import (
    estimate_row_bytes,
    hint_join_strategy,
)
from tablewright.session import create_local_df, materialize

MAX_FITS = 30

# Decay the step size after this many fits so that the rates of small groups stop oscillating.
_UNDAMPED_STEPS = 5
_GROUP_COLS = ["attribute_name", "group_value"]


class ParityNotMetError(RuntimeError):
    """Raised when no fit keeps every group within its allowed gap."""


@dataclass(frozen=True)
class ParityFitResult:
    """The result of a parity-constrained fit.

    ``baseline`` is the unconstrained model. ``multipliers`` has one row per group, or none if the first fit met parity.
    """

    model: TaskModel
    baseline: TaskModel
    multipliers: DataFrame
    fits: int


def build_parity_report(
    model: TaskModel,
    df: DataFrame,
    attributes: Sequence[str],
    tolerance: float,
    strata_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's positive prediction rate, accuracy and allowed gap.

    The allowed gap is the tolerance plus one standard error, to avoid fitting noise in small groups.
    """
    is_correct = (col("predicted") == model.target.encoded()).cast("int")
    extra_aggs = {"accuracy": 100 * avg(is_correct)}
    rates = compute_positive_rates(
        model.predict(df), attributes, col("predicted") == 1, strata_cols, extra_aggs
    )
    overall_rate = col("overall_rate")
    return rates.withColumn(
        "allowed_gap",
        tolerance + sqrt(overall_rate * (1 - overall_rate) / col("row_count")),
    )


def _with_sample_weights(
    examples: DataFrame,
    target: Target,
    attributes: Sequence[str],
    multipliers: DataFrame,
) -> DataFrame:
    size_bytes = multipliers.agg(F.sum(estimate_row_bytes(multipliers))).first()[0] or 0
    weighted = examples.withColumn("_shift", lit(0.0))
    for name in attributes:
        lookup = (
            multipliers.filter(col("attribute_name") == name)
            .drop("attribute_name")
            .toDF("_group", "_own")
        )
        weighted = weighted.join(
            hint_join_strategy(lookup, size_bytes),
            coalesce_unknown(name) == col("_group"),
            "left",
        )
        weighted = weighted.withColumn(
            "_shift", col("_shift") + zeroifnull("_own")
        ).drop("_group", "_own")
    return weighted.withColumn(
        "_weight", 2 * sigmoid((2 * target.encoded() - 1) * col("_shift"))
    )


def _log_odds(rate_col: str) -> Column:
    row_count = col("row_count")
    return log((col(rate_col) * row_count + 1) / ((1 - col(rate_col)) * row_count + 1))


def fit_with_parity(
    train_df: DataFrame,
    space: FeatureSpace,
    target: Target,
    attributes: Sequence[str],
    tolerance: float = 0.02,
    max_fits: int = MAX_FITS,
    trainer: Trainer = Trainer(),
) -> ParityFitResult:
    """Refit until every group is within its allowed gap, or raise ``ParityNotMetError`` after ``max_fits`` fits."""
    examples = encode_examples(train_df, space, [*attributes, target.task.source])
    multipliers = create_local_df(
        train_df.sparkSession,
        [],
        "attribute_name string, group_value string, multiplier double",
    )
    baseline, max_violation = None, math.inf
    for fit_count in range(1, max_fits + 1):
        model = fit_model(
            _with_sample_weights(examples, target, attributes, multipliers),
            space,
            target,
            trainer,
            "_weight",
        )
        baseline = baseline or model
        report = materialize(
            build_parity_report(model, train_df, attributes, tolerance)
        )
        (max_violation,) = report.agg(
            zeroifnull(F.max(F.abs("rate_gap") - col("allowed_gap")))
        ).first()
        if max_violation <= 0:
            return ParityFitResult(model, baseline, multipliers, fit_count)
        log_odds_gap = greatest(
            least(_log_odds("positive_rate") - _log_odds("overall_rate"), lit(2.0)),
            lit(-2.0),
        )
        updated = (
            zeroifnull("multiplier")
            - min(1, _UNDAMPED_STEPS / fit_count) * log_odds_gap
        )
        multipliers = materialize(
            report.join(multipliers, _GROUP_COLS, "left").select(
                *_GROUP_COLS, updated.alias("multiplier")
            )
        )
    raise ParityNotMetError(
        f"After {max_fits} fits, one group is still {max_violation:.4f} beyond its allowance"
    )
