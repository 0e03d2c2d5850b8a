"""Shared steps for the training jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.operators.learning import metrics
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import TaskModel, Trainer, fit_model
from tablewright.operators.learning.splits import with_ordered_subset
from tablewright.operators.learning.targets import Target, Task, fit_targets
from tablewright.plans import census
from tablewright.session import run_concurrently


def split_and_fit(
    people: DataFrame,
    tasks: Sequence[Task],
    fractions: Sequence[float],
    used: Column | None = None,
) -> tuple[DataFrame, FeatureSpace, list[Target]]:
    """Split the rows matching ``used`` in key order and fit their targets. Fit the feature space on the full table."""

    def split_and_fit_targets() -> tuple[DataFrame, list[Target]]:
        df = with_ordered_subset(
            people if used is None else people.filter(used), census.KEY_COL, fractions
        )
        return df, fit_targets(df, tasks)

    (df, targets), feature_space = run_concurrently(
        people.sparkSession,
        split_and_fit_targets,
        lambda: census.fit_feature_space(people),
    )
    return df, feature_space, targets


def subset(df: DataFrame, name: str) -> DataFrame:
    return df.filter(col("subset") == name)


def compute_metrics_by_group(scored: DataFrame, group_col: str) -> dict[str, dict]:
    """Return the loss and either accuracy or RMSE for each subset or task."""
    rows = [
        row.asDict()
        for row in metrics.compute_loss_and_accuracy(
            metrics.score_rows(scored), [group_col]
        ).collect()
    ]
    return {
        row.pop(group_col): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    }


def prepare_income_training_data(
    people: DataFrame,
) -> tuple[DataFrame, FeatureSpace, Target]:
    """Return the income-labelled rows of the predefined train split, with their fitted feature space and target."""
    train_df = people.filter((col("split_name") == "train") & census.has_income_label())
    feature_space, (target,) = run_concurrently(
        people.sparkSession,
        lambda: census.fit_feature_space(train_df),
        lambda: fit_targets(train_df, [census.INCOME_TASK]),
    )
    return train_df, feature_space, target


def fit_income_model(people: DataFrame, trainer: Trainer = Trainer()) -> TaskModel:
    return fit_model(*prepare_income_training_data(people), trainer)
