"""Prediction tasks and the target classes observed in the data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, nullif, when

from tablewright.functions.core import (
    column,
    finite_or_null,
    unpivot_values,
    string_array_literal,
)
from tablewright.operators.learning.splits import SUBSETS

logger = logging.getLogger(__name__)

TASK_TYPES = ("binary", "regression", "categorical")

# Log-probability assigned to classes unseen in training, to keep the loss finite.
UNSEEN_CLASS_SCORE = -35.0


@dataclass(frozen=True)
class Task:
    """A prediction task. The label column defaults to the task name; binary labels must be 0 or 1.

    ``hidden`` lists feature columns to exclude from training, such as those that would leak the label.
    """

    name: str
    task_type: str
    column: str | None = None
    hidden: Sequence[str] = ()

    def __post_init__(self):
        if self.task_type not in TASK_TYPES:
            raise ValueError(
                f"Task {self.name!r} has type {self.task_type!r}, not one of {TASK_TYPES}"
            )

    @property
    def source(self) -> str:
        return self.column or self.name

    def label(self) -> Column:
        """Return the label as a string for categorical tasks and a number otherwise; null if missing or invalid."""
        raw_label = column(self.source)
        if self.task_type == "categorical":
            return raw_label.cast("string")
        number = raw_label.cast("double")
        return (
            when(number.isin(0, 1), number).cast("int")
            if self.task_type == "binary"
            else finite_or_null(number)
        )


@dataclass(frozen=True)
class Target:
    """A task with its row counts by label and subset. Regression labels are all counted under a single key."""

    task: Task
    counts: dict[str, dict[str, int]]

    @property
    def name(self) -> str:
        return self.task.name

    @property
    def task_type(self) -> str:
        return self.task.task_type

    @property
    def train_classes(self) -> list[str]:
        return sorted(
            label for label, counts in self.counts.items() if "train" in counts
        )

    @property
    def unseen_classes(self) -> dict[str, int]:
        """Row counts for the classes unseen in training."""
        return {
            label: sum(counts.values())
            for label, counts in sorted(self.counts.items())
            if "train" not in counts
        }

    @property
    def classes(self) -> list[str]:
        """Classes in index order: sorted training classes, followed by unseen classes."""
        return (
            ["0", "1"]
            if self.task_type == "binary"
            else [*self.train_classes, *self.unseen_classes]
        )

    @property
    def class_count(self) -> int | None:
        return None if self.task_type == "regression" else len(self.counts)

    def rows(self, subset: str | None = None) -> int:
        """Return the number of labelled rows in ``subset``, or in all subsets if it is None."""
        return sum(
            n
            for counts in self.counts.values()
            for name, n in counts.items()
            if subset in (None, name)
        )

    def encoded(self) -> Column:
        """Return the encoded label: the class index for categorical tasks, otherwise the value itself."""
        if self.task_type != "categorical":
            return self.task.label().cast("double")
        return (
            nullif(
                array_position(string_array_literal(self.classes), self.task.label()),
                lit(0),
            )
            - 1
        ).cast("double")

    def decoded(self, class_index: Column) -> Column:
        return get(string_array_literal(self.classes), class_index.cast("int"))

    def warn_of_class_problems(self) -> None:
        if self.task_type == "binary" and len(self.train_classes) != 2:
            logger.warning(
                "%s should have 2 classes in training, but has %s",
                self.name,
                self.train_classes,
            )
        if self.task_type != "regression" and self.unseen_classes:
            logger.warning(
                "%s has classes unseen in training (class: rows): %s",
                self.name,
                self.unseen_classes,
            )


def fit_targets(df: DataFrame, tasks: Sequence[Task]) -> list[Target]:
    """Count the labels of all tasks in a single scan. Without a ``subset`` column, all rows are training rows.

    Models score every class for each row, so the classes are collected and stored with the model.
    """
    labels = {
        task.name: (
            when(task.label().isNotNull(), "value")
            if task.task_type == "regression"
            else task.label()
        )
        for task in tasks
    }
    raw_subset = col("subset") if "subset" in df.columns else lit("train")
    subset = (
        when(raw_subset.isin(*SUBSETS), raw_subset).otherwise("other").alias("subset")
    )
    counts_df = (
        df.select(unpivot_values(labels, "task", "label"), subset)
        .dropna()
        .groupBy("task", "label", "subset")
        .count()
    )
    counts = {task.name: {} for task in tasks}
    for task_name, label, subset_name, row_count in counts_df.collect():
        counts[task_name].setdefault(label, {})[subset_name] = row_count
    return [Target(task, counts[task.name]) for task in tasks]
