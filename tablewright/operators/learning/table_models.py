"""End-to-end tabular models that predict from columns of any semantic type and persist as a single artifact."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when

from tablewright.functions import scoring
from tablewright.functions.core import column
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import (
    TaskModel,
    Trainer,
    encode_examples,
    fit_model,
    load_model,
)
from tablewright.operators.learning.semantic import SemanticEncoding
from tablewright.operators.learning.targets import Target, Task, fit_targets
from tablewright.session import run_concurrently
from tablewright.sources.outputs import read_record

SCHEMA_VERSION = "1.0"


@dataclass(frozen=True)
class TableModel:
    """A fitted model with its feature ``encoding`` and the metadata of its input ``columns``."""

    encoding: SemanticEncoding
    model: TaskModel
    columns: dict[str, dict[str, Any]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TableModel":
        """Load any saved model. Models saved without a semantic encoding use their input columns unchanged."""
        record = read_record(spark, folder)
        encoding = (
            SemanticEncoding(**record["encoding"])
            if "encoding" in record
            else SemanticEncoding({}, {})
        )
        return cls(encoding, load_model(spark, folder), record.get("columns", {}))

    def save(
        self,
        spark: SparkSession,
        folder: str,
        schema_version: str = SCHEMA_VERSION,
        **context: Any,
    ) -> None:
        metadata = {
            "encoding": asdict(self.encoding),
            "columns": self.columns,
            "schema_version": schema_version,
        }
        self.model.save(spark, folder, **metadata, **context)

    @property
    def target(self) -> Target:
        return self.model.target

    @property
    def features(self) -> list[str]:
        """The input columns required for scoring."""
        return list(self.encoding.stypes) or self.model.space.columns

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``TaskModel.predict`` columns without refitting. ``predicted`` is null if training had no labels.

        Features are matched by name, and other columns pass through. Raises ValueError listing any missing features.
        """
        if missing_cols := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"The model of {self.target.name} needs the absent columns {missing_cols}"
            )
        features_df, numeric_cols, categorical_cols = self.encoding.expand(df)
        scored_df = self.model.predict(features_df).drop(
            *numeric_cols, *categorical_cols
        )
        return scored_df.withColumn(
            "predicted", when(lit(self.target.rows("train") > 0), F.col("predicted"))
        )

    def probabilities(self, classes: Sequence[str]) -> Column:
        """Return the probabilities of ``classes``, in order, from ``predict`` output; 0 if unseen in training."""
        if self.target.task_type == "binary":
            probs = array(1 - F.col("probability"), "probability")
        else:
            probs = scoring.softmax(F.col("outputs"))
        class_indices = {
            name: self.target.classes.index(name) for name in self.target.train_classes
        }
        return array(
            *[
                probs[class_indices[name]] if name in class_indices else lit(0.0)
                for name in classes
            ]
        )

    def compare(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return each row's label and prediction, as classes or values, with the columns the metric operators need."""
        is_regression = lit(self.target.task_type == "regression")
        cols = {"label": self.target.task.label(), "predicted": F.col("predicted")}
        return self.model.with_truth(self.predict(df)).select(
            *map(column, passthrough_cols),
            lit(self.target.name).alias("task_name"),
            *[
                when(~is_regression, col.cast("string")).alias(f"{name}_class")
                for name, col in cols.items()
            ],
            *[
                when(is_regression, col.try_cast("double")).alias(f"{name}_value")
                for name, col in cols.items()
            ],
            "task_type",
            "y_true",
            "outputs",
        )


def fit_table_models(
    df: DataFrame,
    stypes: Mapping[str, str],
    tasks: Sequence[Task],
    trainer: Trainer = Trainer(),
) -> list[TableModel]:
    """Fit one model per task on the columns in ``stypes``, excluding the task's ``hidden`` columns.

    A shared encoding is fitted on the train ``subset`` (all rows if that column is missing) and covers every category,
    label and word in it. The models are then fitted concurrently. Raises ValueError for an unknown semantic type.
    """

    def filter_train(input_df: DataFrame) -> DataFrame:
        return (
            input_df.filter(F.col("subset") == "train")
            if "subset" in input_df.columns
            else input_df
        )

    spark = df.sparkSession
    encoding = SemanticEncoding.fit(filter_train(df), stypes)
    train_df, numeric_cols, categorical_cols = encoding.expand(filter_train(df))
    space, targets = run_concurrently(
        spark,
        lambda: FeatureSpace.fit(train_df, numeric_cols, categorical_cols),
        lambda: fit_targets(df, tasks),
    )
    unrestricted_label_cols = list(
        dict.fromkeys(task.source for task in tasks if not task.hidden)
    )
    reuse_vectors = (
        unrestricted_label_cols and space.width and not trainer.takes_packed_rows(space)
    )
    encoded_df = (
        encode_examples(train_df, space, unrestricted_label_cols)
        if reuse_vectors
        else train_df
    )

    def fit(target: Target) -> TableModel:
        task_encoding = encoding.without(target.task.hidden)
        hidden = [
            c
            for c in space.columns
            if train_df.schema[c].metadata["source_column"] not in task_encoding.stypes
        ]
        examples_df = train_df if target.task.hidden else encoded_df
        model = fit_model(
            examples_df,
            space,
            replace(target, task=replace(target.task, hidden=hidden)),
            trainer,
        )
        metadata = {
            name: df.schema[name].metadata | {"stype": stype}
            for name, stype in task_encoding.stypes.items()
        }
        return TableModel(task_encoding, model, metadata)

    return run_concurrently(spark, *[partial(fit, target) for target in targets])
