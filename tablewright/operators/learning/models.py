"""Single-task models, fitted on Spark and bundled with the feature encoding they were trained on."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    concat,
    get,
    greatest,
    lit,
    log,
)

from tablewright.functions import scoring
from tablewright.functions.core import column
from tablewright.functions.derive import flag
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.learning.features import PACKED_COL, FeatureSpace
from tablewright.operators.learning.forests import (
    FEATURE_SUBSET_FRACTION,
    MAX_BINS,
    MAX_DEPTH,
    NUM_TREES,
    Binning,
    Forest,
)
from tablewright.operators.learning.kernels import map_rows
from tablewright.operators.learning.targets import UNSEEN_CLASS_SCORE, Target, Task
from tablewright.session import create_local_df, materialize, repartition_small_scan
from tablewright.sources.outputs import escape_glob, read_record, write_record

logger = logging.getLogger(__name__)

MODEL_INPUT_COL = "model_input"
MAX_ITERATIONS = 100
LOSS_TOLERANCE = 1e-3

# Up to this many features, the normal equations give the same least-squares fit at a lower cost.
_MAX_DIRECT_SOLVER_FEATURES = 512

# MLlib's random forests cache one value per feature and per tree for each row. Above this total, caching is not worth it.
MAX_CACHED_CELLS = 1 << 25


def _probabilities_to_logits(probabilities: Column, target: Target) -> Column:
    log_probs = [
        log(get(probabilities, class_index))
        for class_index in range(len(target.classes))
    ]
    scores = [greatest(log_prob, lit(UNSEEN_CLASS_SCORE)) for log_prob in log_probs]
    return (
        array(scores[1] - scores[0]) if target.task_type == "binary" else array(*scores)
    )


@dataclass(frozen=True)
class TaskModel(ABC):
    """Base class for single-task models. ``convergence`` records the fit's ``iterations`` and whether it ``converged``."""

    space: FeatureSpace
    target: Target
    convergence: dict[str, int | bool] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def _with_outputs(self, df: DataFrame) -> DataFrame:
        """Add ``outputs``: a logit, a regression estimate, or one score per target class."""

    @abstractmethod
    def _strengths(self) -> dict[str, float]:
        """Return the unnormalized feature importance of each source column."""

    @abstractmethod
    def _save_parameters(self, folder: str) -> dict:
        """Write any parameters that need separate files, and return the fields for the model's metadata record."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the raw ``outputs``, ``predicted`` and, for a binary task, ``probability``. Supports streaming input."""
        scored_df = self._with_outputs(df)
        outputs = col("outputs")
        if self.target.task_type == "regression":
            return scored_df.withColumn("predicted", outputs[0])
        if self.target.task_type == "categorical":
            return scored_df.withColumn(
                "predicted", self.target.decoded(scoring.argmax(outputs))
            )
        scored_df = scored_df.withColumn("probability", scoring.sigmoid(outputs[0]))
        return scored_df.withColumn("predicted", flag(col("probability") > 0.5))

    def with_truth(self, df: DataFrame) -> DataFrame:
        """Add ``task_type`` and ``y_true``, which the metric operators require alongside ``outputs``."""
        return df.withColumns(
            {"task_type": lit(self.target.task_type), "y_true": self.target.encoded()}
        )

    def column_importances(self) -> dict[str, float]:
        """Return the normalized feature importance of each source column, combining its one-hot indicators."""
        importances = self._strengths()
        total = sum(importances.values())
        return {
            name: float(importance / total) if total else 0.0
            for name, importance in importances.items()
        }

    def save(self, spark: SparkSession, folder: str, **context: Any) -> None:
        """Save the model and its encoding to a new folder, along with any ``context``, such as column metadata."""
        self.space.save(f"{folder}/space")
        record = {"target": asdict(self.target), "convergence": self.convergence}
        write_record(spark, folder, context | record | self._save_parameters(folder))


@dataclass(frozen=True)
class LinearModel(TaskModel):
    """A linear model that scores without MLlib. ``weights`` and ``intercepts`` have one entry per output score."""

    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def of(cls, space: FeatureSpace, target: Target, fitted: Model) -> "LinearModel":
        if target.task_type == "regression":
            return cls(
                space,
                target,
                [fitted.coefficients.toArray().tolist()],
                [fitted.intercept],
            )
        # MLlib returns an infinite intercept when the training data has only one class.
        inf_replacements = {"posinf": -UNSEEN_CLASS_SCORE, "neginf": UNSEEN_CLASS_SCORE}
        intercepts = np.nan_to_num(fitted.interceptVector.toArray(), **inf_replacements)
        return cls(
            space,
            target,
            fitted.coefficientMatrix.toArray().tolist(),
            intercepts.tolist(),
        )

    def _with_outputs(self, df: DataFrame) -> DataFrame:
        scored_df = self.space.with_linear_scores(
            df, "outputs", np.transpose(self.weights), np.array(self.intercepts)
        )
        num_unseen = (
            len(self.target.classes) - len(self.weights)
            if self.target.task_type == "categorical"
            else 0
        )
        if num_unseen <= 0:
            return scored_df
        padding = array_repeat(array_max("outputs") + UNSEEN_CLASS_SCORE, num_unseen)
        return scored_df.withColumn("outputs", concat("outputs", padding))

    def _strengths(self) -> dict[str, float]:
        """Return the standard deviation of each column's contribution to the scores."""
        weights = np.array(self.weights)
        spans = self.space.spans
        means = self.space.means
        importances = {
            feature.name: np.linalg.norm(weights[:, spans[feature.name]])
            for feature in self.space.numeric
        }
        for feature in self.space.categorical:
            coefs = weights[:, spans[feature.name]]
            frequencies = means[spans[feature.name]]
            importances[feature.name] = math.sqrt(
                max((coefs**2 @ frequencies - (coefs @ frequencies) ** 2).sum(), 0)
            )
        return importances

    def _save_parameters(self, folder: str) -> dict:
        return {"weights": self.weights, "intercepts": self.intercepts}


@dataclass(frozen=True)
class NonlinearModel(TaskModel):
    """A model that delegates scoring to a fitted MLlib model."""

    fitted: Model

    @classmethod
    def of(cls, space: FeatureSpace, target: Target, fitted: Model) -> "NonlinearModel":
        if getattr(fitted, "hasSummary", False):
            # The training summary references the SparkSession, which can't always be serialized to executors.
            fitted._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
        fitted.setPredictionCol("_prediction")
        if target.task_type != "regression":
            fitted.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(
                "_prediction"
            )
        return cls(space, target, fitted)

    def _with_outputs(self, df: DataFrame) -> DataFrame:
        predictions_df = self.fitted.transform(
            self.space.with_sparse_input(df.drop(MODEL_INPUT_COL), MODEL_INPUT_COL)
        )
        outputs = array("_prediction")
        if self.target.task_type != "regression":
            predictions_df = predictions_df.withColumn(
                "_prediction", vector_to_array("_prediction")
            )
            outputs = _probabilities_to_logits(col("_prediction"), self.target)
        return predictions_df.withColumn("outputs", outputs).drop(
            MODEL_INPUT_COL, "_prediction"
        )

    def _strengths(self) -> dict[str, float]:
        """Return each column's impurity decrease (random forest) or first-layer weight magnitude (neural network)."""
        if hasattr(self.fitted, "featureImportances"):
            importances = self.fitted.featureImportances.toArray()
        else:
            input_size, hidden_size, *_ = self.fitted.getLayers()
            first_layer = self.fitted.weights.toArray()[
                : input_size * hidden_size
            ].reshape(input_size, hidden_size)
            _, scale = self.space.standardizer()
            importances = np.divide(
                np.linalg.norm(first_layer, axis=1),
                scale,
                out=np.zeros(input_size),
                where=scale > 0,
            )
        return {
            name: importances[span].sum() for name, span in self.space.spans.items()
        }

    def _save_parameters(self, folder: str) -> dict:
        PipelineModel([self.fitted]).save(f"{folder}/estimator")
        return {}


@dataclass(frozen=True)
class ForestModel(TaskModel):
    """A random forest that uses packed feature rows for both training and scoring."""

    forest: Forest

    def _with_outputs(self, df: DataFrame) -> DataFrame:
        mean_predictions = map_rows(self.forest.predict, col(PACKED_COL))
        scored_df = (
            self.space.with_packed(df)
            .withColumn("outputs", mean_predictions)
            .drop(PACKED_COL)
        )
        if self.target.task_type == "regression":
            return scored_df
        return scored_df.withColumn(
            "outputs", _probabilities_to_logits(col("outputs"), self.target)
        )

    def _strengths(self) -> dict[str, float]:
        importances = self.forest.importances()
        return {
            name: importances[span].sum() for name, span in self.space.spans.items()
        }

    def _save_parameters(self, folder: str) -> dict:
        tree_arrays = [
            values.tolist()
            for values in (self.forest.splits, self.forest.gains, self.forest.leaves)
        ]
        tree_rows = [
            (tree_id, *tree)
            for tree_id, tree in enumerate(zip(*tree_arrays, strict=True))
        ]
        schema = "tree int, splits array<long>, gains array<double>, leaves array<array<double>>"
        create_local_df(self.space.codes.sparkSession, tree_rows, schema).coalesce(
            1
        ).write.parquet(f"{folder}/trees")
        return {"binning": asdict(self.forest.binning)}


@dataclass(frozen=True)
class Trainer:
    """Training settings for a model ``family``: ``linear``, ``forest`` or, for classification only, ``neural``.

    An iterative fit stops once the loss changes by less than ``loss_tolerance``, or after ``max_iterations``.
    """

    family: str = "linear"
    max_iterations: int = MAX_ITERATIONS
    loss_tolerance: float = LOSS_TOLERANCE

    def takes_packed_rows(self, space: FeatureSpace) -> bool:
        """Return whether this is a random forest too large for MLlib's cache.

        If so, a forest with the same hyperparameters is trained on packed rows instead of feature vectors.
        """
        return (
            self.family == "forest"
            and space.row_count * (space.width + NUM_TREES) > MAX_CACHED_CELLS
        )

    def estimator(self, space: FeatureSpace, target: Target) -> Estimator:
        is_regression = target.task_type == "regression"
        stopping_params = {"maxIter": self.max_iterations, "tol": self.loss_tolerance}
        if self.family == "linear" and is_regression:
            solver = (
                "normal" if space.width <= _MAX_DIRECT_SOLVER_FEATURES else "l-bfgs"
            )
            return LinearRegression(regParam=1e-6, solver=solver, **stopping_params)
        if self.family == "linear":
            logistic_family = (
                "binomial" if target.task_type == "binary" else "multinomial"
            )
            return LogisticRegression(
                family=logistic_family, regParam=1e-3, **stopping_params
            )
        if self.family == "forest":
            forest_cls = (
                RandomForestRegressor if is_regression else RandomForestClassifier
            )
            forest_params = {
                "numTrees": NUM_TREES,
                "maxDepth": MAX_DEPTH,
                "maxBins": MAX_BINS,
            }
            return forest_cls(
                featureSubsetStrategy=str(FEATURE_SUBSET_FRACTION),
                seed=DEFAULT_SEED,
                **forest_params,
            )
        if self.family == "neural" and not is_regression:
            layers = [space.width, 64, max(len(target.train_classes), 2)]
            return MultilayerPerceptronClassifier(
                layers=layers, seed=DEFAULT_SEED, **stopping_params
            )
        raise ValueError(f"No {self.family!r} model for a {target.task_type} task")

    def convergence(self, fitted: Model) -> dict[str, int | bool]:
        iterations = (
            0
            if self.family == "forest"
            else fitted._java_obj.summary().totalIterations()
        )
        return {"iterations": iterations, "converged": iterations < self.max_iterations}


def encode_examples(
    rows: DataFrame, space: FeatureSpace, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``MODEL_INPUT_COL``, materialized because fitting scans them several times."""
    selected_df = rows.select(*map(column, dict.fromkeys([*keep, *space.columns])))
    encoded_df = space.with_sparse_input(
        repartition_small_scan(selected_df, space.row_count), MODEL_INPUT_COL
    )
    return materialize(encoded_df.select(*map(column, keep), MODEL_INPUT_COL))


def fit_model(
    train: DataFrame,
    space: FeatureSpace,
    target: Target,
    trainer: Trainer = Trainer(),
    weight: str | None = None,
) -> TaskModel:
    """Fit a model on every labelled row of ``train``, including rows with null features or unseen categories.

    Rows that already have a feature vector in ``MODEL_INPUT_COL`` are not re-encoded, unless the task hides columns.
    """
    space = space.without(target.task.hidden)
    estimator = trainer.estimator(space, target)
    target.warn_of_class_problems()
    if target.task_type != "regression" and len(target.train_classes) == 1:
        is_all_negative = target.task_type == "binary" and target.train_classes == ["0"]
        intercept = UNSEEN_CLASS_SCORE if is_all_negative else -UNSEEN_CLASS_SCORE
        return LinearModel(space, target, [[0.0] * space.width], [intercept])
    if not target.rows("train") or not space.width:
        logger.warning(
            "%s has no features or no labelled training rows, so all its outputs are 0",
            target.name,
        )
        return LinearModel(space, target, [[0.0] * space.width], [0.0])
    if weight:
        estimator.setWeightCol(weight)
    examples = train.filter(target.task.label().isNotNull()).withColumn(
        "_label", target.encoded()
    )
    if MODEL_INPUT_COL not in train.columns or target.task.hidden:
        if trainer.takes_packed_rows(replace(space, row_count=target.rows("train"))):
            num_classes = (
                0 if target.task_type == "regression" else len(target.train_classes)
            )
            forest = Forest.fit(examples, space, "_label", num_classes, weight)
            return ForestModel(
                space, target, forest, convergence={"iterations": 0, "converged": True}
            )
        examples = encode_examples(
            examples, space, ["_label", weight] if weight else ["_label"]
        )
    fitted = (
        estimator.setFeaturesCol(MODEL_INPUT_COL).setLabelCol("_label").fit(examples)
    )
    convergence = trainer.convergence(fitted)
    if not convergence["converged"]:
        logger.warning(
            "%s has not converged after %d iterations",
            target.name,
            trainer.max_iterations,
        )
    model = (LinearModel if trainer.family == "linear" else NonlinearModel).of(
        space, target, fitted
    )
    return replace(model, convergence=convergence)


def load_model(spark: SparkSession, folder: str) -> TaskModel:
    record = read_record(spark, folder)
    space = FeatureSpace.load(spark, f"{folder}/space")
    target = Target(Task(**record["target"]["task"]), record["target"]["counts"])
    if "weights" in record:
        return LinearModel(
            space,
            target,
            record["weights"],
            record["intercepts"],
            convergence=record["convergence"],
        )
    if "binning" in record:
        _, *tree_arrays = zip(
            *sorted(spark.read.parquet(escape_glob(f"{folder}/trees")).collect()),
            strict=True,
        )
        forest = Forest(Binning(**record["binning"]), *map(np.array, tree_arrays))
        return ForestModel(space, target, forest, convergence=record["convergence"])
    (fitted,) = PipelineModel.load(f"{folder}/estimator").stages
    return NonlinearModel(space, target, fitted, convergence=record["convergence"])
