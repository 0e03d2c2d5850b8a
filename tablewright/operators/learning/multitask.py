"""Multi-task learning: train tasks of mixed types together on a shared feature encoding.

MLlib fits one label at a time, scans the data dozens of times for each, and can neither resume training nor
monitor a validation set. Here all tasks share one scan, which aggregates each linear head's losses, gradient and
curvature. Each head then takes a Newton step. A few epochs are enough, and the result does not
depend on how the rows are partitioned.

Numeric features and the most frequent one-hot indicators are updated jointly. Any remaining indicators are updated
in a second scan per epoch, using a diagonal Hessian approximation. This bounds the work per row and keeps the size
of a scan's result linear in the number of features.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct

from tablewright.functions.core import column, typed_literal, evaluate_once
from tablewright.operators.learning.features import (
    PACKED_COL,
    FeatureSpace,
    sparse_product,
    unpack_features,
)
from tablewright.operators.learning.kernels import map_rows, sum_over_rows
from tablewright.operators.learning.models import (
    LinearModel,
    TaskModel,
    Trainer,
    encode_examples,
    fit_model,
)
from tablewright.operators.learning.targets import UNSEEN_CLASS_SCORE, Target
from tablewright.session import (
    run_concurrently,
    create_local_df,
    materialize,
    repartition_small_scan,
    union_all,
)

logger = logging.getLogger(__name__)

_MAX_JOINT_FEATURES = 128

# Rare indicators have few training rows, so their weights are regularized with a standard normal prior.
_RARE_RIDGE_PENALTY = 1.0

_HISTORY_SCHEMA = (
    "epoch_no int, task_name string, train_rows bigint, val_rows bigint, train_loss double, val_loss double, "
    "total_train_loss double, total_val_loss double"
)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Head:
    """The linear model for a single task.

    ``weights`` has one column per score and one row per feature, followed by the intercept row. Only the rows
    selected by the ``visible`` mask are trained.
    """

    target: Target
    weights: np.ndarray
    visible: np.ndarray

    @classmethod
    def untrained(cls, target: Target, space: FeatureSpace) -> "Head":
        num_scores = (
            max(len(target.train_classes), 1)
            if target.task_type == "categorical"
            else 1
        )
        visible = np.ones(space.width + 1, bool)
        for name, span in space.spans.items():
            visible[span] = name not in target.task.hidden
        return cls(target, np.zeros((space.width + 1, num_scores)), visible)

    @property
    def output_size(self) -> int:
        return (
            max(len(self.target.classes), 1)
            if self.target.task_type == "categorical"
            else 1
        )

    def outputs(self, scores: np.ndarray) -> np.ndarray:
        """Return a logit, a regression estimate, or per-class log-probabilities including classes unseen in training."""
        if self.target.task_type != "categorical":
            return scores
        unseen_scores = np.full(
            (len(scores), self.output_size - scores.shape[1]), UNSEEN_CLASS_SCORE
        )
        return np.hstack([_log_softmax(scores), unseen_scores])

    def loss_terms(
        self, scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's loss and its first and second derivatives with respect to each score."""
        if self.target.task_type == "regression":
            errors = scores - labels[:, None]
            return np.square(errors[:, 0]), 2 * errors, np.full_like(scores, 2.0)
        if self.target.task_type == "binary":
            softplus = np.logaddexp(0, scores)
            losses = softplus[:, 0] - scores[:, 0] * labels
            probs = np.exp(scores - softplus)
            y_true = labels[:, None]
        else:
            log_probs = self.outputs(scores)
            train_classes = np.arange(scores.shape[1])
            losses = -log_probs[np.arange(len(labels)), labels.astype(np.intp)]
            probs = np.exp(log_probs[:, train_classes])
            y_true = labels[:, None] == train_classes
        return losses, probs - y_true, probs * (1 - probs)


@dataclass(frozen=True)
class _JointBlock:
    """Weight ``rows`` that are updated jointly using their full Hessian. The last row is the intercept."""

    rows: np.ndarray

    def size(self, head: Head) -> int:
        return head.weights.shape[1] * len(self.rows) * (1 + len(self.rows))

    def design(self, numbers: np.ndarray, indicator_indices: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(numbers), len(self.rows)))
        is_numeric = self.rows < numbers.shape[1]
        dense[:, is_numeric], dense[:, -1] = numbers[:, self.rows[is_numeric]], 1
        dense[_find_active_indicators(self.rows, indicator_indices)] = 1
        return dense

    def sums(
        self, design: np.ndarray, gradients: np.ndarray, curvatures: np.ndarray
    ) -> list[np.ndarray]:
        weighted_designs = (
            design * sqrt_curvature[:, None] for sqrt_curvature in np.sqrt(curvatures).T
        )
        return [
            design.T @ gradients,
            *[matrix.T @ matrix for matrix in weighted_designs],
        ]

    def step(
        self,
        gradient: np.ndarray,
        curvature: np.ndarray,
        ridge: np.ndarray,
        trainable: np.ndarray,
    ) -> np.ndarray:
        hessians = curvature.reshape(-1, len(self.rows), len(self.rows)) + np.diag(
            ridge
        )
        return np.linalg.solve(
            hessians[:, trainable][:, :, trainable], gradient[trainable].T[:, :, None]
        )[:, :, 0].T


@dataclass(frozen=True)
class _RareBlock:
    """Weight ``rows`` that are updated independently using a diagonal Hessian approximation.

    Each example's curvature is scaled by its number of active indicators in this block to prevent overshooting.
    """

    rows: np.ndarray

    def size(self, head: Head) -> int:
        return 2 * head.weights.shape[1] * len(self.rows)

    def design(
        self, numbers: np.ndarray, indicator_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _find_active_indicators(self.rows, indicator_indices)

    def sums(
        self, design: tuple, gradients: np.ndarray, curvatures: np.ndarray
    ) -> list[np.ndarray]:
        (example_indices, block_indices), totals = design, np.zeros(
            (2, len(self.rows), gradients.shape[1])
        )
        np.add.at(totals[0], block_indices, gradients[example_indices])
        np.add.at(
            totals[1],
            block_indices,
            curvatures[example_indices]
            * np.bincount(example_indices)[example_indices, None],
        )
        return [totals]

    def step(
        self,
        gradient: np.ndarray,
        curvature: np.ndarray,
        ridge: np.ndarray,
        trainable: np.ndarray,
    ) -> np.ndarray:
        return (gradient / (curvature.reshape(gradient.shape) + ridge[:, None]))[
            trainable
        ]


_Block = _JointBlock | _RareBlock


def _find_active_indicators(
    weight_rows: np.ndarray, indicator_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the example index and ``weight_rows`` index of each active indicator found in ``weight_rows``.

    ``weight_rows`` must be sorted in ascending order.
    """
    block_indices = np.minimum(
        np.searchsorted(weight_rows, indicator_indices), len(weight_rows) - 1
    )
    in_block = weight_rows[block_indices] == indicator_indices
    return np.nonzero(in_block)[0], block_indices[in_block]


def _build_weight_blocks(space: FeatureSpace) -> list[_Block]:
    num_numeric = len(space.numeric)
    frequent, rare = np.split(
        num_numeric + np.argsort(-space.means[num_numeric:], kind="stable"),
        [_MAX_JOINT_FEATURES],
    )
    joint = _JointBlock(
        np.concatenate([np.arange(num_numeric), np.sort(frequent), [space.width]])
    )
    return [joint, _RareBlock(np.sort(rare))] if len(rare) else [joint]


@dataclass(frozen=True)
class _Sums:
    """A head's aggregates from one scan: its total losses, and the gradient and curvature of one block."""

    head: Head
    ridge: np.ndarray
    block: _Block | None
    train_loss: float
    val_loss: float
    derivatives: np.ndarray

    @property
    def objective(self) -> float:
        return self.train_loss + 0.5 * (self.ridge @ np.square(self.head.weights)).sum()

    def newton_step(self) -> Head:
        weights, rows = self.head.weights, self.block.rows
        gradient, curvature = np.split(self.derivatives, [len(rows) * weights.shape[1]])
        gradient = (
            gradient.reshape(len(rows), -1) + self.ridge[rows, None] * weights[rows]
        )
        step = np.zeros_like(weights)
        trainable = self.head.visible[rows]
        step[rows[trainable]] = self.block.step(
            gradient, curvature, self.ridge[rows], trainable
        )
        if self.head.target.task_type == "categorical":
            # Classes are updated independently, so their steps are centred and damped as in LogitBoost.
            step = min(1 - 1 / step.shape[1], 0.7) * (
                step - step.mean(axis=1, keepdims=True)
            )
        return replace(self.head, weights=weights - step)

    def next_head(self, best: "_Sums") -> Head:
        """Take a Newton step from the best weights so far, or backtrack halfway to them after overshooting."""
        if self is best:
            return self.newton_step()
        return replace(self.head, weights=(self.head.weights + best.head.weights) / 2)

    def mean_losses(self) -> list[float | None]:
        totals = {"train": self.train_loss, "val": self.val_loss}
        return [
            total / row_count if (row_count := self.head.target.rows(subset)) else None
            for subset, total in totals.items()
        ]


def _ridge_penalty(head: Head, joint: _JointBlock) -> np.ndarray:
    """Return a small L2 penalty on the total loss per weight row, to handle collinear indicators and separable classes."""
    strength = 0.1 + 1e-5 * head.target.rows("train")
    ridge = np.full(len(head.weights), _RARE_RIDGE_PENALTY)
    ridge[joint.rows], ridge[-1] = strength, 1e-6 * strength
    return ridge


def _compute_losses_and_derivatives(
    examples: DataFrame,
    numbers: int,
    joint: _JointBlock,
    heads: Sequence[Head],
    block: _Block | None,
) -> list[_Sums]:
    """Compute every head's losses, and its derivatives for the next block to update, if any."""
    weights = np.hstack([head.weights for head in heads])
    score_ends = np.cumsum([head.weights.shape[1] for head in heads])

    def compute_partial_sums(packed: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design = block and block.design(*unpack_features(packed, numbers))
        scores_by_head = np.hsplit(
            sparse_product(packed, numbers, weights) + weights[-1], score_ends[:-1]
        )
        is_train, parts = labels[:, -1] == 1, []
        for head, scores, head_labels in zip(
            heads, scores_by_head, labels.T, strict=False
        ):
            losses, *derivatives = head.loss_terms(scores, np.nan_to_num(head_labels))
            train_mask, val_mask = is_train & ~np.isnan(
                head_labels
            ), ~is_train & ~np.isnan(head_labels)
            parts += [losses[train_mask].sum(), losses[val_mask].sum()]
            parts += (
                block.sums(
                    design,
                    *[derivative * train_mask[:, None] for derivative in derivatives],
                )
                if block
                else []
            )
        return np.concatenate(parts, axis=None)

    end_offsets = np.cumsum([2 + (block.size(head) if block else 0) for head in heads])
    totals = np.split(
        sum_over_rows(examples, compute_partial_sums, (end_offsets[-1],)),
        end_offsets[:-1],
    )
    return [
        _Sums(
            head,
            _ridge_penalty(head, joint),
            block,
            *head_totals[:2].tolist(),
            head_totals[2:],
        )
        for head, head_totals in zip(heads, totals, strict=True)
    ]


def _build_history_rows(epoch: int, head_sums: Sequence[_Sums]) -> Iterator[tuple]:
    losses = [sums.mean_losses() for sums in head_sums]
    totals = [
        sum(loss or 0.0 for loss in subset_losses)
        for subset_losses in zip(*losses, strict=True)
    ]
    for sums, head_losses in zip(head_sums, losses, strict=True):
        target = sums.head.target
        logger.info(
            "epoch %d, %s: train loss %s, validation loss %s",
            epoch,
            target.name,
            *head_losses,
        )
        yield epoch, target.name, target.rows("train"), target.rows(
            "val"
        ), *head_losses, *totals


def _predict_all_heads(
    heads: Sequence[Head], numbers: int, packed: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            head.outputs(
                sparse_product(packed, numbers, head.weights) + head.weights[-1]
            )
            for head in heads
        ]
    )


@dataclass(frozen=True)
class MultiTaskModel:
    space: FeatureSpace
    heads: list[Head]
    losses: list[tuple]

    @classmethod
    def fit(
        cls, df: DataFrame, space: FeatureSpace, targets: Sequence[Target], epochs: int
    ) -> "MultiTaskModel":
        """Train on rows whose ``subset`` is ``train``, and track the validation loss on the ``val`` rows.

        A null label excludes a row from that task only.
        """
        labels = array(
            *[target.encoded() for target in targets],
            (col("subset") == "train").cast("double"),
        )
        train_val_df = df.filter(col("subset").isin("train", "val"))
        labelled_df = repartition_small_scan(
            train_val_df.select(
                *map(column, space.columns), evaluate_once(labels).alias("_labels")
            ),
            space.row_count,
        )
        packed_df = space.with_packed(labelled_df).select(PACKED_COL, "_labels")
        examples, blocks = run_concurrently(
            df.sparkSession,
            lambda: materialize(packed_df),
            lambda: _build_weight_blocks(space),
        )
        run_scan = partial(
            _compute_losses_and_derivatives, examples, len(space.numeric), blocks[0]
        )
        block_schedule = iter(blocks * epochs)
        latest = best = run_scan(
            [Head.untrained(target, space) for target in targets],
            next(block_schedule, None),
        )
        history_rows = []
        for epoch in range(1, epochs + 1):
            for _ in blocks:
                latest = run_scan(
                    list(map(_Sums.next_head, latest, best)), next(block_schedule, None)
                )
                best = [
                    new if new.objective <= old.objective else old
                    for new, old in zip(latest, best, strict=True)
                ]
            history_rows += _build_history_rows(epoch, latest)
        return cls(space, [sums.head for sums in best], history_rows)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return each task's mean training and validation loss per epoch, along with the totals across tasks."""
        return create_local_df(spark, self.losses, _HISTORY_SCHEMA)

    def task_model(self, task_name: str) -> LinearModel:
        """Return one task's head as a standalone model that can be saved and can score streaming DataFrames."""
        (head,) = [head for head in self.heads if head.target.name == task_name]
        return LinearModel(
            self.space,
            head.target,
            head.weights[:-1].T.tolist(),
            head.weights[-1].tolist(),
        )

    def predict(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return one row per key and task with ``task_name``, ``task_type``, ``outputs`` and, if labelled, ``y_true``."""
        task_structs, start = [], 1
        for head in self.heads:
            task = head.target.task
            outputs = F.slice("_outputs", start, head.output_size)
            y_true = (
                head.target.encoded()
                if task.source in df.columns
                else lit(None).cast("double")
            )
            task_structs.append(
                struct(lit(task.name), lit(task.task_type), outputs, y_true)
            )
            start += head.output_size
        schema = "array<struct<task_name:string,task_type:string,outputs:array<double>,y_true:double>>"
        outputs = map_rows(
            partial(_predict_all_heads, self.heads, len(self.space.numeric)),
            col(PACKED_COL),
        )
        scored_df = self.space.with_packed(df).withColumn("_outputs", outputs)
        return scored_df.select(key_col, inline(array(*task_structs).cast(schema)))


@dataclass(frozen=True)
class SeparateModels:
    """One model per task, of any family, fitted concurrently on a shared materialized encoding."""

    models: list[TaskModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        space: FeatureSpace,
        targets: Sequence[Target],
        trainer: Trainer,
    ) -> "SeparateModels":
        keep_cols = dict.fromkeys(
            [*space.columns, *[target.task.source for target in targets]]
        )
        examples = encode_examples(
            df.filter(col("subset") == "train"), space, list(keep_cols)
        )
        return cls(
            run_concurrently(
                df.sparkSession,
                *[partial(fit_model, examples, space, t, trainer) for t in targets],
            )
        )

    def predict(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return predictions in the format of ``MultiTaskModel.predict``. ``df`` must contain all label columns."""
        return union_all(
            model.with_truth(model.predict(df)).select(
                key_col,
                lit(model.target.name).alias("task_name"),
                "task_type",
                "outputs",
                "y_true",
            )
            for model in self.models
        )


def decode_class_label(targets: Sequence[Target], class_index: Column) -> Column:
    """Map a class index to its label for each row's task in the output of ``predict``; null for regression."""
    classes_by_task = {
        target.name: target.classes
        for target in targets
        if target.task_type != "regression"
    }
    return get(
        typed_literal(classes_by_task, "map<string,array<string>>")[col("task_name")],
        class_index.try_cast("int"),
    )
