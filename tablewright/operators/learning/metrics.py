"""Evaluation metrics for raw model outputs, whether logged by external runs or produced by this library's models.

Each row has a ``task_type``, a label ``y_true`` and an array ``outputs``: one logit, one regression estimate, or one
score per class. ``score_rows`` computes per-row predictions and losses, and the other operators aggregate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tablewright.functions import scoring
from tablewright.functions.core import (
    all_finite,
    is_finite,
    typed_literal,
    safe_divide,
    sum_or_zero,
)
from tablewright.functions.derive import flag
from tablewright.operators.learning.targets import TASK_TYPES
from tablewright.operators.relational.ordering import with_running_totals
from tablewright.session import materialize, union_all

_MIN_PROBABILITY = 1e-300


def _select_by_task_type(**choices: Column) -> Column:
    return coalesce(
        *[
            when(col("task_type") == task_type, value)
            for task_type, value in choices.items()
        ]
    )


def _first_output() -> Column:
    return get("outputs", 0)


def predicted_class() -> Column:
    return _select_by_task_type(
        binary=flag(_first_output() > 0), categorical=scoring.argmax(col("outputs"))
    )


def decode_outputs(df: DataFrame) -> DataFrame:
    """Filter to rows with valid outputs and add the predicted class, probabilities or regression estimate."""

    def flush_to_zero(probability: Column) -> Column:
        return when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)

    outputs = col("outputs")
    probability = _select_by_task_type(
        binary=flush_to_zero(scoring.sigmoid(_first_output())),
        categorical=array_max("class_probabilities"),
    )
    return (
        df.filter(col("task_type").isin(*TASK_TYPES) & all_finite(outputs))
        .withColumn(
            "class_probabilities",
            _select_by_task_type(
                categorical=transform(scoring.softmax(outputs), flush_to_zero)
            ),
        )
        .withColumns(
            {
                "predicted_class": predicted_class(),
                "probability": probability,
                "predicted_value": _select_by_task_type(regression=_first_output()),
            }
        )
    )


def score_rows(df: DataFrame) -> DataFrame:
    """Keep rows with finite outputs and a valid label, replacing ``outputs`` with ``output``, ``predicted`` and ``loss``."""
    outputs = col("outputs")
    label = col("y_true")
    first_output = _first_output()
    is_valid_label = _select_by_task_type(
        binary=label.isin(0, 1),
        regression=is_finite(label),
        categorical=(label >= 0) & (label < size(outputs)) & (label == rint(label)),
    )
    loss = _select_by_task_type(
        binary=scoring.binary_cross_entropy(first_output, label),
        regression=scoring.squared_error(first_output, label),
        categorical=scoring.cross_entropy(outputs, label),
    )
    valid_df = df.filter(all_finite(outputs) & is_valid_label)
    return valid_df.withColumns(
        {"output": first_output, "predicted": predicted_class(), "loss": loss}
    ).drop("outputs")


def accuracy() -> Column:
    """Return an aggregate expression for the percentage of scored rows predicted correctly; null for regression."""
    return 100 * avg((col("predicted") == col("y_true")).cast("int"))


def _regression_error_metrics(error: Column) -> list[Column]:
    mse = avg(error * error)
    return [mse.alias("mse"), avg(F.abs(error)).alias("mae"), sqrt(mse).alias("rmse")]


def compute_loss_and_accuracy(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute loss, accuracy and regression errors in a single aggregation that works for any task type."""
    error = _select_by_task_type(regression=col("output") - col("y_true"))
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg("loss").alias("loss"),
        accuracy().alias("accuracy"),
        *_regression_error_metrics(error),
    )


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, exact AUC (ties count as 0.5), F1 of class 1, and cross-entropy.

    Rows are first counted per distinct logit. The AUC is then derived from a running total of those counts,
    which is computed in partitioned ranges so that it scales to groups of any size.
    """
    positives = col("positives")
    negatives = col("negatives")
    is_predicted_positive = col("output") > 0
    logit_counts_df = materialize(
        scored_df.groupBy(*group_cols, "output").agg(
            count_if(col("y_true") == 1).alias("positives"),
            count_if(col("y_true") == 0).alias("negatives"),
            F.sum("loss").alias("loss"),
        )
    )
    row_count = F.sum(positives + negatives)
    true_positives = sum_or_zero(when(is_predicted_positive, positives))
    misclassified = F.sum(when(is_predicted_positive, negatives).otherwise(positives))
    u_statistic = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    return (
        with_running_totals(
            logit_counts_df, group_cols, ["output"], {"negatives_so_far": negatives}
        )
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            (100 * (row_count - misclassified) / row_count).alias("accuracy"),
            coalesce(
                safe_divide(
                    u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
                ),
                lit(0.5),
            ).alias("auc"),
            scoring.f1_score(true_positives, misclassified).alias("f1"),
            (F.sum("loss") / row_count).alias("loss"),
        )
    )


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate AUC to within ``max_error`` using one quantile sketch per class, without sorting the rows.

    Each class is approximated by a quantile grid. The grid's distribution is within ``max_error / 4`` of the
    sketch's, which is within ``max_error / 5`` of the true distribution. The AUC of the two grids is computed
    from their rank sum, averaged over both tie-breaking orders.
    """
    grid_size = round(2 / max_error)
    quantile_levels = typed_literal(
        [(i + 0.5) / grid_size for i in range(grid_size)], "array<double>"
    )

    def quantile_grid(label: int) -> Column:
        return percentile_approx(
            when(col("y_true") == label, col("output")),
            quantile_levels,
            round(5 / max_error),
        )

    def tag_values(col_name: str, tag: int) -> Column:
        return transform(
            col_name, lambda value: struct(value.alias("value"), lit(tag).alias("tag"))
        )

    def rank_sum(positive_tag: int) -> Column:
        merged = sort_array(
            concat(
                tag_values("positive_grid", positive_tag),
                tag_values("negative_grid", 0),
            )
        )
        return scoring.array_sum(
            transform(merged["tag"], lambda tag, rank: F.abs(tag) * rank)
        )

    u_statistic = (rank_sum(1) + rank_sum(-1)) / 2 - grid_size * (grid_size - 1) / 2
    return (
        scored_df.groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            count_if(col("y_true") == 1).alias("positives"),
            quantile_grid(1).alias("positive_grid"),
            quantile_grid(0).alias("negative_grid"),
        )
        .select(
            *group_cols,
            "row_count",
            "positives",
            coalesce(u_statistic / grid_size**2, lit(0.5)).alias("auc_estimate"),
        )
    )


def regression_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    error = col("output") - col("y_true")
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), *_regression_error_metrics(error)
    )


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count and total loss for each observed pair of true and predicted class."""
    class_cols = [
        col("y_true").cast("int").alias("true_class"),
        col("predicted").alias("predicted_class"),
    ]
    return scored_df.groupBy(*group_cols, *class_cols).agg(
        count("*").alias("row_count"), F.sum("loss").alias("total_loss")
    )


def multiclass_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, macro F1 over the observed classes, F1 of class 1 versus class 0, and cross-entropy."""
    true_class = col("true_class")
    pred_class = col("predicted_class")
    eval_class = col("about_class")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("row_count")))

    per_class_df = (
        compute_confusion_counts(scored_df, group_cols)
        .withColumn(
            "about_class", explode(array_distinct(array(true_class, pred_class)))
        )
        .groupBy(*group_cols, eval_class)
        .agg(
            count_where(true_class == eval_class).alias("labelled"),
            count_where(true_class == pred_class).alias("hits"),
            count_where(true_class != pred_class).alias("mistakes"),
            count_where(true_class + pred_class == 1).alias("swaps_with_zero"),
            F.sum(when(true_class == eval_class, col("total_loss"))).alias(
                "total_loss"
            ),
        )
    )
    true_positives = col("hits")
    row_count = F.sum("labelled")
    return per_class_df.groupBy(*group_cols).agg(
        row_count.alias("row_count"),
        (100 * F.sum(true_positives) / row_count).alias("accuracy"),
        avg(scoring.f1_score(true_positives, col("mistakes"))).alias("f1_macro"),
        F.max(
            flag(eval_class == 1)
            * scoring.f1_score(true_positives, col("swaps_with_zero"))
        ).alias("f1_one_vs_zero"),
        (F.sum("total_loss") / row_count).alias("loss"),
    )


def compute_metrics_by_task_type(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row of metrics per group and task type. Metrics that do not apply to the task type are null."""

    def filter_by_task_type(task_type: str) -> DataFrame:
        return scored_df.filter(col("task_type") == task_type)

    task_group_cols = [*group_cols, "task_type"]
    metric_dfs = [
        binary_metrics(filter_by_task_type("binary"), task_group_cols),
        multiclass_metrics(
            filter_by_task_type("categorical"), task_group_cols
        ).withColumnRenamed("f1_macro", "f1"),
        regression_metrics(
            filter_by_task_type("regression"), task_group_cols
        ).withColumn("loss", col("mse")),
    ]
    return union_all(metric_dfs).select(
        *task_group_cols,
        "row_count",
        "loss",
        "accuracy",
        "auc",
        "f1",
        "mse",
        "mae",
        "rmse",
    )


def compute_batch_mean_losses(
    scored_df: DataFrame, group_cols: Sequence[str], batch_col: str = "batch_no"
) -> DataFrame:
    """Average the per-batch mean losses for each task, and sum these task losses within each group."""
    return (
        scored_df.groupBy(*group_cols, "task_name", batch_col)
        .agg(count("*").alias("rows"), avg("loss").alias("loss"))
        .groupBy(*group_cols, "task_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("batch_count"),
            avg("loss").alias("task_loss"),
        )
        .withColumn(
            "total_loss", F.sum("task_loss").over(Window.partitionBy(*group_cols))
        )
    )
