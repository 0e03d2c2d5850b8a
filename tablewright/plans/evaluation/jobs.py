"""Jobs that evaluate the raw model outputs logged by training runs.

Outputs are deduplicated. Rows with invalid outputs or labels are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.operators.learning import metrics
from tablewright.operators.learning.targets import TASK_TYPES
from tablewright.operators.quality.bias import compute_positive_rates
from tablewright.sources.tables import CENSUS_SENSITIVE, read_table

EPOCH_KEY = ["run_id", "epoch_no", "phase"]
EPOCH_TASK_KEY = [*EPOCH_KEY, "task_name"]


def _load_scored_predictions(
    spark: SparkSession, data_dir: str, task_types: tuple[str, ...], *columns: str
) -> DataFrame:
    """Load, score and deduplicate model outputs. Scoring runs first to avoid shuffling array columns."""
    model_outputs = read_table(spark, data_dir, "model_outputs").filter(
        col("task_type").isin(*task_types)
    )
    return (
        metrics.score_rows(model_outputs)
        .select("output_id", *EPOCH_TASK_KEY, *columns)
        .distinct()
    )


def decode_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw outputs into probabilities, predicted classes and predicted values, by task type."""
    model_outputs = (
        read_table(spark, data_dir, "model_outputs")
        .select("output_id", "task_type", "outputs")
        .distinct()
    )
    return metrics.decode_outputs(model_outputs).select(
        "output_id",
        "task_type",
        "predicted_class",
        "probability",
        "class_probabilities",
        "predicted_value",
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, exact AUC, F1 and cross-entropy for each binary task by run, epoch and phase."""
    return metrics.binary_metrics(
        _load_scored_predictions(
            spark, data_dir, ("binary",), "y_true", "output", "loss"
        ),
        EPOCH_TASK_KEY,
    )


def approximate_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUC of each binary task to within ``max_error``, using sketches to avoid a sort."""
    return metrics.approximate_auc(
        _load_scored_predictions(spark, data_dir, ("binary",), "y_true", "output"),
        EPOCH_TASK_KEY,
        max_error,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE and RMSE for each regression task."""
    return metrics.regression_metrics(
        _load_scored_predictions(spark, data_dir, ("regression",), "y_true", "output"),
        EPOCH_TASK_KEY,
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and cross-entropy for each multiclass task."""
    scored_df = _load_scored_predictions(
        spark, data_dir, ("categorical",), "y_true", "predicted", "loss"
    )
    return metrics.multiclass_metrics(scored_df, EPOCH_TASK_KEY)


def task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and type-specific metrics for every task of a multi-task run in one table."""
    scored_df = _load_scored_predictions(
        spark,
        data_dir,
        TASK_TYPES,
        "task_type",
        "y_true",
        "output",
        "predicted",
        "loss",
    )
    return metrics.compute_metrics_by_task_type(scored_df, EPOCH_TASK_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by true and predicted class for the binary and multiclass tasks."""
    scored_df = _load_scored_predictions(
        spark, data_dir, ("binary", "categorical"), "y_true", "predicted", "loss"
    )
    return metrics.compute_confusion_counts(scored_df, EPOCH_TASK_KEY)


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute epoch losses as a training loop reports them: mean batch loss per task and the total across tasks."""
    return metrics.compute_batch_mean_losses(
        _load_scored_predictions(spark, data_dir, TASK_TYPES, "batch_no", "loss"),
        EPOCH_KEY,
    )


def prediction_bias_by_group(
    spark: SparkSession, data_dir: str, phase: str = "val"
) -> DataFrame:
    """Compute the positive prediction rate and accuracy of each binary task by ancestry and by sex."""
    scored_df = _load_scored_predictions(
        spark, data_dir, ("binary",), "person_id", "y_true", "predicted"
    )
    people = read_table(spark, data_dir, "census_people").select(
        "person_id", *CENSUS_SENSITIVE
    )
    predictions = scored_df.filter(col("phase") == phase).join(people, "person_id")
    group_cols = ["run_id", "epoch_no", "task_name"]
    extra_aggs = {"accuracy": metrics.accuracy()}
    rates = compute_positive_rates(
        predictions, CENSUS_SENSITIVE, col("predicted") == 1, group_cols, extra_aggs
    )
    return rates.select(
        *group_cols,
        "attribute_name",
        "group_value",
        "row_count",
        "positive_rate",
        "overall_rate",
        "rate_gap",
        "accuracy"
    )
