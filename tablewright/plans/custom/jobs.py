"""Train and save models for user-defined tables and targets, and use them to score other tables.

Each model is saved as a job output and can be loaded by ``TableModel.load`` or ``catalog_model_scoring``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, isnotnull, lit

from tablewright.functions import scoring
from tablewright.functions.core import column, string_array_literal
from tablewright.functions.derive import parse_number
from tablewright.functions.text import lower_or_empty
from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.catalog.migration import migrate
from tablewright.operators.learning import metrics
from tablewright.operators.learning.models import Trainer
from tablewright.operators.learning.semantic import resolve_stypes
from tablewright.operators.learning.splits import with_ordered_subset
from tablewright.operators.learning.table_models import (
    SCHEMA_VERSION,
    TableModel,
    fit_table_models,
)
from tablewright.operators.learning.targets import Task
from tablewright.operators.questions.phrases import classify_intent
from tablewright.plans.customers.jobs import LEGACY_RULES
from tablewright.plans.training.steps import subset
from tablewright.session import run_concurrently, materialize, union_all
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_transactions,
)


@dataclass(frozen=True)
class TaskRule:
    """A task labelled by the SQL expression ``rule`` (null if unlabelled). ``excluded`` columns aren't used as features."""

    name: str
    task_type: str
    rule: str
    excluded: tuple[str, ...] = ()

    @property
    def task(self) -> Task:
        return Task(self.name, self.task_type, f"_label_{self.name}", self.excluded)


TRANSACTION_TASKS = (
    TaskRule(
        "segment", "categorical", "customer_segment", excluded=("customer_segment",)
    ),
    TaskRule(
        "segment_mismatch",
        "binary",
        "(customer_segment = 'Premium') != (income_annual_usd >= 100000)",
    ),
    TaskRule("log_amount", "regression", "ln(transaction_amount_usd)"),
)
CUSTOMER_TASKS = (
    TaskRule("high_income", "binary", "var_2 * fx >= 60000"),
    TaskRule("long_standing", "binary", "opn_dt < DATE '2015-01-01'"),
    TaskRule("homeowner", "binary", "array_contains(array_compact(tags), 'homeowner')"),
)
CUSTOMER_STYPES = {
    "opn_dt": "timestamp",
    "tags": "multicategorical",
    "bal_hist": "sequence_numerical",
}

SEGMENTS = ("Basic", "Premium", "Standard")
SEGMENT_STYPES = {"customer_age_years": "numerical", "income_annual_usd": "numerical"}

TRAIN_FRACTION = 0.8


def _train_and_save(
    df: DataFrame,
    key_col: str,
    stypes: Mapping[str, str],
    task_rules: Sequence[TaskRule],
    model_family: str,
    outputs: OutputFolder,
) -> tuple[DataFrame, list[TableModel]]:
    """Label, deduplicate and split the rows in key order, then train and save one model per rule as ``<name>_model``."""
    label_exprs = [
        expr(task_rule.rule).alias(task_rule.task.source) for task_rule in task_rules
    ]
    labelled_df = materialize(
        df.select(
            *map(column, dict.fromkeys([key_col, *stypes])), *label_exprs
        ).distinct()
    )
    split_df = with_ordered_subset(labelled_df, key_col, [TRAIN_FRACTION])
    spark = df.sparkSession
    models = fit_table_models(
        split_df,
        stypes,
        [task_rule.task for task_rule in task_rules],
        Trainer(model_family),
    )
    save_actions = [
        partial(model.save, spark, outputs.new_version(f"{model.target.name}_model"))
        for model in models
    ]
    run_concurrently(spark, *save_actions)
    return split_df, models


def own_table_multitask_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "customer_transactions",
    key_col: str = "transaction_id",
    tasks: tuple[TaskRule, ...] = TRANSACTION_TASKS,
    model_family: str = "forest",
) -> DataFrame:
    """Train models for custom targets on a table's catalog features, and validate on the last 20% of rows by key.

    Writes each model, the predictions for labelled validation rows, and their metrics. A task with no features or
    no labelled training rows produces no predictions. The key must be an integer, and rows with the same key are
    assumed to be duplicates.
    """
    source_df = read_with_inferred_schema(spark, data_dir, table_name)
    annotations = TableAnnotations.load(
        read_table(spark, data_dir, "column_catalog"), table_name, source_df.columns
    )
    stypes = resolve_stypes(source_df, annotations.feature_stypes())
    outputs = OutputFolder.for_job(spark, "own_table_multitask_run", output_dir)
    split_df, models = _train_and_save(
        annotations.attach(source_df), key_col, stypes, tasks, model_family, outputs
    )

    def predict_validation_set(model: TableModel) -> DataFrame:
        is_trained = lit(bool(model.features and model.target.rows("train")))
        return model.compare(
            subset(split_df, "val").filter(
                is_trained & model.target.task.label().isNotNull()
            ),
            [key_col],
        )

    predictions_df = outputs.write_table(
        "predictions", union_all(map(predict_validation_set, models))
    )
    outputs.write_table(
        "metrics",
        metrics.compute_metrics_by_task_type(
            metrics.score_rows(predictions_df), ["task_name"]
        ),
    )
    return predictions_df.drop("task_type", "y_true", "outputs")


def semantic_types_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on timestamp, multicategorical, numeric sequence, text and embedding features, and predict every row.

    Models for three customer attributes, question intent and embedding labels are each trained on the first
    80% of their table by key. Writes each model, the predictions, and the training and validation accuracy.
    """
    outputs = OutputFolder.for_job(spark, "semantic_types_model_run", output_dir)

    def train_and_predict(
        df: DataFrame,
        stypes: Mapping[str, str],
        task_rules: Sequence[TaskRule],
        model_family: str,
    ) -> DataFrame:
        keyed_df = df.withColumnRenamed(df.columns[0], "row_id")
        split_df, models = _train_and_save(
            keyed_df, "row_id", stypes, task_rules, model_family, outputs
        )
        return union_all(
            run_concurrently(
                spark,
                *[
                    partial(model.compare, split_df, ["row_id", "subset"])
                    for model in models
                ],
            )
        )

    read_source = partial(read_table, spark, data_dir)
    questions_df = read_source("question_log").withColumn(
        "intent", classify_intent(lower_or_empty("question_text"))["intent"]
    )
    intent_rule = TaskRule("intent", "categorical", "intent")
    embedding_rule = TaskRule("embedding_label", "categorical", "label")
    prediction_dfs = run_concurrently(
        spark,
        lambda: train_and_predict(
            read_source("legacy_customers"), CUSTOMER_STYPES, CUSTOMER_TASKS, "forest"
        ),
        lambda: train_and_predict(
            questions_df, {"question_text": "text_tokenized"}, [intent_rule], "linear"
        ),
        lambda: train_and_predict(
            read_source("embeddings"),
            {"embedding": "text_embedded"},
            [embedding_rule],
            "linear",
        ),
    )
    predictions_df = outputs.write_table("predictions", union_all(prediction_dfs))
    evaluated_df = metrics.score_rows(
        predictions_df.filter(isnotnull("predicted_class"))
    )
    outputs.write_table(
        "metrics",
        metrics.compute_loss_and_accuracy(evaluated_df, ["task_name", "subset"]),
    )
    class_cols = [col(f"{name}_class").alias(name) for name in ("label", "predicted")]
    return predictions_df.select("task_name", "row_id", "subset", *class_cols)


def saved_model_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    schema_version: str = SCHEMA_VERSION,
) -> DataFrame:
    """Predict each legacy customer's segment from age and income, using a saved model trained on transactions.

    ``model_dir`` is the ``output_dir`` of an earlier run. If set, transactions are not read; otherwise the model is
    trained and saved first. Writes the scores, with ``probabilities`` in the order Basic, Premium, Standard.
    The result is empty if the model had no training rows.
    """
    outputs = OutputFolder.for_job(spark, "saved_model_batch_scoring", output_dir)
    if model_dir is None:
        task = Task("customer_segment", "categorical")
        train_df = read_transactions(
            spark, data_dir, task.name, *SEGMENT_STYPES
        ).filter(task.label().isin(*SEGMENTS))
        (trained_model,) = fit_table_models(
            materialize(train_df), SEGMENT_STYPES, [task], Trainer("forest")
        )
        trained_model.save(spark, outputs.new_version("model"), schema_version)

    model = TableModel.load(
        spark, OutputFolder(spark, model_dir or outputs.root).latest("model")
    )
    migrated_df, _ = migrate(
        read_table(spark, data_dir, "legacy_customers"), LEGACY_RULES
    )
    customers_df = migrated_df.select(
        "cust_id",
        parse_number("customer_age_years").alias("customer_age_years"),
        col("customer_income_annual_usd").alias("income_annual_usd"),
    )
    scores_df = (
        model.predict(customers_df)
        .filter(lit(model.target.rows("train") > 0))
        .select(
            *customers_df.columns, model.probabilities(SEGMENTS).alias("probabilities")
        )
        .withColumn(
            "predicted",
            get(string_array_literal(SEGMENTS), scoring.argmax(col("probabilities"))),
        )
    )
    return outputs.write_table("scores", scores_df)
