"""Streaming jobs. Each run processes all available input and returns the output table.

Rerun with the same ``output_dir`` to resume from the checkpoint. No watermark is set, so late rows are never
dropped and duplicates are detected however late they arrive. ``files_per_batch`` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.dates import utc_date
from tablewright.operators import customers
from tablewright.operators.catalog import annotations
from tablewright.operators.catalog.entries import ENTRY_KEY, TableAnnotations
from tablewright.operators.learning.models import load_model
from tablewright.operators.quality.rules import compile_rules, count_violations
from tablewright.operators.questions.matching import CatalogIndex, Wordings
from tablewright.operators.questions.terms import load_stop_words
from tablewright.operators.questions.translation import translate
from tablewright.operators.relational.ordering import get_latest_per_key
from tablewright.plans.training.steps import fit_income_model
from tablewright.session import run_concurrently
from tablewright.sources.census_lines import parse_valid_rows
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import CENSUS_TARGET, read_table
from tablewright.streaming.prediction_log import PredictionLog
from tablewright.streaming.runner import (
    run_available_now,
    upsert_aggregates,
    read_stream,
    deduplicate_stream,
)
from tablewright.streaming.sinks import AppendTable, UpsertTable, batch_name


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update violation counts per catalog rule and load day from the transaction stream."""
    transactions = read_stream(
        spark, data_dir, "customer_transactions", files_per_batch
    )
    catalog = read_table(spark, data_dir, "column_catalog")
    rules = compile_rules(
        transactions,
        TableAnnotations.load(catalog, "customer_transactions", transactions.columns),
    )
    required_cols = dict.fromkeys(
        ["transaction_id", *[rule.column_name for rule in rules]]
    )
    load_day = utc_date("received_at").alias("load_day")
    deduplicated = deduplicate_stream(
        transactions.select(*required_cols, load_day), "transaction_id"
    )
    outputs = OutputFolder.for_job(spark, "stream_quality_monitor", output_dir)
    counts = count_violations(deduplicated, rules, "load_day")
    return upsert_aggregates(
        counts, ["load_day", "column_name", "rule_name"], outputs, "violations"
    )


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's transaction count, mean amount, lifetime value and latest segment."""
    raw_transactions = read_stream(
        spark, data_dir, "customer_transactions", files_per_batch
    )
    required_cols = [
        "transaction_id",
        "customer_id",
        "transaction_date",
        "customer_segment",
        customers.AMOUNT_COL,
    ]
    transactions = deduplicate_stream(
        raw_transactions.select(*required_cols), "transaction_id"
    )
    outputs = OutputFolder.for_job(spark, "stream_customer_features", output_dir)
    return upsert_aggregates(
        customers.compute_running_features(transactions),
        ["customer_id"],
        outputs,
        "customer_features",
    )


def stream_annotation_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest valid annotation per column, regardless of arrival order, and store rejected annotations."""
    events = read_stream(spark, data_dir, "column_annotations", files_per_batch)
    outputs = OutputFolder.for_job(spark, "stream_annotation_upsert", output_dir)
    output_cols = [
        *ENTRY_KEY,
        "annotation_id",
        "annotated_at",
        *annotations.ANNOTATED_FIELDS,
    ]
    current_table = UpsertTable(
        outputs,
        "annotations",
        events.select(*output_cols).schema,
        ENTRY_KEY,
        annotations.ANNOTATION_ORDER,
    )
    rejected_schema = annotations.rejected_annotations(events).schema
    rejected_table = UpsertTable(
        outputs,
        "rejected_annotations",
        rejected_schema,
        ["annotation_id"],
        ["received_at"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = get_latest_per_key(
            annotations.filter_valid_annotations(batch_df).select(*output_cols),
            ENTRY_KEY,
            annotations.ANNOTATION_ORDER,
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: current_table.upsert(latest, batch_id),
            lambda: rejected_table.upsert(
                annotations.rejected_annotations(batch_df), batch_id
            ),
        )

    run_available_now(events.writeStream.foreachBatch(upsert_batch), outputs)
    return current_table.read()


def stream_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Translate incoming questions and append one record per question to the prediction log."""
    catalog = read_table(spark, data_dir, "column_catalog")
    index = CatalogIndex(
        catalog, load_stop_words(read_table(spark, data_dir, "stop_words"))
    )
    outputs = OutputFolder.for_job(spark, "stream_prediction_log", output_dir)
    log = PredictionLog(outputs)
    staging = OutputFolder(spark, f"{outputs.root}/staged_questions")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session, so stage the batch and read it back in the caller's session.
        staged = staging.write_table(batch_name(batch_id), batch_df)
        log.append(translate(Wordings.of(staged), index), batch_id)

    raw_questions = read_stream(spark, data_dir, "question_log", files_per_batch)
    questions = deduplicate_stream(raw_questions.drop("received_at"), "question_id")
    run_available_now(questions.writeStream.foreachBatch(append_batch), outputs)
    return log.read()


def stream_census_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score valid census lines as they arrive. The first run trains and saves the model; later runs reuse it."""
    outputs = OutputFolder.for_job(spark, "stream_census_scoring", output_dir)
    if not outputs.finished("model"):
        fit_income_model(read_table(spark, data_dir, "census_people")).save(
            spark, outputs.new_version("model")
        )
    model = load_model(spark, outputs.latest("model"))
    lines = read_stream(spark, data_dir, "census_lines", files_per_batch).select(
        "line_id", "line_text"
    )
    scored = model.predict(parse_valid_rows(deduplicate_stream(lines, "line_id")))
    scores = scored.select(
        "line_id", col(CENSUS_TARGET).alias("label"), "probability", "predicted"
    )
    table = AppendTable(outputs, "scores", scores.schema)
    run_available_now(scores.writeStream.foreachBatch(table.append), outputs)
    return table.read()
