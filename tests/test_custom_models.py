"""Tests for models trained on user-supplied tables: validation accuracy, persistence and degenerate training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import current_date, lit

from tablewright.operators.catalog.entries import attach_metadata
from tablewright.operators.learning.models import Trainer
from tablewright.operators.learning.semantic import SemanticEncoding, resolve_stypes
from tablewright.operators.learning.table_models import TableModel, fit_table_models
from tablewright.operators.learning.targets import Task
from tablewright.plans.custom import jobs
from tablewright.plans.training.jobs import catalog_model_scoring
from tablewright.sources.outputs import OutputFolder
from tests.tables import add_file, read_rows


def test_multitask_run_learns_custom_targets_from_catalog_features(
    spark, medium_dir, tmp_path
):
    predictions = jobs.own_table_multitask_run(spark, medium_dir, tmp_path).toPandas()
    transactions = (
        read_rows(medium_dir, "customer_transactions")
        .to_pandas()
        .drop_duplicates("transaction_id")
    )
    val_rows = (
        transactions.set_index("transaction_id")
        .sort_index()
        .iloc[len(transactions) * 4 // 5 :]
    )
    predictions_by_task = {
        name: rows.set_index("transaction_id").sort_index()
        for name, rows in predictions.groupby("task_name")
    }

    non_null_rows = val_rows.dropna(subset=["customer_segment", "income_annual_usd"])
    mismatch = (non_null_rows.customer_segment == "Premium") != (
        non_null_rows.income_annual_usd >= 100_000
    )
    amounts = val_rows.transaction_amount_usd.astype(float)
    assert (
        predictions_by_task["segment"].label_class.to_dict()
        == val_rows.customer_segment.dropna().to_dict()
    )
    assert (
        predictions_by_task["segment_mismatch"].label_class.to_dict()
        == mismatch.astype(int).astype(str).to_dict()
    )
    assert list(predictions_by_task["log_amount"].label_value) == pytest.approx(
        list(np.log(amounts[amounts > 0]))
    )

    accuracy = (
        (predictions.label_class == predictions.predicted_class)
        .groupby(predictions.task_name)
        .mean()
    )
    residuals = (
        predictions_by_task["log_amount"].label_value
        - predictions_by_task["log_amount"].predicted_value
    )
    assert accuracy["segment"] > 0.55 and accuracy["segment_mismatch"] > 0.95
    assert (residuals**2).mean(skipna=False) < predictions_by_task[
        "log_amount"
    ].label_value.var()

    outputs = OutputFolder(spark, tmp_path)
    metrics = outputs.read_table("metrics").toPandas().set_index("task_name")
    assert metrics.accuracy["segment"] == pytest.approx(100 * accuracy["segment"])
    assert metrics.mse["log_amount"] == pytest.approx((residuals**2).mean())
    saved_columns = outputs.read_record("segment_model")["columns"]
    assert (
        "customer_segment" not in saved_columns
        and saved_columns["transaction_date"]["purpose"] == "feature"
    )


def test_semantic_type_models_are_accurate_and_predictions_match_after_reload(
    spark, medium_dir, tmp_path
):
    predictions = (
        jobs.semantic_types_model_run(spark, medium_dir, tmp_path)
        .toPandas()
        .sort_values("row_id")
    )
    for _, rows in predictions.groupby("task_name"):
        train_size = len(rows) * 4 // 5
        assert list(rows.subset) == ["train"] * train_size + ["val"] * (
            len(rows) - train_size
        )
        assert (
            rows.row_id.is_unique
            and rows.predicted.isin(rows.label[:train_size].dropna()).all()
        )

    labelled = predictions.dropna(subset="label")
    accuracy = (
        (labelled.label == labelled.predicted)
        .groupby([labelled.subset, labelled.task_name])
        .mean()
    )
    assert accuracy["val"]["high_income"] > 0.7
    assert accuracy["val"][["long_standing", "homeowner", "intent"]].min() > 0.9
    train_rows = labelled[
        (labelled.task_name == "embedding_label") & (labelled.subset == "train")
    ]
    assert (
        accuracy["train"]["embedding_label"]
        > train_rows.label.value_counts(normalize=True).max()
    )

    homeowner_predictions = predictions[predictions.task_name == "homeowner"].set_index(
        "row_id"
    )
    customers = read_rows(medium_dir, "legacy_customers").to_pylist()
    expected_labels = {
        row["cust_id"]: str(int("homeowner" in row["tags"]))
        for row in customers
        if row["tags"] is not None
    }
    assert (
        len(homeowner_predictions) == len(customers)
        and homeowner_predictions.label.dropna().to_dict() == expected_labels
    )
    rescored_rows = catalog_model_scoring(
        spark, medium_dir, tmp_path, model="homeowner_model"
    ).collect()
    assert {
        key: str(predicted) for key, predicted in rescored_rows
    } == homeowner_predictions.predicted.to_dict()


def test_saved_model_scores_without_training_table(spark, medium_dir, tmp_path):
    outputs = OutputFolder(spark, tmp_path / "out")
    first_run = (
        jobs.saved_model_batch_scoring(spark, medium_dir, outputs.root)
        .toPandas()
        .set_index("cust_id")
    )
    probabilities = np.stack(first_run.probabilities)
    customers = read_rows(medium_dir, "legacy_customers")
    assert (
        len(first_run) == len(customers)
        and probabilities.min() >= 0
        and np.allclose(probabilities.sum(axis=1), 1)
    )
    assert list(first_run.predicted) == [
        jobs.SEGMENTS[class_index] for class_index in probabilities.argmax(axis=1)
    ]
    transactions = read_rows(medium_dir, "customer_transactions").to_pandas()
    labelled = transactions[transactions.customer_segment.isin(jobs.SEGMENTS)].join(
        first_run.predicted, "customer_id", "inner"
    )
    assert (labelled.customer_segment == labelled.predicted).groupby(
        labelled.customer_id
    ).any().mean() > 0.6

    add_file(tmp_path / "in", "legacy_customers", customers[:50])
    jobs.saved_model_batch_scoring(
        spark, str(tmp_path / "in"), outputs.root, model_dir=outputs.root
    )
    second_run = outputs.read_table("scores").toPandas().set_index("cust_id")
    assert len(second_run) == 50 and np.array_equal(
        *[
            np.stack(run.probabilities[second_run.index])
            for run in (first_run, second_run)
        ]
    )
    with pytest.raises(ValueError, match="customer_age_years.*income_annual_usd"):
        TableModel.load(spark, outputs.latest("model")).predict(spark.range(1))


def test_jobs_return_no_predictions_for_empty_training_data(spark, small_dir, tmp_path):
    add_file(
        tmp_path,
        "customer_transactions",
        read_rows(small_dir, "customer_transactions")[:0],
    )
    for name in ("legacy_customers", "column_catalog"):
        add_file(tmp_path, name, read_rows(small_dir, name))
    assert jobs.saved_model_batch_scoring(spark, str(tmp_path)).count() == 0
    assert jobs.own_table_multitask_run(spark, str(tmp_path)).count() == 0


def test_single_class_tasks_predict_constant_and_unlabelled_tasks_predict_null(spark):
    labels = {
        "never": lit(0),
        "always": lit(1),
        "same": lit("a"),
        "unlabelled": lit(None).cast("int"),
    }
    df = spark.range(20, numPartitions=1).withColumns(labels)
    tasks = [
        Task(name, "categorical" if name == "same" else "binary") for name in labels
    ]
    models = fit_table_models(df, {"id": "numerical"}, tasks, Trainer("forest"))
    assert [
        {row.predicted for row in model.predict(df).collect()} for model in models
    ] == [{0}, {1}, {"a"}, {None}]


def test_features_inherit_column_metadata_and_unknown_stypes_are_rejected(spark):
    df = spark.createDataFrame(pd.DataFrame({"size": [1.5]})).withColumn(
        "day.opened", current_date()
    )
    annotated_df = attach_metadata(df, {"day.opened": {"description": "Opened"}})
    with pytest.raises(ValueError, match="Unknown semantic types"):
        fit_table_models(annotated_df, {"size": "image"}, [])
    stypes = resolve_stypes(annotated_df, {"size": "image", "day.opened": None})
    assert stypes == {"size": "numerical", "day.opened": "timestamp"}
    expanded_df, *_ = SemanticEncoding.fit(annotated_df, stypes).expand(annotated_df)
    expected = {
        "description": "Opened",
        "stype": "timestamp",
        "source_column": "day.opened",
    }
    assert expanded_df.schema["day.opened:month"].metadata == expected
