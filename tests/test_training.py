"""Tests for training jobs, evaluated on held-out data, and for restarts of the staged pipeline."""

import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from tablewright.operators.learning.fairness import (
    ParityNotMetError,
    fit_with_parity,
    build_parity_report,
)
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import Trainer, fit_model, load_model
from tablewright.operators.learning.multitask import MultiTaskModel
from tablewright.operators.learning.targets import Task, fit_targets
from tablewright.plans import census
from tablewright.plans.training import jobs, stages
from tablewright.plans.training.steps import compute_metrics_by_group, subset
from tablewright.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows, auc, read_json_lines, records
from tests.tables import add_file, read_rows


def held_out(df, key="person_id"):
    """Return the validation rows after asserting that they are the last 20% in key order."""
    pdf = df.toPandas().sort_values(key)
    train_count = len(pdf) * 4 // 5
    assert list(pdf.subset) == ["train"] * train_count + ["val"] * (
        len(pdf) - train_count
    )
    return pdf[train_count:]


@pytest.fixture(scope="module")
def toy(spark):
    """Build a dataset with feature-derived labels, nulls, and a category and class unseen in training."""
    df = spark.range(1200, numPartitions=2).selectExpr(
        "id",
        "if(id < 900, 'train', 'val') AS subset",
        "if(id % 97 = 0, NULL, hash(id) / 2e9) AS x",
        "CASE WHEN id > 1195 THEN 'new' WHEN id % 89 > 0 THEN string(id % 3) END AS kind",
    )
    df = df.selectExpr(
        "*",
        "int(x > 0) AS sign",
        "concat('c', kind) AS shelf",
        "1000 + 3 * x + id % 3 AS size",
    )
    tasks = [
        Task("sign", "binary"),
        Task("shelf", "categorical"),
        Task("size", "regression"),
    ]
    return (
        df,
        FeatureSpace.fit(subset(df, "train"), ["x"], ["kind"]),
        fit_targets(df, tasks),
    )


def test_senior_classifier(spark, medium_dir, tmp_path):
    val = held_out(jobs.senior_classifier_run(spark, medium_dir, tmp_path))
    assert (
        val.probability.between(0, 1).all()
        and (val.predicted == (val.probability > 0.5)).all()
    )
    accuracy = 100 * (val.predicted == val.label).mean()
    assert accuracy > 95
    assert OutputFolder(spark, tmp_path).read_record("metrics")["val"][
        "accuracy"
    ] == pytest.approx(accuracy)
    summary = OutputFolder(spark, tmp_path).read_record("fit")
    assert summary["converged"] and summary["table_rows"] == len(
        read_rows(medium_dir, "census_people")
    ) > 5 * len(val)


def test_fit_reports_non_convergence_at_max_iterations(toy, caplog):
    df, space, targets = toy
    model = fit_model(df, space, targets[0], Trainer(max_iterations=2))
    assert (
        model.convergence == {"iterations": 2, "converged": False}
        and "has not converged" in caplog.text
    )


def test_noisy_age_regression(spark, medium_dir):
    val = held_out(jobs.noisy_age_regression_run(spark, medium_dir))
    assert (val.label - val.age).std() == pytest.approx(2, abs=0.1)
    assert np.sqrt(np.square(val.predicted - val.label).mean()) == pytest.approx(
        2, abs=0.15
    )


def test_age_group_classifier(spark, medium_dir):
    val = held_out(jobs.age_group_classifier_run(spark, medium_dir))
    assert dict(zip(val.label, val.label_code)) == {
        "Adult": 0,
        "Middle": 1,
        "Senior": 2,
        "Young": 3,
    }
    assert (val.predicted == val.label).mean() > 0.9


def test_single_class_raises_for_multiclass_and_warns_for_binary(
    spark, small_dir, tmp_path, caplog
):
    people = read_rows(small_dir, "census_people")
    young_people = people.filter(
        [age in range(18, 26) for age in people["n_feature_0"].to_pylist()]
    )
    add_file(tmp_path, "census_people", young_people)
    with pytest.raises(ValueError, match="two classes"):
        jobs.age_group_classifier_run(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING):
        assert {
            row.predicted
            for row in jobs.senior_classifier_run(spark, str(tmp_path)).collect()
        } == {0}
    assert "should have 2 classes" in caplog.text


@pytest.mark.parametrize("family", ["linear", "forest"])
def test_multitask_model_learns_four_targets(spark, medium_dir, family):
    result = jobs.multitask_four_target_run(spark, medium_dir, family=family).toPandas()
    assert result.person_id.nunique() == 1000
    classification = result.dropna(subset="label_class")
    regression = result.dropna(subset="label_value")
    accuracies = (
        (classification.label_class == classification.predicted_class)
        .groupby(classification.task_name)
        .mean()
    )
    assert (
        len(accuracies) == 3
        and accuracies.min() > 0.83
        and len(classification) + len(regression) == len(result)
    )
    assert (
        regression.predicted_value - regression.label_value
    ).std() < 0.45 * regression.label_value.std()


def test_total_loss_decreases_each_epoch(spark, medium_dir):
    history = jobs.multitask_loss_history(spark, medium_dir).toPandas()
    totals = history.groupby("epoch_no")[["train_loss", "val_loss"]].sum()
    assert len(history) == 12 and (totals.diff().dropna() < 0).all(axis=None)
    assert np.allclose(history.total_val_loss, totals.val_loss[history.epoch_no])


def test_nine_target_experiment(spark, medium_dir, tmp_path):
    metrics = (
        jobs.nine_target_experiment(spark, medium_dir, tmp_path)
        .toPandas()
        .set_index("task_name")
    )
    labels = (
        census.with_targets(census.read_people(spark, medium_dir))
        .toPandas()
        .sort_values("person_id")[metrics.index]
    )
    assert metrics.train_rows.equals(
        labels[:7000].count()
    ) and metrics.test_rows.equals(labels[8500:].count())
    regression = metrics[metrics.task_type == "regression"]
    classification = metrics[metrics.task_type != "regression"]
    assert (
        regression.rmse < 0.5 * labels[regression.index].std()
    ).all() and regression.class_count.isna().all()
    assert (
        classification.accuracy.min() > 80
        and metrics.auc.min() > 0.85
        and metrics.auc.count() == 3
    )
    assert (classification.class_count == labels[classification.index].nunique()).all()
    assert OutputFolder(spark, tmp_path).read_table("loss_history").count() == 9 * 6


def test_loss_history_is_accurate_and_independent_of_partitioning(spark, toy):
    df, space, targets = toy
    model = MultiTaskModel.fit(df, space, targets, epochs=4)
    repartitioned_model = MultiTaskModel.fit(
        df.repartition(5), space, targets, epochs=4
    )
    assert_same_rows(
        repartitioned_model.history(spark), records(model.history(spark)), 1e-6
    )
    task_metrics = compute_metrics_by_group(
        model.predict(subset(df, "val"), "id"), "task_name"
    )
    reported_losses = {
        row.task_name: row.val_loss
        for row in model.history(spark).where("epoch_no = 4").collect()
    }
    assert reported_losses == pytest.approx(
        {name: metrics["loss"] for name, metrics in task_metrics.items()}
    )
    assert (
        task_metrics["shelf"]["row_count"] == targets[1].rows("val")
        and 95 < task_metrics["shelf"]["accuracy"] < 100
    )
    assert model.predict(df.select("id", "x", "kind"), "id").count() == 3 * 1200


def test_single_task_head_matches_multitask_predictions(toy):
    df, space, targets = toy
    model = MultiTaskModel.fit(df, space, targets, epochs=2)
    multitask_predictions = (
        model.predict(df, "id").where("task_name = 'sign'").select("id", "outputs")
    )
    assert_same_rows(
        model.task_model("sign").predict(df), records(multitask_predictions)
    )


def test_hidden_columns_are_excluded_from_training(toy):
    df, space, _ = toy
    (target,) = fit_targets(df, [Task("sign", "binary", hidden=["x"])])
    assert (
        MultiTaskModel.fit(df, space, [target], epochs=1)
        .task_model("sign")
        .column_importances()["x"]
        == 0
    )
    assert list(fit_model(subset(df, "train"), space, target).column_importances()) == [
        "kind"
    ]


@pytest.mark.parametrize(
    ("family", "task"), [("linear", 1), ("forest", 0), ("forest", 2), ("neural", 1)]
)
def test_each_model_family_trains_and_reloads(spark, toy, tmp_path, family, task):
    df, space, targets = toy
    model = fit_model(subset(df, "train"), space, targets[task], Trainer(family))
    metrics = compute_metrics_by_group(model.with_truth(model.predict(df)), "subset")[
        "val"
    ]
    assert metrics["row_count"] == targets[task].rows("val")
    assert metrics.get("accuracy", 100) > 95 and metrics.get("rmse", 0) < 1
    assert max(model.column_importances().items(), key=lambda pair: pair[1])[0] == (
        "kind" if task == 1 else "x"
    )
    model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        load_model(spark, str(tmp_path / "model")).predict(df),
        records(model.predict(df)),
    )


def test_forest_scores_after_session_uses_observation(toy):
    df, space, targets = toy
    df.observe(Observation(), count("*")).count()
    assert (
        len(fit_model(df, space, targets[0], Trainer("forest")).predict(df).collect())
        == 1200
    )


def test_catalog_model_trains_and_scores_on_all_semantic_types(spark, tmp_path):
    exprs = {
        "numerical": "string(b0)",
        "categorical": "if(b1 = 1, 'on', NULL)",
        "timestamp": "make_date(2000 + int(id % 20), 1 + 5 * b2, 9)",
        "multicategorical": "if(b3 = 1, array('a', NULL, 'b', 'b'), if(id % 2 = 0, array('a'), NULL))",
        "sequence_numerical": "array(double('nan'), double(id % 3), double(b4), NULL)",
        "text_embedded": "array(float(id % 5), float(b5))",
        "text_tokenized": "concat('The ', if(b6 = 1, 'RED, ', ''), 'kite ', id % 4)",
    }
    bits_df = spark.range(1500).selectExpr(
        "id", *[f"pmod(hash(id, {i}), 2) AS b{i}" for i in range(7)]
    )
    df = bits_df.selectExpr(
        "id", *map(" AS ".join, zip(exprs.values(), exprs)), "b0+b1+b2+b3+b4+b5+b6 AS y"
    )
    add_file(tmp_path, "kites", df.toArrow())
    add_file(tmp_path, "new_kites", df.drop("y").toArrow())
    entry = {"dataset_name": "kites", "ordinal": 1, "purpose": "feature"}
    catalog = pa.Table.from_pylist(
        [entry | {"column_name": stype, "stype": stype} for stype in exprs]
    )
    add_file(tmp_path, "column_catalog", catalog)
    metrics = jobs.catalog_model_training(
        spark, str(tmp_path), tmp_path / "out", "kites", "y"
    ).collect()
    assert len(metrics) == 2 and max(row.rmse for row in metrics) < 0.01
    predictions = jobs.catalog_model_scoring(
        spark, str(tmp_path), tmp_path / "out", "new_kites"
    )
    assert_same_rows(
        predictions, records(df.selectExpr("id", "double(y) AS predicted")), 0.01
    )


def test_customers_are_scored_from_dates_tags_and_balances(spark, small_dir, tmp_path):
    jobs.catalog_model_training(spark, small_dir, tmp_path)
    space = load_model(spark, OutputFolder(spark, tmp_path).latest("model")).space
    assert {name.split(":")[0] for name in space.columns} == {
        "f1",
        "var_2",
        "opn_dt",
        "tags",
        "bal_hist",
    }
    predictions = jobs.catalog_model_scoring(spark, small_dir, tmp_path).toPandas()
    assert (
        len(predictions) == len(read_rows(small_dir, "legacy_customers"))
        and np.isfinite(predictions.predicted).all()
    )


def test_experiment_writes_component_report_when_enabled(spark, small_dir, tmp_path):
    assert (
        jobs.nine_target_experiment(
            spark, small_dir, tmp_path, epochs=1, analyse_components=True
        ).count()
        == 9
    )
    assert (
        OutputFolder(spark, tmp_path).read_table("component_report").first().row_count
        == 1000
    )


def test_annotated_model(spark, medium_dir, tmp_path):
    test = jobs.annotated_model_run(spark, medium_dir, tmp_path).toPandas()
    labelled = test.dropna(subset="label")
    assert (
        len(test)
        == census.read_people(spark, medium_dir).where("split_name = 'test'").count()
        > len(labelled)
    )
    assert (labelled.label == labelled.predicted).mean() > max(
        0.83, (labelled.label == "0").mean()
    )
    assert [
        row["column_name"] for row in read_json_lines(tmp_path / "absent_columns")
    ] == ["n_feature_6"]
    assert (
        OutputFolder(spark, tmp_path).read_record("explanation")["feature_count"]
        == test.feature_count[0]
        == 14
    )


def test_returns_no_predictions_without_annotated_target(spark, small_dir, tmp_path):
    catalog = read_rows(small_dir, "column_catalog")
    add_file(
        tmp_path,
        "column_catalog",
        catalog.filter([role != "target" for role in catalog["purpose"].to_pylist()]),
    )
    add_file(tmp_path, "census_people", read_rows(small_dir, "census_people"))
    assert jobs.annotated_model_run(spark, str(tmp_path)).count() == 0


def test_pca_and_original_feature_models_beat_baselines(spark, medium_dir):
    metrics = (
        jobs.pca_versus_original_models(spark, medium_dir)
        .toPandas()
        .set_index(["task_name", "feature_set"])
    )
    val = (
        census.with_targets(census.read_people(spark, medium_dir))
        .toPandas()
        .sort_values("person_id")[7000:8500]
    )
    assert (
        list(metrics.feature_count["high_earner"]) == [14, 10]
        and (metrics.training_seconds > 0).all()
    )
    for name in ("high_earner", "work_sector"):
        assert (
            metrics.accuracy[name].min()
            > 100 * val[name].value_counts(normalize=True).max()
        )
    assert metrics.mse["predicted_age"].max() < val.predicted_age.var()


def test_feature_importance_ranks_education_highly(spark, medium_dir, tmp_path):
    result = (
        jobs.feature_importance_with_context(spark, medium_dir, tmp_path)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        len(result) == 14
        and result.importance.sum() == pytest.approx(1)
        and result.importance.is_monotonic_decreasing
    )
    assert {"c_feature_1", "n_feature_2"} & set(result.column_name[:5])
    assert "n_feature_4" not in set(result.column_name[:3])
    model_metadata = OutputFolder(spark, tmp_path).read_record("model")
    assert model_metadata["schema_version"] and set(model_metadata["columns"]) == set(
        result.column_name
    )


def test_reweighting_reduces_large_parity_gap(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 'a', NULL) AS side", "hash(id) / 1e9 AS x"
    )
    df = df.withColumn(
        "y", expr("int(x + hash(id, 1) / 1.5e9 + if(side = 'a', 1, -0.5) > 0)")
    )
    train = df.where("id < 4000")
    test = df.where("id >= 4000")
    (target,) = fit_targets(train, [Task("y", "binary")])
    result = fit_with_parity(
        train, FeatureSpace.fit(train, ["x"], ["side"]), target, ["side"]
    )
    before, after = [
        build_parity_report(model, test, ["side"], 0.02).toPandas()
        for model in (result.baseline, result.model)
    ]
    assert (
        result.multipliers.count() == 2
        and before.rate_gap.max() > 0.2
        and after.rate_gap.abs().max() < 0.06
    )
    assert after.accuracy.min() > 70
    with pytest.raises(ParityNotMetError, match="beyond its allowance"):
        fit_with_parity(train, result.model.space, target, ["side"], max_fits=1)


def test_income_model_satisfies_fairness_constraints(spark, medium_dir):
    report = jobs.fairness_constrained_training(spark, medium_dir).toPandas()
    constrained = report[report.model_name == "constrained"]
    assert constrained[constrained.split_name == "train"].within_allowance.all()
    test = constrained[constrained.split_name == "test"]
    assert np.average(test.accuracy, weights=test.row_count) > 82


def test_stages_resume_after_failure_and_rerun_when_inputs_change(
    spark, medium_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "in")
    outputs = OutputFolder(spark, tmp_path / "out")
    lines = read_rows(medium_dir, "census_lines")
    add_file(data_dir, "column_catalog", read_rows(medium_dir, "column_catalog"))
    add_file(data_dir, "census_lines", lines[:500])

    def run_all_stages():
        return [
            stages.validate(outputs, data_dir),
            stages.prepare(outputs),
            stages.train(outputs),
        ]

    def raise_connection_error(*args):
        raise ConnectionError

    with pytest.raises(RuntimeError, match="has not finished"):
        stages.prepare(outputs)
    stages.validate(outputs, data_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(outputs, "write_table", raise_connection_error)
        stages.prepare(outputs)
    assert run_all_stages() == [False, True, True]
    assert run_all_stages() == [False, False, False]

    add_file(data_dir, "census_lines", lines[400:])
    assert run_all_stages() == [True, True, True]
    val = held_out(
        jobs.validate_prepare_train(spark, data_dir, outputs.root), "line_id"
    )
    assert (
        len(val) > 500
        and val.line_id.is_unique
        and auc(val.label, val.probability) > 0.85
    )
