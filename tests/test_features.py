"""Tests for sampling, dataset splits, minibatches, feature encoding and approximate AUC."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.learning import dictionaries, metrics, splits
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.kernels import sum_over_rows
from tablewright.operators.relational import joins
from tablewright.plans import census
from tablewright.plans.features import jobs
from tablewright.session import create_local_df, materialize, session_settings
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows, records


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(
    spark, medium_dir
):
    people_df = census.read_people(spark, medium_dir)
    sample_df = jobs.seeded_row_sample(spark, medium_dir)
    assert_same_rows(
        splits.sample_rows(people_df.repartition(5), census.KEY_COL, 5000),
        records(sample_df),
    )
    assert sample_df.select(*people_df.columns).exceptAll(people_df).isEmpty()
    sample_pdf = sample_df.toPandas()
    assert (
        sorted(sample_pdf.draw_no) == list(range(1, 5001))
        and sample_pdf.person_id.is_unique
    )
    counts = np.histogram(
        sample_pdf.person_id,
        np.quantile(people_df.toPandas().person_id, [0, 0.25, 0.5, 0.75, 1]),
    )[0]
    assert counts / 5000 == pytest.approx(0.25, abs=0.03)
    assert (
        abs(np.corrcoef(sample_pdf.draw_no, sample_pdf.person_id.rank())[0, 1]) < 0.05
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    assert splits.sample_rows(spark.range(7), "id", 100).count() == 7


@pytest.mark.parametrize("rows", [0, 1, 7, 90])
def test_ordered_subsets_have_exact_sizes(spark, rows):
    df = spark.range(rows).selectExpr(f"{2**61} + id * id AS key").repartition(3)
    actual = [
        row.subset
        for row in splits.with_ordered_subset(df, "key", [0.7, 0.15])
        .sort("key")
        .collect()
    ]
    train_size = rows * 70 // 100
    val_size = rows * 15 // 100
    assert actual == ["train"] * train_size + ["val"] * val_size + ["test"] * (
        rows - train_size - val_size
    )


def test_keyed_split_depends_only_on_key(spark, medium_dir):
    split = jobs.keyed_split(spark, medium_dir).toPandas().sort_values("transaction_id")
    is_train = split.subset == "train"
    assert split.transaction_id.is_unique and set(split.subset) == {"train", "val"}
    for segment in (
        is_train,
        is_train[:5000],
        is_train[-5000:],
        is_train[split.transaction_id % 2 == 0],
    ):
        assert segment.mean() == pytest.approx(0.8, abs=2 / np.sqrt(len(segment)))
    keys_df = create_local_df(
        spark, [(key,) for key in split.transaction_id[:50]], "id bigint"
    )
    assert [
        row[0] for row in keys_df.select(splits.assign_subset_by_key("id")).collect()
    ] == list(split.subset[:50])


def test_ordered_and_shuffled_minibatches_cover_each_split(spark, medium_dir):
    batches = (
        jobs.minibatch_assignment(spark, medium_dir).toPandas().sort_values("person_id")
    )
    for _, split in batches.groupby("split_name"):
        assert (
            list(split.ordered_position)
            == sorted(split.shuffled_position)
            == list(range(len(split)))
        )
        assert split.ordered_batch.equals(split.ordered_position // 256)
        assert split.shuffled_batch.equals(split.shuffled_position // 256)
        assert abs(split.ordered_position.corr(split.shuffled_position)) < 0.1


def test_target_noise_has_expected_standard_deviation(spark, medium_dir):
    people = jobs.noisy_regression_targets(spark, medium_dir).toPandas()
    education_noise = people.education_years - people.education_number
    age_noise = people.predicted_age - people.age
    assert people.predicted_age.isna().equals(people.age.isna())
    assert (education_noise.std(), age_noise.std()) == pytest.approx((0.8, 3), rel=0.04)
    assert (
        max(
            abs(education_noise.mean()) / 0.8,
            abs(age_noise.mean()) / 3,
            abs(education_noise.corr(age_noise)),
        )
        < 0.05
    )


def test_positional_split_partition_can_be_read_directly(spark, small_dir, tmp_path):
    jobs.positional_split(spark, small_dir, tmp_path)
    validation_df = spark.read.parquet(
        OutputFolder(spark, tmp_path).latest("people") + "/split_70_15_15=val"
    )
    assert validation_df.count() == 150 and "c_feature_0" in validation_df.columns


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_saved_category_codes_encode_new_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    train_df = create_local_df(
        spark, [("b", None), ("B", None), (" a", None)], "x string, y string"
    )
    codes_df = OutputFolder(spark, tmp_path).write_table(
        "codes", dictionaries.fit_category_codes(train_df, ["x", "y"])
    )
    new_df = create_local_df(spark, [("b", "new"), ("a", None)], "x string, y string")
    expected = [
        {"x": "b", "codes": [2, 0], "unseen_count": 1},
        {"x": "a", "codes": [3, 0], "unseen_count": 2},
    ]
    assert_same_rows(
        dictionaries.with_category_codes(new_df, ["x", "y"], codes_df), expected
    )


def test_warns_about_classes_missing_from_training_split(spark, caplog):
    df = create_local_df(
        spark, [("train", 0), ("test", 7), ("val", 7)], "split string, y int"
    )
    dictionaries.warn_unless_binary(
        dictionaries.count_categories(df, ["y"], "split"), "y"
    )
    assert "but has 1" in caplog.text and "Class '7' of y has 2 rows" in caplog.text


def test_feature_table_metadata_lists_source_columns(spark, small_dir, tmp_path):
    jobs.annotated_feature_table(spark, small_dir, tmp_path)
    metadata = (
        OutputFolder(spark, tmp_path)
        .read_table("features")
        .schema["numerical"]
        .metadata
    )
    assert metadata["columns"] == ["customer_age_years", "income_annual_usd"]
    assert [entry["column_name"] for entry in metadata["entries"]] == metadata[
        "columns"
    ]


def test_feature_table_appends_array_features_after_packed_features(spark, small_dir):
    customers_df, catalog_df = [
        read_table(spark, small_dir, name)
        for name in ("legacy_customers", "column_catalog")
    ]
    annotations = TableAnnotations.load(
        catalog_df, "legacy_customers", customers_df.columns
    )
    df = dictionaries.build_feature_table(
        customers_df, "cust_id", annotations, ["multicategorical", "sequence_numerical"]
    )
    assert df.columns == [
        "cust_id",
        "numerical",
        "categorical",
        "targets",
        "tags",
        "bal_hist",
    ]
    expected_df = customers_df.selectExpr(
        "cust_id", "tags", "array(double(var_2), double(debt)) AS numerical"
    )
    assert_same_rows(
        df, [row | {"categorical": [], "targets": []} for row in records(expected_df)]
    )


def test_annotated_split_fills_null_categories(spark, small_dir):
    split_df = jobs.read_annotated_split(spark, small_dir, "test")
    people_df = (
        census.read_people(spark, small_dir)
        .where("split_name = 'test'")
        .drop("split_name")
    )
    assert_same_rows(split_df, records(people_df.fillna("Unknown")))
    assert split_df.columns == people_df.columns and all(
        field.metadata["description"] for field in split_df.schema
    )


def test_saved_feature_space_handles_constant_null_and_unseen_values(spark, tmp_path):
    ddl = "v double, same double, nil double, kind string, only string, tags array<string>"
    train_df = create_local_df(
        spark,
        [(1, 0.1, None, "a", "k", ["x"]), (3, 0.1, None, "b", "k", ["y", None, "y"])],
        ddl,
    )
    FeatureSpace.fit(train_df, train_df.columns[:3], train_df.columns[3:]).save(
        str(tmp_path / "space")
    )
    space = FeatureSpace.load(spark, str(tmp_path / "space"))
    new_df = create_local_df(
        spark,
        [(3, 9, 9, "b", "k", ["z", "y", "x"]), (None, None, None, "new", None, None)],
        ddl,
    )
    assert space.names == [
        "v",
        "same",
        "nil",
        "kind_a",
        "kind_b",
        "only_k",
        "tags_x",
        "tags_y",
    ]
    rows = (
        space.with_sparse_input(space.with_standardized(new_df, "dense"), "sparse")
        .sort("kind")
        .collect()
    )
    assert [row.dense for row in rows] == [
        [1, 0, 0, -1, 1, 0, 1, 1],
        [0, 0, 0, -1, -1, 0, -1, -1],
    ]
    assert [list(row.sparse.toArray()) for row in rows] == [
        [1, 0, 0, 0, 1, 1, 1, 1],
        [0] * 8,
    ]


def test_sum_over_rows_tree_aggregates_many_partitions(spark):
    df = spark.range(60, numPartitions=70).select(
        array(col("id").cast("double"), lit(1.0)).alias("pair")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "70"}):
        assert sum_over_rows(df, lambda block: block.sum(axis=0), (2,)).tolist() == [
            1770,
            60,
        ]


def test_approximate_auc_is_within_tolerance_across_logit_distributions(spark):
    logit_expr = """CASE id % 5
        WHEN 0 THEN noise + y_true WHEN 1 THEN round(noise + y_true) WHEN 2 THEN 800 + 1e-9 * (noise - y_true)
        WHEN 3 THEN exp(80 * (noise + y_true)) ELSE 0.0 END AS output"""
    df = spark.range(100_000).selectExpr(
        "id", "double(hash(id) % 4 = 0) AS y_true", "hash(id, 1) / 1e9 AS noise"
    )
    scored_df = df.selectExpr(
        "if(id < 60, 5 + id div 6, id % 5) AS task",
        "y_true",
        logit_expr,
        "0.0d AS loss",
    )
    exact = {
        row.task: row.auc
        for row in metrics.binary_metrics(scored_df, ["task"]).collect()
    }
    estimated = {
        row.task: row.auc_estimate
        for row in metrics.approximate_auc(scored_df, ["task"]).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.005)
    assert (
        metrics.approximate_auc(scored_df.where("y_true = 1"), []).first().auc_estimate
        == 0.5
    )


def test_one_hot_encoding_avoids_skew_when_features_are_too_large_to_broadcast(
    spark, monkeypatch
):
    exprs = ("id % 4000 AS key", "'web' AS channel", "nullif(id % 2000, 7) AS buyer")
    df = materialize(spark.range(4100).selectExpr(*exprs))
    columns = ["channel", "buyer"]
    expected = records(dictionaries.one_hot_encode_long(df, "key", columns))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(dictionaries, "_FREQUENT_FEATURES", 100)
    monkeypatch.setattr(dictionaries, "_ROWS_PER_TASK", 200)
    encoded_df = dictionaries.one_hot_encode_long(df, "key", columns)
    assert_same_rows(encoded_df, expected)
    assert len(expected) == 7998
    assert (
        encoded_df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
        < 400
    )
