"""Jobs that prepare model input: targets, samples, splits, category encodings and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tablewright.functions.derive import flag
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.learning import dictionaries, splits
from tablewright.operators.relational.ordering import with_row_number
from tablewright.plans import census
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    CENSUS_CATEGORICAL,
    CENSUS_TARGET,
    read_with_inferred_schema,
    read_table,
    read_transactions,
)

POSITIONAL_SPLITS = {
    "split_80_20": (0.8,),
    "split_70_15_15": (0.7, 0.15),
    "split_80_10_10": (0.8, 0.1),
}


def derived_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seven noise-free targets per person: three flags, a scaled score, two mapped classes and an age bin."""
    targets = census.with_targets(census.read_people(spark, data_dir)).select(
        census.KEY_COL, *census.TASKS
    )
    return targets.drop("education_years", "predicted_age")


def noisy_regression_targets(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return education and age targets with seeded Gaussian noise, alongside their source values."""
    return census.with_targets(census.read_people(spark, data_dir), seed=seed).select(
        census.KEY_COL,
        col(census.EDUCATION_NUMBER_COL).alias("education_number"),
        col(census.AGE_COL).alias("age"),
        "education_years",
        "predicted_age",
    )


def seeded_row_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` census rows, numbered in random order."""
    people = census.read_people(spark, data_dir)
    return splits.sample_rows(people, census.KEY_COL, size, seed).select(
        census.KEY_COL, "draw_no", *people.columns[1:]
    )


def positional_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign census rows to exact-size splits in ID order, and write them partitioned by the 70/15/15 split."""
    people = census.read_people(spark, data_dir)
    row_count = people.count()
    split_df = with_row_number(people, [], [census.KEY_COL], "row_index").withColumns(
        {
            name: splits.assign_subset_by_position(
                col("row_index"), row_count, fractions
            )
            for name, fractions in POSITIONAL_SPLITS.items()
        }
    )
    outputs = OutputFolder.for_job(spark, "positional_split", output_dir)
    return outputs.write_table("people", split_df, ["split_70_15_15"]).select(
        census.KEY_COL, "row_index", *POSITIONAL_SPLITS
    )


def keyed_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split transactions by ID alone, so assignments stay stable as new rows arrive."""
    subset = splits.assign_subset_by_key("transaction_id", [train_fraction], seed)
    return read_transactions(spark, data_dir).withColumn("subset", subset)


def minibatch_assignment(
    spark: SparkSession, data_dir: str, batch_size: int = 256, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the rows of each census split to mini-batches, in both ID order and a reproducible shuffled order."""
    people = census.read_people(spark, data_dir).select(census.KEY_COL, "split_name")
    batched_df = splits.with_minibatches(
        people, ["split_name"], census.KEY_COL, batch_size, seed
    )
    return batched_df.select(
        *people.columns,
        "ordered_position",
        "ordered_batch",
        "shuffled_position",
        "shuffled_batch"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and code of every category and class. Warn about target classes that training can't learn."""
    people = census.read_people(spark, data_dir)
    index = dictionaries.count_categories(
        people, [*CENSUS_CATEGORICAL, CENSUS_TARGET], "split_name"
    )
    dictionaries.warn_unless_binary(index, CENSUS_TARGET)
    return index


def encode_with_train_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit category codes on the train split, save the mapping, and use the saved mapping to encode every split."""
    people = dictionaries.fill_unknown(
        census.read_people(spark, data_dir), CENSUS_CATEGORICAL
    )
    fitted_codes = dictionaries.fit_category_codes(
        people.filter(col("split_name") == "train"), CENSUS_CATEGORICAL
    )
    stored_codes = OutputFolder.for_job(
        spark, "encode_with_train_mapping", output_dir
    ).write_table("category_codes", fitted_codes)
    encoded_df = dictionaries.with_category_codes(
        people, CENSUS_CATEGORICAL, stored_codes
    )
    return encoded_df.select(census.KEY_COL, "split_name", "codes", "unseen_count")


def read_annotated_split(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Read the annotated identifier, feature and target columns of one census split, with their metadata.

    Null categorical features are filled with ``Unknown``. Annotated columns missing from the table are skipped.
    """
    people = read_with_inferred_schema(spark, data_dir, "census_people")
    annotations = TableAnnotations.load(
        read_table(spark, data_dir, "column_catalog"), "census_people", people.columns
    )
    split_df = annotations.select(
        people.filter(col("split_name") == split), ("identifier", "feature", "target")
    )
    return dictionaries.fill_unknown(
        split_df, annotations.columns(purpose="feature", stype="categorical")
    )


def annotated_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions as model-ready arrays of the features and targets annotated in the catalog."""
    transactions = read_with_inferred_schema(spark, data_dir, "customer_transactions")
    catalog = read_table(spark, data_dir, "column_catalog")
    annotations = TableAnnotations.load(
        catalog, "customer_transactions", transactions.columns
    )
    outputs = OutputFolder.for_job(spark, "annotated_feature_table", output_dir)
    return outputs.write_table(
        "features",
        dictionaries.build_feature_table(transactions, "transaction_id", annotations),
    )


def onehot_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a vector of unscaled numeric and one-hot features per person, and save the feature names and widths."""
    people = census.read_people(spark, data_dir)
    feature_space = census.fit_feature_space(people)
    outputs = OutputFolder.for_job(spark, "onehot_feature_matrix", output_dir)
    outputs.write_table(
        "feature_names",
        feature_space.features().select("position", "feature_name").sort("position"),
    )
    widths = {feature.name: feature.width for feature in feature_space.categorical}
    outputs.report(
        "widths",
        {
            "categories": widths,
            "one_hot": sum(widths.values()),
            "combined": feature_space.width,
        },
    )
    active_count = sum(flag(isnotnull(name)) for name in CENSUS_CATEGORICAL)
    return feature_space.with_one_hot(people, "features").select(
        census.KEY_COL, "features", active_count.alias("active_count")
    )


def onehot_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode transactions in long format, which also suits high-cardinality columns such as customer ID."""
    categorical_cols = [
        "customer_segment",
        "customer_region",
        "product_category",
        "channel",
        "customer_id",
    ]
    return dictionaries.one_hot_encode_long(
        read_table(spark, data_dir, "customer_transactions"),
        "transaction_id",
        categorical_cols,
    )


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale numeric and one-hot features to zero mean and unit variance, and save the scaling parameters for reuse."""
    people = census.read_people(spark, data_dir)
    feature_space = census.fit_feature_space(people)
    outputs = OutputFolder.for_job(spark, "standardized_features", output_dir)
    feature_space.save(outputs.new_version("feature_space"))
    return feature_space.with_standardized(people, "features").select(
        census.KEY_COL, "features"
    )
