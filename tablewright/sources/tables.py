"""Input tables for the packaged jobs. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

CENSUS_CATEGORICAL = tuple(f"c_feature_{i}" for i in range(8))
CENSUS_NUMERIC = tuple(f"n_feature_{i}" for i in range(6))
CENSUS_TARGET = "target_col"
CENSUS_SENSITIVE = ("c_feature_5", "c_feature_6")

# Primary keys of the datasets that have stored rows. Rows with the same key are exact duplicates.
DATASET_PRIMARY_KEYS = {
    "census_people": "person_id",
    "customer_transactions": "transaction_id",
    "legacy_customers": "cust_id",
}

SCHEMAS = {
    "census_people": ", ".join(
        ["person_id bigint", "split_name string"]
        + [f"{name} string" for name in CENSUS_CATEGORICAL]
        + [f"{name} int" for name in (*CENSUS_NUMERIC, CENSUS_TARGET)]
    ),
    "census_lines": "line_id bigint, file_name string, line_no int, received_at timestamp, line_text string",
    "model_outputs": """
        output_id bigint, run_id bigint, epoch_no int, phase string, batch_no int, task_name string,
        task_type string, person_id bigint, y_true double, outputs array<double>""",
    "customer_transactions": """
        transaction_id bigint, customer_id bigint, transaction_date timestamp, received_at timestamp,
        customer_segment string, customer_region string, customer_age_years int, income_annual_usd int,
        product_category string, channel string, transaction_amount_usd decimal(12,2), flag_paid boolean,
        memo string""",
    "legacy_customers": """
        cust_id bigint, f1 string, var_2 decimal(14,2), ccy string, fx decimal(10,6), debt decimal(14,2),
        opn_dt date, natid string, tags array<string>, bal_hist array<double>""",
    "dataset_catalog": "dataset_name string, description string, business_domain string, schema_version string",
    "column_catalog": """
        dataset_name string, column_name string, ordinal bigint, description string, data_type string,
        stype string, purpose string, unit string, valid_min double, valid_max double,
        categories array<string>, missing_allowed boolean, examples array<string>, business_meaning string,
        business_purpose string, preprocessing_notes string, business_owner string, privacy_level string,
        feature_importance string, feature_level string, quality_checks array<string>,
        related_columns array<string>, last_validation_date string""",
    "column_annotations": """
        annotation_id bigint, annotated_at timestamp, received_at timestamp, dataset_name string,
        column_name string, description string, stype string, purpose string, categories array<string>,
        preprocessing_notes string, business_meaning string""",
    "schema_files": "file_id bigint, saved_at timestamp, file_path string, file_kind string, body string",
    "feature_requirements": """
        requirement_id bigint, dataset_name string, subject_area string, concept string, granularity string,
        value_type string, business_purpose string, owner_team string, business_importance string,
        regulatory_impact string, privacy_level string, is_target boolean, is_identifier boolean""",
    "question_log": """
        question_id bigint, asked_at timestamp, received_at timestamp, dataset_name string,
        question_text string""",
    "stop_words": "word string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table with the schema inferred from its files, for schema discovery and validation jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated transactions. Only ``transaction_id`` and the given columns are scanned and shuffled."""
    return (
        read_table(spark, data_dir, "customer_transactions")
        .select("transaction_id", *columns)
        .distinct()
    )


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a digest of the tables' file paths, sizes and modification times, without reading file contents."""
    paths = [table_path(data_dir, name) for name in names]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"
