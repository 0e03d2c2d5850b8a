"""Jobs that profile the stored tables and infer their schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.text import extract_matches
from tablewright.operators.catalog import summaries
from tablewright.operators.catalog.entries import (
    TableAnnotations,
    attach_metadata,
    get_dataset_entries,
)
from tablewright.operators.catalog.relationships import key_containment
from tablewright.operators.quality import profiles
from tablewright.operators.quality.associations import compute_annotated_associations
from tablewright.operators.quality.discovery import build_column_metadata, infer_schema
from tablewright.operators.quality.report import build_report_sections
from tablewright.session import run_concurrently, materialize, union_all
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    CENSUS_NUMERIC,
    DATASET_PRIMARY_KEYS,
    read_with_inferred_schema,
    read_table,
)

CANDIDATE_JOINS = (
    ("customer_transactions.customer_id", "legacy_customers.cust_id"),
    ("model_outputs.person_id", "census_people.person_id"),
)


def dataset_inspection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: str = "train",
) -> DataFrame:
    """Return types, counts and sample values for one census split, and save its shape and first rows as JSON."""
    people = read_with_inferred_schema(spark, data_dir, "census_people").filter(
        col("split_name") == split
    )
    inspection, row_count, first_rows = run_concurrently(
        spark,
        lambda: profiles.inspect_values(people, "person_id"),
        people.count,
        lambda: people.orderBy("person_id").take(5),
    )
    summary = {
        "column_names": people.columns,
        "shape": [row_count, len(people.columns)],
        "types": dict(people.dtypes),
        "first_rows": [row.asDict() for row in first_rows],
    }
    OutputFolder.for_job(spark, "dataset_inspection", output_dir).write_record(
        "inspection", summary
    )
    return inspection


def auto_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, ...] = tuple(DATASET_PRIMARY_KEYS),
) -> DataFrame:
    """Infer metadata for every column of the given tables.

    Writes each schema as JSON and its categories as a table, and registers each table with its metadata as the
    temporary view ``<table>_discovered``.
    """
    outputs = OutputFolder.for_job(spark, "auto_schema_discovery", output_dir)

    def discover_schema(name: str) -> DataFrame:
        df = read_with_inferred_schema(spark, data_dir, name)
        inferred_schema = infer_schema(df)
        inferred_schema = inferred_schema._replace(
            categories=outputs.write_table(
                f"{name}_categories", inferred_schema.categories
            )
        )
        metadata = build_column_metadata(
            inferred_schema, outputs.latest(f"{name}_categories")
        )
        outputs.write_record(f"{name}_schema", {"name": name, "columns": metadata})
        attach_metadata(df, metadata).createOrReplaceTempView(f"`{name}_discovered`")
        return (
            inferred_schema.with_lists()
            .select(lit(name).alias("table_name"), "*")
            .drop("ordinal", "data_type")
        )

    return union_all(
        run_concurrently(spark, *[partial(discover_schema, name) for name in tables])
    )


def annotated_table_description(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, ...] = tuple(DATASET_PRIMARY_KEYS),
) -> DataFrame:
    """Describe tables using their annotations and current statistics, and write one document per table."""
    catalog = read_table(spark, data_dir, "column_catalog").filter(
        col("dataset_name").isin(*tables)
    )

    def compute_column_stats(name: str) -> DataFrame:
        df = read_with_inferred_schema(spark, data_dir, name)
        categorical_cols = TableAnnotations.load(catalog, name, df.columns).columns(
            stype="categorical"
        )
        return profiles.exact_profile(df, categorical_cols).withColumn(
            "dataset_name", lit(name)
        )

    column_stats = union_all(
        run_concurrently(
            spark, *[partial(compute_column_stats, name) for name in tables]
        )
    )
    descriptions = summaries.describe_entries(catalog, column_stats)
    outputs = OutputFolder.for_job(spark, "annotated_table_description", output_dir)
    outputs.write_documents(
        "descriptions",
        summaries.build_description_sections(descriptions),
        "dataset_name",
    )
    return descriptions


def stored_table_summary(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = tuple(DATASET_PRIMARY_KEYS),
) -> DataFrame:
    """Build a text summary of each table: its documented schema, then its actual shape and missing values."""
    catalog, datasets = [
        read_table(spark, data_dir, name).filter(col("dataset_name").isin(*tables))
        for name in ("column_catalog", "dataset_catalog")
    ]
    column_stats = union_all(
        profiles.basic_profile(
            read_with_inferred_schema(spark, data_dir, name)
        ).withColumn("dataset_name", lit(name))
        for name in tables
    )
    return summaries.with_table_stats(
        summaries.build_schema_summaries(catalog, datasets), column_stats
    )


def table_profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, ...] = tuple(DATASET_PRIMARY_KEYS),
) -> DataFrame:
    """Compute pairwise associations between numerical or categorical columns, and write an HTML report per table.

    Columns are selected by their catalog annotations. The report also shows every column's counts, range, mean and
    business context. Duplicate rows and placeholder values are not filtered out.
    """
    catalog = read_table(spark, data_dir, "column_catalog")

    def profile_table(name: str) -> tuple[DataFrame, DataFrame]:
        df = read_with_inferred_schema(spark, data_dir, name)
        associations = materialize(
            compute_annotated_associations(
                df, TableAnnotations.load(catalog, name, df.columns)
            )
        )
        column_stats = (
            profiles.exact_profile(df, df.columns)
            .join(profiles.compute_numeric_means(df), "column_name", "left")
            .join(get_dataset_entries(catalog, name), "column_name", "left")
        )
        dataset_col = lit(name).alias("dataset_name")
        return associations.select(dataset_col, "*"), build_report_sections(
            f"Profile of {name}", column_stats, associations
        ).select(dataset_col, "*")

    association_dfs, report_dfs = zip(
        *run_concurrently(spark, *[partial(profile_table, name) for name in tables]),
        strict=True,
    )
    outputs = OutputFolder.for_job(spark, "table_profile_report", output_dir)
    outputs.write_documents("html_reports", union_all(report_dfs), "dataset_name")
    return union_all(association_dfs)


def approximate_column_profile(
    spark: SparkSession, data_dir: str, table: str = "customer_transactions"
) -> DataFrame:
    """Profile every column of a large table in one scan, with approximate distinct counts and quartiles."""
    return profiles.approximate_profile(
        read_with_inferred_schema(spark, data_dir, table)
    )


def list_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile one column of each array-valued semantic type: label sets, sequences, embeddings and tokens."""
    customers = read_table(spark, data_dir, "legacy_customers")
    memos = read_table(spark, data_dir, "customer_transactions").select(
        extract_matches("memo", r"\S+").alias("memo")
    )
    return union_all(
        [
            profiles.array_profile(customers, "tags", "multicategorical"),
            profiles.array_profile(customers, "bal_hist", "sequence_numerical"),
            profiles.array_profile(
                read_table(spark, data_dir, "embeddings"), "embedding", "text_embedded"
            ),
            profiles.array_profile(memos, "memo", "text_tokenized"),
        ]
    )


def numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments, min/max and exact quartiles for the numerical census features."""
    return profiles.numeric_profile(
        read_table(spark, data_dir, "census_people"), CENSUS_NUMERIC
    )


def join_key_containment(
    spark: SparkSession,
    data_dir: str,
    joins: tuple[tuple[str, str], ...] = CANDIDATE_JOINS,
) -> DataFrame:
    """Measure containment in both directions for pairs of join keys, each given as ``table.column``."""

    def read_key_column(qualified_name: str) -> DataFrame:
        table_name, column_name = qualified_name.split(".", 1)
        return read_table(spark, data_dir, table_name).select(
            col(column_name).alias(qualified_name)
        )

    return union_all(
        [
            key_containment(read_key_column(left), read_key_column(right))
            for left, right in joins
        ]
    )
