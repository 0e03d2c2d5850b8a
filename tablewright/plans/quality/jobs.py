"""Data quality jobs that validate rows against the catalog metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablewright.functions.derive import cap
from tablewright.operators.catalog.entries import ENTRY_KEY, TableAnnotations
from tablewright.operators.quality import outliers, rules
from tablewright.operators.quality.bias import compute_positive_rates
from tablewright.plans.census import has_income_label
from tablewright.session import run_concurrently, materialize, union_all
from tablewright.sources.census_lines import FIELDS, parse_lines
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    CENSUS_SENSITIVE,
    CENSUS_TARGET,
    DATASET_PRIMARY_KEYS,
    read_with_inferred_schema,
    read_table,
)

INCOME_CAP_USD = 500_000


def census_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw census lines, writing typed rows to one table and rejected lines with their reasons to another."""
    lines = read_table(spark, data_dir, "census_lines").drop("received_at").distinct()
    parsed_df = materialize(parse_lines(lines))
    is_valid = col("status") == "ok"
    OutputFolder.for_job(spark, "census_csv_ingest", output_dir).write_tables(
        people=parsed_df.filter(is_valid).select("line_id", "file_name", *FIELDS),
        rejected=parsed_df.filter(~is_valid).select(
            *lines.columns, col("status").alias("reason")
        ),
    )
    return parsed_df.select("line_id", "file_name", "status", *FIELDS)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: tuple[str, ...] = tuple(DATASET_PRIMARY_KEYS),
) -> DataFrame:
    """Run every type, range, category and missing-value check defined in the catalog.

    Writes the report and a separate table with one row per invalid value, including its row count.
    """
    catalog = read_table(spark, data_dir, "column_catalog")

    def validate_table(name: str) -> list[DataFrame]:
        df = read_with_inferred_schema(spark, data_dir, name)
        annotations = TableAnnotations.load(catalog, name, df.columns)
        results = rules.check_table(df, annotations), rules.unlisted_values(
            df, annotations
        )
        return [
            result.select(lit(name).alias("dataset_name"), "*") for result in results
        ]

    report, invalid_values = map(
        union_all,
        zip(
            *run_concurrently(
                spark, *[partial(validate_table, name) for name in tables]
            ),
            strict=True,
        ),
    )
    outputs = OutputFolder.for_job(spark, "quality_report", output_dir)
    return rules.with_invalid_values(
        *outputs.write_tables(quality_report=report, invalid_values=invalid_values),
        ENTRY_KEY,
    )


def quality_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each transaction against the catalog rules and quarantine the rows that fail.

    A single partitioned write sends valid rows to ``destination=clean`` and the rest to ``destination=quarantine``,
    so each transaction lands in exactly one partition.
    """
    transactions = read_with_inferred_schema(
        spark, data_dir, "customer_transactions"
    ).distinct()
    catalog = read_table(spark, data_dir, "column_catalog")
    annotations = TableAnnotations.load(
        catalog, "customer_transactions", transactions.columns
    )
    validated_df = rules.with_rule_violations(
        transactions, rules.compile_rules(transactions, annotations)
    )
    routed_df = validated_df.withColumn(
        "destination", when(col("is_clean"), "clean").otherwise("quarantine")
    )
    outputs = OutputFolder.for_job(spark, "quality_row_quarantine", output_dir)
    stored_df = outputs.write_table(
        "transactions", routed_df, partition_by=["destination"]
    )
    return stored_df.select("transaction_id", "broken_rules", "is_clean")


def numeric_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find age, income and amount outliers using the interquartile range (IQR) rule.

    Also writes the transactions with income capped, keeping the declared income in a separate column.
    """
    income_col = "income_annual_usd"
    declared_income_col = "income_declared_usd"
    transactions = read_table(spark, data_dir, "customer_transactions").distinct()
    capped_df = transactions.withColumns(
        {
            declared_income_col: col(income_col),
            income_col: cap(col(income_col), INCOME_CAP_USD),
        }
    )
    stored_df = OutputFolder.for_job(spark, "numeric_outliers", output_dir).write_table(
        "capped_transactions", capped_df
    )
    numeric_cols = ["customer_age_years", income_col, "transaction_amount_usd"]
    return outliers.find_iqr_outliers(
        stored_df.withColumn(income_col, col(declared_income_col)),
        "transaction_id",
        numeric_cols,
    )


def outcome_bias_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-income rate by ancestry and by sex, and each group's difference from the overall rate."""
    people = read_table(spark, data_dir, "census_people").filter(has_income_label())
    return compute_positive_rates(
        people, CENSUS_SENSITIVE, col(CENSUS_TARGET) == 1
    ).withColumnRenamed("row_count", "people")


def embedding_anomalies_approx(
    spark: SparkSession, data_dir: str, dimensions: int = 64, quantile: float = 0.95
) -> DataFrame:
    """Flag text embeddings whose distance from the centroid exceeds the approximate ``quantile`` of all distances."""
    return outliers.flag_distance_outliers(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        dimensions,
        quantile,
    )
