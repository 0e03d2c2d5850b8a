"""Customer feature jobs over transactions and the customer master table, plus its schema migration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tablewright.functions.core import coalesce_unknown, safe_divide
from tablewright.functions.derive import flag, parse_number
from tablewright.operators import customers
from tablewright.operators.catalog.governance import add_column
from tablewright.operators.catalog.migration import (
    MigrationRule,
    migrate,
    with_legacy_names,
)
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.ordering import compute_percentile_ranks
from tablewright.plans.census import SENIOR_AGE
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_transactions,
)

LEGACY_RULES = (
    MigrationRule(
        old_name="f1",
        new_name="customer_age_years",
        description="The customer's age, as it was typed in",
        business_purpose="Places the customer in a life stage when judging risk",
        data_type="numerical",
        unit="years",
    ),
    MigrationRule(
        old_name="var_2",
        new_name="customer_income_annual_usd",
        description="What the customer earns in a year, in whole US dollars",
        business_purpose="Sets how much credit the customer can carry",
        data_type="numerical",
        unit="USD",
        transformations=("convert_to_usd", "round_to_nearest_dollar"),
    ),
)

DEBT_RATIO_METADATA = {
    "name": "ratio_debt_to_income",
    "description": "Debt per dollar of annual income",
    "business_purpose": "Shows how much more a customer can borrow",
    "data_type": "numerical",
}


def transactions_last_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's rolling 30-day (720-hour) transaction count and average amount to each transaction."""
    transactions = read_transactions(
        spark, data_dir, "customer_id", "transaction_date", customers.AMOUNT_COL
    )
    return customers.with_rolling_activity(transactions).withColumnsRenamed(
        {
            "transaction_count": "count_transactions_last_30_days",
            "average_amount": "amount_average_last_30_days",
        }
    )


def customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2025, 6, 1),
) -> DataFrame:
    """Write a feature table with one row per customer. The card number is included only as a hash."""
    transactions = read_transactions(
        spark,
        data_dir,
        "customer_id",
        "transaction_date",
        "channel",
        customers.AMOUNT_COL,
    )
    features = customers.compute_features_as_of(
        read_table(spark, data_dir, "legacy_customers"), transactions, as_of
    )
    return OutputFolder.for_job(
        spark, "customer_feature_table", output_dir
    ).write_table("customer_features", features)


def income_volatility_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly declared income and its trailing 12-month standard deviation."""
    transactions = read_transactions(
        spark, data_dir, "customer_id", "transaction_date", "income_annual_usd"
    )
    return customers.compute_income_volatility(transactions, 12).withColumnRenamed(
        "volatility", "volatility_income_12m"
    )


def income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each customer's USD income, overall and within their currency market."""
    incomes = read_table(spark, data_dir, "legacy_customers").select(
        "cust_id",
        coalesce_unknown("ccy").alias("market"),
        (col("var_2") * col("fx")).alias("income_usd"),
    )
    overall_ranks, market_ranks = run_concurrently(
        spark,
        lambda: compute_percentile_ranks(
            incomes, [], "income_usd", "overall_percentile"
        ),
        lambda: compute_percentile_ranks(
            incomes, ["market"], "income_usd", "market_income_percentile"
        ),
    )
    ranked_df = join_per_key(
        join_per_key(incomes, overall_ranks, ["income_usd"]),
        market_ranks,
        ["market", "income_usd"],
    )
    return ranked_df.withColumn("income_usd", col("income_usd").cast("double"))


def coerce_numeric_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text age as a number, drop customers without a numeric age, and add a senior flag."""
    ages = read_table(spark, data_dir, "legacy_customers").select(
        "cust_id", parse_number("f1").alias("age")
    )
    return ages.filter(isnotnull("age")).withColumn(
        "is_senior", flag(col("age") >= SENIOR_AGE)
    )


def add_validated_column(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer table with a debt-to-income column whose metadata is validated and persisted in the schema."""
    column_name = DEBT_RATIO_METADATA["name"]
    debt_ratio = safe_divide(col("debt"), col("var_2") * col("fx"))
    enriched_df = add_column(
        read_table(spark, data_dir, "legacy_customers"), debt_ratio, DEBT_RATIO_METADATA
    )
    outputs = OutputFolder.for_job(spark, "add_validated_column", output_dir)
    outputs.write_table("customers", enriched_df)
    stored_df = outputs.read_table("customers")
    stored_metadata = stored_df.schema[column_name].metadata
    metadata_cols = [
        lit(stored_metadata[field]).alias(f"stored_{field}")
        for field in ("description", "data_type")
    ]
    return stored_df.select("cust_id", column_name, *metadata_cols)


def legacy_schema_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: tuple[MigrationRule, ...] = LEGACY_RULES,
    view: str = "legacy_customers_compatible",
) -> DataFrame:
    """Rename and convert legacy columns using ``rules``, and expose the old names in a backward-compatible view.

    Writes the migrated table and a migration log. Returns the view without the card number and array columns.
    """
    migrated_df, migration_log = migrate(
        read_with_inferred_schema(spark, data_dir, "legacy_customers"), rules
    )
    outputs = OutputFolder.for_job(spark, "legacy_schema_migration", output_dir)
    stored_df, _ = outputs.write_tables(
        customers=migrated_df, migration_log=migration_log
    )
    with_legacy_names(stored_df).createOrReplaceTempView(view)
    applied_rules = [rule for rule in rules if rule.new_name in stored_df.columns]
    leading_cols = [
        "cust_id",
        *[rule.new_name for rule in applied_rules],
        *[rule.old_name for rule in applied_rules],
    ]
    return (
        spark.table(view)
        .select(*dict.fromkeys([*leading_cols, *stored_df.columns]))
        .drop("natid", "tags", "bal_hist")
    )
