"""Aggregation, comparison, trend, ranking, anomaly and correlation queries over transactions.

Transactions are deduplicated, and null dimension values are grouped as ``Unknown``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    isnotnull,
    lit,
    sqrt,
    var_pop,
    when,
    year,
)

from tablewright.functions.core import (
    exact_mean,
    coalesce_unknown,
    safe_divide,
    sum_or_zero,
)
from tablewright.functions.dates import month_index, utc_date, utc_midnight, utc_month
from tablewright.operators.quality.outliers import with_z_scores
from tablewright.operators.relational.ordering import get_top_n_per_group
from tablewright.sources.tables import read_transactions

SEGMENT = "customer_segment"
REGION = "customer_region"
CATEGORY = "product_category"
INCOME = "income_annual_usd"
AGE = "customer_age_years"
AMOUNT = "transaction_amount_usd"

VALID_AGE_RANGE = (16, 100)
VALID_INCOME_RANGE = (0, 10_000_000)


def income_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and total income, age and transaction amount per customer segment."""
    agg_exprs = [count("*").alias("transaction_count")]
    for col_name, total_type in (
        (INCOME, "bigint"),
        (AGE, "bigint"),
        (AMOUNT, "double"),
    ):
        agg_exprs += [
            exact_mean(col_name).alias(f"avg_{col_name}"),
            F.sum(col_name).cast(total_type).alias(f"total_{col_name}"),
        ]
    return (
        read_transactions(spark, data_dir, SEGMENT, INCOME, AGE, AMOUNT)
        .groupBy(coalesce_unknown(SEGMENT))
        .agg(*agg_exprs)
    )


def compare_segments(
    spark: SparkSession,
    data_dir: str,
    segment_a: str = "Premium",
    segment_b: str = "Standard",
) -> DataFrame:
    """Compare transaction count, customer count and mean income between two segments in each region."""
    segment_stats_df = (
        read_transactions(spark, data_dir, SEGMENT, REGION, INCOME, "customer_id")
        .filter(col(SEGMENT).isin(segment_a, segment_b))
        .groupBy(coalesce_unknown(REGION), SEGMENT)
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            exact_mean(INCOME).alias("avg_income"),
        )
    )

    def pivot_metric(segment: str, metric: str) -> Column:
        return F.max(when(col(SEGMENT) == segment, col(metric)))

    count_exprs = [
        coalesce(pivot_metric(segment, metric), lit(0)).alias(
            f"{segment.lower()}_{metric}"
        )
        for metric in ("transactions", "customers")
        for segment in (segment_a, segment_b)
    ]
    mean_exprs = [
        pivot_metric(segment, "avg_income").alias(f"{segment.lower()}_avg_income")
        for segment in (segment_a, segment_b)
    ]
    income_gap = pivot_metric(segment_a, "avg_income") - pivot_metric(
        segment_b, "avg_income"
    )
    return segment_stats_df.groupBy(REGION).agg(
        *count_exprs, *mean_exprs, income_gap.alias("income_gap")
    )


def income_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean income, revenue and month-over-month income growth per segment."""
    prev_month_window = (
        Window.partitionBy(SEGMENT)
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        read_transactions(spark, data_dir, SEGMENT, INCOME, AMOUNT, "transaction_date")
        .filter(col("transaction_date").isNotNull())
        .groupBy(
            coalesce_unknown(SEGMENT),
            utc_month("transaction_date").alias("month_start"),
        )
        .agg(
            count("*").alias("transaction_count"),
            exact_mean(INCOME).alias("avg_income"),
            F.sum(AMOUNT).cast("double").alias("revenue"),
        )
        .withColumn(
            "income_growth",
            safe_divide(col("avg_income"), F.max("avg_income").over(prev_month_window))
            - 1,
        )
    )


def top_customers_last_year(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 30), top_n: int = 10
) -> DataFrame:
    """Return the top and bottom customers by revenue for the year of ``as_of`` and the previous year."""
    last_year_start, this_year_start, next_year_start = [
        utc_midnight(date(as_of.year + offset, 1, 1)) for offset in (-1, 0, 1)
    ]
    timestamp = col("transaction_date")
    revenue = col("revenue")
    candidates_df = (
        read_transactions(spark, data_dir, "customer_id", "transaction_date", AMOUNT)
        .filter(
            (timestamp >= last_year_start)
            & (timestamp < next_year_start)
            & isnotnull("customer_id")
            & isnotnull(AMOUNT)
        )
        .groupBy(
            when(timestamp < this_year_start, "last_year")
            .otherwise("this_year")
            .alias("period"),
            "customer_id",
        )
        .agg(F.sum(AMOUNT).alias("revenue"), count("*").alias("transaction_count"))
        .withColumn("direction", explode(lit(["highest", "lowest"])))
    )
    sort_key = when(col("direction") == "highest", -revenue).otherwise(revenue)
    return get_top_n_per_group(
        candidates_df, ["period", "direction"], [sort_key, "customer_id"], top_n
    ).select(
        "period",
        "direction",
        "place",
        "customer_id",
        revenue.cast("double"),
        "transaction_count",
    )


def quarter_comparison(
    spark: SparkSession,
    data_dir: str,
    base_quarter: int = 1,
    comparison_quarter: int = 2,
) -> DataFrame:
    """Compare transaction count and revenue between two quarters, by year and product category."""
    transaction_date = utc_date("transaction_date")
    quarter_filters = {
        quarter: F.quarter(transaction_date) == quarter
        for quarter in (base_quarter, comparison_quarter)
    }
    revenue_by_quarter = {
        quarter: sum_or_zero(when(in_quarter, col(AMOUNT)))
        for quarter, in_quarter in quarter_filters.items()
    }
    revenue_change = (
        revenue_by_quarter[comparison_quarter] - revenue_by_quarter[base_quarter]
    )
    return (
        read_transactions(spark, data_dir, CATEGORY, AMOUNT, "transaction_date")
        .filter(F.quarter(transaction_date).isin(base_quarter, comparison_quarter))
        .groupBy(
            year(transaction_date).alias("calendar_year"), coalesce_unknown(CATEGORY)
        )
        .agg(
            *[
                count_if(in_quarter).alias(f"q{quarter}_transactions")
                for quarter, in_quarter in quarter_filters.items()
            ],
            *[
                total.cast("double").alias(f"q{quarter}_revenue")
                for quarter, total in revenue_by_quarter.items()
            ],
            revenue_change.cast("double").alias("revenue_change"),
            safe_divide(
                100 * revenue_change, F.abs(revenue_by_quarter[base_quarter])
            ).alias("change_percent"),
        )
    )


def unusual_incomes(
    spark: SparkSession, data_dir: str, z_threshold: float = 3.0
) -> DataFrame:
    """Compute the z-score of each customer's mean income within their segment."""
    incomes_df = (
        read_transactions(spark, data_dir, SEGMENT, INCOME, "customer_id")
        .filter(isnotnull("customer_id") & isnotnull(INCOME))
        .groupBy(coalesce_unknown(SEGMENT), "customer_id")
        .agg(exact_mean(INCOME).alias("mean_income"))
    )
    scored_df = with_z_scores(incomes_df, SEGMENT, "mean_income", z_threshold)
    return scored_df.withColumnsRenamed(
        {"group_mean": "segment_mean", "group_std": "segment_std"}
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, customers and revenue by region and product category, with shares of regional totals."""
    region_window = Window.partitionBy(REGION)
    return (
        read_transactions(spark, data_dir, REGION, CATEGORY, AMOUNT, "customer_id")
        .groupBy(coalesce_unknown(REGION), coalesce_unknown(CATEGORY))
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_or_zero(AMOUNT).alias("revenue"),
        )
        .withColumns(
            {
                "revenue": col("revenue").cast("double"),
                "transaction_share": col("transaction_count")
                / F.sum("transaction_count").over(region_window),
                "revenue_share": safe_divide(
                    col("revenue"), F.sum("revenue").over(region_window)
                ),
            }
        )
    )


def income_age_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear regression of income on age per segment, excluding sentinel values."""
    covariance = covar_pop(INCOME, AGE)
    age_variance, income_variance = [
        when(F.min(col_name) < F.max(col_name), var_pop(col_name))
        for col_name in (AGE, INCOME)
    ]
    slope = covariance / age_variance
    correlation = covariance / sqrt(age_variance * income_variance)
    return (
        read_transactions(spark, data_dir, SEGMENT, INCOME, AGE)
        .filter(
            col(AGE).between(*VALID_AGE_RANGE)
            & col(INCOME).between(*VALID_INCOME_RANGE)
        )
        .groupBy(coalesce_unknown(SEGMENT))
        .agg(
            count("*").alias("pair_count"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (avg(INCOME) - slope * avg(AGE)).alias("intercept"),
            (correlation * correlation).alias("r_squared"),
        )
    )
