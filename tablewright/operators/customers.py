"""Customer behavioural features. Input transactions must already be deduplicated."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    sha2,
    stddev_samp,
    struct,
    unix_micros,
    when,
)

from tablewright.functions.core import exact_mean, safe_divide, sum_or_zero
from tablewright.functions.dates import month_index, utc_midnight, utc_month
from tablewright.functions.derive import flag
from tablewright.operators.relational.ordering import with_running_totals
from tablewright.session import materialize

AMOUNT_COL = "transaction_amount_usd"
RECENT_WINDOW = timedelta(days=30)
HIGH_VALUE_USD = 5000


def with_rolling_activity(
    transactions: DataFrame, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """For each transaction, compute the customer's transaction count and mean amount over the trailing ``lookback``.

    Both window bounds are inclusive. A sliding window would recompute its sum for every row and put all rows of a
    skewed customer in one task. Instead, each transaction is added to a running total at its timestamp and removed
    ``lookback`` later. At any given timestamp, the total is read after all additions and before all removals.
    """
    valid_transactions = materialize(
        transactions.dropna(subset=["customer_id", "transaction_date"]).select(
            "transaction_id",
            "customer_id",
            unix_micros("transaction_date").alias("instant"),
            AMOUNT_COL,
        )
    )
    add_step, read_step, remove_step = -1, 0, 1
    step = col("step")
    events = valid_transactions.withColumn(
        "step", explode(lit([add_step, read_step, remove_step]))
    ).withColumn(
        "instant",
        col("instant")
        + flag(step == remove_step) * lit(lookback // timedelta(microseconds=1)),
    )
    deltas = {
        "rows": -step,
        "amounts": -step * flag(col(AMOUNT_COL).isNotNull()),
        "total": coalesce(
            when(step == add_step, col(AMOUNT_COL)).when(
                step == remove_step, -col(AMOUNT_COL)
            ),
            lit(0),
        ),
    }
    return (
        with_running_totals(
            events, ["customer_id"], ["instant", "step", "transaction_id"], deltas
        )
        .filter(step == read_step)
        .select(
            "transaction_id",
            "customer_id",
            col("rows").alias("transaction_count"),
            safe_divide(col("total"), col("amounts")).alias("average_amount"),
        )
    )


def compute_income_volatility(transactions: DataFrame, months: int = 12) -> DataFrame:
    """Compute each customer's mean income by month and its sample standard deviation over trailing calendar months.

    Transactions are aggregated first, so the window processes one row per month regardless of transaction volume.
    """
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, 0)
    )
    return (
        transactions.dropna(
            subset=["customer_id", "transaction_date", "income_annual_usd"]
        )
        .groupBy("customer_id", utc_month("transaction_date").alias("month_start"))
        .agg(exact_mean("income_annual_usd").alias("monthly_income"))
        .withColumns(
            {
                "months_observed": count("*").over(trailing_window).cast("int"),
                "volatility": stddev_samp("monthly_income").over(trailing_window),
            }
        )
    )


def compute_features_as_of(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute point-in-time customer features from transactions before the start of the UTC day ``as_of``."""
    activity = (
        transactions.filter(col("transaction_date") < utc_midnight(as_of))
        .groupBy("customer_id")
        .agg(
            count_if(
                col("transaction_date") >= utc_midnight(as_of - RECENT_WINDOW)
            ).alias("recent"),
            F.max("transaction_date").alias("latest"),
            exact_mean(AMOUNT_COL).alias("average"),
            F.sum(AMOUNT_COL).alias("value"),
            bool_or(col("channel") == "mobile").alias("mobile"),
        )
    )
    lifetime_value = coalesce("value", lit(0))
    return (
        customers.withColumnRenamed("cust_id", "customer_id")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            sha2("natid", 256).alias("id_hash_anonymized"),
            datediff(lit(as_of), "opn_dt").alias("duration_customer_tenure_days"),
            coalesce("recent", lit(0)).alias("count_transactions_last_30_days"),
            col("latest").alias("timestamp_last_transaction"),
            col("average").alias("amount_average_transaction_usd"),
            lifetime_value.cast("double").alias("target_customer_lifetime_value"),
            (lifetime_value >= HIGH_VALUE_USD).alias("flag_is_high_value_customer"),
            col("mobile").eqNullSafe(True).alias("flag_uses_mobile_banking"),
        )
    )


def compute_running_features(transactions: DataFrame) -> DataFrame:
    """Compute cumulative features per customer. All aggregates are mergeable, so streaming input is also supported."""
    recency_key = when(
        col("transaction_date").isNotNull(),
        struct("transaction_date", "transaction_id"),
    )
    return (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            exact_mean(AMOUNT_COL).alias("amount_average_transaction_usd"),
            sum_or_zero(AMOUNT_COL).cast("double").alias("lifetime_value"),
            F.max("transaction_date").alias("timestamp_last_transaction"),
            max_by("customer_segment", recency_key).alias("latest_segment"),
        )
    )
