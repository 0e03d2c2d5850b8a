"""Test business, customer and evaluation jobs on small synthetic datasets against hand-calculated results."""

import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal
from math import log, sqrt

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.plans import get_all_jobs
from tablewright.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.tables import add_file

# Fields: ID, customer ID, date, segment, region, age, income, category, channel, amount. The first row is duplicated.
TRANSACTIONS = [
    (1, 1, "2024-01-01", "Premium", "North", 20, 100, "Tools", "web", 10),
    (1, 1, "2024-01-01", "Premium", "North", 20, 100, "Tools", "web", 10),
    (2, 1, "2024-01-31", "Premium", "North", 30, 300, "Tools", "web", 30),
    (3, 1, "2024-02-01", "Premium", "North", 40, 500, "Books", "mobile", None),
    (4, 2, "2024-04-01", "Premium", "North", None, 700, "Tools", "card", 5000),
    (5, 3, "2025-05-20", "Standard", "North", 50, 60, "Books", "card", -40),
    (6, None, None, None, None, None, None, None, None, None),
]

# Fields: ID, income, currency, exchange rate, account opening date, card number.
CUSTOMERS = [
    (1, 100, "USD", 1, date(2025, 5, 22), "abc"),
    (2, 50, "KRL", 2, None, None),
    (3, 300, "USD", 1, date(2025, 6, 3), None),
    (4, None, None, 1, None, None),
]

# Fields: batch, task type, label, outputs. Logits use 3:1 or 1:1 odds so that losses are logs of simple fractions.
MODEL_OUTPUTS = [
    (1, "binary", 1, [log(3)]),
    (1, "binary", 0, [log(3)]),
    (1, "binary", 1, [0.0]),
    (2, "binary", 0, [-log(3)]),
    (1, "regression", 1, [4.0]),
    (1, "regression", 5, [1.0]),
    (1, "categorical", 0, [0.0, 0.0]),
    (1, "categorical", 1, [0.0, 0.0]),
    (1, "categorical", 1, [0.0, log(3)]),
    (1, "binary", 1, [float("nan")]),
]
RUN = (7, 1, "val")
BINARY_BY_BATCH = (log(32 / 3) / 3 + log(4 / 3)) / 2
CATEGORICAL_LOSS = log(16 / 3) / 3
TOTAL_LOSS = BINARY_BY_BATCH + 12.5 + CATEGORICAL_LOSS

EXPECTED = {
    "income_by_segment": [
        ("Premium", 4, 400.0, 1600, 30.0, 90, 1680.0, 5040.0),
        ("Standard", 1, 60.0, 60, 50.0, 50, -40.0, -40.0),
        ("Unknown", 1, None, None, None, None, None, None),
    ],
    "compare_segments": [("North", 4, 1, 2, 1, 400.0, 60.0, 340.0)],
    "income_trend": [
        ("Premium", date(2024, 1, 1), 2, 200.0, 40.0, None),
        ("Premium", date(2024, 2, 1), 1, 500.0, None, 1.5),
        ("Premium", date(2024, 4, 1), 1, 700.0, 5000.0, None),
        ("Standard", date(2025, 5, 1), 1, 60.0, -40.0, None),
    ],
    "top_customers_last_year": [
        ("last_year", "highest", 1, 2, 5000.0, 1),
        ("last_year", "highest", 2, 1, 40.0, 2),
        ("last_year", "lowest", 1, 1, 40.0, 2),
        ("last_year", "lowest", 2, 2, 5000.0, 1),
        ("this_year", "highest", 1, 3, -40.0, 1),
        ("this_year", "lowest", 1, 3, -40.0, 1),
    ],
    "quarter_comparison": [
        (2024, "Tools", 2, 1, 40.0, 5000.0, 4960.0, 12400.0),
        (2024, "Books", 1, 0, 0.0, 0.0, 0.0, None),
        (2025, "Books", 0, 1, 0.0, -40.0, -40.0, None),
    ],
    "unusual_incomes": [
        ("Premium", 1, 300.0, 500.0, 200.0, -1.0, False),
        ("Premium", 2, 700.0, 500.0, 200.0, 1.0, False),
        ("Standard", 3, 60.0, 60.0, 0.0, None, False),
    ],
    "category_breakdown": [
        ("North", "Tools", 3, 2, 5040.0, 0.6, 1.008),
        ("North", "Books", 2, 2, -40.0, 0.4, -0.008),
        ("Unknown", "Unknown", 1, 0, 0.0, 1.0, None),
    ],
    "income_age_relation": [
        ("Premium", 3, 1.0, 20.0, -300.0, 1.0),
        ("Standard", 1, None, None, None, None),
    ],
    "transactions_last_30_days": [
        (1, 1, 1, 10.0),
        (2, 1, 2, 20.0),
        (3, 1, 2, 30.0),
        (4, 2, 1, 5000.0),
        (5, 3, 1, -40.0),
    ],
    "income_volatility_12m": [
        (1, date(2024, 1, 1), 200.0, 1, None),
        (1, date(2024, 2, 1), 500.0, 2, 150 * sqrt(2)),
        (2, date(2024, 4, 1), 700.0, 1, None),
        (3, date(2025, 5, 1), 60.0, 1, None),
    ],
    "income_percentiles": [
        (1, "USD", 100.0, 0.0, 0.0),
        (2, "KRL", 100.0, 0.0, 0.0),
        (3, "USD", 300.0, 100.0, 100.0),
        (4, "Unknown", None, None, None),
    ],
    "customer_feature_table": [
        (
            1,
            hashlib.sha256(b"abc").hexdigest(),
            10,
            0,
            datetime(2024, 2, 1),
            20.0,
            40.0,
            False,
            True,
        ),
        (2, None, None, 0, datetime(2024, 4, 1), 5000.0, 5000.0, True, False),
        (3, None, -2, 1, datetime(2025, 5, 20), -40.0, -40.0, False, False),
        (4, None, None, 0, None, None, 0.0, False, False),
    ],
    "binary_metrics": [(*RUN, "binary", 4, 50.0, 2.5 / 4, 0.5, log(128 / 9) / 4)],
    "approximate_auc": [(*RUN, "binary", 4, 2, 2.5 / 4)],
    "regression_metrics": [(*RUN, "regression", 2, 12.5, 3.5, sqrt(12.5))],
    "multiclass_metrics": [
        (*RUN, "categorical", 3, 200 / 3, 2 / 3, 2 / 3, CATEGORICAL_LOSS)
    ],
    "epoch_losses": [
        (*RUN, "binary", 4, 2, BINARY_BY_BATCH, TOTAL_LOSS),
        (*RUN, "regression", 2, 1, 12.5, TOTAL_LOSS),
        (*RUN, "categorical", 3, 1, CATEGORICAL_LOSS, TOTAL_LOSS),
    ],
    "decode_model_outputs": [
        (0, "binary", 1, 0.75, None, None),
        (1, "binary", 1, 0.75, None, None),
        (2, "binary", 0, 0.5, None, None),
        (3, "binary", 0, 0.25, None, None),
        (4, "regression", None, None, None, 4.0),
        (5, "regression", None, None, None, 1.0),
        (6, "categorical", 0, 0.5, [0.5, 0.5], None),
        (7, "categorical", 0, 0.5, [0.5, 0.5], None),
        (8, "categorical", 1, 0.75, [0.25, 0.75], None),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    def parse_utc_timestamp(day):
        return day and datetime.fromisoformat(day).replace(tzinfo=UTC)

    tables = {
        "customer_transactions": [
            (
                txn_id,
                customer_id,
                parse_utc_timestamp(day),
                parse_utc_timestamp("2025-07-01"),
                *attrs,
                amount and Decimal(amount),
            )
            for txn_id, customer_id, day, *attrs, amount in TRANSACTIONS
        ],
        "legacy_customers": [
            (
                customer_id,
                None,
                income and Decimal(income),
                currency,
                Decimal(rate),
                None,
                open_date,
                card_number,
            )
            for customer_id, income, currency, rate, open_date, card_number in CUSTOMERS
        ],
        "model_outputs": [
            (i, *RUN, batch, task, task, i, *rest)
            for i, (batch, task, *rest) in enumerate(MODEL_OUTPUTS)
        ],
    }
    data_dir = tmp_path_factory.mktemp("examples")
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        add_file(
            data_dir,
            table_name,
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, example_dir, name):
    result_df = get_all_jobs()[name](spark, example_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
