"""Tests that a random forest trained on packed rows can be saved, loaded and used to score another table."""

from decimal import Decimal

import pytest

from tablewright.operators.learning import models
from tablewright.operators.learning.features import FeatureSpace
from tablewright.plans.custom import jobs
from tablewright.sources.tables import SCHEMAS, table_path
from tests.comparison import records


def test_forest_trains_and_scores_large_table_without_caching_vectors(
    spark, tmp_path, monkeypatch
):
    incomes = dict(zip(jobs.SEGMENTS, (20_000, 150_000, 60_000), strict=True))
    tables = {
        "customer_transactions": [
            {
                "transaction_id": i,
                "customer_segment": segment,
                "customer_age_years": income // 2500,
            }
            | {"income_annual_usd": income}
            for i, (segment, income) in enumerate(list(incomes.items()) * 50)
        ],
        "legacy_customers": [
            {
                "cust_id": i,
                "f1": str(income // 2500),
                "var_2": Decimal(income),
                "ccy": "USD",
                "fx": Decimal(1),
            }
            for i, income in enumerate(incomes.values())
        ]
        + [{"cust_id": 3}],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(tmp_path, name)
        )
    monkeypatch.setattr(models, "MAX_CACHED_CELLS", 0)
    monkeypatch.delattr(FeatureSpace, "with_sparse_input")
    scores = records(
        jobs.saved_model_batch_scoring(spark, str(tmp_path)).orderBy("cust_id")
    )
    assert tuple(row["predicted"] for row in scores[:3]) == jobs.SEGMENTS
    assert [sum(row["probabilities"]) for row in scores] == pytest.approx([1] * 4)
