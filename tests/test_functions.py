"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablewright.functions import core, dates, derive, draws, naming, scoring, text
from tablewright.session import create_local_df
from tests.tables import INF, NAN

X = "x"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, *values):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_bins_are_left_open_and_right_closed(evaluate):
    binned = derive.bin_right_closed(col(X), (0, 30, 45), ("low", "high"))
    assert evaluate(binned, "int", 0, 1, 30, 31, 45, 46, None) == [
        None,
        "low",
        "low",
        "high",
        "high",
        None,
        None,
    ]


def test_flag_map_values_and_cap_handle_nulls(evaluate):
    assert evaluate(derive.flag(col(X) >= 5), "int", 5, 4, None) == [1, 0, 0]
    mapped = derive.map_values(col(X), {"A": ["a"]}, "rest")
    assert evaluate(mapped, "string", "a", "A", None) == ["A", "rest", "rest"]
    assert evaluate(derive.cap(col(X), 5), "int", 9, 5, None) == [5, 5, None]


def test_parse_number_accepts_only_finite_decimal_numbers(evaluate):
    assert (
        evaluate(derive.parse_number(X), "string", "041", " +41\n", "41.", "4.1e1")
        == [41] * 4
    )
    assert (
        evaluate(
            derive.parse_number(X),
            "string",
            "",
            "NaN",
            "41d",
            "41,5",
            "1e999",
            "٤",
            None,
        )
        == [None] * 7
    )


def test_all_finite_requires_non_empty_array_of_finite_values(evaluate):
    arrays = [1.0, -2.0], [], None, [1.0, None], [NAN], [1.0, INF], [-INF, 1.0]
    assert (
        evaluate(core.all_finite(col(X)), "array<double>", *arrays)
        == [True] + [False] * 6
    )


def test_dates_are_extracted_in_utc(evaluate):
    timestamps = datetime(2024, 1, 1, tzinfo=UTC), datetime(
        1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC
    )
    assert evaluate(dates.utc_date(X), "timestamp", *timestamps) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_extreme_logits_do_not_overflow(evaluate):
    assert evaluate(scoring.sigmoid(col(X)), "double", -800, 0, 800) == [0, 0.5, 1]
    assert evaluate(
        scoring.binary_cross_entropy(col(X), lit(1.0)), "double", -800, 800
    ) == [800, 0]
    assert evaluate(scoring.softmax(col(X)), "array<double>", [800, 800, -800]) == [
        [0.5, 0.5, 0]
    ]
    assert evaluate(
        scoring.cross_entropy(col(X), lit(1)), "array<double>", [800, 800]
    ) == [math.log(2)]
    assert evaluate(scoring.argmax(col(X)), "array<double>", [1, 3, 3]) == [1]


def test_column_names_follow_naming_convention(evaluate):
    name_expr = naming.build_column_name(lit("Order"), lit("weight"), col(X), lit("KG"))
    assert (
        evaluate(name_expr, "string", "daily", "", None)
        == ["order_weight_daily_kg"] + ["order_weight_kg"] * 2
    )
    names = "order_id", "a", "orderId", "order_", "1st", "order_id\n"
    assert (
        evaluate(naming.is_snake_case(col(X)), "string", *names) == [True] + [False] * 5
    )
    assert evaluate(naming.display_name(col(X)), "string", "netAmount_usd", "_") == [
        "Net Amount Usd",
        "_",
    ]


def test_hints_match_substrings_unless_whole_words_is_set(evaluate):
    names = "flag_paid", "ID_card"
    assert evaluate(naming.name_contains_hint(col(X), ["id"]), "string", *names) == [
        True,
        True,
    ]
    assert evaluate(
        naming.name_contains_hint(col(X), ["id"], whole_words=True), "string", *names
    ) == [False, True]


def test_format_two_decimals_uses_fixed_point_notation(evaluate):
    actual = evaluate(
        text.format_two_decimals(col(X)), "double", 0.125, -0.125, -0.001, 1e21
    )
    assert actual == ["0.13", "-0.13", "0.00", "1" + "0" * 21 + ".00"]


def test_random_draws_are_normal_uncorrelated_and_independent_of_partitioning(spark):
    def generate_samples(num_partitions):
        df = spark.range(20_000).repartition(num_partitions)
        return (
            df.withColumns({name: draws.normal("id", name) for name in "ab"})
            .sort("id")
            .toPandas()
        )

    samples = generate_samples(1)
    assert samples.equals(generate_samples(7))
    assert abs(samples.a.mean()) < 0.03 and abs(samples.a.std() - 1) < 0.03
    assert (samples.a.abs() < 1).mean() == pytest.approx(0.683, abs=0.015)
    assert abs(np.corrcoef(samples.a, samples.b)[0, 1]) < 0.03
