"""Tests for the skew-safe relational operators against brute-force reference implementations."""

import random
from collections import deque
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tablewright.operators.relational import joins, ordering, quantiles, substrings
from tablewright.operators.relational.reachability import find_shortest_paths
from tablewright.operators.relational.substrings import (
    build_substring_index,
    substring_join,
)
from tablewright.session import create_local_df, session_settings
from tests.comparison import assert_same_rows, records


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third share a hot key and a sixth have a null key; values include nulls, NaNs and ties."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE concat('k\"', id % 997) END AS name"
    value_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE double(hash(id) % 300) END AS value"
    return spark.range(30_000, numPartitions=5).selectExpr("id", key_expr, value_expr)


@pytest.mark.parametrize("group", [["name"], []])
def test_running_totals_match_window_sum(skewed, group):
    totals = {"rows": lit(1), "cents": (col("id") % 7 - 3).cast("decimal(12,2)")}
    window = Window.partitionBy(*group).orderBy("value", "id")
    expected = skewed.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    assert_same_rows(
        ordering.with_running_totals(skewed, group, ["value", "id"], totals),
        records(expected),
    )


def test_row_numbering_splits_hot_key_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_row_number(skewed, ["name"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        hot_key_rows = [row for row in records(numbered_df) if row["name"] == "hot"]
    assert sorted(row["position"] for row in hot_key_rows) == list(range(10_000))
    assert len({row["task"] for row in hot_key_rows}) > 2


def test_row_numbering_handles_empty_input(skewed):
    assert (
        ordering.with_row_number(skewed.where("id < 0"), ["name"], ["id"]).count() == 0
    )


@pytest.mark.parametrize("bracket_rows", [50_000, 3])
def test_quantiles_are_exact(skewed, monkeypatch, bracket_rows):
    monkeypatch.setattr(quantiles, "MAX_BRACKET_ROWS", bracket_rows)
    df = skewed.selectExpr(
        "value",
        "exp(hash(id) / 1e8) AS wide",
        "if(id % 20 = 0, id, 0) AS spike",
        "1 + NULL AS nil",
    )
    probabilities = [0, 0.001, 0.25, 0.5, 0.95, 1]
    actual = quantiles.compute_exact_quantiles(df, df.columns, probabilities)
    pdf = df.toPandas()
    assert set(actual) == {"value", "wide", "spike"}
    for name, values in actual.items():
        assert list(map(float, values)) == pytest.approx(
            np.nanquantile(pdf[name], probabilities), rel=1e-9
        )


def test_order_statistics_preserve_precision(spark):
    df = spark.range(5000).selectExpr(
        f"{2**62} + id AS key", "CAST(id / 100 AS DECIMAL(12,2)) AS amount"
    )
    actual = quantiles.compute_order_statistics(
        df, ["key", "amount"], lambda count: [-1, 1234, count]
    )
    assert actual == {
        "key": (5000, {1234: 2**62 + 1234}),
        "amount": (5000, {1234: Decimal("12.34")}),
    }
    assert quantiles.compute_exact_quantiles(df, ["amount"], [0.25]) == {
        "amount": [Fraction("12.4975")]
    }


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, monkeypatch):
    lookup_df = (
        spark.range(3)
        .select(explode(sequence(lit(0), lit(999))).alias("id"))
        .distinct()
    )
    assert "BroadcastHashJoin" in get_final_plan(
        skewed.join(joins.materialize_lookup(lookup_df), "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_final_plan(
        skewed.join(joins.materialize_lookup(lookup_df), "id")
    )


def test_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "md5(string(id)) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            joins.join_per_key(df, df.groupBy("key").count(), ["key"])
        )


def test_tiled_self_join_emits_each_ordered_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIR_TILE_ROWS", 4)
    groups = {"big": range(19), "two": (3, 30), "lone": (5,)}
    df = create_local_df(
        spark,
        [(key, member) for key, ids in groups.items() for member in ids],
        "key string, member int",
    )
    expected = [
        (key, *pair) for key, ids in groups.items() for pair in permutations(ids, 2)
    ]
    assert sorted(
        map(tuple, joins.self_join_by_key(df, "key", "member", "partner").collect())
    ) == sorted(expected)


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        (n % 2, n, "".join(rng.choices("aabé\U0001f600 \n", k=rng.randrange(60))))
        for n in range(150)
    ]
    texts += [(0, 150, "c" * 5000 + "d" * 40), (0, 151, "d" * 39)]
    slices = [
        (group, text[start : start + rng.randrange(12)])
        for group, _, text in texts
        for start in (0, 9)
    ]
    needles = sorted({*slices, (0, "d" * 40), (1, " "), (0, "\n "), (0, "")})
    index = build_substring_index(
        create_local_df(spark, [*needles, (0, None)], "shelf int, needle string")
    )
    actual = substring_join(
        create_local_df(spark, texts, "shelf int, id int, text string"),
        index,
        "shelf",
        "id",
    )
    expected = [
        (text_id, needle)
        for text_group, text_id, text in texts
        for needle_group, needle in needles
        if needle_group == text_group and needle and needle in text
    ]
    assert sorted(map(tuple, actual.select("id", "needle").collect())) == sorted(
        expected
    )


def test_whole_word_substring_join_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "ab", "abcde", "abcdf", "é\U0001f600", "c" * 33, "c" * 34]

    def generate_phrase(max_words: int) -> str:
        return f" {' '.join(rng.choices(vocabulary, k=rng.randrange(max_words + 1)))} "

    texts = [(0, text_id, generate_phrase(6)) for text_id in range(80)]
    needles = {generate_phrase(3) for _ in range(60)}
    index = build_substring_index(
        create_local_df(
            spark, [(0, needle) for needle in needles], "shelf int, needle string"
        )
    )
    texts_df = create_local_df(spark, texts, "shelf int, id int, text string")
    actual = substring_join(texts_df, index, "shelf", "id", whole_words=True)
    expected = [
        (text_id, needle)
        for _, text_id, text in texts
        for needle in needles
        if needle in text
    ]
    assert sorted(map(tuple, actual.select("id", "needle").collect())) == sorted(
        expected
    )


def test_substring_join_handles_large_vocabulary_without_shuffling_by_word(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4096)
    monkeypatch.setattr(substrings, "COMMON_WORDS", 8)
    texts = [
        (0, text_id, f"part {text_id} of w{text_id * 7}x") for text_id in range(400)
    ]
    needles = [*map(str, range(100)), "art 1", "7x", " ", "of w14"]
    index = build_substring_index(
        create_local_df(
            spark, [(0, needle) for needle in needles], "shelf int, needle string"
        )
    )
    actual = substring_join(
        create_local_df(spark, texts, "shelf int, id int, text string"),
        index,
        "shelf",
        "id",
    )
    assert "hashpartitioning(_word" not in get_final_plan(actual)
    expected = [
        (text_id, needle)
        for _, text_id, text in texts
        for needle in needles
        if needle in text
    ]
    assert sorted(map(tuple, actual.select("id", "needle").collect())) == sorted(
        expected
    )


def compute_bfs_distances(edges, start):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for target in (target for source, target in edges if source == node):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return {node: distance for node, distance in distances.items() if node != start}


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(2)
    graphs = {
        "ring": [(node, (node + 1) % 90) for node in range(90)],
        "hub": [
            edge
            for node in range(1, 40)
            for edge in ((0, node), (node, 0), (node, node))
        ],
        "tangle": [(rng.randrange(40), rng.randrange(40)) for _ in range(70)],
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    actual = find_shortest_paths(
        create_local_df(spark, edge_rows, "graph string, source int, target int"),
        "graph",
    )
    expected = [
        (name, start, *target_and_distance)
        for name, edges in graphs.items()
        for start in {source for source, _ in edges}
        for target_and_distance in compute_bfs_distances(edges, start).items()
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
