"""Tests for jump consistent hashing against a pure-Python implementation of the published algorithm."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm import jobs
from tablewright.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    with_slots,
    write_shards,
)
from tablewright.session import create_local_df
from tests.llm.corpus import create_edge_case_df, collect_edge_case_results
from tests.tables import read_rows


def reference_jump_hash(key: int, bucket_count: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < bucket_count:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.randrange(-(2**63), 2**63) for _ in range(200)],
    ]
    shards_df = create_local_df(spark, zip(keys), "k long").select(
        "k", *[jump_hash(col("k"), count) for count in shard_counts]
    )
    for key, *shards in shards_df.collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]
    with pytest.raises(ValueError, match="shard_count"):
        jump_hash(col("k"), 0)


def test_adding_shards_stays_balanced_and_moves_rows_only_to_new_shards(
    spark, tmp_path
):
    df = spark.range(10_000)
    before, after = [
        dict(assign_shards(df, "id", count).collect()) for count in (8, 10)
    ]
    moved = dict(rows_to_move(df, "id", 8, 10).collect())
    assert moved == {key: shard for key, shard in after.items() if shard != before[key]}
    assert set(moved.values()) == {8, 9} and all(
        900 < size < 1100 for size in Counter(after.values()).values()
    )
    write_shards(
        assign_shards(df.selectExpr("int(id) AS id"), "id", 8), str(tmp_path / "shards")
    )
    assert dict(spark.read.parquet(str(tmp_path / "shards")).collect()) == before


def test_slots_are_contiguous_and_ordered_with_skewed_keys(spark):
    sharded_df = assign_shards(
        spark.range(15_000).selectExpr("if(id % 3 = 0, 7, id) AS k"), "k", 4
    )
    for _, shard in (
        with_slots(sharded_df, ["k"]).toPandas().sort_values("slot").groupby("shard")
    ):
        assert (
            list(shard.slot) == list(range(len(shard)))
            and shard.k.is_monotonic_increasing
        )


def test_shard_and_slot_assignment_handles_edge_cases(spark):
    slots_df = with_slots(
        assign_shards(
            create_edge_case_df(spark, "a").withColumn("slot", lit("old")), "doc_id", 1
        ),
        ["doc_id"],
    )
    slots = collect_edge_case_results(slots_df, "slot")
    assert sorted(slots[:2]) + slots[2:] == [1, 2, 0, 3, 4, 5, 6]


def test_job_covers_every_document_and_sharding_avoids_python_udfs(spark, corpus_dir):
    actual = jobs.document_shards(spark, corpus_dir).collect()
    docs = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_rows(corpus_dir, "documents").to_pylist()
    ]
    assert Counter(row[:4] for row in actual) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in docs
    )
    assert {row.shard for row in actual} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in actual
    )
    assert (
        "Python"
        not in assign_shards(spark.range(1), "id", 8)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
