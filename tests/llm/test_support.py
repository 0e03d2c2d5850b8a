"""Tests for the array kernels and training data sampling."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.llm.support.arrays import HashTable, mix64
from tablewright.llm.support.frames import text_of, with_kernel_columns
from tablewright.llm.support.texts import TextBlock, Windows, is_alphanumeric
from tablewright.llm.support.training import sample_balanced_excerpts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aab é中😀 —\n\0", max_size=40), min_size=2, max_size=6))
def test_words_match_regex_and_hash_by_content(texts):
    block = TextBlock.of(pa.array(texts)[1:])
    words = block.words(is_alphanumeric)
    decoded = [
        block.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [list(part) for part in np.split(decoded, words.offsets[1:-1])] == [
        re.findall(r"\w+", t) for t in texts[1:]
    ]
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes)))
    )


def test_hash_table_returns_stored_values_and_default_for_missing_keys():
    table = HashTable(mix64(np.arange(5000)), np.arange(5000), missing=-1)
    assert table.get(mix64(np.arange(9000))).tolist() == [*range(5000), *[-1] * 4000]
    assert HashTable(mix64(np.arange(0)), np.arange(0)).get(
        mix64(np.arange(2))
    ).tolist() == [0, 0]


def test_sliding_windows_fully_cover_each_sequence():
    windows = Windows.over(np.array([0, 0, 2, 11]), width=4, stride=3)
    expected = [
        [-1, -1, -1, -1],
        [0, 1, -1, -1],
        [2, 3, 4, 5],
        [5, 6, 7, 8],
        [7, 8, 9, 10],
    ]
    assert (
        windows.read(np.arange(11), slice(None), 4, padding=-1).T.tolist() == expected
    )
    assert windows.offsets.tolist() == [0, 1, 2, 5]


def test_kernels_receive_valid_utf8_and_overwrite_existing_columns(spark):
    # The input is deliberately invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF') AS `the.text`, 1 AS Echo")
    echoed_df = with_kernel_columns(
        df, text_of("the.text"), lambda texts: [texts], "echo string"
    )
    assert echoed_df.drop("the.text").first().asDict() == {"echo": "a�"}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    columns = (
        "repeat(if(id % 3 = 0, 7, id), 9) AS text",
        "nullif(least(id div 10, 2), 1) AS y",
    )
    df = spark.range(3000).selectExpr(*columns)
    texts, labels = sample_balanced_excerpts(
        df, col("text"), col("y"), rows=200, chars=12
    )
    assert (
        Counter(labels)[0] == 6
        and 40 < Counter(labels)[2] <= 100
        and max(map(len, texts.to_pylist())) == 12
    )
    assert sample_balanced_excerpts(
        df.repartition(3), col("text"), col("y"), rows=200, chars=12
    ) == (texts, labels)
