"""Tests for spaced-seed decontamination against a brute-force match of every document and item at every offset."""

import math
import random
from itertools import combinations

from tablewright.llm import jobs
from tablewright.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHING_WORDS,
    WINDOW_WORDS,
    drop_contaminated,
    get_seed_masks,
    with_overlaps,
)
from tablewright.operators.relational import joins
from tablewright.session import create_local_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_edge_case_df,
    collect_edge_case_results,
    prose,
    create_texts_df,
)
from tests.tables import read_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlap(words: list[str], item: list[str]) -> tuple[int, int] | None:
    spans, min_matches = [], (
        len(item)
        if len(item) < 8
        else min(
            MIN_MATCHING_WORDS, math.ceil(len(item) * MIN_MATCHING_WORDS / WINDOW_WORDS)
        )
    )
    for shift in range(-len(item), len(words)):
        matches = [
            pos
            for pos, word in enumerate(item, shift)
            if 0 <= pos < len(words) and words[pos] == word
        ]
        spans += [
            (first, last + 1)
            for first, last in zip(matches, matches[min_matches - 1 :])
            if last - first < WINDOW_WORDS
        ]
    is_long_enough = len(item) >= 8 or len("".join(item)) >= 16
    return (
        (min(spans)[0], max(end for _, end in spans))
        if spans and is_long_enough
        else None
    )


def test_seed_masks_are_lossless_for_full_windows():
    seeds = [
        {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS - len(mask) + 1)
    ]
    assert all(
        any(seed.isdisjoint(mismatches) for seed in seeds)
        for mismatches in combinations(
            range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHING_WORDS
        )
    )


def test_seed_masks_are_lossless_for_items_shorter_than_window():
    for word_count in range(8, WINDOW_WORDS):
        seeds = [
            int(mask, 2) << shift
            for mask in get_seed_masks(word_count)
            for shift in range(word_count - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(word_count),
            word_count - math.ceil(word_count * MIN_MATCHING_WORDS / WINDOW_WORDS),
        ):
            assert any(not seed & sum(1 << pos for pos in mismatches) for seed in seeds)


def test_detects_short_items_and_items_without_spaces(spark):
    # The benchmark items are synthetic.
    eight_words = prose(1, 8)
    items = [
        "Who painted Kalomi Bridge?",
        "卡洛米河上的第三座桥是谁建造的",
        " ".join(eight_words),
        "yes",
        "kalomirentushavoril",
    ]
    texts = [
        "So: who painted kalomi bridge, yes",
        "请问卡洛米河上的第三座桥是谁建造的呢",
        " ".join([*eight_words[:3], "x", *eight_words[4:]]),
    ]
    texts += [
        "a kalomirentushavoril",
        "who painted that bridge",
        " ".join(["x", *eight_words[1:7], "x"]),
    ]
    overlaps_df = with_overlaps(
        create_texts_df(spark, texts),
        create_local_df(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert collect_sorted_by_id(overlaps_df, "overlaps") == [
        [(0, 1, 5)],
        [(1, 2, 17)],
        [(2, 0, 8)],
        [(4, 1, 2)],
        [],
        [],
    ]


def test_overlaps_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(3)
    items = [prose(length, length) for length in (5, 8, 12, 13, 20, 40, 150)]
    docs = []
    for seed in range(1000, 1120):
        item, edit_rate = rng.choice(items), rng.choice((0, 0, 0.1, 0.2, 0.4))
        passage = [
            f"other{at}" if rng.random() < edit_rate else word
            for at, word in enumerate(item)
        ]
        prefix, suffix = [
            prose(seed + offset, rng.choice((0, 3, 60, 130))) for offset in (0, 500)
        ]
        docs.append(prefix + passage[rng.choice((0, 0, 5)) :] + suffix)
    texts = [rng.choice((" ", ",\n", " — ")).join(words).title() for words in docs]
    benchmark_df = create_local_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    expected = [
        [
            (item_id, *span)
            for item_id, item in enumerate(items)
            if (span := brute_force_overlap(doc, item))
        ]
        for doc in docs
    ]
    assert (
        collect_sorted_by_id(
            with_overlaps(create_texts_df(spark, texts), benchmark_df), "overlaps"
        )
        == expected
    )
    assert 30 < sum(map(bool, expected)) < 90


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    passage = " ".join(prose(1, 20))
    docs_df = create_edge_case_df(spark, passage).selectExpr("*", "'old' AS overlaps")
    benchmark_df = create_local_df(
        spark, [(None, passage), (None, passage), (1, None), (2, "")], ITEMS_SCHEMA
    )
    overlaps = collect_edge_case_results(
        with_overlaps(docs_df, benchmark_df), "overlaps"
    )
    assert overlaps == [[(None, 0, 20)]] * 3 + [[]] * 3 + [[(None, 1, 21)]]
    assert sorted(drop_contaminated(docs_df, benchmark_df).collect()) == sorted(
        docs_df.filter("doc_id IN (2, 3, 4)").collect()
    )


def test_job_flags_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        text for text in read_rows(corpus_dir, "benchmark")["text"].to_pylist() if text
    ]
    docs = read_rows(corpus_dir, "documents").to_pylist()
    contaminated_ids = {
        row["doc_id"]
        for row in docs
        if any(item in (row["text"] or "") for item in items)
    }
    actual = jobs.benchmark_overlaps(spark, corpus_dir).collect()
    assert (
        len(actual) == len(docs)
        and {row.doc_id for row in actual if row.contaminated}
        == contaminated_ids
        != set()
    )
