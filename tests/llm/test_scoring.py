"""Tests for context mixing against a bit-by-bit Python reference, and for the unigram baseline against SQL."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.scoring import context_mixing, contexts
from tablewright.llm.scoring.context_mixing import ContextMixer, with_mixing_scores
from tablewright.llm.scoring.unigrams import UnigramModel
from tablewright.operators.relational import joins
from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_edge_case_df,
    collect_edge_case_results,
    prose,
    run_reference_sql,
    create_texts_df,
)


def iter_bit_contexts(text: str):
    """Yield (byte index, bit index within the byte, node per context, bit value) for each bit."""
    history = word = b"\xff" * 7
    for byte_idx, value in enumerate(text.encode().lower() + b"\xff"):
        bits, byte_contexts = f"{value:08b}", (history[-2:], history[-4:], word[-7:])
        for bit_idx in range(8):
            yield byte_idx, bit_idx, [
                (kind, context, bits[:bit_idx])
                for kind, context in enumerate(byte_contexts)
            ], int(bits[bit_idx])
        history = history + bytes([value])
        word = word * (value > 32) + bytes([value])


def reference_score(train_texts: list[str], text: str) -> float:
    counts = Counter(
        (node, bit)
        for train_text in train_texts
        for *_, nodes, bit in iter_bit_contexts(train_text)
        for node in nodes
    )
    log_prob = 0.0
    prior = contexts.PRIOR_COUNT
    steps = contexts.LOGIT_STEPS
    for byte_idx, bit_idx, nodes, bit in iter_bit_contexts(text):
        if byte_idx == bit_idx == 0:
            weights = np.full((8, 3), 1 / 3)
            biases = np.zeros(8)
            tanh_weights = np.zeros(8)
        odds = [(counts[node, 1] + prior) / (counts[node, 0] + prior) for node in nodes]
        logits = np.round(np.log(odds) * steps) / steps
        mixed_logit = weights[bit_idx] @ logits
        prob = 1 / (
            1
            + math.exp(
                -mixed_logit
                - biases[bit_idx]
                - tanh_weights[bit_idx] * math.tanh(mixed_logit)
            )
        )
        log_prob += math.log10(prob if bit else 1 - prob)
        weights[bit_idx] += context_mixing._MIXER_LEARNING_RATE * (bit - prob) * logits
        biases[bit_idx] += context_mixing._REFINER_LEARNING_RATE * (bit - prob)
        tanh_weights[bit_idx] += (
            context_mixing._REFINER_LEARNING_RATE
            * (bit - prob)
            * math.tanh(mixed_logit)
        )
    return log_prob


def test_scores_match_sequential_reference(spark):
    train_texts = [" ".join(prose(seed, 60, "ka lo mi")) for seed in range(5)]
    texts = ["", "Kalo É", " ".join(prose(9, 400, "ka lo mi")), " ".join(prose(9, 20))]
    scored_df = with_mixing_scores(
        create_texts_df(spark, texts),
        ContextMixer.fit(create_texts_df(spark, train_texts)),
    )
    assert collect_sorted_by_id(scored_df, "score") == pytest.approx(
        [reference_score(train_texts, text) for text in texts], rel=1e-4
    )


def test_unrelated_training_texts_do_not_affect_scores(spark):
    # The synthetic noise has no letters or spaces, so it shares no context with the scored text.
    def score_with_noise(size: int) -> float:
        noise = (
            np.random.default_rng(0)
            .integers(ord("!"), ord("A"), size, np.uint8)
            .tobytes()
            .decode()
        )
        model = ContextMixer.fit(create_texts_df(spark, ["kalo mika", f"z{noise}z"]))
        return model.score(pa.array([" ".join(prose(1, 50))]))[0][0]

    assert score_with_noise(200_000) == score_with_noise(0)


def test_mixing_scores_are_independent_of_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    train_texts = [" ".join(prose(seed, 60)) for seed in range(5)]
    texts = ["", "é\0ka", train_texts[0], train_texts[0], " ".join(prose(9, 40))]
    expected = pytest.approx(
        [reference_score(train_texts, text) for text in texts], rel=1e-4
    )
    for size in (0, 300):
        model = ContextMixer.fit(
            create_texts_df(spark, train_texts), broadcast_counts=size
        )
        assert len(model.common.events) <= size < model.rare.count()
        scores = collect_sorted_by_id(
            with_mixing_scores(create_texts_df(spark, texts), model), "score"
        )
        assert model.score(pa.array(texts))[0].tolist() == scores == expected


def test_early_buffer_flush_preserves_event_counts(monkeypatch):
    def count_events() -> Counter:
        batches = [
            pa.record_batch({"text": [" ".join(prose(seed, 9))]}) for seed in range(30)
        ]
        counts = Counter()
        for row in pa.Table.from_batches(
            contexts.count_partition_events(batches)
        ).to_pylist():
            counts[row["event"]] += row["uses"]
        return counts

    expected = count_events()
    monkeypatch.setattr(contexts, "_BUFFER_GRAMS", 100)
    assert count_events() == expected


def test_full_block_lookup_and_scoring_use_bounded_memory(spark):
    texts = [" ".join(prose(seed, 100)) for seed in range(20)]
    copies = context_mixing.MIXING_BLOCK_BYTES // len("".join(texts))
    model = ContextMixer.fit(create_texts_df(spark, texts))
    block = pa.array(texts * copies)
    tracemalloc.start()
    try:
        missing, (scores, _) = model.common.lacking(block), model.score(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        not len(missing)
        and scores.tolist() == model.score(pa.array(texts))[0].tolist() * copies
    )
    assert peak_bytes < 9 * context_mixing.MIXING_BLOCK_BYTES


def test_hash_slot_collisions_do_not_affect_scores(spark, monkeypatch):
    train_texts = [" ".join(prose(seed, 60)) for seed in range(5)]
    texts = ["", "é\0kalo \0\0", " ".join(prose(9, 40))]
    model = ContextMixer.fit(create_texts_df(spark, train_texts), broadcast_counts=300)
    monkeypatch.setattr(contexts, "_SLOT_BITS", 3)
    monkeypatch.setattr(contexts, "_SLAB_EVENTS", 4)
    assert model.score(pa.array(texts))[0] == pytest.approx(
        [reference_score(train_texts, text) for text in texts], rel=1e-4
    )


def test_rare_counts_are_packed_into_few_rows_and_shared_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "MIXING_BLOCK_BYTES", 500)
    docs_df = create_texts_df(
        spark, [" ".join(prose(seed % 30, 3 * (seed % 30))) for seed in range(40)]
    )
    train_df = docs_df.where("doc_id < 20")
    bucketed_model = ContextMixer.fit(train_df, broadcast_counts=300, bucket_count=4)
    baseline = UnigramModel.fit(train_df)
    assert bucketed_model.rare.count() < 200
    expected = collect_sorted_by_id(
        with_mixing_scores(docs_df, ContextMixer.fit(train_df)), "score"
    )
    assert (
        collect_sorted_by_id(
            baseline.score(docs_df, ["doc_id"], rival=bucketed_model), "score"
        )
        == expected
    )


def test_scores_are_independent_of_other_rows_and_untrained_model_adapts(spark):
    model = ContextMixer.fit(create_texts_df(spark, []))
    texts = ["", "a" * 3000, "some other text"]
    scores, bits_per_byte = model.score(pa.array(texts))
    assert scores.tolist() == [model.score(pa.array([text]))[0][0] for text in texts]
    assert bits_per_byte[0] == pytest.approx(8) and bits_per_byte[1] < 2


def test_adapted_weights_persist_to_end_of_text(spark):
    scores, _ = ContextMixer.fit(create_texts_df(spark, [])).score(
        pa.array(["a" * 1000, "a" * 10_000])
    )
    assert 2 * scores[0] < scores[1] < scores[0]


def test_edge_case_scores_are_independent_of_broadcast_size(spark):
    docs_df = create_edge_case_df(spark, "A b\ta").selectExpr(
        "*", "'old' AS n_known", "0 AS score"
    )
    scored_dfs = [
        UnigramModel.fit(docs_df.where("doc_id < 5"), "text", size).score(
            docs_df, docs_df.columns
        )
        for size in (0, 2, 9)
    ]
    a, b, end, unknown = [
        math.log10((count + 0.1) / (11 + 0.4)) for count in (4, 2, 5, 0)
    ]
    expected = [2 * a + b + end] * 3 + [end] * 3 + [unknown + 2 * a + b + end]
    assert collect_edge_case_results(scored_dfs[0], "base_score") == pytest.approx(
        expected
    )
    assert collect_edge_case_results(scored_dfs[0], "n_known") == [4, 4, 4, 1, 1, 1, 4]
    for scored_df in scored_dfs[1:]:
        assert_same_rows(scored_df, records(scored_dfs[0]))
    scores = collect_edge_case_results(
        with_mixing_scores(docs_df, ContextMixer.fit(docs_df, broadcast_counts=10)),
        "score",
    )
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[3] == scores[4]
        and all(-1e6 < score < 0 for score in scores)
    )


def test_job_matches_baseline_sql_and_compresses_held_out_texts(spark, corpus_dir):
    actual = jobs.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("unigram_scores", corpus_dir))
    assert actual.to_pandas().query("held_out").bits_per_byte.median() < 2.6
