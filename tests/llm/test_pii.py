"""Tests for the PII rules against reference regexes, and for the CRF against enumeration of all labellings.

All addresses, numbers, names and secrets in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.pii.crf import (
    SegmentModel,
    select_best_segments,
    compute_marginals,
)
from tablewright.llm.pii.detection import fit_default_model, redact, with_pii_spans
from tablewright.llm.pii.examples import generate_synthetic_examples
from tablewright.llm.pii.rules import Span, rule_spans
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_edge_case_df,
    collect_edge_case_results,
    prose,
    create_texts_df,
)
from tests.tables import read_rows


def plain_rule_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(int(digit) << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_default_model()


def test_rules_match_reference_regexes_and_run_in_linear_time():
    rng = random.Random(0)
    fragments = [
        *"..@+ -(_é",
        "a.b",
        "x@y",
        "0",
        "1.2",
        "007.",
        "256",
        "4111",
        "+1 555",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)]
    expected = list(map(plain_rule_spans, texts))
    assert (
        list(map(rule_spans, texts)) == expected
        and len({span[0] for spans in expected for span in spans}) == 4
    )
    assert rule_spans("1" * 300_000 + " + @ " + "0" * 5000 + ".0.0.1") == [
        ("ip", 300_005, 305_011)
    ]


def test_marginals_match_brute_force():
    rng, length = np.random.default_rng(0), 5
    potentials = rng.uniform(size=(length, 3, 1, 3))
    transitions = rng.uniform(size=(3, 3))

    def iter_labellings(start: int, prev_label: int):
        if start == length:
            yield 1.0, []
        for length_idx, label in np.ndindex(min(3, length - start), 3):
            for weight, rest in iter_labellings(start + length_idx + 1, label):
                segment_weight = (
                    potentials[start, length_idx, 0, label]
                    * transitions[prev_label, label]
                )
                yield segment_weight * weight, [
                    (start, length_idx, prev_label, label),
                    *rest,
                ]

    segment_totals = np.zeros_like(potentials)
    transition_totals = np.zeros_like(transitions)
    total_weight = 0
    for weight, segments in iter_labellings(0, 2):
        total_weight += weight
        for start, length_idx, prev_label, label in segments:
            segment_totals[start, length_idx, 0, label] += weight
            transition_totals[prev_label, label] += weight
    assert all(
        map(
            np.allclose,
            compute_marginals(potentials, transitions),
            (segment_totals / total_weight, transition_totals / total_weight),
        )
    )


def test_decoding_finds_highest_scoring_labelling():
    rng = np.random.default_rng(1)
    adjacency_scores = -rng.uniform(size=(2, 2))

    def score_labelling(selected) -> float:
        if any(left[1] > right[0] for left, right in pairwise(selected)):
            return -np.inf
        return sum(segment[3] for segment in selected) + sum(
            adjacency_scores[a[2], b[2]] for a, b in pairwise(selected) if a[1] == b[0]
        )

    for _ in range(50):
        starts = sorted(rng.integers(8, size=8))
        segments = [
            (start, start + rng.integers(1, 4), rng.integers(2), rng.uniform())
            for start in starts
        ]
        best_score = max(
            score_labelling(selected)
            for count in range(9)
            for selected in combinations(segments, count)
        )
        assert score_labelling(
            [segments[i] for i in select_best_segments(segments, adjacency_scores)]
        ) == pytest.approx(best_score)


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    texts, expected = zip(*generate_synthetic_examples(600, seed=7))
    predicted = model.find(texts)
    true_positives = sum(len(set(a) & set(b)) for a, b in zip(predicted, expected))
    assert true_positives > 0.97 * sum(
        map(len, predicted)
    ) and true_positives > 0.97 * sum(map(len, expected))
    assert predicted[:40] == [model.find([text])[0] for text in texts[:40]]


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(spark, model):
    cases = {
        "😀 Write to jo.doe [at] example [dot] org today.": "😀 Write to [EMAIL] today.",
        "Ask Dr. Erika Muster or call (555) 010-4477.": "Ask Dr. [NAME] or call [PHONE].",
        "Seen +1 (555) 555-0100 192.168.113.204 there": "Seen [PHONE] [IP] there",
        "Paid with 4111111111111111 5555555555554444 twice": "Paid with [CARD] [CARD] twice",
        'Set token = "0123456789abcdef0123456789abcdef01234567" first': 'Set token = "[SECRET]" first',
    }
    hard_negatives = [
        "See commit 0123456789abcdef0123456789abcdef01234567",
        "Version 2.0 of 2021-03-14 cost $1,250.00",
    ]
    assert collect_sorted_by_id(
        redact(create_texts_df(spark, [*cases, *hard_negatives]), model), "text"
    ) == [*cases.values(), *hard_negatives]


def test_redacts_entities_without_digits_or_with_many_spaces(spark, model):
    cases = {
        "Use password: correcthorse today": "Use password: [SECRET] today",
        "Write to JO [AT] EXAMPLE [DOT] ORG today": "Write to [EMAIL] today",
        "Pay to MT00 TEST 0110 0001 2345 6789 0123 456 today": "Pay to [IBAN] today",
        "Ask Dr Erika Muster today": "Ask Dr [NAME] today",
        "A password reset for all items. This is Paris": "A password reset for all items. This is Paris",
    }
    assert collect_sorted_by_id(
        redact(create_texts_df(spark, list(cases)), model), "text"
    ) == list(cases.values())


def test_custom_model_learns_names_without_titles(spark):
    def make_example(seed: int) -> tuple[str, list[Span]]:
        before, given, family, after = prose(seed, 4)
        name = f"{given} {family}".title()
        return f"{before} {name} {after}", [
            Span("name", len(before) + 1, len(before) + 1 + len(name))
        ]

    custom_model = SegmentModel.fit(map(make_example, range(300)), ["name"])
    docs_df = create_texts_df(
        spark, ["we met Erika Muster there", "mail jo@example.com"]
    )
    assert collect_sorted_by_id(redact(docs_df, custom_model), "text") == [
        "we met [NAME] there",
        "mail [EMAIL]",
    ]


def test_fit_learns_long_spans_and_warns_on_unrepresentable_spans():
    code = " ".join(["12"] * 25)
    spans = [Span("code", 4, 4 + len(code))]
    assert SegmentModel.fit([(f"key {code} end", spans)] * 100, ["code"]).find(
        [f"key {code} end"]
    ) == [spans]
    with pytest.warns(UserWarning, match="example 1 can be no segment"):
        SegmentModel.fit(
            [("a 12", [Span("code", 2, 4)]), ("a 12\n34", [Span("code", 2, 7)])],
            ["code"],
        )


def test_detection_and_redaction_handle_edge_cases(spark, model):
    docs_df = create_edge_case_df(spark, "é a@example.com").selectExpr(
        "*", "0 AS spans", "0 AS _redacted"
    )
    expected = (
        [[("email", 2, 15, True)]] * 3
        + [[]] * 3
        + [[("email", 200_003, 200_016, True)]]
    )
    assert (
        collect_edge_case_results(with_pii_spans(docs_df, model), "spans") == expected
    )
    assert collect_edge_case_results(redact(docs_df, model), "text")[:6] == [
        "é [EMAIL]"
    ] * 3 + [None, "", " \n"]
    assert redact(docs_df, model).columns == docs_df.columns


def test_job_preserves_all_rule_based_spans(spark, corpus_dir):
    expected, serialized_spans = [], {}
    for row in read_rows(corpus_dir, "documents").to_pylist():
        spans = plain_rule_spans(row["text"] or "")
        serialized_spans[row["doc_id"]] = [":".join(map(str, span)) for span in spans]
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        }
        digest = hashlib.sha256(
            ",".join(serialized_spans[row["doc_id"]]).encode()
        ).hexdigest()
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    actual = jobs.personal_data_spans(spark, corpus_dir).toArrow()
    assert_same_rows(actual, expected)
    assert all(
        set(serialized_spans[row["doc_id"]]) <= set(row["spans"].split(","))
        for row in actual.to_pylist()
    )
