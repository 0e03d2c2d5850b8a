"""Tests for the language and toxicity classifiers: finite-difference gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs, language
from tablewright.llm.language import (
    LanguageIdentifier,
    filter_by_language,
    with_language,
)
from tablewright.llm.toxicity.model import ToxicityModel, with_toxicity
from tablewright.llm.toxicity.network import Pass, init_weights
from tablewright.session import create_local_df
from tests.comparison import assert_same_rows, auc, records
from tests.llm.corpus import create_edge_case_df, collect_edge_case_results, prose
from tests.tables import add_file, read_rows

SYLLABLES = {
    "north": "ka lo mi ren tu",
    "south": "ak ol im ner ut",
    "east": "да ни ко ра",
}


def assert_gradients(
    loss_fn, params: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
):
    rng = np.random.default_rng(0)
    for name, array in params.items():
        step = 1e-6 * rng.standard_normal(array.shape)
        loss_delta = loss_fn(params | {name: array + step}) - loss_fn(
            params | {name: array - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_language_text(lang, seed, 30), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ] + [("x", None), (None, "west")]
    return LanguageIdentifier.fit(
        create_local_df(spark, rows, "text string, lang string"), steps=100
    )


@pytest.fixture(scope="module")
def toxicity():
    # "Grumble" and its variants are placeholders for real insults.
    insults = ["grumble" + suffix for suffix in ("", "s", "r", "d", "head")]
    texts = [
        prose(seed, 30) + [insults[seed % 5]] * (seed % 3 == 0) + prose(-seed, 9)
        for seed in range(120)
    ]
    return ToxicityModel.train(
        pa.array(map(" ".join, texts)), (np.arange(120) % 3 == 0).astype(int), steps=50
    )


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {"taps": (4, 256, 6), "bias": (6,), "output": (6, 3), "intercept": (3,)}
    weights = {name: 0.3 * rng.standard_normal(shape) for name, shape in shapes.items()}
    windows = rng.integers(256, size=(language.WINDOW_BYTES, 5), dtype=np.uint8)
    targets = rng.integers(3, size=5)

    def compute_loss(params):
        return -np.log(
            LanguageIdentifier([], params).window_probabilities(windows)[
                range(5), targets
            ]
        ).mean()

    assert_gradients(
        compute_loss, weights, language.gradients(weights, windows, targets)
    )


def test_language_identification_uses_full_text(identifier):
    texts = [
        generate_language_text("north", 99, 300)
        + " "
        + generate_language_text("south", 99, 3000),
        generate_language_text("east", 99, 3).upper() + " 1" * 900,
    ]
    languages, scores = identifier.identify(pa.array([*texts, "12 ² !"]))
    assert (
        languages.tolist() == ["south", "east", "und"]
        and 0.8 < scores[0] < 0.95 < scores[1]
        and scores[2] == 0
    )


def test_accepts_mixed_languages_and_rejects_unknown_or_disallowed_languages(
    identifier,
):
    texts = pa.array(
        [
            " ".join(generate_language_text(lang, 70, 200) for lang in SYLLABLES),
            generate_language_text("north", 70, 20),
            "qqq" * 99,
            "7",
        ]
    )
    assert identifier.accepts(texts, None, 0.9).tolist() == [True, True, False, False]
    assert identifier.accepts(texts, ["north"], 0.9).tolist() == [
        False,
        True,
        False,
        False,
    ]


def test_language_identification_handles_edge_cases_with_and_without_labels(
    spark, identifier
):
    docs_df = create_edge_case_df(
        spark, generate_language_text("south", 50, 40_000)
    ).selectExpr("*", "'old' AS score", "string(NULL) AS lang")
    assert collect_edge_case_results(
        with_language(docs_df, identifier), "lang_pred"
    ) == ["south"] * 3 + ["und"] * 3 + ["south"]
    untrained_model = LanguageIdentifier.fit(docs_df)
    assert (
        collect_edge_case_results(with_language(docs_df, untrained_model), "score")
        == [0] * 7
    )
    for filtered_df in (
        filter_by_language(docs_df, identifier),
        filter_by_language(docs_df, untrained_model),
    ):
        assert (
            filtered_df.columns == docs_df.columns
            and [row.score for row in filtered_df.collect()] == ["old"] * 4
        )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = (
        jobs.document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_rows(medium_dir, "documents").to_pandas())
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98 and predictions.score.between(0, 1).all()


def test_recurrent_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.standard_normal(array.shape)
        for name, array in init_weights(3, 4, rng).items()
    }
    vectors = rng.standard_normal((6, 3, 3))
    lengths = np.array([6, 2, 4])
    grad_logits = rng.standard_normal(3)
    grad_weights, grad_vectors = Pass.forward(
        weights, vectors, lengths, remember=True
    ).backward(grad_logits)

    def compute_loss(params):
        return Pass.forward(params, params["vectors"], lengths).logits @ grad_logits

    assert_gradients(
        compute_loss,
        weights | {"vectors": vectors},
        grad_weights | {"vectors": grad_vectors},
    )


def test_detects_toxic_words_at_any_position_and_unseen_variants(toxicity):
    words = prose(999, 5000)
    texts = [
        words,
        *[
            [*words[:position], "Grumbles!", *words[position:]]
            for position in (0, 2500, 5000)
        ],
    ]
    texts.append(["grumbleton"] * 2 + words[:9])
    assert (toxicity.score(pa.array(map(" ".join, texts))) >= 0.5).tolist() == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_toxicity_scoring_handles_edge_cases_with_and_without_labels(spark, toxicity):
    docs_df = create_edge_case_df(spark, "kalo grumbles mitu").selectExpr(
        "*", "'old' AS score", "if(doc_id = 1, 7, NULL) AS toxic"
    )
    scores = collect_edge_case_results(with_toxicity(docs_df, toxicity), "score")
    assert scores[3:6] == [0, 0, 0] and min(scores[:3] + scores[6:]) > 0.5
    assert (
        collect_edge_case_results(
            with_toxicity(docs_df, ToxicityModel.fit(docs_df)), "score"
        )
        == [0] * 7
    )


def test_toxicity_accuracy_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_rows(medium_dir, "labels").to_pandas()
    result = jobs.toxicity_scores(spark, medium_dir).toArrow()
    held_out = result.to_pandas().merge(labels).query("held_out")
    assert (
        auc(held_out.toxic, held_out.score) > 0.95
        and (held_out.predicted == held_out.toxic).mean() > 0.95
    )
    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] = 1
    add_file(tmp_path, "labels", pa.Table.from_pandas(labels))
    add_file(tmp_path, "documents", read_rows(medium_dir, "documents"))
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), records(result), 1e-5)
