"""Tests for connected components and the Jaccard and vector similarity joins against all-pairs comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.similarity.components import connected_components
from tablewright.llm.similarity.embeddings import (
    BinaryCodes,
    learn_rotation,
    measure_recall,
    with_vector_components,
)
from tablewright.llm.similarity.jaccard import (
    ShingleSimilarity,
    drop_near_duplicates,
    min_required_matches,
    with_similarity_clusters,
)
from tablewright.operators.relational import joins
from tablewright.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_edge_case_df,
    collect_edge_case_results,
    prose,
    run_reference_sql,
    create_texts_df,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_components_and_degrees(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return (smallest reachable node, degree) per node, given a symmetric adjacency matrix with a true diagonal."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    return list(zip(labels.tolist(), (adjacency.sum(axis=1) - 1).tolist()))


def jaccard_matrix(texts: list[str]) -> np.ndarray:
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (t.lower().split() for t in texts)
    ]
    return np.array([[len(a & b) / len(a | b) for b in shingles] for a in shingles])


def replace_random_words(
    words: list[str], edit_count: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), edit_count)
    return [
        f"w{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [
        (5000, leaf) for leaf in range(1000, 3000)
    ]
    roots = connected_components(
        create_local_df(spark, edges, "node long, parent long").coalesce(2)
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)] + [
        (n, 1000) for n in (*range(1001, 3000), 5000)
    ]


def test_pruning_threshold_matches_posterior():
    similarity = np.linspace(0, 1, 200_001)
    for hash_count in (32, 128):
        min_matches = min_required_matches(hash_count, 0.8, 1e-4)
        densities = [
            similarity**m * (1 - similarity) ** (hash_count - m)
            for m in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = [
            density[similarity >= 0.8].sum() / density.sum() for density in densities
        ]
        assert prob_below_min < 1e-4 <= prob_at_min


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = ShingleSimilarity()
    originals = [prose(seed, 104) for seed in range(500)]
    full, similar, dissimilar = [
        similarity.sketch(pa.array([" ".join(words[:count]) for words in originals]))[0]
        for count in (104, 84, 39)
    ]
    assert (
        len(similarity.screen(full, similar)) == 500
        and (full == similar).any(axis=1).all()
    )
    assert len(similarity.screen(full, dissimilar)) == 0


@pytest.mark.parametrize(
    ("block_members", "broadcast_bytes"), [(512, joins.BROADCAST_BYTES), (9, -1)]
)
def test_text_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_members, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng, edit_chain = random.Random(5), [prose(2, 80)]
    for _ in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, rng))
    near_duplicates = [
        replace_random_words(prose(1, 120), rng.randint(0, 4), rng) for _ in range(90)
    ]
    shared_prefix_docs = [prose(3, 40) + prose(seed, 25) for seed in range(100, 140)]
    borderline = [prose(4, 104)[:count] for count in (104, 84, 67)] + [
        prose(6, 9000),
        prose(6, 8000),
    ]
    texts = [
        " ".join(words)
        for words in near_duplicates + edit_chain + shared_prefix_docs + borderline
    ] + ["a b", "A\nB", "a b c", "b a"]
    rng.shuffle(texts)
    clusters_df = with_similarity_clusters(
        create_texts_df(spark, texts), block_members=block_members
    )
    assert [
        row[2:] for row in sorted(clusters_df.collect())
    ] == compute_components_and_degrees(jaccard_matrix(texts) >= 0.8)


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    docs_df = create_edge_case_df(spark, " ".join(prose(1, 50))).selectExpr(
        "*", "'old' AS class_id"
    )
    clusters_df = with_similarity_clusters(docs_df).selectExpr(
        "*", "array(class_id, n_links) AS pair"
    )
    assert collect_edge_case_results(clusters_df, "pair") == [[1, 3]] * 3 + [
        [2, 1],
        [2, 1],
        [4, 0],
        [1, 3],
    ]
    representatives_df = docs_df.where("doc_id IN (1, 2, 4)").distinct()
    assert sorted(drop_near_duplicates(docs_df).collect()) == sorted(
        representatives_df.collect()
    )


def test_similar_documents_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.similar_documents(spark, medium_dir),
        run_reference_sql("similar_documents", medium_dir),
    )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    points = np.random.default_rng(0).standard_normal((500, 16)) * np.arange(1, 17)
    rotations = [
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 20)
    ]
    random_fit, learned_fit = [
        np.abs(points @ rotation).sum() for rotation in rotations
    ]
    assert learned_fit > random_fit and np.allclose(
        rotations[1] @ rotations[1].T, np.eye(16)
    )


@pytest.mark.parametrize("offset", [0, 0.8])
def test_recall_against_brute_force_for_pairs_near_threshold(spark, offset):
    rng = np.random.default_rng(0)
    anchors, orthogonal = rng.standard_normal((2, 700, 64)) + offset
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    cosines = rng.uniform(0.89, 0.92, (700, 1))
    neighbors = cosines * anchors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.vstack(
        [anchors, 3 * neighbors, -anchors[0] + 0.01 * rng.standard_normal((100, 64))]
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    components, degrees = np.array(
        compute_components_and_degrees(unit_vectors @ unit_vectors.T >= 0.9)
    ).T

    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).coalesce(2)
    actual = with_vector_components(
        vectors_df, BinaryCodes.fit(vectors_df, sample_rows=600), block_members=40
    )
    recall = measure_recall(actual, 0.9)
    actual = actual.drop("embedding").toPandas().sort_values("vec_id")
    assert recall == actual.n_links.sum() / degrees.sum()
    assert (actual.n_links <= degrees).all() and actual.n_links[
        :1400
    ].sum() >= 0.97 * degrees[:1400].sum() > 800
    assert (actual.n_links[1400:] == 99).all() and (
        actual.component_id == components
    ).mean() > 0.98


def test_edge_case_vectors_form_singleton_components(spark):
    edge_cases = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [
        *enumerate(edge_cases),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e-30, 2.1e-30]),
        (21, [-1.0, -2.0]),
    ]
    df = (
        create_local_df(spark, rows, VECTORS_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "'old' AS n_links", "0 AS content")
    )
    actual = (
        with_vector_components(df, BinaryCodes.fit(df))
        .select("vec_id", "n_links", "component_id")
        .collect()
    )
    expected = [(vec_id, 0, vec_id) for vec_id in (*range(9), 21)] + [
        (20, 2, 20),
        (20, 2, 20),
        (None, 2, 20),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_embedding_duplicates_job_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql("embedding_duplicates", corpus_dir)
    assert_same_rows(jobs.embedding_duplicates(spark, corpus_dir), expected)
    assert not all(expected["kept"].to_pylist())
