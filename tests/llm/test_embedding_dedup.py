"""Test the pigeonhole similarity join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from molharbor.llm import JoinLayout, embedding_groups, queries
from tests.llm.support import read_corpus_rows, make_df, with_conflicting_columns
from tests.support import to_multiset, find_component_roots


def expected_groups(matrix, min_cosine):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = find_component_roots(np.argwhere(adjacency).tolist())
    return [
        (n, int(degree) - 1, roots[n], roots[n] == n)
        for n, degree in enumerate(adjacency.sum(1))
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "min_cosine", "layout"),
    [
        (30, 0.9, JoinLayout(cell_rows=40)),
        (5, 0.97, JoinLayout(block_width=2, cell_rows=12)),
    ],
)
def test_counts_each_similar_pair_exactly_once(spark, width, min_cosine, layout):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width)) + 0.3
    borderline = np.repeat(centroids, 10, axis=0) + rng.normal(0, 0.33, (400, width))
    dense_cluster = centroids[0] + rng.normal(0, 0.02, (250, width))
    matrix = np.vstack(
        [borderline, dense_cluster, borderline[:30], 8 * borderline[:9]]
    ).astype(np.float32)
    vectors_df = make_df(
        spark, list(enumerate(matrix.tolist())), "vec_id long, embedding array<float>"
    )
    result_df = embedding_groups(vectors_df, min_cosine, layout)
    assert to_multiset(result_df) == to_multiset(expected_groups(matrix, min_cosine))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    cases = [
        *((n, vector, (0, n, True)) for n, vector in enumerate(invalid_vectors)),
        # These two vectors have a cosine similarity of exactly 0.9.
        (20, [3.0, 1.0], (1, 20, True)),
        (21, [3.0, 0.0, 1.0], (1, 20, False)),
        (22, [0.0, -1e300], (1, 22, True)),
        (23, [0.0, -1e-300], (1, 22, False)),
        *[(24, [-1.0, 1.0, 1.0], (2, 24, True))] * 2,
        (None, [-1.0, 1.0, 1.0], (2, 24, False)),
    ]
    vectors_df = make_df(
        spark, [case[:2] for case in cases], "vec_id long, embedding array<double>"
    )
    result_df = embedding_groups(
        with_conflicting_columns(vectors_df, "node", "copies", "n_links")
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, *expected) for vec_id, _, expected in cases
    )
    assert embedding_groups(vectors_df.limit(0)).collect() == []


def test_query_matches_brute_force_on_full_sample(spark, sample_dir):
    rows = sorted(
        read_corpus_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = expected_groups(np.array([row["embedding"] for row in rows]), 0.9)
    assert to_multiset(queries.embedding_dedup(spark, sample_dir)) == to_multiset(
        expected
    )
