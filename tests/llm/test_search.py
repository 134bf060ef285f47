"""Test bit-sliced arithmetic and vector search against plain integer arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molharbor.llm import bitslices, build_index, queries, top_k
from tests.llm.support import (
    assert_matches_statement,
    make_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def expected_matches(vectors, query_ids, k):
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], v))
            for n, v in quantized.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


@settings(deadline=None, database=None)
@given(
    st.integers(0, 99),
    st.integers(1, 130),
    st.integers(1, 5),
    st.sampled_from([1, 3, 5000]),
)
def test_bit_sliced_sums_match_inner_products_up_to_constant(
    seed, n_rows, n_dims, value_range
):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, value_range, (n_rows, n_dims))
    weights = rng.integers(1 - value_range, value_range, (3, n_dims))
    slices = bitslices.to_slices(values)
    assert np.array_equal(bitslices.values_at(slices, np.arange(n_rows)), values)
    sums = np.stack(bitslices.weighted_sums(slices, weights), axis=1)
    offsets = bitslices.values_at(sums, np.arange(n_rows)) - values @ weights.T
    assert (offsets == offsets[0]).all()


@pytest.mark.usefixtures("as_if_large")
def test_breaks_ties_by_lowest_id_across_segments_and_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = np.vstack(
        [rng.integers(-2, 3, (400, 4)) / 256, np.full((200, 4), 2 / 256)]
    )
    vectors = dict(zip(rng.permutation(np.arange(-100, 500)).tolist(), matrix.tolist()))
    vectors_df = make_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    build_index(vectors_df, cells=500).write.parquet(str(tmp_path / "index"))

    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = top_k(index_df, vectors_df.where("vec_id % 7 = 0"), 6, cells=100)
    assert to_multiset(result_df) == to_multiset(
        expected_matches(vectors, [n for n in vectors if n % 7 == 0], 6)
    )
    assert index_df.count() == 5 and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors(spark):
    vectors = dict(
        enumerate([[0.0], [], [-0.001], [5e6, -5e6, 1.0], [-5e6, 5e6], [1.5, 2.0]], 1)
    )
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [1e300, 1.0]]
    rows = [
        *vectors.items(),
        (6, vectors[6]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "part", "score", "rank"
    )
    index_df = build_index(rows, cells=3)
    assert to_multiset(top_k(index_df, rows, 99)) == to_multiset(
        expected_matches(vectors, vectors, 99)
    )
    assert top_k(index_df, rows.limit(0), 1).collect() == []
    assert top_k(build_index(rows.limit(0)), rows, 1).collect() == []


def test_top_k_search_matches_reference_sql(spark, corpus_dir):
    result_df = queries.top_k_search(spark, corpus_dir)
    assert_matches_statement(
        result_df, corpus_dir, "embeddings", queries.BEST_MATCHES_SQL
    )
