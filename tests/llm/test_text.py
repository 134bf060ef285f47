"""Test word splitting, hashing and ranking against Python reference implementations."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from molharbor.llm.arrays import run_sums, slices_by_size
from molharbor.llm.frames import with_rank
from molharbor.llm.hashing import SEED, RollingHash, xxh64
from molharbor.llm.text import LOWER_CASE, split_words
from tests.llm.support import split

TEXTS = st.lists(st.none() | st.text("aB é\t\n\x0b\x1c\u00a0", max_size=12), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], LOWER_CASE)
    expected = [[word.lower() + b" " for word in split(text)] for text in texts]
    spaced = words.spaced().to_pylist()
    assert [spaced[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == expected
    distinct, indices = words.distinct()
    assert distinct.spaced().take(indices).to_pylist() == spaced


def test_xxh64_matches_c_library_for_all_span_lengths():
    data = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    starts, ends = np.triu_indices(101)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), SEED) for a, b in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends).tolist() == expected


def test_rolling_hashes_match_only_for_equal_windows():
    symbols = np.random.default_rng(0).choice(np.array([11, 2**63 + 5], np.uint64), 300)
    starts = np.arange(295)
    hashes = RollingHash(symbols).of(starts, starts + 6).tolist()
    windows = [tuple(symbols[start : start + 6]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_handles_empty_runs_and_oversized_rows():
    assert run_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    slices = slices_by_size(np.array([2, 2, 9, 1, 3]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_ranks_are_global_across_partitions(spark, as_if_large):
    ranked_df = with_rank(
        spark.range(500).selectExpr("id * 7 % 500 AS value"), ["value"]
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert sorted(ranked_df.collect()) == [(n, n) for n in range(500)]
