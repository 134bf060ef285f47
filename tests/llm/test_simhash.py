"""Test SimHash fingerprints and duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from molharbor.llm import drop_simhash_duplicates, queries, simhash, simhash_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_corpus_rows,
    make_df,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset, find_component_roots


def fingerprint(text):
    words = [word.lower() for word in split(text)]
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def expected_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = find_component_roots(edges)
    return [
        (doc_id, fingerprints[doc_id], roots.get(doc_id, doc_id)) for doc_id in texts
    ]


def test_anchors_form_perfect_covering_code():
    values = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    anchors = simhash.nearest_anchors(values)
    assert np.bitwise_count(values ^ anchors).max() == simhash.COVERING_RADIUS
    for bit in range(1, 64):
        assert np.array_equal(
            simhash.nearest_anchors(anchors ^ np.uint64(1 << bit)), anchors
        )


@pytest.mark.parametrize(
    ("distance", "region_rows"), [(0, 99), (1, 99), (2, 999), (2, 3), (3, 999), (3, 20)]
)
def test_returns_each_pair_within_hamming_distance_once(spark, distance, region_rows):
    rng = random.Random(distance)
    values = {
        center
        ^ sum(
            1 << bit for bit in rng.sample([0, 1, 2, 3, 31, 32, 40, 62, 63], flips % 4)
        )
        for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
        for flips in range(40)
    }
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    expected = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    ]
    actual = simhash.close_pairs(fingerprints_df, distance, region_rows).collect()
    assert to_multiset(map(sorted, actual)) == to_multiset(
        sorted(map(signed, pair)) for pair in expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_distributes_skewed_fingerprints_across_tasks(spark, monkeypatch):
    rng = random.Random(0)
    dense_cluster = {0xABCDEF << 40 | rng.getrandbits(40) for _ in range(1000)}
    values = dense_cluster | {rng.getrandbits(64) for _ in range(2000)}
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )

    def report_size(bucket, offsets, max_distance):
        yield pa.record_batch(
            {"a": [len(bucket)], "b": [sum(bucket["guest"].to_pylist())]}
        )

    monkeypatch.setattr(simhash, "_compare_at_anchors", report_size)
    row_counts, replica_counts = zip(
        *simhash.close_pairs(fingerprints_df, 2, region_rows=150).collect()
    )
    assert max(row_counts) < 4 * 150
    assert sum(replica_counts) < 10 * len(values)


@pytest.mark.usefixtures("as_if_large")
def test_handles_duplicates_near_duplicates_and_edge_case_texts(spark):
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        f"{long_text} with an ending",
        long_text.upper(),
    ]
    texts += [generate_text(n, 30) for n in range(40)] + [generate_text("hot", 30)] * 30
    rows = [*enumerate(texts), (3, "one"), (None, "ONE"), (None, "all by itself")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "fingerprint", "root", "id_hash"
    )

    expected = [
        (n, signed(value), root) for n, value, root in expected_groups(dict(rows[:-3]))
    ]
    singleton = (None, signed(fingerprint("all by itself")), None)
    assert [root for _, _, root in expected[:11]] == [0, 0, 0, 3, 4, 5, 6, 4, 8, 8, 8]
    duplicates = [expected[3], (None, *expected[3][1:])]
    assert to_multiset(simhash_groups(docs_df)) == to_multiset(
        [*expected, *duplicates, singleton]
    )

    deduplicated_rows = [rows[n] for n, _, root in expected if n == root] + rows[-1:]
    assert to_multiset(drop_simhash_duplicates(docs_df)) == to_multiset(
        (*row, *["mine"] * 5) for row in deduplicated_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(make_df(spark, []).limit(0)).collect() == []


def test_simhash_dedup_matches_reference_groups(spark, corpus_dir):
    groups = expected_groups(
        {row["doc_id"]: row["text"] for row in read_corpus_rows(corpus_dir)}
    )
    expected = [(doc_id, f"{value:016x}", root) for doc_id, value, root in groups]
    assert to_multiset(queries.simhash_dedup(spark, corpus_dir)) == to_multiset(
        expected
    )
