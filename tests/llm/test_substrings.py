"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molharbor.llm import queries, remove_repeats
from molharbor.llm.suffix_tree import build_suffix_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_df,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset


def expected_rows(rows, window):
    texts = [split(text) for _, text in rows]
    doc_ngrams = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)] for w in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), text, ngrams in zip(rows, texts, doc_ngrams):
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        spans = [
            list(s)
            for is_removed, s in groupby(range(len(text)), removed.__contains__)
            if is_removed
        ]
        remaining_words = tuple(word for n, word in enumerate(text) if n not in removed)
        yield doc_id, len(text), len(removed), remaining_words, tuple(
            (s[0], s[-1] + 1) for s in spans
        )


def actual_rows(result_df):
    for row in result_df.collect():
        spans = tuple(map(tuple, row.spans))
        yield row.doc_id, row.n_words, row.n_removed, tuple(split(row.text)), spans


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=30))
def test_suffix_tree_branches_at_longest_common_prefixes(symbols):
    size = len(symbols)
    tree = build_suffix_tree(np.array(symbols), np.arange(size), np.full(size, size))
    common_prefixes = [
        [tuple(commonprefix([symbols[a:], symbols[b:]])) for b in range(size) if b != a]
        for a in range(size)
    ]
    assert tree.longest_repeats().tolist() == [
        max(map(len, row), default=0) for row in common_prefixes
    ]
    assert sorted(tree.depths) == sorted(
        map(len, {(), *(prefix for row in common_prefixes for prefix in row)})
    )
    assert (tree.depths[tree.parents[1:]] < tree.depths[1:]).all()


def test_removes_repeated_passages_and_preserves_clean_and_edge_case_texts(spark):
    passage = words("passage", 60)
    edited = words("original", 300)
    edited[150] = "changed"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 150_000),
        f"Before,\n\n{' '.join(passage)}  after.\n",
        generate_text(1, 40) + " " + "\t \n".join(passage),
        f"a {' '.join(passage[5:40])} b",
        f"c {' '.join(passage[5:39])} d",
        " ".join(passage).upper(),
        generate_text("original", 300),
        " ".join(edited),
        f"{generate_text(2, 35)} between {generate_text(2, 35)}",
        "la " * 35,
        "lo " * 36,
        "tic tac " * 10_000,
    ]
    rows = [
        *enumerate(texts),
        *((100, generate_text(n, 50)) for n in (3, 3, 4)),
        (None, generate_text(1, 38)),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(make_df(spark, rows), "spans", "cut", "id_hash")
    ).cache()

    assert to_multiset(actual_rows(result_df)) == to_multiset(expected_rows(rows, 35))
    texts_by_id = dict(
        result_df.where("doc_id < 100").select("doc_id", "text").collect()
    )
    assert [texts_by_id[n] for n in range(len(EDGE_CASE_TEXTS) + 2)] == [
        *texts[:8],
        "Before,\n\nafter.\n",
    ]
    assert set(result_df.select("row", "`a.b`", "cut", "id_hash").collect()) == {
        ("mine",) * 4
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "letters"), [(2, 40), (9, 2)])
def test_small_group_limit_extends_prefixes_and_splits_hot_keys(spark, window, letters):
    rng = random.Random(window)
    alphabet = list(map(str, range(letters)))
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(20)]
    rows = list(enumerate(texts + ["1 0 1 1 0 0 0 1 0 1 1 1 0 1 0 0"] * 60))
    result_df = remove_repeats(make_df(spark, rows), window, group_bytes=150)
    assert to_multiset(actual_rows(result_df)) == to_multiset(
        expected_rows(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, []).limit(0)).collect() == []


def test_substring_dedup_matches_reference_sql(spark, corpus_dir):
    result_df = queries.substring_dedup(spark, corpus_dir)
    assert_matches_statement(result_df, corpus_dir, "documents", queries.KEPT_WORDS_SQL)
