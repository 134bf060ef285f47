"""Test source mixing and sampling against hand-computed targets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from molharbor.llm import Mixture, mix_sources, queries, source_rates, with_copies
from tests.llm.support import read_corpus_rows, make_df, split, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("mixture", "targets"),
    [
        pytest.param(
            queries.MIXTURE, [20, 200, 135, 20], id="the excess is shared twice"
        ),
        pytest.param(
            Mixture([1], budget=9, max_repeats=2), [20, 200, 260, 20], id="all are full"
        ),
        pytest.param(
            Mixture({"a": 3, None: 1}, budget=0.4), [0, 75, 0, 25], id="weights by name"
        ),
        pytest.param(Mixture([1], budget=0), [0, 0, 0, 0], id="no budget"),
    ],
)
def test_computes_source_targets(spark, mixture, targets):
    sizes = {"Z": 10, "a": 100, "é": 130, None: 10}
    docs_df = make_df(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    actual = {
        row.source: row.target for row in source_rates(docs_df, mixture).collect()
    }
    assert [actual[source] for source in sizes] == pytest.approx(targets)


@pytest.mark.usefixtures("as_if_large")
def test_samples_skewed_sources_to_target_deterministically(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    mixture = Mixture({"a": 5, "b": 1}, budget=0.9)
    mixed_df = mix_sources(docs_df, mixture, F.lit(1))
    copies = to_multiset(mixed_df)
    assert copies == to_multiset(mix_sources(docs_df.repartition(7), mixture, F.lit(1)))
    assert {n for (_, source), n in copies.items() if source == "a"} == {2, 3}
    source_counts = Counter(source for _, source in copies.elements())
    assert source_counts == pytest.approx({"a": 22_500, "b": 4500}, rel=0.04)
    assert not re.search("Python|Pandas|Arrow|Broadcast", get_physical_plan(mixed_df))


def test_replicates_edge_case_rows_unchanged(spark):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "a\tb", ""),
        *[(3, "w " * 200_000, None)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (4, " ", "mute")], SOURCE_DOCUMENT_SCHEMA),
        "size",
        "rate",
        "key",
    )
    doubling_mixture = Mixture([1], budget=2, max_repeats=2)
    assert to_multiset(mix_sources(docs_df, doubling_mixture)) == to_multiset(
        (*row, *["mine"] * 5) for row in rows * 2
    )
    copies_df = with_copies(docs_df, doubling_mixture).select(
        "doc_id", "size", "source_size", "copies"
    )
    assert to_multiset(copies_df) == to_multiset(
        [
            (1, 0, 2, 2),
            (2, 0, 2, 2),
            (None, 2, 2, 2),
            *[(3, 200_000, 400_000, 2)] * 2,
            (4, 0, 0, 0),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_df(spark, [], SOURCE_DOCUMENT_SCHEMA).limit(0), queries.MIXTURE
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)


def test_source_mixing_allocates_full_budget_by_weight(spark, sample_dir):
    rows = queries.source_mixing(spark, sample_dir).collect()
    sizes = {
        row["doc_id"]: len(split(row["text"])) for row in read_corpus_rows(sample_dir)
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(
        abs(row.taken - row.size * row.target / row.source_size) < row.size
        for row in rows
    )
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    weights = [(5, 2, 1)[n % 3] for n in range(len(sources))]
    target_per_weight = max(
        target / weight for (_, _, target), weight in zip(sources, weights)
    )
    for (_, size, target), weight in zip(sources, weights):
        assert target == pytest.approx(min(2 * size, target_per_weight * weight))
