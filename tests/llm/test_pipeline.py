"""Test all five pipeline stages on a synthetic corpus with injected edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from molharbor import VersionedTable
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 80, lang), lang, [None, "web", "books"][n % 3], -1)
    for n, lang in enumerate([*SYLLABLES] * 15)
]
PASSAGE = generate_text("passage", 60)
INJECTED_TEXTS = {
    100: None,
    101: "",
    102: "12 345 !",
    103: "совсем другой язык " * 9,
    110: CLEAN_DOCUMENTS[0][1].upper(),
    120: f"{generate_text(120, 90)} start {PASSAGE}",
    121: f"{PASSAGE} end {generate_text(121, 90)}",
    122: PASSAGE,
    130: generate_text("long", 50_000),
    None: generate_text("no ID", 50),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[1],
        *((n, text, None, "web", None) for n, text in INJECTED_TEXTS.items()),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "rejected", "n_words", "size", "copies"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return folder


@pytest.fixture(scope="module")
def stages(spark, folder):
    paths = [f"{folder}/out/{name}" for name, _ in corpus_pipeline.STAGES]
    return [VersionedTable(spark, path).read().collect() for path in paths]


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_drops_only_expected_documents(stages):
    identified, deduplicated, cleaned, *_ = stages
    assert ids(identified) == ids(CLEAN_DOCUMENTS) + Counter(
        [1, 110, 120, 121, 122, 130, None]
    )
    assert ids(deduplicated) == ids(identified) - Counter([1, 110])
    assert ids(cleaned) == ids(deduplicated) - Counter([122])


def test_removes_repeated_passages_and_preserves_clean_documents(stages):
    docs_by_id = {row.doc_id: row for row in stages[2]}
    assert [docs_by_id[row[0]][:5] for row in CLEAN_DOCUMENTS] == CLEAN_DOCUMENTS
    assert (docs_by_id[120].text, docs_by_id[121].text) == (
        f"{generate_text(120, 90)} start ",
        f"end {generate_text(121, 90)}",
    )
    assert docs_by_id[120].n_chars == len(docs_by_id[120].text)


def test_preserves_input_columns_with_conflicting_names(stages):
    assert {row[5:] for rows in stages[:-1] for row in rows} == {("mine",) * 6}


def test_packs_every_sampled_document_copy(stages):
    *_, cleaned, mixed, pieces = stages
    assert set(mixed) <= set(cleaned) and max(ids(mixed).values()) == 2
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert ids(first_pieces) == ids(mixed)
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_rerun_skips_completed_stages(spark, folder, stages, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert to_multiset(
        corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    ) == to_multiset(stages[-1])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
