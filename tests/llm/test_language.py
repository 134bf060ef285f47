"""Test held-out language identification accuracy on synthetic languages and the sample corpus."""

import zlib

import numpy as np
import pytest

from molharbor.llm import (
    LanguageTraining,
    identify_languages,
    queries,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    read_corpus_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABELLED_SCHEMA = "text string, lang string"
TRAINING = LanguageTraining(max_examples=160, steps_per_language=100)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 20 + 9 * n, lang), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    return make_df(
        spark,
        [*rows, (None, "ka"), ("12 34", "digits"), ("kaki", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, TRAINING)


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(make_df(spark, list(enumerate(texts))), model).collect()
    )


def test_predictions_are_accurate_and_calibrated_on_unseen_texts(spark, model):
    cases = [
        (generate_text(f"new {n}", 1 + n % 12, lang), lang)
        for lang in SYLLABLES
        for n in range(200)
    ]
    rows = predict_languages(spark, model, [text for text, _ in cases])
    is_correct = np.array(
        [row.lang_pred == lang for row, (_, lang) in zip(rows, cases)]
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert is_correct.mean() > 0.99 and np.mean([row.rejected for row in rows]) < 0.02
    assert np.mean([row.score for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.02
    )


def test_unknown_script_is_rejected_but_assigned_known_label(spark, model):
    for row in predict_languages(
        spark, model, ["совсем другой язык " * 50, "これは別の言語です"]
    ):
        assert row.rejected and row.lang_pred in SYLLABLES and 0 <= row.score <= 1


def test_long_text_is_not_truncated(spark, model):
    (row,) = predict_languages(
        spark, model, [f"{generate_text(1, 20_000)} {generate_text(2, 200_000, 'vel')}"]
    )
    assert (row.lang_pred, row.rejected) == ("vel", False)


def test_texts_without_letters_are_undetermined_and_extra_columns_are_preserved(
    spark, model
):
    rows = [(None, text) for text in [None, "", " ", "12 + 3", "€ ½ …"] * 2]
    result_df = identify_languages(
        with_conflicting_columns(make_df(spark, rows), "score", "guess"), model
    )
    actual = result_df.select("lang_pred", "score", "rejected", "guess").collect()
    assert actual == [("und", 0, True, "mine")] * len(rows)
    assert "Exchange" not in get_physical_plan(result_df)
    assert predict_languages(spark, model, []) == []


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(
        with_conflicting_columns(labelled.repartition(3), "draw", "count"), TRAINING
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("123", "ka")], "und"), ([("kaki", "ka")] * 20_000, "ka")],
    ids=["no rows", "no letters", "copies of one text"],
)
def test_handles_degenerate_training_data(spark, rows, expected):
    model = train_language_model(make_df(spark, rows, LABELLED_SCHEMA), TRAINING)
    assert predict_languages(spark, model, ["kaki"])[0].lang_pred == expected


def test_query_is_accurate_on_held_out_fold(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_corpus_rows(sample_dir)}
    held_out = queries.language_id(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert all(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    )
