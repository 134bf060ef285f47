"""Synthetic text generators and helpers for the corpus tests."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Words in each synthetic language are built from its own set of syllables.
SYLLABLES = {
    "ka": "ka ki ku ko ta tu na no mi".split(),
    "ström": "str öm bl ärk sch wen dt pf".split(),
    "λο": "λο γος μα θη ρι ψυ χη".split(),
    "vel": "vel lor ian ess ouv ard eil".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\tWORDS\n",
    "no\u00a0break É é \U0001d11e \x00 \x1c next\u0085line",
    "x" * 70_000,
]


def words(seed, num_words, language="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="ka"):
    return " ".join(words(seed, num_words, language))


def split(text):
    """Split text on ASCII whitespace and return the tokens as bytes."""
    return (text or "").encode().split()


def make_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with operators' internal names, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "a.b", *names))
    )


def read_corpus_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_statement(result_df, data_dir, table_name, statement):
    """Assert that the leading columns of ``result_df`` match a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        expected = connection.sql(statement)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert to_multiset(result_df.select(expected.columns)) == to_multiset(
            expected.fetchall()
        )
