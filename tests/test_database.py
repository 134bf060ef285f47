"""Tests for database-backed stores and linking, using JDBC (embedded Derby) and SQLite."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest

from molharbor import (
    DatabaseStore,
    MergePolicy,
    link_in_database,
    load_daily,
    open_database,
)
from molharbor.databases import SqliteDatabase
from molharbor.errors import DatabaseError, KeyViolationError, MissingTableError
from molharbor.schema import STRUCTURE_SCHEMA
from molharbor.storage import get_shared_folder
from tests.feeds import summarize_store
from tests.support import to_multiset


@pytest.fixture(params=["derby", "sqlite"])
def database(spark, tmp_path, request):
    schema = "my schema" if request.param == "derby" else None
    path = str(tmp_path / "db")
    return open_database(
        spark, request.param, path, schema=schema, connections=2, chunk_rows=2
    )


def create_store(database, policy=MergePolicy.REPLACE):
    store = DatabaseStore(database)
    store.create_if_absent(policy)
    return store


def list_user_tables(database):
    if isinstance(database, SqliteDatabase):
        with closing(sqlite3.connect(database.name)) as connection:
            cursor = connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            )
            return [name for (name,) in cursor]
    tables_df = database.spark.read.jdbc(database.url, "SYS.SYSTABLES").where(
        "TABLETYPE = 'T'"
    )
    return [row.TABLENAME for row in tables_df.collect()]


@pytest.mark.parametrize(
    ("policy", "expected", "key"),
    [
        (MergePolicy.REPLACE, "1:old 2:new 3:new", ["chem_id"]),
        (MergePolicy.KEEP, "1:old 2:old 3:new", ["chem_id"]),
        (MergePolicy.APPEND, "1:old 2:new 2:old 3:new", []),
    ],
)
def test_merge_policy_resolves_key_conflicts(database, batch, policy, expected, key):
    store = create_store(database, policy)
    store.merge(batch("1:old 2:old"), policy)
    assert store.merge(batch("2:new 3:new"), policy) == (2, 2, len(expected.split()))
    assert summarize_store(store) == expected
    assert list_user_tables(database) == ["structures"]
    with database.transaction() as transaction:
        assert transaction.primary_key("structures") == key


def test_values_round_trip(spark, database):
    rows = [(2**63 - 1, "C\\C ", "é" * 70_000, ""), (-7, None, "'; --", None)]
    store = create_store(database)
    store.merge(spark.createDataFrame(rows, STRUCTURE_SCHEMA))
    assert to_multiset(store.read()) == to_multiset(rows)


def test_failed_merge_leaves_table_unchanged(database, batch):
    with database.transaction() as transaction:
        transaction.execute(
            f"CREATE TABLE {database.qualified('structures')} "
            '("chem_id" BIGINT NOT NULL CHECK ("chem_id" < 100), '
            '"smiles" CLOB, "std_inchi" CLOB, "std_inchikey" CLOB)'
        )
    store = create_store(database)
    store.merge(batch("1:old"))
    with pytest.raises(DatabaseError):
        store.merge(batch("1:new 100:refused"))
    with pytest.raises(KeyViolationError):
        store.merge(batch("1:new 1:twice"))
    assert (summarize_store(store), list_user_tables(database)) == (
        "1:old",
        ["structures"],
    )


def test_rows_staged_twice_by_task_retry_are_inserted_once(
    database, batch, monkeypatch
):
    original_append, calls = type(database).append, []

    def append_duplicates_on_first_call(self, rows, table):
        calls.append(table)
        original_append(self, rows.union(rows) if len(calls) == 1 else rows, table)

    monkeypatch.setattr(type(database), "append", append_duplicates_on_first_call)
    store = create_store(database, MergePolicy.APPEND)
    store.merge(batch("1:a 2:b"), MergePolicy.APPEND)
    assert (summarize_store(store), len(calls)) == ("1:a 2:b", 2)


def test_missing_primary_key_is_added(database, batch):
    create_store(database, MergePolicy.APPEND).merge(batch("1:a"), MergePolicy.APPEND)
    create_store(database)
    with database.transaction() as transaction:
        assert transaction.primary_key("structures") == ["chem_id"]


def test_supports_existing_table_with_custom_schema(database, batch):
    with database.transaction() as transaction:
        transaction.execute(
            f"CREATE TABLE {database.qualified('legacy')} "
            '("smiles" CLOB, "std_inchi" CLOB, "std_inchikey" VARCHAR(27), "no" INT PRIMARY KEY)'
        )
    store = DatabaseStore(database, "legacy", id_column="no")
    store.create_if_absent()
    store.merge(batch("1:old 2:old"))
    store.merge(batch("2:new"))
    assert (summarize_store(store), store.read().dtypes[0]) == (
        "1:old 2:new",
        ("chem_id", "bigint"),
    )


@pytest.mark.parametrize(
    "ids",
    [
        [None, None, -(2**63), -5, *range(1000, 1400), 2**40, 2**63 - 1],
        [7] * 9,
        [None],
        [],
    ],
    ids=["sparse", "equal", "null", "none"],
)
def test_id_range_partitions_are_balanced_and_cover_each_row_once(spark, tmp_path, ids):
    database = open_database(spark, "derby", str(tmp_path / "db"), connections=4)
    database.append(spark.createDataFrame(list(zip(ids)), "id long"), "t")
    assert to_multiset(database.read("t", "id", ["id"])) == to_multiset(zip(ids))
    predicates = database.id_shares("t", "id")
    with database.transaction() as transaction:
        sizes = [
            transaction.span("t", '"id"', predicate).row_total
            for predicate in predicates
        ]
    assert len(sizes) <= 5 and max(sizes) <= 150


def test_read_leaves_no_temporary_copy(spark, database):
    create_store(database).read()
    assert not list(Path(get_shared_folder(spark).removeprefix("file:")).glob("copy-*"))


def test_bounded_key_enforces_max_inchikey_length(spark, tmp_path):
    store = DatabaseStore(
        open_database(spark, "derby", str(tmp_path / "db")), bounded_key=True
    )
    store.create_if_absent()
    rows = [(1, None, None, "K" * 27), (2, None, None, None)]
    store.merge(spark.createDataFrame(rows, STRUCTURE_SCHEMA))
    with pytest.raises(DatabaseError):
        store.merge(
            spark.createDataFrame([(3, None, None, "K" * 28)], STRUCTURE_SCHEMA)
        )
    assert to_multiset(store.read()) == to_multiset(rows)


def test_sqlite_rejects_unmounted_path(spark):
    with pytest.raises(DatabaseError, match="mounted path"):
        open_database(spark, "sqlite", "s3a://bucket/chem.sqlite")


def test_connection_is_validated_before_reading_feed(database, loader):
    store = DatabaseStore(replace(database, name="/dev/null/db"))
    with pytest.raises(DatabaseError):
        load_daily(replace(loader, store=store, feed=None), 2019)


def test_linking_compares_strings_exactly_and_keeps_null_ids(spark, database):
    structures_df = spark.createDataFrame(
        [(1, None, "A", None), (2, None, "B ", None)], STRUCTURE_SCHEMA
    )
    create_store(database).merge(structures_df)
    compounds = [(-3, "A/t1"), (None, "A"), (4, "B"), (5, "a")]
    database.append(
        spark.createDataFrame(compounds, "`My ID` int, structure string"), "Mine"
    )

    links_df = link_in_database(database, "Mine", "My ID", "structure")

    assert links_df.columns == ["My ID", "chem_id", "match_type"]
    assert to_multiset(links_df) == to_multiset(
        [(-3, 1, "no_stereo"), (None, 1, "exact"), (None, 1, "no_stereo")]
    )
    with pytest.raises(MissingTableError, match="M_ne"):
        link_in_database(database, "M_ne", "My ID", "structure")


@pytest.mark.parametrize(
    ("kind", "url", "table"),
    [
        ("postgres", "jdbc:postgresql://db.example:5432/chem", '"s"."t"'),
        ("mysql", "jdbc:mysql://db.example:3306/chem", "`s`.`t`"),
        ("oracle", "jdbc:oracle:thin:@//db.example:1521/chem", '"s"."t"'),
        ("derby", "jdbc:derby:chem;create=true", '"s"."t"'),
    ],
)
def test_dialect_determines_jdbc_url_and_identifier_quoting(spark, kind, url, table):
    # Dummy credentials for testing only.
    credentials = {"user": "u", "password": "secret"}
    database = open_database(
        spark, kind, "chem", host="db.example", schema="s", **credentials
    )
    assert (database.url, database.qualified("t")) == (url, table)
    assert database.properties["password"] == "secret"
    assert "secret" not in repr(database)


@pytest.mark.parametrize(
    ("kind", "options"),
    [("other", {}), ("derby", {"chunk_rows": 1_000_001}), ("sqlite", {"schema": "s"})],
)
def test_invalid_settings_raise(spark, kind, options):
    with pytest.raises(ValueError):
        open_database(spark, kind, "chem", **options)
