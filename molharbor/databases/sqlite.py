"""SQLite backend built on Python's ``sqlite3`` module, so no JDBC driver is required."""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from molharbor.databases.base import Database, Transaction
from molharbor.errors import DatabaseError
from molharbor.session import register_pickle_by_value

# SQLite allows only one writer at a time, so tasks must wait for the write lock.
LOCK_WAIT_SECONDS = 3600
WRITE_CACHE_KIB = 128 << 10

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SqliteDatabase(Database):
    """A SQLite file at ``name``, which must be accessible at the same path on every executor.

    Integers are read and written as integers. All other values are cast to strings.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.schema:
            raise ValueError("SQLite has no schemas.")
        if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:/", self.name):
            raise DatabaseError(
                f"SQLite needs a mounted path, which {self.name} is not."
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        try:
            with _write_transaction(self.name) as connection:
                yield _SqliteTransaction(self, connection)
        except sqlite3.Error as error:
            raise DatabaseError(f"{self.name}: {error}") from error

    def append(self, rows: DataFrame, table: str) -> None:
        path, chunk_rows = self.name, self.chunk_rows
        is_int = {
            field.name: isinstance(field.dataType, IntegralType)
            for field in rows.schema
        }
        col_defs = [
            f"{self.quoted(c)} {'BIGINT' if is_int[c] else 'TEXT'}"
            for c in rows.columns
        ]
        with self.transaction() as transaction:
            if not transaction.has_table(table):
                transaction.execute(
                    f"CREATE TABLE {self.quoted(table)} ({', '.join(col_defs)})"
                )
        names = ", ".join(map(self.quoted, rows.columns))
        params = ", ".join("?" * len(col_defs))
        statement = f"INSERT INTO {self.quoted(table)} ({names}) VALUES ({params})"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _write_transaction(path) as connection:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_rows):
                        chunk = batch.slice(start, chunk_rows)
                        connection.executemany(
                            statement, zip(*map(_to_python_values, chunk.columns))
                        )
            yield from ()

        typed_df = rows.withColumns(
            {c: rows[c].cast("string") for c in is_int if not is_int[c]}
        )
        typed_df.repartition(self.connections).mapInArrow(
            write_partition, "nothing int"
        ).collect()

    def _scan(self, table: str, id_column: str, columns: Sequence[str]) -> DataFrame:
        """Read a table, range-partitioned on ``rowid`` to avoid skew from the ID distribution."""
        path = self.name
        chunk_rows = self.chunk_rows
        name = self.quoted(table)
        with closing(sqlite3.connect(path, timeout=LOCK_WAIT_SECONDS)) as connection:
            types = dict(
                connection.execute(
                    "SELECT name, type FROM pragma_table_info(?)", [table]
                )
            )
            bounds_query = (
                f"SELECT ifnull(min(rowid), 0), ifnull(max(rowid), 0) FROM {name}"
            )
            first, last = connection.execute(bounds_query).fetchone()
        if missing_columns := [column for column in columns if column not in types]:
            raise DatabaseError(f"{name} in {path} has no column {missing_columns[0]}.")
        is_int = {column: "INT" in types[column].upper() for column in columns}
        projection = ", ".join(
            self.quoted(c) if is_int[c] else f"CAST({self.quoted(c)} AS TEXT)"
            for c in columns
        )
        query = f"SELECT {projection} FROM {name} WHERE rowid BETWEEN ? AND ?"
        stride = (last - first) // self.connections + 1
        ranges = [
            (low, min(low + stride - 1, last)) for low in range(first, last + 1, stride)
        ]
        arrow_schema = pa.schema(
            {c: pa.int64() if is_int[c] else pa.string() for c in columns}
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            range_ids = (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            )
            with closing(
                sqlite3.connect(path, timeout=LOCK_WAIT_SECONDS)
            ) as connection:
                for range_id in range_ids:
                    cursor = connection.execute(query, ranges[range_id])
                    while chunk := cursor.fetchmany(chunk_rows):
                        yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        fields = [
            StructField(c, LongType() if is_int[c] else StringType()) for c in columns
        ]
        range_ids_df = self.spark.range(len(ranges), numPartitions=len(ranges))
        return range_ids_df.mapInArrow(read_partition, StructType(fields))


class _SqliteTransaction:
    def __init__(
        self, database: SqliteDatabase, connection: sqlite3.Connection
    ) -> None:
        self._quoted = database.quoted
        self._connection = connection

    def execute(self, sql: str) -> None:
        self._connection.execute(sql)

    def count(self, table: str) -> int:
        return self._values(f"SELECT COUNT(*) FROM {self._quoted(table)}")[0]

    def has_table(self, table: str) -> bool:
        return table in self._values(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )

    def primary_key(self, table: str) -> list[str]:
        pk_cols = self._values(
            "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", table
        )
        return pk_cols or self._values(
            "SELECT name FROM pragma_index_info(?)", f"{table}_key"
        )

    def add_primary_key(self, table: str, column: str) -> None:
        """Create a unique index, since SQLite cannot add a primary key to an existing table."""
        index, name, key = map(self._quoted, (f"{table}_key", table, column))
        self.execute(f"CREATE UNIQUE INDEX {index} ON {name} ({key})")

    def _values(self, query: str, *parameters: str) -> list:
        return [value for (value,) in self._connection.execute(query, parameters)]


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert an Arrow array to Python values.

    NumPy is much faster for strings, but would convert integer arrays with nulls to floats.
    """
    is_int = pa.types.is_integer(column.type)
    return column.to_pylist() if is_int else column.to_numpy(zero_copy_only=False)


@contextmanager
def _write_transaction(path: str) -> Iterator[sqlite3.Connection]:
    """Yield a connection that holds the write lock and commits on success."""
    with closing(
        sqlite3.connect(path, timeout=LOCK_WAIT_SECONDS)
    ) as connection, connection:
        connection.execute(f"PRAGMA cache_size = -{WRITE_CACHE_KIB}")
        connection.execute("BEGIN IMMEDIATE")
        yield connection
