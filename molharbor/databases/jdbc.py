"""Database backend built on Spark's JDBC source and sink."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, IntegralType

from molharbor.databases.base import Database, SqlSyntax
from molharbor.errors import DatabaseError

FETCH_ROWS = 10_000

# Maximum number of ID range bisections per connection when balancing partitions.
_MAX_BISECTIONS = 8


@dataclass(frozen=True)
class Dialect:
    """Database-specific URL template, default port, SQL syntax and connection properties."""

    url: str
    port: int | None = None
    spelling: SqlSyntax = field(default_factory=SqlSyntax)
    properties: Mapping[str, str] = field(default_factory=dict)


# The properties make PostgreSQL and MySQL rewrite batches as multi-row inserts, and make MySQL
# fetch results incrementally through a cursor.
DIALECTS = {
    "postgres": Dialect(
        "jdbc:postgresql://{host}:{port}/{name}",
        5432,
        properties={"reWriteBatchedInserts": "true"},
    ),
    "mysql": Dialect(
        "jdbc:mysql://{host}:{port}/{name}",
        3306,
        SqlSyntax(text_type="LONGTEXT", quote="`"),
        {
            "rewriteBatchedStatements": "true",
            "useCursorFetch": "true",
            "databaseTerm": "SCHEMA",
        },
    ),
    "oracle": Dialect(
        "jdbc:oracle:thin:@//{host}:{port}/{name}",
        1521,
        SqlSyntax("NUMBER(19)", "CLOB"),
    ),
    "derby": Dialect(
        "jdbc:derby:{name};create=true", spelling=SqlSyntax(text_type="CLOB")
    ),
}


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A JDBC database. ``kind`` must be in ``DIALECTS``, with its driver JAR on the classpath.

    Embedded Derby is visible only to the process that opened it, so it requires a local session.
    """

    kind: str
    host: str = "localhost"
    port: int | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.kind not in DIALECTS:
            raise ValueError(f"Unknown kind of database: {self.kind!r}.")

    @property
    def spelling(self) -> SqlSyntax:
        return DIALECTS[self.kind].spelling

    @property
    def url(self) -> str:
        dialect = DIALECTS[self.kind]
        return dialect.url.format(
            host=self.host, port=self.port or dialect.port, name=self.name
        )

    @property
    def properties(self) -> dict[str, str]:
        options = {
            **DIALECTS[self.kind].properties,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    @contextmanager
    def transaction(self) -> Iterator[_JdbcTransaction]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
            try:
                connection.setAutoCommit(False)
                yield _JdbcTransaction(self, connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()
        except Py4JJavaError as error:
            raise DatabaseError(
                f"{self.url}: {error.java_exception.getMessage()}"
            ) from error

    def append(self, rows: DataFrame, table: str) -> None:
        rows.repartition(self.connections).write.option(
            "batchsize", self.chunk_rows
        ).jdbc(self.url, self.qualified(table), "append", self.properties)

    def _scan(self, table: str, id_column: str, columns: Sequence[str]) -> DataFrame:
        """Read a table, range-partitioned on integer IDs so that queries can use its index."""
        name = self.qualified(table)
        properties = {**self.properties, "fetchsize": str(FETCH_ROWS)}
        df = self.spark.read.jdbc(self.url, name, properties=properties)
        if _is_integer_type(df.schema[id_column].dataType):
            predicates = self.id_shares(table, id_column)
            df = self.spark.read.jdbc(
                self.url, name, predicates=predicates, properties=properties
            )
        return df.select(*columns)

    def id_shares(self, table: str, id_column: str) -> list[str]:
        """Return partition predicates for ID ranges with similar row counts, plus one for null IDs.

        IDs may be sparse, so the range with the most rows is bisected until none is much larger
        than the target partition size.
        """
        key = self.quoted(id_column)
        with self.transaction() as transaction:
            ranges = [transaction.span(table, key, f"{key} IS NOT NULL")]
            target_rows = ranges[0].row_total / self.connections
            for _ in range(_MAX_BISECTIONS * self.connections):
                largest = max(
                    (stats for stats in ranges if stats.low < stats.high), default=None
                )
                if not largest or largest.row_total <= target_rows / 2:
                    break
                midpoint = (largest.low + largest.high) // 2
                ranges.remove(largest)
                for low, high in (
                    (largest.low, midpoint),
                    (midpoint + 1, largest.high),
                ):
                    ranges.append(
                        transaction.span(table, key, f"{key} BETWEEN {low} AND {high}")
                    )

        bounds, row_offset = [], 0
        for stats in sorted(ranges, key=lambda stats: stats.low):
            if (
                row_offset
                and row_offset + stats.row_total / 2 > (len(bounds) + 1) * target_rows
            ):
                bounds.append(stats.low)
            row_offset += stats.row_total
        lower_predicates = [
            f"{key} IS NOT NULL",
            *(f"{key} >= {bound}" for bound in bounds),
        ]
        upper_predicates = [*(f" AND {key} < {bound}" for bound in bounds), ""]
        return [*map(str.__add__, lower_predicates, upper_predicates), f"{key} IS NULL"]


class _RangeStats(NamedTuple):
    """Row count, minimum ID and maximum ID of a range."""

    row_total: int
    low: int
    high: int


class _JdbcTransaction:
    def __init__(self, database: JdbcDatabase, connection: Any) -> None:
        self._database = database
        self._connection = connection
        self._schema = database.schema or connection.getSchema()

    def execute(self, sql: str) -> None:
        self._connection.createStatement().execute(sql)

    def count(self, table: str) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {self._database.qualified(table)}")[
            0
        ]

    def span(self, table: str, key: str, predicate: str) -> _RangeStats:
        from_clause = f"FROM {self._database.qualified(table)} WHERE {predicate}"
        return _RangeStats(
            *self._numbers(f"SELECT COUNT(*), MIN({key}), MAX({key}) {from_clause}")
        )

    def has_table(self, table: str) -> bool:
        result_set = self._connection.getMetaData().getTables(
            None, self._schema, table, None
        )
        return table in _column_values(result_set, "TABLE_NAME")

    def primary_key(self, table: str) -> list[str]:
        result_set = self._connection.getMetaData().getPrimaryKeys(
            None, self._schema, table
        )
        return _column_values(result_set, "COLUMN_NAME")

    def add_primary_key(self, table: str, column: str) -> None:
        name = self._database.qualified(table)
        key = self._database.quoted(column)
        self.execute(f"ALTER TABLE {name} ADD PRIMARY KEY ({key})")

    def _numbers(self, query: str) -> list[int]:
        statement = self._connection.createStatement()
        result_set = statement.executeQuery(query)
        result_set.next()
        row = [
            result_set.getLong(i + 1)
            for i in range(result_set.getMetaData().getColumnCount())
        ]
        statement.close()
        return row


def _is_integer_type(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )


def _column_values(result_set: Any, column: str) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    result_set.close()
    return values
