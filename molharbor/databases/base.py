"""Backend-independent relational database interface used by stores and jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import KW_ONLY, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from molharbor.errors import MissingTableError
from molharbor.storage import checkpoint, scratch_folder, written_to

MAX_CHUNK_ROWS = 1_000_000


@dataclass(frozen=True)
class SqlSyntax:
    """Column type names and the identifier quote character for a SQL dialect."""

    id_type: str = "BIGINT"
    text_type: str = "TEXT"
    quote: str = '"'


class Transaction(Protocol):
    """SQL operations on a single open connection. Table names are unquoted and unqualified."""

    def execute(self, sql: str) -> None: ...

    def count(self, table: str) -> int: ...

    def has_table(self, table: str) -> bool: ...

    def primary_key(self, table: str) -> list[str]: ...

    def add_primary_key(self, table: str, column: str) -> None: ...


@dataclass(frozen=True)
class Database(ABC):
    """A database that executors read and write using up to ``connections`` parallel connections."""

    spark: SparkSession
    name: str
    _: KW_ONLY
    schema: str | None = None
    connections: int = 8
    chunk_rows: int = 50_000

    def __post_init__(self) -> None:
        if not 0 < self.chunk_rows <= MAX_CHUNK_ROWS:
            raise ValueError(f"chunk_rows must be between 1 and {MAX_CHUNK_ROWS}.")

    @property
    def spelling(self) -> SqlSyntax:
        return SqlSyntax()

    def quoted(self, identifier: str) -> str:
        quote = self.spelling.quote
        return quote + identifier.replace(quote, quote * 2) + quote

    def qualified(self, table: str) -> str:
        """Return the quoted table name, qualified with the schema if one is set."""
        return ".".join(self.quoted(part) for part in (self.schema, table) if part)

    def read(self, table: str, id_column: str, columns: Sequence[str]) -> DataFrame:
        """Return a checkpointed :meth:`copy`, which Spark cleans up once it is unreferenced."""
        with self.copy(table, id_column, columns) as df:
            return checkpoint(df)

    @contextmanager
    def copy(
        self, table: str, id_column: str, columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Read ``columns`` in parallel into a temporary copy that lasts until the context exits.

        All downstream processing runs in Spark, so the database is read only once and its
        collation rules do not affect the results.
        """
        with self.transaction() as transaction:
            if not transaction.has_table(table):
                raise MissingTableError(
                    f"{self.name} has no table {self.qualified(table)}."
                )
        with scratch_folder(self.spark, "copy") as temp_dir:
            yield written_to(f"{temp_dir}/rows", self._scan(table, id_column, columns))

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits on success and rolls back on any error."""

    @abstractmethod
    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows in batches of ``chunk_rows``, creating the table if it does not exist.

        Each task commits independently, so a retried task may insert duplicate rows.
        """

    @abstractmethod
    def _scan(self, table: str, id_column: str, columns: Sequence[str]) -> DataFrame:
        """Read all rows of a table, with one partition per connection."""
