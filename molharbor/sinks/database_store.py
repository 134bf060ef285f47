"""A compound store backed by a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from molharbor.databases import Database
from molharbor.errors import DatabaseError
from molharbor.operators.merge import MergePolicy
from molharbor.operators.quality import require_key
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.schema import INCHIKEY_LENGTH, KEY, STRUCTURE_COLUMNS, TEXT_COLUMNS
from molharbor.sinks.stores import MergeCounts

_STAGING_ATTEMPTS = 3


class DatabaseStore:
    """A store backed by a database table that holds only the four structure columns.

    Executors bulk-load each batch into a staging table. A single transaction then merges it into
    the target table, so the primary key is never dropped and a failed load changes nothing.
    ``id_column`` is the table's column name for ``chem_id``. With ``bounded_key``, new tables use
    a length-limited VARCHAR for ``std_inchikey``, which every database can index and join on.
    """

    def __init__(
        self,
        database: Database,
        table: str = "structures",
        id_column: str = KEY,
        bounded_key: bool = False,
    ) -> None:
        self.database = database
        self.table = table
        self.id_column = id_column
        self.bounded_key = bounded_key
        self._columns = (id_column, *TEXT_COLUMNS)
        self._name = database.qualified(table)
        self._key = database.quoted(id_column)

    def create_if_absent(self, policy: MergePolicy = MergePolicy.REPLACE) -> None:
        """Connect, create the table if missing, and ensure a primary key unless append-only."""
        keyed = policy != MergePolicy.APPEND
        with self.database.transaction() as transaction:
            if not transaction.has_table(self.table):
                transaction.execute(self._create_statement(self._name, keyed))
            elif keyed and transaction.primary_key(self.table) != [self.id_column]:
                transaction.add_primary_key(self.table, self.id_column)

    def read(self) -> DataFrame:
        df = self.database.read(self.table, self.id_column, self._columns)
        return df.select(df[self.id_column].cast("long").alias(KEY), *TEXT_COLUMNS)

    def merge(
        self, batch: DataFrame, policy: MergePolicy = MergePolicy.REPLACE
    ) -> MergeCounts:
        batch, row_count, _ = checkpoint_and_measure(batch.select(*STRUCTURE_COLUMNS))
        if not row_count:
            return self._apply([], row_count)
        keyed = policy != MergePolicy.APPEND
        if keyed:
            require_key(batch, KEY)
        with self._staged(batch, row_count, keyed) as staging_table:
            return self._apply(self._merge_statements(staging_table, policy), row_count)

    def _apply(self, statements: list[str], row_count: int) -> MergeCounts:
        with self.database.transaction() as transaction:
            count_before = transaction.count(self.table)
            for statement in statements:
                transaction.execute(statement)
            return MergeCounts(row_count, count_before, transaction.count(self.table))

    @contextmanager
    def _staged(
        self, batch: DataFrame, expected_count: int, keyed: bool
    ) -> Iterator[str]:
        """Write the batch to a temporary staging table and yield its qualified name.

        A task that fails just after committing is retried and inserts duplicate rows. The row
        count check detects this, and the batch is then rewritten to a new staging table.
        """
        for _ in range(_STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex[:20]}"
            staging_table = self.database.qualified(table)
            with self.database.transaction() as transaction:
                transaction.execute(self._create_statement(staging_table, keyed=False))
            try:
                self.database.append(batch.toDF(*self._columns), table)
                with self.database.transaction() as transaction:
                    count_matches = transaction.count(table) == expected_count
                    if count_matches and keyed:
                        transaction.add_primary_key(table, self.id_column)
                if count_matches:
                    yield staging_table
                    return
            finally:
                with self.database.transaction() as transaction:
                    transaction.execute(f"DROP TABLE {staging_table}")
        raise DatabaseError(
            f"Could not stage the batch in {_STAGING_ATTEMPTS} attempts."
        )

    def _create_statement(self, name: str, keyed: bool) -> str:
        dialect = self.database.spelling
        quote = self.database.quoted
        key_ddl = (
            f"{self._key} {dialect.id_type} NOT NULL{' PRIMARY KEY' if keyed else ''}"
        )
        types = dict.fromkeys(TEXT_COLUMNS, dialect.text_type)
        if self.bounded_key and name == self._name:
            types["std_inchikey"] = f"VARCHAR({INCHIKEY_LENGTH})"
        text_ddl = ", ".join(
            f"{quote(column)} {sql_type}" for column, sql_type in types.items()
        )
        return f"CREATE TABLE {name} ({key_ddl}, {text_ddl})"

    def _merge_statements(self, source: str, policy: MergePolicy) -> list[str]:
        target, key = self._name, self._key
        columns = ", ".join(map(self.database.quoted, self._columns))
        insert = f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source} b"
        if policy == MergePolicy.REPLACE:
            return [
                f"DELETE FROM {target} WHERE {key} IN (SELECT {key} FROM {source})",
                insert,
            ]
        if policy == MergePolicy.KEEP:
            return [
                f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {target} s WHERE s.{key} = b.{key})"
            ]
        return [insert]
