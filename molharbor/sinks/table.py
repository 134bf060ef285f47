"""A versioned Parquet table with atomic commits.

Plain Parquet cannot be updated in place, and overwriting a directory deletes the old data before
the new data is committed. Rows are therefore written to a new directory under ``data/``,
validated, and only then referenced by a new commit record under ``versions/``. Readers use the
latest record and never see a partial write. Committed directories are never modified or deleted:
earlier versions stay readable until they are expired externally.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molharbor.errors import MissingTableError
from molharbor.operators.quality import require_key
from molharbor.storage import RecordLog, escape_glob, make_output_path, qualified

CommitMetadata = dict[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot, consisting of all rows in the ``parts`` directories.

    Version 0 represents a table that does not exist yet. ``buckets`` is set if the files are
    bucketed by the table's key, and ``note`` holds commit metadata supplied by the writer.
    """

    number: int = 0
    schema: str = ""
    parts: list[str] = field(default_factory=list)
    row_total: int = 0
    buckets: int | None = None
    note: CommitMetadata = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at ``path``. Supports one writer at a time.

    If ``key`` is set, the table is bucketed by that column, so joins and aggregations on the key
    never shuffle it. ``buckets`` defaults to the table's current bucket count, or to the session's
    number of shuffle partitions for a new table.

    Every write takes ``base``, the version that its rows were derived from, and raises
    ``WriteConflictError`` if a newer version has been committed. With ``unique``, it raises
    ``KeyViolationError`` if the result has duplicate or null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = qualified(spark, path)
        self.key = key
        self._buckets = buckets
        self._versions = RecordLog(spark, f"{self.path}/versions")

    def latest(self) -> TableVersion:
        return self.version(self._versions.last_number())

    def version(self, number: int) -> TableVersion:
        return TableVersion(**self._versions.read(number)) if number else TableVersion()

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later writes do not affect the result."""
        version = version or self.latest()
        if not version.number:
            raise MissingTableError(f"There is no table at {self.path}.")
        if not version.parts:
            return self.spark.createDataFrame([], version.schema).limit(0)
        if not (self.key and version.buckets):
            folders = [escape_glob(self._address(part)) for part in version.parts]
            return self.spark.read.schema(version.schema).parquet(*folders)
        pattern = f"{escape_glob(self.path)}/{{{','.join(version.parts)}}}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({version.schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {version.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def aligned(self, rows: DataFrame, base: TableVersion) -> DataFrame:
        """Repartition ``rows`` by key to match the buckets of the version after ``base``."""
        return rows.repartition(self._bucket_count(base), self.key)

    def read_aligned(self, base: TableVersion) -> DataFrame:
        """Read ``base`` co-partitioned with the output of ``aligned`` for a bucketed join.

        The rows are shuffled only if the table does not already have the target bucket count.
        """
        rows = self.read(base)
        is_bucketed = base.buckets == self._bucket_count(base)
        return rows if is_bucketed else self.aligned(rows, base)

    def create_if_absent(self, schema: str) -> TableVersion:
        """Create an empty table if none exists, and return the latest version."""
        latest = self.latest()
        if latest.number:
            return latest
        return self._commit(TableVersion(1, schema, buckets=self._bucket_count(latest)))

    def adopt(self, parquet_path: str, schema: str | None = None) -> TableVersion:
        """Initialize the table from existing Parquet data without copying or ever modifying it."""
        rows = self.spark.read.load(escape_glob(parquet_path), "parquet", schema)
        parts = [qualified(self.spark, parquet_path)]
        return self._commit(
            TableVersion(1, _to_nullable_ddl(rows), parts, rows.count())
        )

    def publish(
        self,
        rows: DataFrame,
        base: TableVersion | None = None,
        note: CommitMetadata | None = None,
        unique: bool = False,
    ) -> TableVersion:
        """Overwrite the table with ``rows``. If it is bucketed, partition them with ``aligned``."""
        base = base or self.latest()
        empty_base = TableVersion(
            base.number, _to_nullable_ddl(rows), buckets=self._bucket_count(base)
        )
        return self.append(rows, empty_base, note, unique)

    def append(
        self,
        rows: DataFrame,
        base: TableVersion | None = None,
        note: CommitMetadata | None = None,
        unique: bool = False,
    ) -> TableVersion:
        """Append ``rows`` as a new data directory. Missing columns are read as null."""
        base = base or self.create_if_absent(_to_nullable_ddl(rows))
        part = f"data/{base.number + 1:010d}-{uuid.uuid4().hex}"
        version = replace(
            base,
            number=base.number + 1,
            parts=[*base.parts, part],
            row_total=base.row_total
            + self._write(rows, self._address(part), base.buckets),
            note=note or {},
        )
        if unique:
            require_key(self.read(version), self.key)
        return self._commit(version)

    def upsert(
        self,
        rows: DataFrame,
        base: TableVersion | None = None,
        note: CommitMetadata | None = None,
    ) -> TableVersion:
        """Upsert ``rows``, replacing all existing rows that have a matching key."""
        base = base or self.latest()
        rows = self.aligned(rows, base)
        existing = self.read_aligned(base)
        existing = existing.join(rows.hint("merge"), self.key, "left_anti").select(
            existing.columns
        )
        return self.publish(existing.unionByName(rows), base, note)

    def _write(self, rows: DataFrame, folder: str, buckets: int | None) -> int:
        """Write rows to an uncommitted directory and return the observed row count."""
        observation = Observation()
        writer = rows.observe(observation, F.count("*").alias("rows")).write
        if buckets:
            # Spark reads the new table back, so stop it from treating the path as a glob pattern.
            writer = writer.bucketBy(buckets, self.key).options(
                path=folder, __globPaths__=False
            )
            with self._catalog_name() as name:
                writer.saveAsTable(name, "parquet")
        else:
            writer.parquet(folder)
        return observation.get["rows"]

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only through its catalog.

        The table is external, so dropping it affects neither data files nor existing DataFrames.
        """
        name = f"molharbor_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _bucket_count(self, base: TableVersion) -> int | None:
        default = self.spark.conf.get("spark.sql.shuffle.partitions")
        return (self._buckets or base.buckets or int(default)) if self.key else None

    def _commit(self, version: TableVersion) -> TableVersion:
        self._versions.write(version.number, asdict(version))
        return version

    def _address(self, part: str) -> str:
        return f"{self.path}/{part}" if part.startswith("data/") else part


def publish_table(rows: DataFrame, path: str | None, purpose: str) -> DataFrame:
    """Commit rows to ``path``, or to a new shared directory if it is None, and read them back."""
    table = VersionedTable(
        rows.sparkSession, path or make_output_path(rows.sparkSession, purpose)
    )
    return table.read(table.publish(rows))


def _to_nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()
