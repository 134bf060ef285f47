"""The compound store interface (one row per ``chem_id``) and its Parquet implementation."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.operators.merge import MergePolicy, merge_batch
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.schema import KEY, LABEL_TYPES, STRUCTURE_COLUMNS, STRUCTURE_SCHEMA
from molharbor.sinks.table import VersionedTable

_STORE_SCHEMA = ", ".join([STRUCTURE_SCHEMA, *map(" ".join, LABEL_TYPES.items())])


class MergeCounts(NamedTuple):
    """Row counts for a batch and for the store before and after the merge."""

    compounds: int
    count_before: int
    final_count: int


class Store(Protocol):
    """A target table that batches of structure rows are merged into."""

    def create_if_absent(self, policy: MergePolicy) -> None:
        """Ensure that the store is reachable and create it if it does not exist."""

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def merge(self, batch: DataFrame, policy: MergePolicy) -> MergeCounts:
        """Atomically merge a deduplicated batch. An empty batch writes nothing."""


class ParquetStore:
    """A store backed by a versioned Parquet table bucketed by ``chem_id``.

    A merge shuffles only the batch. For upserts, each task merges one bucket with the matching
    batch partition into a new snapshot. The other policies only append files. The batch's lineage
    columns are preserved. Changing ``buckets`` takes effect with the next snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.table = VersionedTable(spark, path, KEY, buckets)

    def create_if_absent(self, policy: MergePolicy = MergePolicy.REPLACE) -> None:
        self.table.create_if_absent(_STORE_SCHEMA)

    def adopt(self, parquet_path: str) -> None:
        """Initialize from existing Parquet data. The first keyed merge copies it into buckets."""
        self.table.adopt(parquet_path, _STORE_SCHEMA)

    def read(self, *lineage_columns: str) -> DataFrame:
        """Return the structure columns and ``lineage_columns``, which are null if not stored."""
        return self.table.read().select(*STRUCTURE_COLUMNS, *lineage_columns)

    def merge(
        self, batch: DataFrame, policy: MergePolicy = MergePolicy.REPLACE
    ) -> MergeCounts:
        table, base = self.table, self.table.latest()
        batch, row_count, _ = checkpoint_and_measure(batch)
        if not row_count:
            return MergeCounts(0, base.row_total, base.row_total)
        missing = {
            n: F.lit(None).cast(t)
            for n, t in LABEL_TYPES.items()
            if n not in batch.columns
        }
        batch = batch.withColumns(missing).select(*STRUCTURE_COLUMNS, *LABEL_TYPES)
        batch = table.aligned(batch, base)
        if policy == MergePolicy.APPEND:
            version = table.append(batch, base)
        elif policy == MergePolicy.KEEP and base.buckets:
            new_rows = batch.join(
                table.read_aligned(base).hint("merge"), KEY, "left_anti"
            )
            version = table.append(new_rows, base, unique=True)
        else:
            merged = merge_batch(table.read_aligned(base), batch, policy)
            version = table.publish(merged, base, unique=True)
        return MergeCounts(row_count, base.row_total, version.row_total)
