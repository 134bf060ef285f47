"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate, count
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.operators.components import connected_components
from molharbor.operators.joins import many_to_one_join
from molharbor.session import default_settings
from molharbor.storage import checkpoint, scratch_folder, written_to

T = TypeVar("T")
SaveFn = Callable[[DataFrame], DataFrame]

ROW_KEY = ["id_hash", "text_hash"]

STEP_SETTINGS = {
    # Every step is materialized to a table, so its shuffle files are never reused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, options: Mapping[str, str] | None = None
) -> Iterator[SaveFn]:
    """Yield a function that materializes DataFrames in a shared scratch directory.

    Materialized steps are not recomputed after executor loss. The directory is deleted on exit, so
    any result that must outlive the context has to be checkpointed inside it.
    """
    with default_settings(spark, STEP_SETTINGS), scratch_folder(
        spark, purpose
    ) as folder:
        step_ids = count()
        yield lambda rows: written_to(
            f"{folder}/{next(step_ids)}", rows, options or _ROW_WRITE_OPTIONS
        )


def broadcast_with_class(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition, so executors do not need it installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents with duplicate or null IDs."""
    return [F.xxhash64("doc_id").alias("id_hash"), F.hash("text").alias("text_hash")]


def wrap_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing same-named fields in place."""
    names = rows.schema["row"].dataType.names
    restored = [
        (
            F.col(name.lower())
            if name.lower() in extra_columns
            else F.col("row")[name].alias(name)
        )
        for name in names
    ]
    existing_names = {name.lower() for name in names}
    return rows.select(
        *restored, *(name for name in extra_columns if name not in existing_names)
    )


def expand_struct(struct: Column) -> Column:
    """Expand a costly struct into columns. Unlike with ``.*``, later filters won't recompute it."""
    return F.inline(F.array(struct))


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], save: SaveFn = checkpoint
) -> DataFrame:
    """Add a zero-based global row number as ``rank``, without shuffling to a single partition."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = save(ordered.withColumn("rank", F.monotonically_increasing_id()))
    partition = F.shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition).count().collect())
    prefix_sums = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offsets = F.expr(
        "array({})".format(", ".join(f"{offset}L" for offset in prefix_sums))
    )
    return ordered.withColumn(
        "rank", F.get(offsets, partition) + F.col("rank") % (1 << _ROW_BITS)
    )


def with_components(nodes: DataFrame, edges: DataFrame, save: SaveFn) -> DataFrame:
    """Label each node with the ``root`` and ``component_id`` of its connected component.

    ``nodes`` has one row per ``node``, where ``least_id`` is the minimum ID of the rows it
    represents. ``root`` is the component's minimum ``node``, and ``component_id`` is its minimum
    ``least_id``.
    """
    members = nodes.join(save(connected_components(edges)), "node", "left")
    members = save(members.withColumn("root", F.coalesce("root", "node")))
    component_ids = save(
        members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return many_to_one_join(members, component_ids, "root")
