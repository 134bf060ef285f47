"""Shared helpers for starting streaming queries and applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from molharbor.errors import WriteConflictError
from molharbor.sinks.table import CommitMetadata, TableVersion, VersionedTable

# A table's ``publish``, ``append`` or ``upsert`` method.
WriteFn = Callable[[DataFrame, TableVersion, CommitMetadata], TableVersion]


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    With a ``trigger_interval`` such as '10 minutes', the query keeps running. Without one, it
    processes all available data and stops, which suits a daily schedule.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def apply_once(
    table: VersionedTable,
    batch_id: int,
    update: Callable[[DataFrame], DataFrame],
    write: WriteFn,
) -> TableVersion:
    """Write the result of ``update(table_df)`` unless this micro-batch is already committed.

    Spark replays a micro-batch if the query stops before checkpointing its completion. The table
    commits the batch ID atomically with the data, so replays are detected and skipped. In both
    cases, the table version produced by this micro-batch is returned.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    base_version = table.latest()
    if base_version.note and base_version.note["stream"] != query_id:
        raise WriteConflictError(
            f"{table.path} was filled from another stream checkpoint."
        )
    if base_version.note and base_version.note["batch"] >= batch_id:
        return base_version
    return write(
        update(table.read(base_version)),
        base_version,
        {"stream": query_id, "batch": batch_id},
    )


def maintain_table(
    stream: DataFrame,
    table: VersionedTable,
    update: Callable[[DataFrame, DataFrame, int], DataFrame],
    write: WriteFn,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write the result of ``update(table_df, batch_df, batch_id)`` exactly once per micro-batch.

    The streaming checkpoint is stored inside the table's folder so that the two stay together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(
            table,
            batch_id,
            lambda table_df: update(table_df, batch_df, batch_id),
            write,
        )

    return start_stream(
        stream, process_batch, f"{table.path}/checkpoint", trigger_interval
    )
