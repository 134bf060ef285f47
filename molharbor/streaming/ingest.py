"""Incrementally ingest daily feed files into the store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molharbor.functions import paths
from molharbor.jobs.loader import Loader
from molharbor.operators import worklist
from molharbor.operators.merge import (
    MergePolicy,
    drop_stale_rows,
    select_work_items,
    deduplicate_by_policy,
)
from molharbor.sinks.stores import ParquetStore
from molharbor.sinks.table import VersionedTable
from molharbor.sources.feeds import FileFeed
from molharbor.sources.tables import MAX_FILE_AGE
from molharbor.storage import escape_glob, qualified
from molharbor.streaming.batches import start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_feed(feed: FileFeed) -> DataFrame:
    """Return a stream with the ``file_path`` of each new file in the daily feed.

    Publish each day's directory with an atomic rename so its manifest and files appear together.
    """
    root = qualified(feed.spark, feed.root)
    return (
        feed.spark.readStream.schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
        .load(escape_glob(f"{root}/{paths.DAILY_ROOT}"), "binaryFile")
        .select(F.substr("path", F.lit(len(root) + 2)).alias("file_path"))
    )


def ingest_feed(
    new_files_df: DataFrame,
    loader: Loader,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each day whose directory or manifest includes an incoming ``file_path``.

    Rows are stored with their ``feed_date`` and never overwrite rows from a later date, so loads
    are idempotent and independent of arrival order. If a manifest references a file that arrives
    later, its day is reloaded at that point. These pending paths are tracked alongside the
    checkpoint so that only the affected days need to be listed.
    """
    if loader.policy != MergePolicy.REPLACE or not isinstance(
        loader.store, ParquetStore
    ):
        raise ValueError(
            "Ingesting needs the replace policy and a store that keeps feed dates."
        )
    loader.store.create_if_absent(loader.policy)
    pending_table = VersionedTable(
        new_files_df.sparkSession, f"{checkpoint_dir}/awaited"
    )
    pending_table.create_if_absent("feed_date date, file_path string")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = pending_table.read()
        if not (days := _get_affected_days(batch_df, pending_df)):
            return
        is_affected = F.col("feed_date").isin(days)
        listing_df = loader.listing([paths.day_folder(day) for day in days])
        files_df = loader.day_files(listing_df).where(is_affected)
        work_items_df = select_work_items(
            worklist.assign_daily_batches(files_df), labels=["feed_date"]
        )
        with loader.intake(f"arrival {batch_id}", work_items_df) as (rows_df, report):
            deduped_df = deduplicate_by_policy(rows_df, labels=["feed_date"])
            newer_df = loader.store.read("feed_date").where(
                F.col("feed_date") > days[0]
            )
            loader.journal.record(
                loader.publish(
                    drop_stale_rows(newer_df, deduped_df, "feed_date"), report
                )
            )
        if report.absent_files or pending_table.latest().row_total:
            missing_df = files_df.where("NOT listed").select(pending_df.columns)
            pending_table.publish(pending_df.where(~is_affected).union(missing_df))

    return start_stream(
        new_files_df.select("file_path"),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def _get_affected_days(new_files_df: DataFrame, pending_df: DataFrame) -> list[date]:
    file_days_df = new_files_df.select(paths.feed_date("file_path").alias("feed_date"))
    pending_days_df = pending_df.join(new_files_df, "file_path").select("feed_date")
    return sorted(
        day
        for (day,) in file_days_df.union(pending_days_df).dropna().distinct().collect()
    )
