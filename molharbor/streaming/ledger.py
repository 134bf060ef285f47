"""Running delivery counts per feed date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molharbor.functions import paths
from molharbor.operators.screening import is_accepted
from molharbor.sinks.table import VersionedTable
from molharbor.storage import checkpoint
from molharbor.streaming.batches import apply_once, maintain_table
from molharbor.streaming.seen import WORD_KEY, SeenLines, line_bit, line_word

LEDGER_SCHEMA = "feed_date date, row_total bigint, rejected_rows bigint, late_rows bigint, days_late int"


def maintain_ledger(
    stream_df: DataFrame,
    read_listing: Callable[[], DataFrame],
    ledger: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain total, rejected and late row counts per feed date from a stream of feed rows.

    Redelivered lines are counted only once. Each micro-batch appends per-file counts for its new
    lines without rescanning earlier lines. Lateness is derived from the file listing, which is
    reloaded for every batch, so a file may be listed after its rows have arrived.
    """
    ledger.create_if_absent(LEDGER_SCHEMA)
    seen_lines = SeenLines(ledger)
    counts_table = VersionedTable(ledger.spark, f"{ledger.path}/counts")
    counts_table.create_if_absent("file_path string, rows bigint, rejected bigint")

    def count_new_lines(batch_df: DataFrame, batch_id: int) -> DataFrame:
        bitmap_df = checkpoint(
            batch_df.groupBy("file_path", line_word()).agg(
                F.bit_or(line_bit()).alias("bits"),
                F.bit_or(F.when(is_accepted(), 0).otherwise(line_bit())).alias("bad"),
            )
        )
        unseen_df = seen_lines.admit(bitmap_df, batch_id).join(
            bitmap_df.drop("bits"), WORD_KEY
        )
        return unseen_df.groupBy("file_path").agg(
            F.sum(F.bit_count("bits")).alias("rows"),
            F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("bad")))).alias(
                "rejected"
            ),
        )

    def compute_daily_counts(
        _: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        version = apply_once(
            counts_table,
            batch_id,
            lambda _: count_new_lines(batch_df, batch_id),
            counts_table.append,
        )
        return _aggregate_by_day(counts_table.read(version), read_listing())

    return maintain_table(
        stream_df, ledger, compute_daily_counts, ledger.publish, trigger_interval
    )


def _aggregate_by_day(file_counts_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    days_late = F.greatest(
        F.datediff(paths.utc_date("landed_at"), "feed_date"), F.lit(0)
    )
    return (
        file_counts_df.withColumn("feed_date", paths.feed_date("file_path"))
        .where(F.col("feed_date").isNotNull())
        .join(listing_df.select("file_path", "landed_at"), "file_path", "left")
        .groupBy("feed_date")
        .agg(
            F.sum("rows").alias("row_total"),
            F.sum("rejected").alias("rejected_rows"),
            F.sum(F.when(days_late > 0, F.col("rows")).otherwise(0)).alias("late_rows"),
            F.max(days_late).alias("days_late"),
        )
    )
