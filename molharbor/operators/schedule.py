"""Track on-time, late and missing daily deliveries, and schedule their loads.

These DataFrames have one row per calendar day, so unpartitioned windows stay small at any scale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molharbor.functions import paths


def get_delivered_days(listing: DataFrame) -> DataFrame:
    """Return each ``feed_date`` that has files, with the UTC date its last file landed."""
    return (
        listing.groupBy(paths.feed_date("file_path").alias("feed_date"))
        .agg(paths.utc_date(F.max("landed_at")).alias("landed_on"))
        .where(F.col("feed_date").isNotNull())
    )


def find_delivery_gaps(listing: DataFrame) -> DataFrame:
    """Find 'missing' and 'late' feed dates between the first and last delivery."""
    delivered_days = get_delivered_days(listing)
    calendar = delivered_days.agg(
        F.sequence(F.min("feed_date"), F.max("feed_date")).alias("days")
    )
    return (
        calendar.select(F.explode("days").alias("feed_date"))
        .join(delivered_days, "feed_date", "left")
        .select(
            "feed_date",
            F.when(F.col("landed_on").isNull(), "missing")
            .otherwise("late")
            .alias("day_status"),
            F.datediff("landed_on", "feed_date").alias("days_late"),
        )
        .where(F.col("days_late").isNull() | (F.col("days_late") > 0))
    )


def parse_backlog_days(backlog_lines: DataFrame) -> DataFrame:
    """Parse backlog directory paths into valid dates, keeping the first ``line_no`` of each."""
    return (
        backlog_lines.groupBy(paths.directory_date("line_text").alias("feed_date"))
        .agg(F.min("line_no").alias("line_no"))
        .where(F.col("feed_date").isNotNull())
    )


def get_due_days(backlog_lines: DataFrame, as_of: date) -> DataFrame:
    """Return the dates due in a run, numbered by ``load_seq``: ``as_of``, then the backlog."""
    run_date_df = backlog_lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(as_of).alias("feed_date")
    )
    backlog_days = parse_backlog_days(backlog_lines).where(F.col("feed_date") != as_of)
    load_order_window = Window.orderBy(F.asc_nulls_first("line_no"))
    return run_date_df.unionByName(backlog_days, allowMissingColumns=True).select(
        "feed_date", F.row_number().over(load_order_window).alias("load_seq")
    )


def build_scheduled_worklist(listing: DataFrame, day_files: DataFrame) -> DataFrame:
    """Build the work list for a daily schedule, with one batch per ``run_date``.

    A delivery is loaded on its feed date, or on the date its last file landed if that is later.
    Each run loads the current date first, followed by late-arriving deliveries, oldest first.
    """
    runs = get_delivered_days(listing).select(
        "feed_date", F.greatest("feed_date", "landed_on").alias("run_date")
    )
    run_window = Window.partitionBy("run_date").orderBy(
        F.col("feed_date") != F.col("run_date"), "feed_date"
    )
    sequence_cols = {
        "batch_seq": F.unix_date("run_date"),
        "day_seq": F.row_number().over(run_window),
    }
    return day_files.join(runs.withColumns(sequence_cols), "feed_date")
