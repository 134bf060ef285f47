"""Track changes to compound records across daily feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molharbor.operators.merge import (
    MergePolicy,
    select_work_items,
    filter_listed_work_items,
    join_work_items,
    deduplicate_feed_rows,
)
from molharbor.operators.worklist import assign_daily_batches
from molharbor.schema import KEY, TEXT_COLUMNS


def build_structure_history(feed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the versions that daily loads would store.

    Each version is valid from its feed date until that of the next version. Rows are first
    deduplicated by compound and day, so each window partition has at most one row per day.
    """
    daily_df = deduplicate_feed_rows(
        feed_df, assign_daily_batches(files_df), MergePolicy.APPEND, ["feed_date"]
    )
    window = Window.partitionBy(KEY).orderBy("feed_date")
    values = F.struct(*TEXT_COLUMNS)
    return (
        daily_df.withColumn("_unchanged", values.eqNullSafe(F.lag(values).over(window)))
        .where(~F.col("_unchanged"))
        .select(
            KEY,
            F.col("feed_date").alias("valid_from"),
            F.lead("feed_date").over(window).alias("valid_to"),
            *TEXT_COLUMNS,
        )
    )


def order_sensitive_compounds(feed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return compounds whose stored values differ between a single batch load and daily loads.

    A single batch keeps the row from the earliest day, while daily loads keep the latest.
    """
    record = F.struct("feed_date", *TEXT_COLUMNS)
    batch_seq = F.col("batch_seq")
    tie_breakers = ("file_seq", "line_no")
    work_items = select_work_items(
        assign_daily_batches(files_df), MergePolicy.APPEND, ["feed_date"]
    )
    comparison_df = (
        join_work_items(feed_df, filter_listed_work_items(work_items))
        .groupBy(KEY)
        .agg(
            F.min_by(record, F.struct(batch_seq, *tie_breakers)).alias("batch"),
            F.min_by(record, F.struct(-batch_seq, *tie_breakers)).alias("daily"),
        )
    )
    flags = dict(zip(("smiles_differs", "inchi_differs", "key_differs"), TEXT_COLUMNS))
    batch, daily = F.col("batch"), F.col("daily")
    return comparison_df.select(
        KEY,
        batch["feed_date"].alias("batch_date"),
        daily["feed_date"].alias("daily_date"),
        *[
            (~batch[column].eqNullSafe(daily[column])).alias(flag)
            for flag, column in flags.items()
        ],
    ).where(F.greatest(*flags))
