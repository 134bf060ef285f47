"""Deduplicate feed rows and merge batches into the store.

Within a batch, the first row of each compound is kept in full. The merge policy resolves conflicts
between batches, and between a batch and the store. Loads never delete compounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.operators.dedup import keep_first
from molharbor.operators.joins import lookup_join, prefilter
from molharbor.operators.pruning import build_path_range_filter
from molharbor.operators.sizing import SizedDataFrame, checkpoint_and_measure
from molharbor.schema import KEY, STRUCTURE_COLUMNS, TEXT_COLUMNS

BATCH_ORDER_COLUMNS = ("day_seq", "file_seq")


class MergePolicy(str, Enum):
    """Conflict resolution policy for incoming compounds that already exist in the store."""

    REPLACE = "replace"
    KEEP = "keep"
    APPEND = "append"


def select_work_items(
    worklist_df: DataFrame,
    policy: MergePolicy = MergePolicy.REPLACE,
    labels: Sequence[str] = (),
) -> SizedDataFrame:
    """Select the work items needed for a load, with their ordering columns and ``labels``.

    Unless the policy is ``APPEND``, only the highest-precedence work item per file is kept.
    """
    columns = dict.fromkeys(
        ["file_path", "listed", "batch_seq", *BATCH_ORDER_COLUMNS, *labels]
    )
    work_items_df = worklist_df.select(*columns)
    if policy != MergePolicy.APPEND:
        work_items_df = keep_first(
            work_items_df, ["file_path"], _precedence_order(policy)
        )
    return checkpoint_and_measure(work_items_df)


def filter_listed_work_items(work_items: SizedDataFrame) -> SizedDataFrame:
    """Return the work items whose file exists in the feed."""
    return work_items.narrowed(work_items.rows.where("listed").drop("listed"))


def join_work_items(feed_df: DataFrame, work_items: SizedDataFrame) -> DataFrame:
    """Join each feed row to every work item for its file."""
    feed_df = feed_df.where(build_path_range_filter(work_items.rows)).select(
        "file_path", "line_no", *STRUCTURE_COLUMNS
    )
    return lookup_join(feed_df, work_items, "file_path")


def deduplicate_by_policy(
    joined_df: DataFrame,
    policy: MergePolicy = MergePolicy.REPLACE,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows joined to work items as if their batches were loaded sequentially.

    This is a single aggregation regardless of the number of batches. ``REPLACE`` keeps the row from
    the last batch containing a compound, ``KEEP`` the row from the first, and ``APPEND`` one row
    per batch. The ``labels`` columns are passed through.
    """
    keys = [KEY, "batch_seq"] if policy == MergePolicy.APPEND else [KEY]
    order_by = [*_precedence_order(policy), "line_no"]
    return keep_first(joined_df, keys, order_by, [*STRUCTURE_COLUMNS, *labels])


def deduplicate_feed_rows(
    feed_df: DataFrame,
    worklist_df: DataFrame,
    policy: MergePolicy = MergePolicy.REPLACE,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Join feed rows to a work list and apply :func:`deduplicate_by_policy`."""
    joined_df = join_work_items(
        feed_df,
        filter_listed_work_items(select_work_items(worklist_df, policy, labels)),
    )
    return deduplicate_by_policy(joined_df, policy, labels)


def join_old_and_new(
    stored: DataFrame,
    batch: DataFrame,
    how: str = "full",
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Join each compound's stored (``old``) and batch (``new``) values; a missing side is null."""
    values = F.struct(*columns)
    old_df = stored.select(KEY, values.alias("old"))
    new_df = batch.select(KEY, values.alias("new"))
    return old_df.join(new_df, KEY, how)


def merge_batch(stored: DataFrame, batch: DataFrame, policy: MergePolicy) -> DataFrame:
    """Return the full store after merging in a deduplicated batch.

    This needs at most one join, which reuses either side's existing partitioning by ``chem_id``.
    """
    if policy == MergePolicy.APPEND:
        return stored.unionByName(batch)
    precedence = ("new", "old") if policy == MergePolicy.REPLACE else ("old", "new")
    joined_df = join_old_and_new(stored, batch, columns=stored.drop(KEY).columns)
    return joined_df.withColumn("kept", F.coalesce(*precedence)).select(KEY, "kept.*")


def get_new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of a deduplicated batch whose compound is not yet in the store."""
    return batch.join(prefilter(stored.select(KEY), batch, KEY), KEY, "left_anti")


def drop_stale_rows(
    stored: DataFrame, batch: DataFrame, version_column: str
) -> DataFrame:
    """Drop batch rows whose compound is already stored with a higher ``version_column`` value."""
    stored_versions_df = stored.select(KEY, F.col(version_column).alias("_stored"))
    is_stale = F.col("_stored").isNotNull() & (F.col("_stored") > F.col(version_column))
    return batch.join(stored_versions_df, KEY, "left").where(~is_stale).drop("_stored")


def _precedence_order(policy: MergePolicy) -> list[Column | str]:
    batch_seq = F.col("batch_seq")
    return [
        -batch_seq if policy == MergePolicy.REPLACE else batch_seq,
        *BATCH_ORDER_COLUMNS,
    ]
