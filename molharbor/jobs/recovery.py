"""Repair a table after a load failed between the append and deduplication steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.jobs.daily import build_period_work_list
from molharbor.jobs.loader import Loader
from molharbor.operators import screening
from molharbor.operators.dedup import keep_last
from molharbor.operators.merge import (
    MergePolicy,
    select_work_items,
    merge_batch,
    deduplicate_by_policy,
)
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.schema import KEY, STRUCTURE_COLUMNS
from molharbor.sinks.journal import LoadReport

DAMAGED_TABLE = "(damaged table)"


def recover(
    loader: Loader,
    damaged_df: DataFrame,
    pending_day: date,
    position_column: str = "row_pos",
) -> LoadReport:
    """Publish the valid rows of a table with no primary key, upserting the pending day's rows.

    For each compound in ``damaged_df``, the row with the highest ``position_column`` is kept unless
    the pending day replaces it. Invalid rows are quarantined with their position as the line
    number. ``damaged_df`` is not modified. In the report, ``count_before`` is its row count and
    ``new_compounds`` is the number of compounds that the pending day adds to its valid rows.
    """
    folder = paths.day_folder(pending_day)
    work_items = select_work_items(
        build_period_work_list(loader, loader.listing([folder]), folder)
    )
    store_df = damaged_df.withColumns(
        {"file_path": F.lit(DAMAGED_TABLE), "line_no": F.col(position_column)}
    )
    repaired = keep_last(
        screening.filter_accepted_rows(store_df), [KEY], ["line_no"], STRUCTURE_COLUMNS
    )
    repaired = checkpoint_and_measure(repaired)
    rejects = screening.rejected_rows(store_df)
    with loader.intake(f"recovery of {pending_day}", work_items, rejects) as (
        rows,
        report,
    ):
        merged_df = merge_batch(
            repaired.rows, deduplicate_by_policy(rows), MergePolicy.REPLACE
        )
        report = loader.publish(merged_df, report)
    new_count = report.compounds - repaired.row_total
    return loader.journal.record(
        replace(report, count_before=damaged_df.count(), new_compounds=new_count)
    )
