"""Entry point for running a single load request or a table of queued requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.jobs.archive import backfill
from molharbor.jobs.daily import load_daily
from molharbor.jobs.loader import Loader
from molharbor.operators.audit import batch_totals, compounds_by
from molharbor.operators.merge import (
    MergePolicy,
    select_work_items,
    deduplicate_by_policy,
)
from molharbor.operators.requests import INVALID, build_request_worklist, with_load_mode
from molharbor.operators.sizing import SizedDataFrame, checkpoint_and_measure
from molharbor.operators.worklist import FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR
from molharbor.sinks.journal import LoadReport


def run_load(
    loader: Loader,
    frontfile: bool = True,
    year: int | None = None,
    month: int | None = None,
    day: int | None = None,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
    as_of: date | None = None,
) -> LoadReport:
    """Load daily deliveries, or backfill from the archive if ``frontfile`` is false.

    Creates the store if it does not exist. Arguments for the other mode are ignored.
    """
    if frontfile:
        return load_daily(loader, year, month, day, as_of)
    return backfill(loader, start_year, end_year)


def run_requests(loader: Loader, requests: DataFrame) -> list[LoadReport]:
    """Run a queue of :func:`run_load` requests in ``request_id`` order.

    The result is the same as running the requests sequentially without a backlog, but each file is
    read once and the store is published once. A request with an incomplete date is reported as
    'refused' and does not block the others. Returns one report per request, followed by one for
    the whole run.
    """
    if loader.policy == MergePolicy.APPEND:
        raise ValueError(
            "Queued calls need a keyed store; append them one by one with run_load()."
        )
    listing = loader.listing([paths.ARCHIVE_ROOT, paths.DAILY_ROOT])
    work_list = checkpoint_and_measure(
        build_request_worklist(requests, listing, loader.day_files(listing))
    )
    work_items = select_work_items(work_list.rows, loader.policy)
    with loader.intake("requests", work_items) as (rows, run_report):
        totals = _totals_per_request(
            requests, work_list, rows, loader.store.read()
        ).collect()
        run_report = loader.publish(
            deduplicate_by_policy(rows, loader.policy), run_report
        )
    return [
        loader.journal.record(report)
        for report in [*map(_build_request_report, totals), run_report]
    ]


def _totals_per_request(
    requests: DataFrame, work_list: SizedDataFrame, rows: DataFrame, store_df: DataFrame
) -> DataFrame:
    batch_columns = {"batch_seq": F.col("request_id")}
    work_items = (
        work_list.rows.withColumns(batch_columns)
        .select("batch_seq", "file_path", "listed")
        .distinct()
    )
    file_counts = work_items.groupBy("batch_seq").agg(
        F.count_if("listed").alias("files"),
        F.count_if(~F.col("listed")).alias("absent_files"),
    )
    batches = (
        with_load_mode(requests)
        .withColumns(batch_columns)
        .join(file_counts, "batch_seq", "left")
    )
    batch_compounds = compounds_by(rows, work_list.narrowed(work_items), "batch_seq")
    return batch_totals(
        batches.fillna(0, file_counts.columns), batch_compounds, store_df
    ).orderBy("request_id")


def _build_request_report(totals: Row) -> LoadReport:
    job_name = f"request {totals.request_id} ({totals.load_mode})"
    if totals.load_mode == INVALID:
        return LoadReport(job_name, "refused")
    return LoadReport(
        job_name,
        "loaded" if totals.compounds else "empty",
        files=totals.files,
        absent_files=totals.absent_files,
        compounds=totals.compounds,
        new_compounds=totals.new_compounds,
        count_before=totals.final_count - totals.new_compounds,
        final_count=totals.final_count,
    )
