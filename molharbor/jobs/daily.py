"""Daily feed ingestion jobs: the scheduled run, period loads, and schedule replay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.errors import IncompleteDateError
from molharbor.functions import paths
from molharbor.jobs.loader import Loader
from molharbor.operators import schedule, worklist
from molharbor.operators.requests import DAILY_MODES
from molharbor.sinks.journal import Journal, LoadReport


def load_daily(
    loader: Loader,
    year: int | None = None,
    month: int | None = None,
    day: int | None = None,
    as_of: date | None = None,
) -> LoadReport:
    """Load a year, month or day of deliveries as one batch; the earliest day takes precedence.

    Delegates to :func:`load_due_days` if no date part is given. Raises ``IncompleteDateError`` for
    a day without a month and year, or a month without a year. If a single day is requested and is
    missing, it is added to the backlog.
    """
    mode = DAILY_MODES.get((year is not None, month is not None, day is not None))
    if mode is None:
        raise IncompleteDateError(
            "A day needs its month and year, and a month needs its year."
        )
    if mode == "today":
        return load_due_days(loader, as_of)

    folder = paths.period_folder(year, month, day)
    listing = loader.listing([folder])
    report = loader.load(folder, build_period_work_list(loader, listing, folder))
    if (
        mode == "day"
        and (feed_date := _date_or_none(year, month, day))
        and _find_missing_days(listing, [feed_date])
    ):
        loader.journal.save_backlog([*loader.journal.backlog(), feed_date])
    return report


def load_due_days(loader: Loader, as_of: date | None = None) -> LoadReport:
    """Run the scheduled load: ``as_of`` (default: today) followed by the backlog, as one batch.

    Missing days do not fail the run. They become the new backlog, which is saved only after the
    store is committed, so a failed run leaves both unchanged. The run date is recorded as
    unfinished up front, so the next run retries it ahead of the backlog.
    """
    as_of = as_of or date.today()
    journal = loader.journal
    unfinished_days = [as_of, *journal.unfinished_days()]
    journal.save_unfinished_days(unfinished_days)
    due_days = list(dict.fromkeys([*unfinished_days, *journal.backlog()]))
    listing = loader.listing([paths.day_folder(day) for day in due_days])
    load_order = F.array_position(F.lit(due_days), F.col("feed_date"))
    work_list = worklist.assign_single_batch(
        loader.day_files(listing).where(load_order > 0), load_order
    )
    report = loader.load(f"due on {as_of}", work_list)
    journal.save_backlog(_find_missing_days(listing, due_days))
    journal.save_unfinished_days([])
    return report


def load_all_days(loader: Loader, day_by_day: bool = False) -> LoadReport:
    """Load all daily deliveries as one batch, or as one batch per day if ``day_by_day`` is set."""
    files = loader.day_files(loader.listing([paths.DAILY_ROOT]))
    work_list = (
        worklist.assign_daily_batches(files)
        if day_by_day
        else worklist.assign_single_batch(files)
    )
    return loader.load("all days", work_list)


def replay_schedule(loader: Loader) -> LoadReport:
    """Update the store as if the scheduled load had run on every day so far.

    All runs are computed in a single pass. Each row is stored with the ``feed_date`` and
    ``run_date`` it was loaded under, and days that were never delivered become the backlog.
    """
    listing = loader.listing([paths.DAILY_ROOT])
    work_list = schedule.build_scheduled_worklist(listing, loader.day_files(listing))
    report = loader.load("schedule replay", work_list, labels=["feed_date", "run_date"])
    gaps = schedule.find_delivery_gaps(listing).where(F.col("day_status") == "missing")
    remaining_backlog = _find_missing_days(listing, loader.journal.backlog())
    loader.journal.save_backlog(sorted([*remaining_backlog, *_collect_dates(gaps)]))
    return report


def import_backlog(journal: Journal, backlog_lines: DataFrame) -> None:
    """Parse daily directory paths and add their dates to the backlog, ignoring other lines."""
    entries = sorted(
        schedule.parse_backlog_days(backlog_lines)
        .select("line_no", "feed_date")
        .collect()
    )
    journal.save_backlog([*journal.backlog(), *(day for _, day in entries)])


def build_period_work_list(
    loader: Loader, listing: DataFrame, folder: str
) -> DataFrame:
    """Build a single-batch work list for the days under a year, month or day directory."""
    day_folder = F.date_format("feed_date", f"'{paths.DAILY_ROOT}'/yyyy/MM/dd/")
    in_period = day_folder.startswith(f"{folder}/")
    return worklist.assign_single_batch(loader.day_files(listing).where(in_period))


def _find_missing_days(listing: DataFrame, days: list[date]) -> list[date]:
    delivered_days = (
        set(_collect_dates(schedule.get_delivered_days(listing))) if days else set()
    )
    return [day for day in days if day not in delivered_days]


def _collect_dates(days_df: DataFrame) -> list[date]:
    """Collect the ``feed_date`` values of a DataFrame with one row per calendar day."""
    return [row.feed_date for row in days_df.select("feed_date").collect()]


def _date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None
