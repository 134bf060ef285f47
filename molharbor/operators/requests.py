"""Resolve a table of load requests to the directories and files that they select.

A request table has ``request_id``, ``run_date``, ``frontfile``, ``custom_day``, ``custom_month``,
``custom_year``, ``start_year`` and ``end_year``; null means that an argument was omitted.

Requests are joined to directories on a *period* key, such as 'day 2019 1 26' or 'backfill 2013'.
A directory belongs to at most three periods, which allows an equi-join instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.operators import worklist

BACKFILL = "backfill"
INVALID = "invalid"

# Daily load mode for each valid combination of (has year, has month, has day).
DAILY_MODES = {
    (False, False, False): "today",
    (True, False, False): "year",
    (True, True, False): "month",
    (True, True, True): "day",
}

_DATE_ARGUMENTS = ("custom_year", "custom_month", "custom_day")
_LAST_YEAR = 9999


def with_load_mode(requests: DataFrame) -> DataFrame:
    """Add ``load_mode``: 'backfill', one of the daily modes, or 'invalid'."""
    date_args_present = F.array(*[F.col(name).isNotNull() for name in _DATE_ARGUMENTS])
    mode = F.when(~F.col("frontfile"), BACKFILL)
    for combination, name in DAILY_MODES.items():
        mode = mode.when(date_args_present == F.lit(list(combination)), name)
    return requests.withColumn("load_mode", mode.otherwise(INVALID))


def compute_request_sizes(
    requests: DataFrame, daily_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Return each request's load mode and the number of directories, files and rows it selects."""
    daily_sizes = _compute_directory_sizes(
        daily_df, paths.feed_date("file_path").alias("feed_date")
    )
    archive_sizes = _compute_directory_sizes(
        archive_df, paths.archive_year("file_path").alias("archive_year")
    )
    total_cols = ("dir_total", "file_total", "row_total")
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in total_cols]
    period_sizes = (
        _with_day_periods(daily_sizes)
        .unionByName(_with_archive_period(archive_sizes), allowMissingColumns=True)
        .groupBy("period")
        .agg(*sum_exprs)
    )
    request_periods = _with_request_periods(with_load_mode(requests))
    return (
        request_periods.join(period_sizes, "period", "left")
        .groupBy("request_id", "load_mode")
        .agg(*sum_exprs)
    )


def build_request_worklist(
    requests: DataFrame, listing: DataFrame, day_files: DataFrame
) -> DataFrame:
    """Build one work list for all requests, in request order, with each entry's ``request_id``.

    A daily request is one batch and a backfill is one batch per directory. ``batch_seq`` is
    sequential across requests; the window that assigns it processes only one row per batch.
    """
    daily_worklist = _with_day_periods(worklist.assign_single_batch(day_files))
    archive_worklist = _with_archive_period(
        worklist.build_backfill_worklist(listing, 0, _LAST_YEAR)
    )
    request_periods = _with_request_periods(with_load_mode(requests)).select(
        "request_id", "period"
    )
    worklist_df = request_periods.join(
        daily_worklist.unionByName(archive_worklist, allowMissingColumns=True), "period"
    )
    return worklist.renumber_batches(worklist_df, "request_id")


def _period_key(period_type: Column | str, *parts: Column | str) -> Column:
    return F.concat_ws(" ", F.lit(period_type), *parts)


def _day_parts(date_col: str) -> tuple[Column, Column, Column]:
    return F.year(date_col), F.month(date_col), F.dayofmonth(date_col)


def _with_request_periods(requests: DataFrame) -> DataFrame:
    mode = F.col("load_mode")
    start = F.greatest(
        F.coalesce("start_year", F.lit(worklist.FIRST_ARCHIVE_YEAR)), F.lit(0)
    )
    end = F.least(
        F.coalesce("end_year", F.lit(worklist.LAST_ARCHIVE_YEAR)), F.lit(_LAST_YEAR)
    )
    years = F.when((mode == BACKFILL) & (start <= end), F.sequence(start, end))
    period = (
        F.when(mode == BACKFILL, _period_key(BACKFILL, "_year"))
        .when(mode == "today", _period_key("day", *_day_parts("run_date")))
        .otherwise(_period_key(mode, *_DATE_ARGUMENTS))
    )
    return requests.withColumn("_year", F.explode_outer(years)).withColumn(
        "period", period
    )


def _with_day_periods(df: DataFrame) -> DataFrame:
    year, month, day = _day_parts("feed_date")
    periods = F.array(
        _period_key("year", year),
        _period_key("month", year, month),
        _period_key("day", year, month, day),
    )
    return df.withColumn("period", F.explode(periods))


def _with_archive_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", _period_key(BACKFILL, "archive_year"))


def _compute_directory_sizes(df: DataFrame, period_col: Column) -> DataFrame:
    return (
        df.groupBy("file_path")
        .count()
        .groupBy(paths.dir_path("file_path").alias("dir_path"), period_col)
        .agg(F.count("*").alias("file_total"), F.sum("count").alias("row_total"))
        .withColumn("dir_total", F.lit(1))
        .dropna()
    )
