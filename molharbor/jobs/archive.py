"""Historical archive jobs: backfill, resumable backfill and full rebuild."""

from __future__ import annotations

from itertools import groupby, takewhile

from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.jobs.loader import Loader
from molharbor.operators import worklist
from molharbor.operators.merge import MergePolicy
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.operators.worklist import FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR
from molharbor.sinks.journal import LoadReport


def backfill(
    loader: Loader,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
) -> LoadReport:
    """Load the archive directories from ``start_year`` to ``end_year``, inclusive.

    Equivalent to loading the directories sequentially in name order, but writes the store once.
    """
    worklist_df = worklist.build_backfill_worklist(
        loader.listing([paths.ARCHIVE_ROOT]), start_year, end_year
    )
    return loader.load(f"backfill {start_year}-{end_year}", worklist_df)


def backfill_in_steps(
    loader: Loader,
    name: str,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
    years_per_step: int = 10,
) -> list[LoadReport]:
    """Backfill and publish ``years_per_step`` years at a time. Reuse ``name`` to resume a run.

    Directories are marked complete after their step is published and are skipped on restart.
    A failure between publishing and saving progress reruns one step, which is idempotent. Each
    row is stored with its source ``archive_dir``.
    """
    if loader.policy == MergePolicy.APPEND:
        raise ValueError(
            "A repeated step would append its rows twice; use backfill() instead."
        )
    listing = loader.listing([paths.ARCHIVE_ROOT])
    worklist_df = checkpoint_and_measure(
        worklist.build_backfill_worklist(listing, start_year, end_year)
    ).rows
    year_by_dir = dict(
        sorted(worklist_df.select("archive_dir", "archive_year").distinct().collect())
    )

    # Directories must be applied in order, so reload everything from the first incomplete one.
    recorded_dirs = set(loader.journal.finished_directories(name))
    completed_dirs = list(takewhile(recorded_dirs.__contains__, year_by_dir))
    pending_dirs = list(year_by_dir)[len(completed_dirs) :]

    reports = []
    for _, step in groupby(
        pending_dirs, lambda d: (year_by_dir[d] - start_year) // years_per_step
    ):
        step_dirs = list(step)
        job_name = f"{name} {step_dirs[0]}..{step_dirs[-1]}"
        step_worklist_df = worklist_df.where(F.col("archive_dir").isin(step_dirs))
        reports.append(loader.load(job_name, step_worklist_df, labels=["archive_dir"]))
        completed_dirs += step_dirs
        loader.journal.save_finished_directories(name, completed_dirs)
    return reports


def rebuild(
    loader: Loader,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
) -> LoadReport:
    """Load the archive and then all daily files, storing each row with its source ``file_path``."""
    listing = loader.listing([paths.ARCHIVE_ROOT, paths.DAILY_ROOT])
    archive_df = worklist.build_backfill_worklist(
        listing, start_year, end_year
    ).withColumn("stage", F.lit(1))
    daily_df = worklist.assign_daily_batches(loader.day_files(listing)).withColumn(
        "stage", F.lit(2)
    )
    worklist_df = worklist.renumber_batches(
        archive_df.unionByName(daily_df, allowMissingColumns=True), "stage"
    )
    return loader.load("rebuild", worklist_df, labels=["file_path"])
