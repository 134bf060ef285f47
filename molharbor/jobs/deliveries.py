"""Load or parse a folder of ad hoc file deliveries that have no schedule or manifests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.jobs.loader import Loader, raise_on_rejects
from molharbor.operators.dedup import keep_first
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.schema import KEY, STRUCTURE_COLUMNS
from molharbor.sinks.journal import Journal, LoadReport
from molharbor.sinks.table import VersionedTable
from molharbor.sources.feeds import FileFeed


def load_deliveries(
    loader: Loader, expected_files: DataFrame | None = None
) -> LoadReport:
    """Load all feed files as one batch, keeping the first record per key by path and line number.

    Give the loader a ``FileFeed`` with ``skip_bad_files=True`` to quarantine corrupt files and
    continue. ``expected_files`` lists additional ``file_path`` values that should exist, such as
    the result of a fetch, so that any missing ones are reported.
    """
    files = loader.listing([""]).select("file_path")
    if expected_files is not None:
        files = files.unionByName(expected_files.select("file_path"))
    work_items = checkpoint_and_measure(
        files.distinct().withColumn("listed", F.lit(True))
    )
    with loader.intake("deliveries", work_items) as (rows, report):
        batch = keep_first(rows, [KEY], ["file_path", "line_no"], STRUCTURE_COLUMNS)
        return loader.journal.record(loader.publish(batch, report))


def parse_deliveries(
    feed: FileFeed, output_table: VersionedTable, journal: Journal, strict: bool = False
) -> LoadReport:
    """Publish the valid records of all files, including duplicates, without merging.

    Each row has its ``file_path``, a 1-based ``record_no`` that excludes the header, and the
    structure columns. Rejected records and empty lines count toward the numbering. Bad files and
    records go to the journal's quarantine, or raise ``StrictLoadError`` if ``strict`` is set.
    """
    feed = replace(feed, skip_bad_files=True)
    job_name = "parsed deliveries"
    with feed.open(
        checkpoint_and_measure(feed.listing().select("file_path"))
    ) as content:
        if strict:
            raise_on_rejects(job_name, content.rejects)
        report = journal.begin(job_name, content.files, content.rejects)
        record_no = (F.col("line_no") - 1).alias("record_no")
        version = output_table.publish(
            content.rows.select("file_path", record_no, *STRUCTURE_COLUMNS)
        )
    outcome = "loaded" if version.row_total else "empty"
    return journal.record(
        replace(report, outcome=outcome, final_count=version.row_total)
    )
