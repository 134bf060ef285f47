"""The pipeline shared by all loads: read, quarantine, deduplicate, publish, record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.errors import StrictLoadError
from molharbor.operators import worklist
from molharbor.operators.merge import (
    MergePolicy,
    select_work_items,
    filter_listed_work_items,
    deduplicate_by_policy,
)
from molharbor.operators.sizing import SizedDataFrame
from molharbor.sinks.journal import ABSENT, Journal, LoadReport
from molharbor.sinks.stores import Store
from molharbor.sources.feeds import Feed


@dataclass(frozen=True)
class Loader:
    """Loads a feed into a store according to a merge policy.

    By default, rejected lines are quarantined and missing manifest paths are reported. With
    ``strict``, they raise ``StrictLoadError`` instead. In both modes the store is updated
    atomically, after all input has been read. ``last_file_only`` enables the legacy behavior of
    reading only the last file per day and directory.
    """

    feed: Feed
    store: Store
    journal: Journal
    policy: MergePolicy = MergePolicy.REPLACE
    strict: bool = False
    last_file_only: bool = False

    def __post_init__(self) -> None:
        MergePolicy(self.policy)

    def listing(self, folders: Sequence[str]) -> DataFrame:
        """Ensure the store exists before any work starts, then list the feed."""
        self.store.create_if_absent(self.policy)
        return self.feed.listing(folders)

    def day_files(self, listing: DataFrame) -> DataFrame:
        """Return the files to read for each day in a listing."""
        files = worklist.day_files(listing)
        if self.last_file_only:
            files = worklist.mark_last_per_directory(files).where(
                "is_last OR NOT listed"
            )
        return files

    def load(
        self, job_name: str, work_list: DataFrame, labels: Sequence[str] = ()
    ) -> LoadReport:
        """Load a work list. ``labels`` names the work list columns to store with each row."""
        work_items = select_work_items(work_list, self.policy, labels)
        with self.intake(job_name, work_items) as (rows, report):
            batch = deduplicate_by_policy(rows, self.policy, labels)
            return self.journal.record(self.publish(batch, report))

    @contextmanager
    def intake(
        self,
        job_name: str,
        work_items: SizedDataFrame,
        extra_rejects: DataFrame | None = None,
    ) -> Iterator[tuple[DataFrame, LoadReport]]:
        """Read the work items' files; yield rows tagged with load order and a partial report."""
        missing_files = work_items.rows.where("NOT listed").select(
            "file_path", F.lit(ABSENT).alias("reason")
        )
        with self.feed.open(filter_listed_work_items(work_items)) as content:
            rejects = content.rejects.unionByName(
                missing_files, allowMissingColumns=True
            )
            if extra_rejects is not None:
                rejects = rejects.unionByName(extra_rejects)
            if self.strict:
                raise_on_rejects(job_name, rejects)
            yield content.rows, self.journal.begin(job_name, content.files, rejects)

    def publish(self, batch: DataFrame, report: LoadReport) -> LoadReport:
        """Merge a deduplicated batch into the store and return the report with the merge counts."""
        counts = self.store.merge(batch, self.policy)
        return replace(
            report,
            outcome="loaded" if counts.compounds else "empty",
            new_compounds=counts.final_count - counts.count_before,
            **counts._asdict(),
        )


def raise_on_rejects(job_name: str, rejects: DataFrame) -> None:
    """Raise ``StrictLoadError`` if anything was rejected."""
    examples = [
        f"{path}{f':{line_no}' if line_no is not None else ''} ({reason})"
        for path, line_no, reason in rejects.select(
            "file_path", "line_no", "reason"
        ).take(5)
    ]
    if examples:
        raise StrictLoadError(
            f"The strict load of {job_name} stopped at {', '.join(examples)}."
        )
