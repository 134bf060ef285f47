"""The load journal, which tracks run history, quarantined records and pending work."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molharbor.storage import RecordLog, exists, escape_glob, qualified

ABSENT = "absent"

_DETAIL_SCHEMA = (
    "file_path string, line_no bigint, reason string, line_text string, run_id string"
)
_REPORT_SCHEMA = (
    "report_no bigint, recorded_at timestamp, job string, outcome string, run_id string, "
    "files bigint, absent_files bigint, bad_files bigint, rejected_rows bigint, "
    "compounds bigint, new_compounds bigint, count_before bigint, final_count bigint"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary metrics for one load. ``outcome`` is 'loaded', 'empty' or 'refused'."""

    job: str
    outcome: str = "empty"
    run_id: str | None = None
    files: int = 0
    absent_files: int = 0
    bad_files: int = 0
    rejected_rows: int = 0
    compounds: int = 0
    new_compounds: int = 0
    count_before: int | None = None
    final_count: int | None = None


class Journal:
    """A journal stored at ``path`` and shared by all loads into the same store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualified(spark, path)
        self._reports = RecordLog(spark, f"{self.path}/reports")
        self._backlog = RecordLog(spark, f"{self.path}/backlog")
        self._unfinished = RecordLog(spark, f"{self.path}/unfinished")

    def begin(self, job: str, files: DataFrame, rejects: DataFrame) -> LoadReport:
        """Deduplicate, save and count a run's input file paths and rejected records.

        They are not visible until the run's report is recorded, so retrying a failed run does not
        create duplicate quarantine entries.
        """
        run_id = f"run-{uuid.uuid4().hex}"
        reason = F.col("reason")
        is_line = F.col("line_no").isNotNull()
        observation = Observation()
        rejects.unionByName(files, allowMissingColumns=True).distinct().observe(
            observation,
            F.count_if(reason.isNull()).alias("files"),
            F.count_if(reason == ABSENT).alias("absent_files"),
            F.count_if((reason != ABSENT) & ~is_line).alias("bad_files"),
            F.count_if(is_line).alias("rejected_rows"),
        ).write.parquet(f"{self.path}/details/run_id={run_id}")
        return LoadReport(job, run_id=run_id, **observation.get)

    def record(self, report: LoadReport) -> LoadReport:
        """Append a report to the journal and log it."""
        number = self._reports.last_number() + 1
        metadata = {
            "report_no": number,
            "recorded_at": datetime.now(timezone.utc).isoformat(),
        }
        self._reports.write(number, {**metadata, **asdict(report)})
        logger.info("%s", report)
        return report

    def reports(self) -> DataFrame:
        """Return all recorded reports, including ``report_no`` and ``recorded_at``."""
        return self._read("json", self._reports.folder, _REPORT_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """Return the ``run_id`` and ``file_path`` of every file read by a recorded run."""
        return (
            self._details()
            .where(F.col("reason").isNull())
            .select("run_id", "file_path")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantine entries of recorded runs, each with a rejection ``reason``.

        Rows with a ``line_no`` are rejected lines. The rest are rejected files, or files that are
        listed in a manifest but missing ('absent').
        """
        return self._details().where(F.col("reason").isNotNull())

    def backlog(self) -> list[date]:
        """Return the days that earlier runs found missing, in the order they were queued."""
        return _read_latest_days(self._backlog)

    def save_backlog(self, days: Iterable[date]) -> None:
        """Replace the backlog, keeping only the first occurrence of each day."""
        self._backlog.append({"days": list(dict.fromkeys(days))})

    def unfinished_days(self) -> list[date]:
        """Return the days of scheduled runs that started but did not succeed, latest first."""
        return _read_latest_days(self._unfinished)

    def save_unfinished_days(self, days: Iterable[date]) -> None:
        self._unfinished.append({"days": list(dict.fromkeys(days))})

    def finished_directories(self, backfill: str) -> list[str]:
        """Return the archive directories already published by the given backfill."""
        log = self._progress(backfill)
        number = log.last_number()
        return log.read(number)["directories"] if number else []

    def save_finished_directories(
        self, backfill: str, directories: Iterable[str]
    ) -> None:
        self._progress(backfill).append({"directories": list(directories)})

    def _progress(self, backfill: str) -> RecordLog:
        return RecordLog(
            self.spark, f"{self.path}/backfills/name={quote(backfill, safe='')}"
        )

    def _details(self) -> DataFrame:
        details = self._read("parquet", f"{self.path}/details", _DETAIL_SCHEMA)
        return details.join(self.reports(), "run_id", "left_semi")

    def _read(self, file_type: str, folder: str, schema: str) -> DataFrame:
        if not exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(escape_glob(folder), file_type, schema)


def _read_latest_days(log: RecordLog) -> list[date]:
    number = log.last_number()
    return list(map(date.fromisoformat, log.read(number)["days"])) if number else []
