"""Feed sources: files on shared storage, a remote server, or pre-parsed tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molharbor.errors import UnreadableFeedError
from molharbor.operators import parsing, screening
from molharbor.operators.joins import lookup_join
from molharbor.operators.merge import join_work_items
from molharbor.operators.sizing import SizedDataFrame, checkpoint_and_measure
from molharbor.schema import DEFAULT_FORMAT, TEXT_COLUMNS, FileFormat
from molharbor.session import default_settings
from molharbor.sources.fetch import fetch_files
from molharbor.sources.gzip_files import VALID_STATUSES, read_headers
from molharbor.sources.lines import is_spark_readable, scan_lines, stream_records
from molharbor.sources.listing import list_feed
from molharbor.sources.locations import Location
from molharbor.storage import exists, qualified, scratch_folder, written_to

# Error classes that Spark's text source raises for corrupt files.
_CORRUPT_FILE_ERRORS = ("FAILED_READ_FILE", "INVALID_UTF8_STRING")
_UNREADABLE = "unreadable"

# Structure strings rarely repeat within a file, so Parquet dictionary encoding only adds overhead.
_STAGING_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false" for column in TEXT_COLUMNS
}

# Spark assigns files to partitions by size on disk. Its defaults are tuned for uncompressed data
# and would pack the largest gzip files into the same partition.
_COMPRESSED_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class FeedContent(NamedTuple):
    """The result of reading feed files. A file's content appears once per work item."""

    files: DataFrame
    """The ``file_path`` of each file that was read."""

    rows: DataFrame
    """The valid rows, with a ``line_no`` for ordering and the columns of their work item."""

    rejects: DataFrame
    """Rejected lines and files, in the quarantine table's schema."""


class Feed(Protocol):
    """A source of daily drops and archives."""

    def listing(self, folders: Sequence[str]) -> DataFrame:
        """List at least the files under ``folders`` and those referenced by their manifests."""

    def open(self, files: SizedDataFrame) -> AbstractContextManager[FeedContent]:
        """Read only the files given by ``file_path``. The result is valid inside the context.

        Each row of ``files`` is one work item for a file. Its other columns are propagated to the
        file's lines, which avoids joining all lines on the path.
        """


@dataclass(frozen=True)
class FileFeed:
    """A feed of gzip TSV files in a directory on shared storage.

    A file that is missing, is corrupt or lacks a required column raises ``UnreadableFeedError``.
    With ``skip_bad_files``, the entire file is rejected instead.

    Spark's text source reads the files, regardless of their number. A fallback reader handles only
    those it does not support: files with unusual names, zero padding or quoted newlines. With
    ``skip_bad_files``, all files use the fallback, as the text source cannot tell which one failed.
    """

    spark: SparkSession
    root: str
    file_format: FileFormat = DEFAULT_FORMAT
    skip_bad_files: bool = False

    def listing(self, folders: Sequence[str] = ("",)) -> DataFrame:
        if not exists(self.spark, self.root):
            raise UnreadableFeedError(f"There is no feed at {self.root}.")
        return list_feed(
            self.spark, Location(qualified(self.spark, self.root)), folders
        )

    @contextmanager
    def open(self, files: SizedDataFrame) -> Iterator[FeedContent]:
        root = qualified(self.spark, self.root)
        is_valid = F.col("file_status").isin(*VALID_STATUSES)
        use_text_source = (
            is_valid & is_spark_readable() & F.lit(not self.skip_bad_files)
        )
        observation = Observation()
        counts = F.count_if(~is_valid).alias("bad"), F.count_if(
            is_valid & ~use_text_source
        ).alias("odd")
        headers = checkpoint_and_measure(
            read_headers(files, root, self.file_format).observe(observation, *counts)
        )
        bad_files = headers.rows.where(~is_valid).selectExpr(
            "file_path", "file_status AS reason"
        )
        if observation.get["bad"]:
            self._refuse_unless_skipped(bad_files)

        with scratch_folder(self.spark, "parsed") as folder:
            staging = _Staging(folder, self.file_format, files.rows.columns)
            for lines in scan_lines(headers.where(use_text_source), root):
                staging.add(lines)
            multiline_paths = staging.withdraw(parsing.TORN_RECORD)
            if observation.get["odd"] or multiline_paths or not staging.parts:
                fallback_files = headers.rows.where(is_valid & ~use_text_source)
                retry_files = [
                    lookup_join(headers.rows, paths, "file_path")
                    for paths in multiline_paths
                ]
                staging.add(
                    stream_records(
                        reduce(DataFrame.unionByName, retry_files, fallback_files), root
                    )
                )

            valid_files = headers.rows.where(is_valid).select("file_path")
            for paths in staging.withdraw(_UNREADABLE):
                bad_files = bad_files.union(
                    paths.rows.withColumn("reason", F.lit(_UNREADABLE))
                )
                self._refuse_unless_skipped(bad_files)
                valid_files = lookup_join(valid_files, paths, "file_path", "left_anti")
            parsed = staging.lines()
            rejects = _renumber_from_header(parsing.get_rejected_lines(parsed), headers)
            rejects = rejects.unionByName(bad_files, allowMissingColumns=True)
            yield FeedContent(valid_files, parsing.get_valid_rows(parsed), rejects)

    def _refuse_unless_skipped(self, bad_files: DataFrame) -> None:
        if not self.skip_bad_files:
            examples = ", ".join(
                f"{path} ({reason})" for path, reason in bad_files.take(5)
            )
            raise UnreadableFeedError(f"Cannot load {examples}.")


@dataclass(frozen=True)
class RemoteFeed:
    """A feed on the publisher's server. Only the selected files are downloaded to ``landing``."""

    source: Location
    landing: FileFeed

    def listing(self, folders: Sequence[str] = ("",)) -> DataFrame:
        return list_feed(self.landing.spark, self.source, folders)

    def open(self, files: SizedDataFrame) -> AbstractContextManager[FeedContent]:
        fetch_files(files.rows, self.source, self.landing.root)
        return self.landing.open(files)


@dataclass(frozen=True)
class TableFeed:
    """A feed that is already parsed into a file listing and a table of typed rows."""

    files: DataFrame
    rows: DataFrame

    def listing(self, folders: Sequence[str] = ("",)) -> DataFrame:
        return self.files

    @contextmanager
    def open(self, files: SizedDataFrame) -> Iterator[FeedContent]:
        paths = files.rows.select("file_path")
        with scratch_folder(paths.sparkSession, "placed") as folder:
            rows = written_to(
                f"{folder}/rows", join_work_items(self.rows, files), _STAGING_OPTIONS
            )
            yield FeedContent(
                paths,
                screening.filter_accepted_rows(rows),
                screening.rejected_rows(rows),
            )


class _Staging:
    """Lines parsed once and staged as Parquet, for parallel, column-pruned reads downstream."""

    def __init__(
        self, folder: str, file_format: FileFormat, extra_columns: Sequence[str]
    ) -> None:
        self._folder = folder
        self._file_format = file_format
        self._carried = [name for name in extra_columns if name != "file_path"]
        self.parts: list[tuple[DataFrame, dict[str, int]]] = []

    def add(self, lines: DataFrame) -> None:
        parsed = parsing.parse_lines_by_position(
            lines, self._file_format, self._carried
        )
        reason = F.col("reason")
        observation = Observation()
        parsed = parsed.withColumn(
            "line_text", F.when(reason.isNotNull(), F.col("line_text"))
        )
        counts = [
            F.count_if(reason == code).alias(code)
            for code in (parsing.TORN_RECORD, _UNREADABLE)
        ]
        path = f"{self._folder}/{len(self.parts)}"
        try:
            with default_settings(lines.sparkSession, _COMPRESSED_FILE_SETTINGS):
                parsed = written_to(
                    path, parsed.observe(observation, *counts), _STAGING_OPTIONS
                )
        except (Py4JJavaError, PySparkException) as error:
            for line in str(error).splitlines():
                if any(error_class in line for error_class in _CORRUPT_FILE_ERRORS):
                    raise UnreadableFeedError(
                        f"A file is damaged: {line.strip()}"
                    ) from error
            raise
        self.parts.append((parsed, observation.get))

    def withdraw(self, reason: str) -> list[SizedDataFrame]:
        """Drop all lines of files with a line rejected for ``reason``, and return their paths."""
        dropped_paths = []
        for index, (parsed, counts) in enumerate(self.parts):
            if counts[reason]:
                paths = (
                    parsed.where(F.col("reason") == reason)
                    .select("file_path")
                    .distinct()
                )
                dropped_paths.append(paths := checkpoint_and_measure(paths))
                self.parts[index] = (
                    lookup_join(parsed, paths, "file_path", "left_anti"),
                    counts,
                )
        return dropped_paths

    def lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (parsed for parsed, _ in self.parts))


def _renumber_from_header(rejected: DataFrame, files: SizedDataFrame) -> DataFrame:
    """Renumber lines so each file's header is line 1, and drop the header (always rejected)."""
    headers = rejected.groupBy("file_path").agg(F.min("line_no").alias("header_no"))
    return (
        lookup_join(rejected, files.narrowed(headers), "file_path")
        .withColumn("line_no", F.col("line_no") - F.col("header_no") + 1)
        .where(F.col("line_no") > 1)
        .drop("header_no")
    )
