"""Shared storage utilities: scratch folders, checkpoints and atomic writes of small records.

All I/O goes through the cluster's Hadoop file system, so paths resolve the same way as they do in
``spark.read``.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from molharbor.errors import MolharborError, WriteConflictError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, which survives executor loss.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise MolharborError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that executors share."
            )
        folder = tempfile.mkdtemp(prefix="molharbor-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written_to(
    path: str, rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def make_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no caller-specified location."""
    return qualified(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = make_output_path(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's file readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class RecordLog:
    """An append-only log of sequentially numbered JSON records, each written atomically.

    The log assumes a single writer at a time. Writing to an existing sequence number fails
    instead of overwriting the record.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system, _ = _resolve_hadoop_path(spark, folder)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty.

        Sequence numbers are contiguous, so a binary search avoids listing a long history.
        """
        low, high = 0, 1
        while self.has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return low

    def has(self, seq_no: int) -> bool:
        return self._file_system.exists(self._record_path(seq_no))

    def read(self, seq_no: int) -> dict[str, Any]:
        stream = self._file_system.open(self._record_path(seq_no))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, seq_no: int, record: dict[str, Any]) -> None:
        """Write a record to a hidden temporary file, then commit it with a rename."""
        temp_path = self._path_class(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record, default=str).encode() + b"\n")
        finally:
            stream.close()
        if self.has(seq_no) or not self._file_system.rename(
            temp_path, self._record_path(seq_no)
        ):
            self._file_system.delete(temp_path, False)
            raise WriteConflictError(
                f"Record {seq_no} of {self.folder} is already taken."
            )

    def append(self, record: dict[str, Any]) -> None:
        self.write(self.last_number() + 1, record)

    def _record_path(self, seq_no: int) -> Any:
        return self._path_class(f"{self.folder}/{seq_no:010d}.json")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
