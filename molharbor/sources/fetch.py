"""Copy the publisher's files to shared storage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from molharbor.session import register_pickle_by_value
from molharbor.sources.locations import FolderTree, FtpTree, Location
from molharbor.storage import checkpoint, qualified

_SCHEMA = "file_path string, fetch_status string, byte_total bigint, sha256 string"
_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "fetch_status": pa.string(),
        "byte_total": pa.int64(),
        "sha256": pa.string(),
    }
)

register_pickle_by_value(__name__)


def fetch_files(files: DataFrame, source: Location, landing_dir: str) -> DataFrame:
    """Eagerly copy each ``file_path`` from ``source`` to the same path under ``landing_dir``.

    Returns one row per file: ``fetch_status`` 'fetched' with the size and SHA-256 of the landed
    copy, or 'missing' if the source no longer has it. Files are streamed and renamed to their final
    path only when complete. An existing copy is downloaded again only if the source size has
    changed, so interrupted runs and failed tasks are safe to retry.
    """
    spark = files.sparkSession
    landing_dir = qualified(spark, landing_dir)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = FolderTree(landing_dir)
        with source.connect() as conn:
            for batch in batches:
                results = [
                    _fetch_file(conn, target, path)
                    for path in batch["file_path"].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, _ARROW_SCHEMA)

    num_partitions = source.task_limit(spark.sparkContext.defaultParallelism)
    paths = (
        files.select("file_path").repartition(num_partitions, "file_path").distinct()
    )
    return checkpoint(paths.mapInArrow(copy_files, _SCHEMA))


def _fetch_file(source: FolderTree | FtpTree, target: FolderTree, path: str) -> dict:
    digest = hashlib.sha256()
    target_size = target.size(path)
    source_size = source.size(path)
    if target_size is not None and source_size in (target_size, None):
        target.download(path, digest.update)
    elif source_size is not None:
        with target.create(path) as write:

            def write_and_hash(block: bytes) -> None:
                write(block)
                digest.update(block)

            source.download(path, write_and_hash)
    else:
        return {"file_path": path, "fetch_status": "missing"}
    return {
        "file_path": path,
        "fetch_status": "fetched",
        "byte_total": target.size(path),
        "sha256": digest.hexdigest(),
    }
