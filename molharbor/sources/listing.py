"""List a feed's files in parallel to build the listing table that all work lists derive from.

Spark's built-in file listing is unsuitable: it cannot access an FTP server, and it omits zero-byte
files, even though an empty manifest signals that nothing should be loaded for that day.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molharbor.functions.paths import DAILY_ROOT, MANIFEST_NAME
from molharbor.operators.sizing import SizedDataFrame, checkpoint_and_measure
from molharbor.session import register_pickle_by_value
from molharbor.sources.locations import (
    Entry,
    FolderTree,
    FtpTree,
    Location,
    is_inside_tree,
)
from molharbor.sources.tables import SCHEMAS
from molharbor.storage import make_output_path, written_to

# Maximum number of discovered subfolders a task lists. The rest are redistributed in the next pass.
FOLDERS_PER_TASK = 200

_FILES_PER_BATCH = 10_000
_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "manifest_text": pa.string(),
        "folder": pa.string(),
    }
)

register_pickle_by_value(__name__)


def list_feed(
    spark: SparkSession, location: Location, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List the files under ``folders``, plus any other files that their manifests reference.

    Missing folders are ignored. The tree is traversed breadth-first, in passes of increasing
    parallelism. The result is materialized so that every step of a load sees the same snapshot,
    even while new files arrive.
    """
    folders = list(folders)

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = deque(
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        with location.connect() as tree:
            for _ in range(len(queue) + FOLDERS_PER_TASK):
                entries = tree.entries(queue.popleft()) if queue else []
                queue.extend(entry.path for entry in entries if entry.is_folder)
                files = [entry for entry in entries if not entry.is_folder]
                for start in range(0, len(files), _FILES_PER_BATCH):
                    metadata = _iter_file_metadata(
                        tree, files[start : start + _FILES_PER_BATCH], folders
                    )
                    yield pa.RecordBatch.from_pylist(list(metadata), _ARROW_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"folder": folder} for folder in queue], _ARROW_SCHEMA
        )

    # Connect on the driver first, so a login failure raises directly instead of failing a job.
    with location.connect():
        task_limit = location.task_limit(spark.sparkContext.defaultParallelism)
    indices = spark.range(
        len(folders), numPartitions=max(1, min(len(folders), task_limit))
    )
    unvisited = indices.select(
        F.get(F.lit([*folders, ""]), indices.id.cast("int")).alias("folder")
    )
    pass_results: list[SizedDataFrame] = []
    while True:
        observation = Observation()
        listing = unvisited.mapInArrow(
            walk_folders, f"{SCHEMAS['feed_files']}, folder string"
        )
        pass_results.append(
            checkpoint_and_measure(
                listing.observe(observation, F.count("folder").alias("folders"))
            )
        )
        if not (num_partitions := min(observation.get["folders"], task_limit)):
            break
        unvisited = (
            pass_results[-1]
            .rows.select("folder")
            .dropna()
            .repartition(num_partitions, "folder")
        )

    dfs, row_counts, byte_counts = zip(*pass_results)
    files = reduce(DataFrame.union, dfs).where(F.col("folder").isNull()).drop("folder")
    if SizedDataFrame(files, sum(row_counts), sum(byte_counts)).fits_broadcast:
        return files.coalesce(1).distinct()
    # Spark underestimates plans derived from a small range. Write to files for accurate size stats.
    return written_to(make_output_path(spark, "listing"), files.distinct())


def _iter_file_metadata(
    tree: FolderTree | FtpTree, files: list[Entry], folders: list[str]
) -> Iterator[dict]:
    listed_prefixes = tuple(f"{folder}/" if folder else "" for folder in folders)
    for file in files:
        manifest_text = None
        if file.path.endswith(f"/{MANIFEST_NAME}"):
            content = bytearray()
            tree.download(file.path, content.extend)
            manifest_text = content.decode(errors="replace")
            for line in manifest_text.split("\n"):
                referenced_path = DAILY_ROOT + line.removesuffix("\r")
                if referenced_path.startswith(listed_prefixes) or not is_inside_tree(
                    referenced_path
                ):
                    continue
                if entry := tree.find_file(referenced_path):
                    yield {"file_path": referenced_path, "landed_at": entry.modified}
        yield {
            "file_path": file.path,
            "landed_at": file.modified,
            "manifest_text": manifest_text,
        }
