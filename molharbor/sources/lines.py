"""Read lines from selected gzip files, preserving each line's source file and order.

Both readers explode ``files``, which has ``file_path`` and ``byte_total``, into one row per line,
including the header. ``line_no`` is consecutive within a file, and ``line_text`` excludes the line
terminator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.operators.sizing import SizedDataFrame
from molharbor.session import default_settings
from molharbor.sources.gzip_files import unpack_records
from molharbor.storage import escape_glob

# Gzip is not splittable, so one task decompresses each file. If a file exceeds both this size and
# one core's share of the input, its lines are repartitioned across all cores before parsing.
LARGE_FILE_BYTES = 1 << 20

# The text source needs all paths in one list. Each scan covers about this many bytes of file
# metadata, which bounds both that list and the broadcast that joins the metadata onto each line.
GROUP_BYTES = 32 << 20

# Spark's reader infers the codec from the extension, skips names that start with '.' or '_', and
# percent-encodes paths. This pattern matches paths that are safe from all three behaviours.
_PLAIN_PATH = r"\A(?:[A-Za-z0-9][A-Za-z0-9_.-]*/)*+[A-Za-z0-9][A-Za-z0-9_.-]*\.gz\z"

# By default, Spark launches one task per path just for file listing.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def is_spark_readable() -> Column:
    """Return whether Spark's text source can read a file: a safe path and no zero padding."""
    return F.col("file_path").rlike(_PLAIN_PATH) & ~F.col("padded")


def scan_lines(files: SizedDataFrame, root: str) -> Iterator[DataFrame]:
    """Scan Spark-readable files with the text source, yielding one DataFrame per bounded group."""
    spark = files.rows.sparkSession
    num_groups = math.ceil(files.byte_total / GROUP_BYTES)
    for group_id in range(num_groups):
        group = files.rows.where(
            F.pmod(F.xxhash64("file_path"), F.lit(num_groups)) == group_id
        )
        sizes = dict(sorted(group.select("file_path", "byte_total").collect()))
        threshold = _get_large_file_threshold(spark, sum(sizes.values()))
        small_paths = [path for path, size in sizes.items() if size <= threshold]
        large_paths = [path for path, size in sizes.items() if size > threshold]
        scans = [_scan(spark, root, small_paths)] if small_paths else []
        if large_paths:
            scans.append(_repartition_lines(_scan(spark, root, large_paths)))
        if scans:
            lines = _decode_lines(reduce(DataFrame.union, scans))
            yield lines.join(F.broadcast(group), "file_path", "left")


def stream_records(files: DataFrame, root: str) -> DataFrame:
    """Read files by opening them directly on executors, bypassing Spark's text source.

    Each row is a complete record, including any newlines in quoted fields, and the header has
    ``line_no`` 1. A corrupt file ends with a row whose ``line_no`` is null.
    """
    stats = (
        files.agg(F.count("*"), F.sum("byte_total"), F.max("byte_total"))
        .fillna(0)
        .first()
    )
    file_count, total_bytes, max_file_bytes = stats
    threshold = _get_large_file_threshold(files.sparkSession, total_bytes)
    is_large = F.col("byte_total") > threshold
    records = unpack_records(files.where(~is_large), root, file_count, total_bytes)
    if max_file_bytes <= threshold:
        return records
    large_file_records = unpack_records(
        files.where(is_large), root, file_count, total_bytes
    )
    return records.unionByName(_repartition_lines(large_file_records))


def _scan(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Read lines along with their file path relative to ``root``.

    Row IDs are assigned directly on the scan. Gzip files are never split, so the IDs are
    consecutive within a file and deterministic across task retries.
    """
    with default_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        lines = spark.read.text(
            [escape_glob(f"{root}/{path}") for path in paths], lineSep="\n"
        )
    file_uri = F.col("_metadata.file_path")
    root_length = F.length(F.substring_index(file_uri, "/", root.count("/") + 1))
    return lines.select(
        F.substr(file_uri, root_length + 2).alias("file_path"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _get_large_file_threshold(spark: SparkSession, total_bytes: int) -> float:
    return max(LARGE_FILE_BYTES, total_bytes / spark.sparkContext.defaultParallelism)


def _repartition_lines(lines: DataFrame) -> DataFrame:
    return lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "line_no"
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Strip the CR of CRLF line endings and fail on invalid UTF-8."""
    text = F.col("line_text")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("line_text", F.validate_utf8(stripped))
