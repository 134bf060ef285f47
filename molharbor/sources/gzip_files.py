"""Validate gzip files individually, so a corrupt file is reported instead of failing the job.

Spark's readers either abort on a corrupt file or return partial data. They also cannot read only
the header, and they reject trailing zero padding. This module handles those cases on executors,
streaming each file block by block so that no file has to fit in memory.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from molharbor.operators.parsing import resolve_column_positions
from molharbor.operators.sizing import SizedDataFrame
from molharbor.schema import DEFAULT_FORMAT, FileFormat
from molharbor.session import register_pickle_by_value
from molharbor.sources.locations import BLOCK_BYTES, FolderTree
from molharbor.sources.records import join_records

VALID_STATUSES = ("ok", "header_only")

# Target compressed bytes per task. A single large file can exceed this.
TASK_BYTES = 32 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MEMBER_START = re.compile(b"\x1f\x8b\x08")
_HEADER_BLOCK_BYTES = 1 << 13
_HEADERS_PER_TASK = 256
_FILES_PER_STRIPE = 100_000
_BATCH_ROWS = 5000
_FILE_CHECK_SCHEMA = "file_path string, byte_total bigint, header string, line_total bigint, padded boolean"
_FILE_CHECK_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "byte_total": pa.int64(),
        "header": pa.string(),
        "line_total": pa.int64(),
        "padded": pa.bool_(),
    }
)

register_pickle_by_value(__name__)


def verify_contents(
    files: DataFrame, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Validate the gzip files in a DataFrame of ``file_path`` and ``file_bytes``.

    ``file_status`` is the first match among 'missing', 'unreadable' (not a complete gzip of UTF-8
    text), 'bad_header', 'header_only' and 'ok'. ``line_total`` counts the non-empty lines after
    the header. The result also includes the header's column positions for parsing.
    """

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                results.append({"file_path": path})
                if content.is_valid:
                    compressed = content.as_buffer()
                    offsets = range(0, len(compressed), BLOCK_BYTES)
                    blocks = (
                        compressed[offset : offset + BLOCK_BYTES] for offset in offsets
                    )
                    results[-1].update(
                        _scan_full_file(blocks), byte_total=len(compressed)
                    )
            yield pa.RecordBatch.from_pylist(results, _FILE_CHECK_ARROW_SCHEMA)

    results = files.select("file_path", "file_bytes").mapInArrow(
        validate_batches, _FILE_CHECK_SCHEMA
    )
    return _with_status(results, file_format)


def read_headers(
    files: SizedDataFrame, root: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add the validation columns of :func:`verify_contents` for each ``file_path`` under ``root``.

    Only the start and end of each file are read, so corruption after the header is not detected.
    ``padded`` is true if the gzip data appears to have trailing zero padding.
    """

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FolderTree(root)
        for batch in batches:
            results = []
            for path in batch["file_path"].to_pylist():
                results.append(
                    {"file_path": path, "byte_total": (size := tree.size(path))}
                )
                if size:
                    results[-1].update(
                        _read_header(tree.blocks(path, _HEADER_BLOCK_BYTES))
                    )
                    results[-1].update(padded=_is_padded(tree, path, size))
            result_batch = pa.RecordBatch.from_pylist(results, _FILE_CHECK_ARROW_SCHEMA)
            for name in batch.drop_columns("file_path").column_names:
                result_batch = result_batch.append_column(name, batch[name])
            yield result_batch

    df = files.rows
    if files.row_total > _HEADERS_PER_TASK:
        df = df.repartition(math.ceil(files.row_total / _HEADERS_PER_TASK), "file_path")
    schema = StructType(
        [*StructType.fromDDL(_FILE_CHECK_SCHEMA), *df.drop("file_path").schema]
    )
    return _with_status(
        df.mapInArrow(validate_batches, schema.toNullable()), file_format
    )


def unpack_records(
    files: DataFrame, root: str, file_count: int, total_bytes: int
) -> DataFrame:
    """Explode ``files`` into one row per record, adding ``line_no`` and ``line_text``.

    A corrupt file ends with a row in which both are null. ``file_count`` and ``total_bytes`` are
    used to size the partitions.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FolderTree(root)
        for batch in batches:
            for index, path in enumerate(batch["file_path"].to_pylist()):
                for line_numbers, records in _iter_numbered_records(tree.blocks(path)):
                    yield (
                        batch.take(np.full(len(records), index))
                        .append_column("line_no", pa.array(line_numbers, pa.int64()))
                        .append_column("line_text", pa.array(records, pa.string()))
                    )

    line_columns = {
        "line_no": F.lit(None).cast("long"),
        "line_text": F.lit(None).cast("string"),
    }
    schema = files.withColumns(line_columns).schema
    partitioned = partition_by_size(files, file_count, total_bytes)
    return partitioned.mapInArrow(
        lambda batches: _coalesce_batches(read_records(batches)), schema
    )


def partition_by_size(files: DataFrame, file_count: int, total_bytes: int) -> DataFrame:
    """Repartition files by size, targeting ``TASK_BYTES`` each and at least one partition per core.

    Files are hashed into stripes to bound the window size, and each stripe is split into
    partitions by cumulative ``byte_total``.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(total_bytes / TASK_BYTES))
    num_stripes = max(1, math.ceil(file_count / _FILES_PER_STRIPE))
    stripe = F.pmod(F.xxhash64("file_path"), F.lit(num_stripes))
    running_bytes = F.sum("byte_total").over(
        Window.partitionBy(stripe).orderBy("byte_total", "file_path")
    )
    bucket = (
        F.floor(
            (running_bytes - F.col("byte_total")) / max(1, total_bytes / num_partitions)
        )
        * num_stripes
        + stripe
    )
    partitioned = files.withColumn(
        "_task", (bucket % num_partitions).cast("int")
    ).repartitionById(num_partitions, "_task")
    return partitioned.drop("_task")


def _iter_numbered_records(
    compressed_blocks: Iterable[bytes],
) -> Iterator[tuple[Iterable, list]]:
    next_line_no = 1
    try:
        for records in join_records(_split_lines(_decompress(compressed_blocks))):
            yield np.arange(next_line_no, next_line_no + len(records)), records
            next_line_no += len(records)
    except (zlib.error, UnicodeError):
        yield [None], [None]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce the per-batch overhead of transfers to the JVM."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _with_status(results: DataFrame, file_format: FileFormat) -> DataFrame:
    status = (
        F.when(F.col("byte_total").isNull(), "missing")
        .when(~F.col("_readable"), "unreadable")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("line_total") == 0, "header_only")
        .otherwise("ok")
    )
    resolved = resolve_column_positions(
        results.withColumn("_readable", F.col("header").isNotNull()), file_format
    )
    return resolved.withColumn("file_status", status).drop("_readable")


def _is_padded(tree: FolderTree, path: str, size: int) -> bool:
    """Detect trailing zero padding from the last four bytes of a file (the gzip ISIZE field).

    ISIZE is the uncompressed size of the last member, and each padding byte divides the value read
    by 256. A value too small for the file therefore indicates padding, unless a member of that
    size really does end there.
    """
    isize = int.from_bytes(tree.tail(path, 4), "little")
    if not 0 < isize < min(size, 1 << 24):
        return isize == 0
    tail = memoryview(tree.tail(path, min(size, isize + _HEADER_BLOCK_BYTES)))
    for offset in reversed([match.start() for match in _MEMBER_START.finditer(tail)]):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        with suppress(zlib.error):
            decompressor.decompress(tail[offset:], isize + 1)
        if decompressor.eof:
            return bool(decompressor.unused_data)
    return True


def _decompress(compressed_blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield decompressed blocks from all gzip members, skipping any zero padding after them.

    Raises ``zlib.error`` if a member is truncated or corrupt.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for block in compressed_blocks:
        while len(block):
            if decompressor.eof:
                if not (block := bytes(block).lstrip(b"\0")):
                    break
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(block, 4 * BLOCK_BYTES)
            block = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("The file ends inside a gzip member.")


def _split_lines(blocks: Iterable[bytes]) -> Iterator[list[str]]:
    """Yield batches of complete lines without their LF. Raises ``UnicodeError`` on invalid UTF-8."""
    pending: list[bytes] = []
    for block in chain(blocks, [b"\n"]):
        complete_lines, newline, remainder = block.rpartition(b"\n")
        if newline:
            yield b"".join([*pending, complete_lines]).decode().split("\n")
            pending = []
        pending.append(remainder)


def _scan_full_file(compressed_blocks: Iterable[bytes]) -> dict:
    header, line_count = None, 0
    try:
        for lines in _split_lines(_decompress(compressed_blocks)):
            if header is None:
                header = lines.pop(0).removesuffix("\r")
            line_count += len(lines) - lines.count("") - lines.count("\r")
    except (zlib.error, UnicodeError):
        return {}
    return {"header": header, "line_total": line_count}


def _read_header(compressed_blocks: Iterable[bytes]) -> dict:
    try:
        return {
            "header": next(_split_lines(_decompress(compressed_blocks)))[
                0
            ].removesuffix("\r")
        }
    except (zlib.error, UnicodeError):
        return {}
