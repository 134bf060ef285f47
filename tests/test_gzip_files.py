"""Compare gzip file validation and decompression with Python's gzip and csv modules."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from molharbor.functions import tsv
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.plans.files import check_gzip_files
from molharbor.sources import gzip_files, records
from molharbor.sources.lines import scan_lines
from molharbor.sources.tables import SCHEMAS
from tests.feeds import HEADER, write_file
from tests.support import (
    REQUIRED_COLUMNS,
    to_multiset,
    fields_of,
    get_physical_plan,
    read_table_rows,
    decompress_lines,
)

RECORDS = st.lists(st.text('a\t"\r\n', max_size=4), min_size=2, max_size=3)


def expected_file_check(path, compressed):
    if compressed is None:
        return path, "missing", None, None
    lines = decompress_lines(compressed)
    if lines is None:
        return path, "unreadable", len(compressed), None
    line_count = sum(map(bool, lines[1:]))
    content_status = "ok" if line_count else "header_only"
    status = (
        content_status
        if set(REQUIRED_COLUMNS) <= set(fields_of(lines[0]))
        else "bad_header"
    )
    return path, status, len(compressed), line_count


def test_file_statuses(spark, data_dir):
    expected = [
        expected_file_check(*file.values())
        for file in read_table_rows(data_dir, "gzip_files")
    ]
    assert to_multiset(check_gzip_files(spark, data_dir)) == to_multiset(expected)


def test_validates_file_truncated_at_every_offset(spark):
    # All corruption here is synthetic.
    content = gzip.compress(f"{HEADER}\r\n1\té".encode()[:-1]) + gzip.compress(
        b"\xa9\t\t\r\n\r\n2"
    )
    files = [(str(size), content[:size]) for size in range(len(content) + 1)]
    files += [
        ("no text", gzip.compress(b"")),
        ("no line end", gzip.compress(HEADER.encode())),
    ]
    files += [("padded", content + bytes(9)), ("stray bytes", content + b"\0x")]
    validation_df = gzip_files.verify_contents(
        spark.createDataFrame(files, SCHEMAS["gzip_files"])
    )
    assert to_multiset(
        validation_df.select("file_path", "file_status", "byte_total", "line_total")
    ) == to_multiset(expected_file_check(*file) for file in files)


def test_distinguishes_short_padding_from_short_final_gzip_member(spark, tmp_path):
    texts = [HEADER, "\n".join(map(str, range(50_000))), "last"]
    header, long, short = (gzip.compress(f"{text}\n".encode()) for text in texts)
    expected = []
    for index, content in enumerate(
        [header, long, header + long, header + long + short]
    ):
        for padding in range(6):
            write_file(tmp_path, f"{index}-{padding}.gz", content + bytes(padding))
            expected.append((f"{index}-{padding}.gz", padding > 0))
    files_df = spark.createDataFrame(expected, "file_path string, wanted boolean")
    headers_df = gzip_files.read_headers(
        checkpoint_and_measure(files_df), str(tmp_path)
    )
    assert to_multiset(headers_df.select("file_path", "padded")) == to_multiset(
        expected
    )


def test_lines_spanning_blocks_are_reassembled(spark, tmp_path):
    lines = [
        HEADER,
        "é" * 5_000_000,
        *(f"{n}\t{'C' * 300}" for n in range(30_000)),
        "",
        "last",
    ]
    compressed = gzip.compress("\r\n".join(lines).encode())
    write_file(tmp_path, "big", compressed)
    files_df = spark.createDataFrame(
        [("big", len(compressed))], "file_path string, byte_total long"
    )
    decompressed = sorted(
        gzip_files.unpack_records(files_df, str(tmp_path), 1, len(compressed)).collect()
    )
    assert [row[2:] for row in decompressed] == list(enumerate(lines, start=1))
    validation_df = gzip_files.verify_contents(
        files_df.withColumn("file_bytes", F.lit(compressed))
    )
    assert validation_df.first().line_total == len(lines) - 2


@settings(deadline=None, database=None)
@given(st.lists(RECORDS), st.integers(1, 4))
def test_multiline_records_are_reassembled_across_chunks(rows, chunk_size):
    def serialize_field(field):
        return '"' + field.replace('"', '""') + '"' if set(field) - {"a"} else field

    expected = ["\t".join(map(serialize_field, row)) for row in rows]
    lines = "".join(f"{record}\r\n" for record in expected).split("\n")
    record_chunks = records.join_records(
        lines[n : n + chunk_size] for n in range(0, len(lines), chunk_size)
    )
    assert [record for chunk in record_chunks for record in chunk] == [*expected, ""]


def test_buffering_after_unterminated_quote_is_bounded(monkeypatch):
    monkeypatch.setattr(records, "MAX_FIELD_CHARS", 10)
    lines = ['1\t"torn', *["2\twhole"] * 5]
    assert next(records.join_records([lines, ["more"]])) == lines


def test_partitions_are_balanced_by_byte_size(spark):
    sizes = [n * n * 100 for n in range(200)]
    files_df = spark.createDataFrame(
        list(enumerate(sizes)), "file_path string, byte_total long"
    )
    partitioned_df = gzip_files.partition_by_size(files_df, len(sizes), sum(sizes))
    partition_bytes = [
        row[1] for row in partitioned_df.groupBy(F.spark_partition_id()).sum().collect()
    ]
    assert len(partition_bytes) == 8 and max(
        partition_bytes
    ) <= gzip_files.TASK_BYTES + max(sizes)


@pytest.mark.parametrize(("first_lines", "shuffles"), [(100, 0), (5000, 1)])
def test_repartitions_only_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch, first_lines, shuffles
):
    monkeypatch.setattr("molharbor.sources.lines.LARGE_FILE_BYTES", 0)
    sizes = {}
    for index, line_count in enumerate([first_lines, *[100] * 7]):
        content = gzip.compress("\n".join(map(str, range(line_count))).encode())
        write_file(tmp_path, f"{index}.gz", content)
        sizes[f"{index}.gz"] = len(content)
    files_df = spark.createDataFrame(
        list(sizes.items()), "file_path string, byte_total long"
    )
    (lines_df,) = scan_lines(checkpoint_and_measure(files_df), f"file:{tmp_path}")
    assert get_physical_plan(lines_df).count("hashpartitioning") == shuffles
    assert lines_df.count() == first_lines + 700


FIELD = st.tuples(st.text('a \t"\\é#', max_size=5), st.booleans())
FIELDS = st.lists(FIELD, min_size=1, max_size=5)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FIELDS, min_size=40, max_size=40))
def test_quoted_fields_round_trip(spark, records):
    def serialize_field(text, force_quotes):
        needs_quotes = force_quotes or '"' in text or "\t" in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ("\t".join(serialize_field(*field) for field in record),) for record in records
    ]
    parsed_df = spark.createDataFrame(lines, "line string").select(
        tsv.header_names(F.col("line"))
    )
    assert [row[0] for row in parsed_df.collect()] == [
        [text for text, _ in r] for r in records
    ]


def test_parses_field_with_many_escaped_quotes(spark):
    line = F.concat(F.lit('a\t"'), F.repeat(F.lit('x""'), 200_000), F.lit('"\tb'))
    assert spark.range(1).select(tsv.header_names(line)).first()[0] == [
        "a",
        'x"' * 200_000,
        "b",
    ]
