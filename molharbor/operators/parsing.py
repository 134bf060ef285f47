"""Parse lines from multiple files into typed structure rows, resolving columns by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.functions import tsv
from molharbor.operators.dedup import group_by_text
from molharbor.operators.joins import lookup_join
from molharbor.operators.screening import key_too_long
from molharbor.schema import (
    DEFAULT_FORMAT,
    KEY,
    STRUCTURE_COLUMNS,
    TEXT_COLUMNS,
    FileFormat,
)

QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "line_text")
TORN_RECORD = "torn_record"


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` (first line), ``header_no`` and non-empty data line count."""
    files_df = group_by_text(lines_df, "file_path").agg(
        F.min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("header_no"),
        F.count_if(F.col("line_text") != "").alias("line_total"),
    )
    header_line_count = (F.col("header") != "").cast("long")
    return files_df.withColumn(
        "line_total", F.col("line_total") - header_line_count
    ).drop("_hash")


def resolve_column_positions(
    files_df: DataFrame, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Replace ``header`` with ``field_total``, ``header_ok`` and a position per structure column.

    Positions are zero-based and named ``<column>_at``. A duplicate header name resolves to its
    first occurrence.
    """
    positions = {
        f"{column}_at": (F.array_position("_names", name) - 1).cast("int")
        for column, name in file_format.header_names.items()
    }
    return (
        files_df.withColumn("_names", tsv.header_names(F.coalesce("header", F.lit(""))))
        .withColumns({"field_total": F.size("_names"), **positions})
        .withColumn("header_ok", F.least(*positions) >= 0)
        .drop("_names", "header")
    )


def parse_lines_by_position(
    lines_df: DataFrame,
    file_format: FileFormat = DEFAULT_FORMAT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse lines annotated with the positions from :func:`resolve_column_positions`.

    Empty lines are skipped, and all others produce one row each. ``reason`` is null for a valid
    line, and otherwise names the first failed check: 'bad_header', 'torn_record' (unclosed quote),
    'field_count', 'missing_id', 'bad_id' or 'key_too_long'. A null line marks its file as
    'unreadable'. ``extra_columns`` lists additional input columns to pass through.
    """
    # Exploding a one-element array stops later filters from inlining and re-evaluating the split.
    split_once = F.explode(F.array(tsv.split_fields(F.col("line_text"))))
    fields = {
        c: tsv.unquote(F.get("_fields", F.col(f"{c}_at"))) for c in STRUCTURE_COLUMNS
    }
    id_text = F.col("_id_text")
    typed_columns = {
        KEY: F.when(
            id_text.rlike(rf"\A(?:{file_format.id_pattern})\z"),
            id_text.try_cast("long"),
        ),
        **{column: tsv.null_if_empty(column) for column in TEXT_COLUMNS},
    }
    reason = (
        F.when(F.col("line_text").isNull(), "unreadable")
        .when(~F.col("header_ok"), "bad_header")
        .when(tsv.has_unclosed_quote(F.col("line_text")), TORN_RECORD)
        .when(F.size("_fields") != F.col("field_total"), "field_count")
        .when(id_text == "", "missing_id")
        .when(F.col(KEY).isNull(), "bad_id")
        .when(key_too_long(), "key_too_long")
    )
    return (
        lines_df.where(~F.col("line_text").eqNullSafe(""))
        .withColumn("_fields", split_once)
        .withColumns(fields)
        .withColumn("_id_text", F.trim(KEY))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .select(
            "file_path",
            "line_no",
            *STRUCTURE_COLUMNS,
            *extra_columns,
            "reason",
            "line_text",
        )
    )


def parse_lines(
    lines_df: DataFrame, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse a DataFrame of ``file_path``, ``line_no`` and ``line_text`` that includes headers."""
    positions_df = resolve_column_positions(
        extract_file_headers(lines_df).drop("line_total"), file_format
    )
    joined_df = lookup_join(lines_df, positions_df, "file_path")
    return parse_lines_by_position(
        joined_df.where(F.col("line_no") > F.col("header_no")), file_format
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_df.where(F.col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return parsed_df.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def summarize_header_layouts(
    lines_df: DataFrame, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each distinct header with its missing required columns, file count and line count."""
    layout = F.array_join(tsv.header_names(F.col("header")), "|")
    required = F.lit(list(file_format.header_names.values()))
    missing = F.array_join(F.array_except(required, F.split("layout", r"\|")), "|")
    return (
        extract_file_headers(lines_df)
        .withColumn("layout", layout)
        .groupBy("layout")
        .agg(
            missing.alias("missing_columns"),
            F.count("*").alias("file_total"),
            F.sum("line_total").alias("line_total"),
            F.min("file_path").alias("first_path"),
        )
    )
