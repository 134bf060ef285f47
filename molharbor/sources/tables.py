"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from molharbor.errors import MissingTableError
from molharbor.operators.sizing import coalesce_if_small
from molharbor.schema import STRUCTURE_SCHEMA
from molharbor.storage import exists, escape_glob

_FEED_ROW_SCHEMA = (
    f"file_path string, line_no bigint, {STRUCTURE_SCHEMA}, patent_no string"
)

SCHEMAS = {
    "feed_files": "file_path string, landed_at timestamp, manifest_text string",
    "daily_rows": _FEED_ROW_SCHEMA,
    "archive_rows": _FEED_ROW_SCHEMA,
    "structures": STRUCTURE_SCHEMA,
    "unkeyed_structures": f"row_pos bigint, {STRUCTURE_SCHEMA}",
    "house_compounds": (
        "compound_id bigint, inchi string, compound_set string, registered_at timestamp"
    ),
    "charged_compounds": "compound_id bigint, inchi string",
    "patent_dates": "record_id bigint, patent_no string, published_on date",
    "raw_lines": "file_path string, line_no bigint, line_text string",
    "gzip_files": "file_path string, file_bytes binary",
    "backlog_lines": "line_no bigint, line_text string",
    "load_requests": (
        "request_id bigint, run_date date, frontfile boolean, custom_day int, custom_month int, "
        "custom_year int, start_year int, end_year int"
    ),
}

# These tables hold file and request metadata, so their size is independent of the feed's row count.
_CONTROL_TABLES = ("feed_files", "backlog_lines", "load_requests")

# Spark's file stream source ignores files older than this, relative to the newest file it has seen.
# Late-arriving files keep their original timestamps, so the limit is effectively disabled.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.load(escape_glob(path), "parquet", SCHEMAS.get(name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise _missing_table_error(name, path) from error
        raise
    return coalesce_if_small(df) if name in _CONTROL_TABLES else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the archive and daily feed rows."""
    archive, daily = read_tables(spark, data_dir, "archive_rows", "daily_rows")
    return archive.unionByName(daily)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up each new file added to its folder."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise _missing_table_error(name, path)
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = table_path(escape_glob(data_dir), f"{{{name}}}")
    return spark.readStream.load(
        pattern, "parquet", SCHEMAS[name], maxFileAge=MAX_FILE_AGE
    )


def _missing_table_error(name: str, path: str) -> MissingTableError:
    return MissingTableError(
        f"The table {name} is missing: there is nothing at {path}."
    )
