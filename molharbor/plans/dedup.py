"""Deduplicate feed files and tables that lack a primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.operators.dedup import drop_superseded, keep_first
from molharbor.plans import sql
from molharbor.schema import KEY, TEXT_COLUMNS
from molharbor.sinks.table import publish_table
from molharbor.sources.tables import read_table, read_tables


def dedup_within_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per compound in each daily file, with the group's row count."""
    daily_df = read_table(spark, data_dir, "daily_rows")
    columns = ["file_path", KEY, "line_no", *TEXT_COLUMNS]
    return keep_first(
        daily_df, [KEY, "file_path"], ["line_no"], columns, count_as="row_total"
    )


FIRST_ROW_PER_FILE_SQL = """
    SELECT file_path, chem_id, line_no, smiles, std_inchi, std_inchikey,
           count(*) OVER same AS row_total
    FROM daily_rows WINDOW same AS (PARTITION BY file_path, chem_id)
    QUALIFY line_no = min(line_no) OVER same"""


def dedup_composite_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("patent_no", KEY)
) -> DataFrame:
    """Return the first row per ``keys``, ordering archive rows before daily rows."""
    archive_df, daily_df = read_tables(spark, data_dir, "archive_rows", "daily_rows")
    feed_df = archive_df.withColumn("turn", F.lit(1)).unionByName(
        daily_df.withColumn("turn", F.lit(2))
    )
    columns = list(dict.fromkeys([*keys, "file_path", "line_no", *TEXT_COLUMNS]))
    return keep_first(
        feed_df, keys, ["turn", "file_path", "line_no"], columns, count_as="row_total"
    )


FIRST_ROW_PER_PATENT_SQL = """
    SELECT patent_no, chem_id, file_path, line_no, smiles, std_inchi, std_inchikey,
           count(*) OVER same AS row_total
    FROM (SELECT *, 1 AS turn FROM archive_rows UNION ALL SELECT *, 2 FROM daily_rows)
    WINDOW same AS (PARTITION BY patent_no, chem_id)
    QUALIFY row_number() OVER (same ORDER BY turn, file_path, line_no) = 1"""


def dedup_table_keep_last(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the unkeyed table to the latest row per ID and publish it to ``target``."""
    df = read_table(spark, data_dir, "unkeyed_structures")
    return publish_table(drop_superseded(df, KEY, "row_pos"), target, "deduplicated")


LATEST_ROWS_SQL = f"""
    SELECT row_pos, {sql.STRUCTURE_SELECT_LIST} FROM unkeyed_structures
    QUALIFY chem_id IS NULL OR row_pos = max(row_pos) OVER (PARTITION BY chem_id)"""


def dedup_table_keep_first(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the unkeyed table to the earliest row per ID and publish it to ``target``."""
    df = read_table(spark, data_dir, "unkeyed_structures")
    deduped_df = keep_first(df, [KEY], ["row_pos"], count_as="rows_removed")
    deduped_df = deduped_df.withColumn("rows_removed", F.col("rows_removed") - 1)
    return publish_table(deduped_df, target, "deduplicated")


EARLIEST_ROWS_SQL = f"""
    SELECT row_pos, {sql.STRUCTURE_SELECT_LIST}, count(*) OVER same - 1 AS rows_removed
    FROM unkeyed_structures WINDOW same AS (PARTITION BY chem_id)
    QUALIFY row_pos = min(row_pos) OVER same"""
