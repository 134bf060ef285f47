"""Data-quality reports on the store and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.operators import quality
from molharbor.plans import sql
from molharbor.schema import TEXT_COLUMNS
from molharbor.sources.tables import read_delivered_rows, read_table

_PROFILED_TABLES = ("structures", "daily_rows", "archive_rows")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that block restoring a table's primary key and InChIKey length constraints."""
    return quality.find_violations(
        read_table(spark, data_dir, "unkeyed_structures"), "row_pos"
    )


CONSTRAINT_VIOLATIONS_SQL = """
    WITH counted AS (
        SELECT *, nullif(count(chem_id) OVER (PARTITION BY chem_id), 0) AS id_rows
        FROM unkeyed_structures)
    SELECT row_pos, 'null_id' AS violation, chem_id, id_rows FROM counted WHERE chem_id IS NULL
    UNION ALL
    SELECT row_pos, 'duplicate_id', chem_id, id_rows FROM counted WHERE id_rows > 1
    UNION ALL
    SELECT row_pos, 'key_too_long', chem_id, id_rows FROM counted WHERE length(std_inchikey) > 27"""


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs delivered with multiple structures, where deduplication decides which is stored."""
    return quality.find_conflicts(read_delivered_rows(spark, data_dir))


CONFLICTING_IDS_SQL = f"""
    WITH uses AS (
        SELECT chem_id, std_inchi, count(*) AS n FROM {sql.DELIVERED_ROWS}
        WHERE chem_id IS NOT NULL AND std_inchi <> '' GROUP BY ALL)
    SELECT chem_id, sum(n)::BIGINT AS row_total, count(*) AS inchi_total,
           first(std_inchi ORDER BY n DESC, std_inchi) AS usual_inchi,
           count(DISTINCT {sql.strip_stereo("std_inchi")}) = 1 AS same_skeleton
    FROM uses GROUP BY chem_id HAVING inchi_total > 1"""


def inchikey_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored InChIKeys that are missing, malformed or not one-to-one with their InChI."""
    return quality.find_invalid_keys(read_table(spark, data_dir, "structures"))


INVALID_KEYS_SQL = """
    WITH filled AS (FROM structures WHERE std_inchi <> '' AND std_inchikey <> '')
    SELECT chem_id, 'missing_key' AS finding, std_inchikey FROM structures
    WHERE std_inchi <> '' AND coalesce(std_inchikey, '') = ''
    UNION ALL
    SELECT chem_id, 'malformed_key', std_inchikey FROM structures
    WHERE std_inchikey <> '' AND NOT regexp_full_match(std_inchikey, '[A-Z]{14}-[A-Z]{10}-[A-Z]')
    UNION ALL
    SELECT chem_id, 'key_shared', std_inchikey FROM structures WHERE std_inchikey IN (
        SELECT std_inchikey FROM filled GROUP BY ALL HAVING count(DISTINCT std_inchi) > 1)
    UNION ALL
    SELECT chem_id, 'inchi_split', std_inchikey FROM structures WHERE std_inchi IN (
        SELECT std_inchi FROM filled GROUP BY ALL HAVING count(DISTINCT std_inchikey) > 1)"""


def structure_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile store and feed text columns: row, null, empty and distinct counts and max length."""
    tables = {name: read_table(spark, data_dir, name) for name in _PROFILED_TABLES}
    return quality.profile_columns(tables)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_total,
           count(*) - count({column}) AS null_total, count(*) FILTER ({column} = '') AS empty_total,
           count(DISTINCT {column}) AS distinct_total, max(length({column}))::INT AS max_length
    FROM {table}""" for table in _PROFILED_TABLES for column in TEXT_COLUMNS)
