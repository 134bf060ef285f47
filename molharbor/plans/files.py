"""Parse and validate delivered files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.operators import parsing
from molharbor.sinks.table import publish_table
from molharbor.sources.gzip_files import verify_contents
from molharbor.sources.tables import read_table

# Defines `split`, `headers` and `parsed`. `parsed` contains every non-empty data line with its
# fields and rejection reason, if any.
_PARSED_LINES_CTE = r"""
    split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
               [if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)]
                   AS fields
        FROM raw_lines),
    headers AS (SELECT file_path, fields AS names FROM split WHERE is_header),
    parsed AS (
        SELECT file_path, line_no, line_text,
               trim(fields[list_position(names, 'Compound ID')], ' ') AS id,
               nullif(fields[list_position(names, 'SMILES')], '') AS smiles,
               nullif(fields[list_position(names, 'Standard InChi')], '') AS std_inchi,
               nullif(fields[list_position(names, 'Standard InChiKey')], '') AS std_inchikey,
               CASE WHEN NOT list_has_all(
                        names, ['Compound ID', 'SMILES', 'Standard InChi', 'Standard InChiKey'])
                        THEN 'bad_header'
                    WHEN len(fields) <> len(names) THEN 'field_count'
                    WHEN id = '' THEN 'missing_id'
                    WHEN NOT regexp_full_match(id, '[0-9]{1,18}') THEN 'bad_id'
                    WHEN length(std_inchikey) > 27 THEN 'key_too_long' END AS reason
        FROM split JOIN headers USING (file_path) WHERE NOT is_header AND line_text <> '')"""


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of decompressed files into typed rows, regardless of column order."""
    return parsing.get_valid_rows(
        parsing.parse_lines(read_table(spark, data_dir, "raw_lines"))
    )


LOADABLE_LINES_SQL = f"""
    WITH {_PARSED_LINES_CTE}
    SELECT file_path, line_no, try_cast(id AS BIGINT) AS chem_id, smiles, std_inchi, std_inchikey
    FROM parsed WHERE reason IS NULL"""


def quarantine_raw_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every invalid line and its rejection reason to the ``target`` table."""
    parsed = parsing.parse_lines(read_table(spark, data_dir, "raw_lines"))
    return publish_table(parsing.get_rejected_lines(parsed), target, "quarantine")


REJECTED_LINES_SQL = f"""
    WITH {_PARSED_LINES_CTE}
    SELECT file_path, line_no, reason, line_text FROM parsed WHERE reason IS NOT NULL"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each header layout with its file and line counts and missing required columns."""
    return parsing.summarize_header_layouts(read_table(spark, data_dir, "raw_lines"))


HEADER_LAYOUTS_SQL = f"""
    WITH {_PARSED_LINES_CTE},
    layouts AS (
        SELECT array_to_string(names, '|') AS layout, count(DISTINCT file_path) AS file_total,
               count(*) FILTER (NOT is_header AND line_text <> '') AS line_total,
               min(file_path) AS first_path
        FROM split JOIN headers USING (file_path) GROUP BY layout)
    SELECT layout,
           coalesce(array_to_string(
               [c FOR c IN ['Compound ID', 'SMILES', 'Standard InChi', 'Standard InChiKey']
                IF NOT contains('|' || layout || '|', '|' || c || '|')], '|'), '')
               AS missing_columns,
           file_total, line_total, first_path
    FROM layouts"""


def check_gzip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each downloaded file exists, is not corrupt and has the required columns."""
    results = verify_contents(read_table(spark, data_dir, "gzip_files"))
    return results.select("file_path", "file_status", "byte_total", "line_total")
