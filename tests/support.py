"""Result comparison helpers and single-node reference implementations of logic SQL cannot express."""

import csv
import gzip
import io
import re
import zlib
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import pyarrow.parquet as pq

from molharbor.sources.tables import SCHEMAS

REQUIRED_COLUMNS = ["Compound ID", "SMILES", "Standard InChi", "Standard InChiKey"]


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter, rounding floats to 9 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, lost: {list(expected - actual)[:3]}"


def read_table_rows(data_dir, *table_names):
    """Return the rows of the given Parquet tables as a single list of dictionaries."""
    tables = [pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names]
    return [row for table in tables for row in table.to_pylist()]


def decompress_lines(compressed):
    """Decompress gzip bytes into lines, or return None if the input is empty or unreadable."""
    try:
        return (
            re.split(r"\r?\n", gzip.decompress(compressed).decode())
            if compressed
            else None
        )
    except (OSError, EOFError, zlib.error, UnicodeError):
        return None


def fields_of(line):
    return next(csv.reader([line], delimiter="\t"), [])


def parse_valid_rows(lines):
    """Parse the lines of one TSV file and yield its valid chemical structure rows."""
    header, *records = map(fields_of, lines)
    if not set(REQUIRED_COLUMNS) <= set(header):
        return
    for fields in records:
        if len(fields) == len(header):
            chem_id, *values = (fields[header.index(name)] for name in REQUIRED_COLUMNS)
            if (
                re.fullmatch("[0-9]{1,18}", chem_id.strip(" "))
                and len(values[-1]) <= 27
            ):
                yield int(chem_id), *(value or None for value in values)


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in parent}
