"""Validate structure rows before they are loaded into a keyed store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.functions.tsv import null_if_empty
from molharbor.schema import INCHIKEY_LENGTH, KEY, STRUCTURE_COLUMNS, TEXT_COLUMNS


def key_too_long() -> Column:
    """Check whether ``std_inchikey`` exceeds the InChIKey length. The result is never null."""
    return F.col("std_inchikey").isNotNull() & (
        F.length("std_inchikey") > INCHIKEY_LENGTH
    )


def is_accepted() -> Column:
    """Check whether a typed row has an ID and no oversized InChIKey. The result is never null."""
    return F.col(KEY).isNotNull() & ~key_too_long()


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return valid rows, converting empty strings to null as a file reader would."""
    return df.where(is_accepted()).withColumns(
        {c: null_if_empty(c) for c in TEXT_COLUMNS}
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return invalid rows in the quarantine table schema, with their values serialized as JSON."""
    return df.where(~is_accepted()).select(
        "file_path",
        "line_no",
        F.when(F.col(KEY).isNull(), "missing_id")
        .otherwise("key_too_long")
        .alias("reason"),
        F.to_json(F.struct(*STRUCTURE_COLUMNS)).alias("line_text"),
    )
