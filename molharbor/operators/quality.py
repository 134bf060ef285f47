"""Data quality checks for stores and feeds: constraints, ID conflicts, invalid keys, profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.errors import KeyViolationError
from molharbor.functions.inchi import is_well_formed_key, strip_stereo
from molharbor.functions.tsv import null_if_empty
from molharbor.operators.dedup import group_by_text
from molharbor.operators.joins import lookup_join
from molharbor.operators.screening import key_too_long
from molharbor.schema import KEY, TEXT_COLUMNS


def require_key(df: DataFrame, key: str) -> None:
    """Raise ``KeyViolationError`` if the ``key`` column contains nulls or duplicates."""
    violations = (
        df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    )
    if examples := violations.orderBy(key).take(5):
        details = ", ".join(f"{value} in {count} rows" for value, count in examples)
        raise KeyViolationError(f"{key} must be unique and filled, but has {details}.")


def find_violations(df: DataFrame, position_col: str) -> DataFrame:
    """Return one row per input row and violation: 'null_id', 'duplicate_id' or 'key_too_long'."""
    duplicate_ids = (
        df.groupBy(KEY)
        .agg(F.count("*").alias("id_rows"))
        .where(F.col(KEY).isNotNull() & (F.col("id_rows") > 1))
    )
    projected_df = df.select(position_col, KEY, key_too_long().alias("too_long"))
    rules = {
        "null_id": F.col(KEY).isNull(),
        "duplicate_id": F.col("id_rows").isNotNull(),
        "key_too_long": F.col("too_long"),
    }
    return lookup_join(projected_df, duplicate_ids, KEY, "left").select(
        position_col,
        _explode_matching_conditions(rules).alias("violation"),
        KEY,
        F.when(F.col(KEY).isNotNull(), F.coalesce("id_rows", F.lit(1))).alias(
            "id_rows"
        ),
    )


def find_conflicts(df: DataFrame) -> DataFrame:
    """Find IDs with multiple InChIs, their most frequent one, and whether only stereo differs."""
    flat_inchi = strip_stereo("std_inchi")
    return (
        df.where(F.col(KEY).isNotNull() & (F.col("std_inchi") != ""))
        .groupBy(KEY, "std_inchi")
        .count()
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("row_total"),
            F.count("*").alias("inchi_total"),
            F.min(F.struct(-F.col("count"), "std_inchi"))["std_inchi"].alias(
                "usual_inchi"
            ),
            (F.min(flat_inchi) == F.max(flat_inchi)).alias("same_skeleton"),
        )
        .where(F.col("inchi_total") > 1)
    )


def find_invalid_keys(store_df: DataFrame) -> DataFrame:
    """Find stored InChIKeys that are missing, malformed or not one-to-one with their InChI."""
    keys_df = store_df.select(
        KEY,
        "std_inchikey",
        null_if_empty("std_inchi").alias("inchi"),
        null_if_empty("std_inchikey").alias("key"),
    )
    non_null_df = keys_df.dropna(subset=["inchi", "key"])
    flagged_df = lookup_join(
        keys_df,
        _find_multivalued_groups(non_null_df, "inchi", "key", "split"),
        "inchi",
        "left",
    )
    flagged_df = lookup_join(
        flagged_df,
        _find_multivalued_groups(non_null_df, "key", "inchi", "shared"),
        "key",
        "left",
    )
    rules = {
        "missing_key": F.col("inchi").isNotNull() & F.col("key").isNull(),
        "malformed_key": ~is_well_formed_key("key"),
        "key_shared": F.col("shared"),
        "inchi_split": F.col("split"),
    }
    return flagged_df.select(
        KEY, _explode_matching_conditions(rules).alias("finding"), "std_inchikey"
    )


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute exact row, null, empty and distinct counts and the maximum length per column.

    Each table is scanned once. Empty tables are included in the result.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, df, columns) for name, df in tables.items()),
    )


def _profile_table(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    value = F.col("value")

    def summarize_column(column: str) -> Column:
        is_target_column = F.col("column_name") == column

        def count_rows_where(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            count_rows_where(is_target_column).alias("row_total"),
            count_rows_where(is_target_column & value.isNull()).alias("null_total"),
            count_rows_where(is_target_column & (value == "")).alias("empty_total"),
            F.count_if(is_target_column & value.isNotNull()).alias("distinct_total"),
            F.max(F.when(is_target_column, F.length(value))).alias("max_length"),
        )

    summaries = F.array(*map(summarize_column, columns)).alias("summaries")
    value_counts = unpivoted_df.groupBy("column_name", "value").count()
    return value_counts.agg(summaries).select(F.inline("summaries"))


def _find_multivalued_groups(
    df: DataFrame, group_col: str, value_col: str, flag_col: str
) -> DataFrame:
    is_multivalued = (F.min(value_col) != F.max(value_col)).alias(flag_col)
    return (
        group_by_text(df, group_col)
        .agg(is_multivalued)
        .where(flag_col)
        .select(group_col, flag_col)
    )


def _explode_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*names)))
