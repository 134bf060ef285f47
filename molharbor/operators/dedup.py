"""Deduplicate to one complete row per key, using an explicit ordering.

These operators use aggregations rather than windows: partial aggregation reduces each task's rows
to one per key before the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key according to ``order_by``, preserving its null values.

    Null keys form a group like any other. ``columns`` selects the output columns, and ``count_as``
    adds a column with each group's row count.
    """
    return _keep(F.min, df, keys, order_by, columns or df.columns, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key according to ``order_by``. See :func:`keep_first`."""
    return _keep(F.max, df, keys, order_by, columns or df.columns, count_as)


def drop_superseded(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest value of a unique ``order_column``.

    As in SQL, null keys never compare equal, so all rows with a null key are retained.
    """
    keyed_df = df.withColumn(
        "_keyless", F.when(F.col(key).isNull(), F.col(order_column))
    )
    return keep_last(keyed_df, [key, "_keyless"], [order_column], df.columns)


def group_by_text(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, adding their hash as a leading ``_hash`` grouping column.

    Spark uses sort-based aggregation for strings and structs, which is only fast when the first
    eight bytes of the first key differ. InChIs, paths and patent numbers all have common prefixes.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)


def _keep(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    # Value columns follow the sort columns in the struct, so they break ties deterministically.
    value_columns = [name for name in columns if name not in keys]
    sortable_row = F.struct(F.struct(*order_by).alias("_order"), *value_columns)
    count_columns = [count_as] if count_as else []
    has_string_key = any(
        isinstance(df.schema[key].dataType, StringType) for key in keys
    )
    aggregated_df = (
        group_by_text(df, *keys) if has_string_key else df.groupBy(*keys)
    ).agg(
        agg_func(sortable_row).alias("_kept"),
        *[F.count("*").alias(name) for name in count_columns],
    )
    return aggregated_df.select(*keys, "_kept.*", *count_columns).select(
        *columns, *count_columns
    )
