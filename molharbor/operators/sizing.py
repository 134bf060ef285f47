"""Measure DataFrames to decide whether they can be broadcast or coalesced to one partition.

The limit is always the session's ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from molharbor.storage import checkpoint

_BYTES_PER_FIELD = 16


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame with its measured row count and size in bytes."""

    rows: DataFrame
    row_total: int
    byte_total: int

    @property
    def fits_broadcast(self) -> bool:
        return self.byte_total <= _get_broadcast_threshold(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, hinted to broadcast only if it fits, ignoring Spark's estimate."""
        if self.fits_broadcast:
            return F.broadcast(self.rows)
        return self.rows.hint("merge") if is_small(self.rows) else self.rows

    def narrowed(self, df: DataFrame) -> SizedDataFrame:
        """Wrap a filter or projection of this DataFrame, keeping the metrics as upper bounds."""
        return self._replace(rows=df)

    def where(self, condition: Column | str) -> SizedDataFrame:
        return self.narrowed(self.rows.where(condition))


def checkpoint_and_measure(df: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame of scalar columns, measuring its row count and size in the same pass.

    Spark's size estimate for a derived table can be inaccurate, and AQE only corrects it after
    shuffling the other side of the join. A broadcastable result is coalesced to one partition.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *size_metrics(df, *df.columns))
    )
    sized_df = SizedDataFrame(checkpointed_df, **observation.get)
    if not sized_df.fits_broadcast:
        return sized_df
    if checkpointed_df.rdd.getNumPartitions() > 1:
        # Checkpoint again because Spark pushes semi and anti joins below a coalesce. A single task
        # would then repeat the join setup and memory allocation for every checkpointed partition.
        checkpointed_df = checkpoint(checkpointed_df.coalesce(1))
    return sized_df.narrowed(checkpointed_df.coalesce(1))


def size_metrics(df: DataFrame, *columns: str) -> tuple[Column, Column]:
    """Build aggregates for ``row_total`` and the ``byte_total`` of the given scalar columns."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(columns))
    for name in columns:
        if isinstance(df.schema[name].dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(name))
    return F.count("*").alias("row_total"), F.zeroifnull(F.sum(row_bytes)).alias(
        "byte_total"
    )


def is_small(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(df.sparkSession)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so aggregations and windows avoid a shuffle."""
    return df.coalesce(1) if is_small(df) else df


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
