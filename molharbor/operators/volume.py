"""Model the expected daily row count to detect partial deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molharbor.functions import paths


def compute_daily_volumes(df: DataFrame) -> DataFrame:
    """Count rows per ``feed_date``. Paths are parsed once per file, not once per row."""
    return (
        df.groupBy("file_path")
        .count()
        .groupBy(paths.feed_date("file_path").alias("feed_date"))
        .agg(F.sum("count").alias("row_total"))
        .dropna()
    )


def fit_volumes(volumes: DataFrame, min_volume_ratio: float = 0.5) -> DataFrame:
    """Add ``expected_rows`` and ``is_short`` to daily volumes.

    Log volume is fitted by least squares with one intercept per weekday and a shared linear
    trend. Centring both variables per weekday leaves a single slope to estimate, so the fit
    needs only sums over a DataFrame with one row per day.
    """
    weekday_window = Window.partitionBy(F.dayofweek("feed_date"))
    global_window = Window.partitionBy()
    epoch_day = F.unix_date("feed_date")
    log_volume = F.log("row_total")
    centred_df = volumes.withColumns(
        {
            "level": F.avg(log_volume).over(weekday_window),
            "offset": epoch_day - F.avg(epoch_day).over(weekday_window),
        }
    )
    weekday_mean = F.col("level")
    day_offset = F.col("offset")
    # With at most one observation per weekday, the slope is undefined and the means fit exactly.
    slope = F.zeroifnull(
        F.try_divide(
            F.sum(day_offset * (log_volume - weekday_mean)).over(global_window),
            F.sum(day_offset * day_offset).over(global_window),
        )
    )
    return centred_df.select(
        "feed_date",
        "row_total",
        F.exp(weekday_mean + slope * day_offset).alias("expected_rows"),
    ).withColumn(
        "is_short", F.col("row_total") < min_volume_ratio * F.col("expected_rows")
    )
