"""Low-cost estimates and models for planning and monitoring loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.operators import bloom, sketches, volume
from molharbor.sinks.table import publish_table
from molharbor.sources.tables import read_delivered_rows, read_table, read_tables


def approx_distinct_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct compound and structure counts per directory and for the whole feed."""
    return sketches.estimate_distinct_counts(read_delivered_rows(spark, data_dir))


def approx_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store size after each feed date without running the merges."""
    return sketches.estimate_store_growth(
        *read_tables(spark, data_dir, "daily_rows", "structures")
    )


def approx_frequent_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent compounds (heavy hitters) in the feed."""
    return sketches.find_frequent_compounds(read_delivered_rows(spark, data_dir))


def approx_link_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of stored InChIs to ``target`` and use it to rule out non-matches."""
    compounds, store_df = read_tables(spark, data_dir, "house_compounds", "structures")
    bloom_filter = publish_table(
        bloom.build_inchi_bloom_filter(store_df), target, "summary"
    )
    return bloom.screen_inchis(compounds, bloom_filter)


def daily_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily row counts from weekday and trend, and flag likely partial deliveries."""
    return volume.fit_volumes(
        volume.compute_daily_volumes(read_table(spark, data_dir, "daily_rows"))
    )
