"""Estimates for sizing loads. Each scans the feed once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molharbor.functions import paths
from molharbor.operators.dedup import group_by_text
from molharbor.schema import KEY

# HyperLogLog sketches have 2**15 registers, for a standard error of about 0.6%.
REGISTER_BITS = 15

# Per-task frequency sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs and InChIs, per directory and overall (null path)."""
    inchi_hash = F.when(F.col("std_inchi") != "", F.xxhash64("std_inchi")).alias(
        "inchi_hash"
    )
    projected_df = df.select(
        paths.dir_path("file_path").alias("dir_path"), KEY, inchi_hash
    )
    directory_sketches = group_by_text(projected_df, "dir_path").agg(
        F.count("*").alias("row_total"),
        F.hll_sketch_agg(KEY, REGISTER_BITS).alias("compounds"),
        F.hll_sketch_agg("inchi_hash", REGISTER_BITS).alias("inchis"),
    )
    global_sketches = directory_sketches.agg(
        F.zeroifnull(F.sum("row_total")).alias("row_total"),
        F.hll_union_agg("compounds").alias("compounds"),
        F.hll_union_agg("inchis").alias("inchis"),
    )
    return directory_sketches.unionByName(
        global_sketches, allowMissingColumns=True
    ).select(
        "dir_path",
        "row_total",
        F.hll_sketch_estimate("compounds").alias("compounds_estimate"),
        F.hll_sketch_estimate("inchis").alias("inchis_estimate"),
    )


def estimate_store_growth(feed_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Estimate the store size after each feed date using a cumulative union of HLL sketches."""
    sketch = F.hll_sketch_agg(KEY, REGISTER_BITS).alias("sketch")
    daily_sketches = (
        feed_df.groupBy(paths.dir_path("file_path").alias("dir_path"))
        .agg(F.count("*").alias("rows"), sketch)
        .withColumn("feed_date", paths.directory_date("dir_path"))
        .where(F.col("feed_date").isNotNull())
    )
    # The window has one row per day. The store's sketch has a null date, so it sorts first.
    cumulative_window = Window.orderBy(F.asc_nulls_first("feed_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_sketches.unionByName(store_df.agg(sketch), allowMissingColumns=True)
        .select(
            "feed_date",
            F.sum("rows").over(cumulative_window).alias("rows_so_far"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("size_estimate"),
        )
        .withColumn("size_estimate", F.max("size_estimate").over(cumulative_window))
        .where(F.col("feed_date").isNotNull())
    )


def find_frequent_compounds(df: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all IDs with a relative frequency of at least ``support``, and none below half of it.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the row count. It
    is sized so that this error is at most a quarter of ``support``, and the filter threshold is
    midway between the two bounds.
    """
    num_counters = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col(KEY), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        df.where(F.col(KEY).isNotNull())
        .groupBy(
            F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")
        )
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("all_rows"))
        .select(F.inline(top_items).alias(KEY, "rows_estimate"), "all_rows")
        .where(F.col("rows_estimate") >= 0.75 * support * F.col("all_rows"))
    )
