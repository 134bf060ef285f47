"""Equi-joins that handle skewed join keys.

Patent feeds are inherently skewed: water and common solvents are cited everywhere, and an entire
collection may share one placeholder InChI. Adaptive query execution (AQE) does not split a skewed
join whose other side is an aggregate or whose partitioning is reused, which applies to most joins
here. These operators therefore measure the skew first and salt only the hot keys.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from molharbor.operators.sizing import SizedDataFrame, is_small, checkpoint_and_measure

# Rows are counted per hash slot, which bounds the result size regardless of key cardinality.
SLOTS = 1 << 16
MAX_SALT_BUCKETS = 1 << 12
MIN_ROWS_PER_SALT = 1000

# Maps each hash slot containing a hot key to its number of salt buckets.
SaltCounts = dict[int, int]


def lookup_join(
    df: DataFrame, lookup: DataFrame | SizedDataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived lookup table that has few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    the hot keys of ``df`` salted. Measuring is skipped for a small ``df`` to avoid the overhead.
    """
    if not isinstance(lookup, SizedDataFrame):
        if is_small(df):
            return df.join(lookup, key, how)
        lookup = checkpoint_and_measure(lookup)
    (salt_counts,) = (
        [{}] if lookup.fits_broadcast else compute_salt_counts(df.select(key))
    )
    return salted_join(df, lookup.join_side(), key, how, salt_counts)


def many_to_one_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table too large to checkpoint, where only ``df`` may have hot keys."""
    (salt_counts,) = [{}] if is_small(lookup) else compute_salt_counts(df.select(key))
    return salted_join(df, lookup, key, how, salt_counts)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    if is_small(left) or is_small(right):
        return left.join(right, key)
    left_salts, right_salts = compute_salt_counts(left.select(key), right.select(key))
    return salted_join(left, right, key, "inner", left_salts, right_salts)


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``other_df``."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi")


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``keys_df``, if possible without shuffling ``df``.

    Only 64-bit hashes of the keys are broadcast, and only if they fit. Unmatched rows may remain,
    so this reduces the input to a join but does not replace it.
    """
    if is_small(df):
        return df
    hashes = checkpoint_and_measure(
        keys_df.select(F.xxhash64(key).alias("_wanted")).distinct()
    )
    if not hashes.fits_broadcast:
        return df
    return df.join(hashes.join_side(), F.xxhash64(key) == F.col("_wanted"), "left_semi")


def compute_salt_counts(*key_dfs: DataFrame) -> list[SaltCounts]:
    """Compute the number of salt buckets for the hot keys of each single-column DataFrame.

    All inputs are counted in one job, which returns at most ``SLOTS`` counts per input. The result
    only affects how a join is balanced across tasks, never its output rows.
    """
    salt_counts: list[SaltCounts] = [{} for _ in key_dfs]
    large_dfs = {side: df for side, df in enumerate(key_dfs) if not is_small(df)}
    if not large_dfs:
        return salt_counts
    slots_df = reduce(
        DataFrame.union,
        (df.select(F.lit(side), _hash_slot(df[0])) for side, df in large_dfs.items()),
    ).toDF("side", "slot")
    observation = Observation()
    side_totals = [
        F.sum(F.when(slots_df.side == n, F.col("count"))).alias(str(n))
        for n in large_dfs
    ]
    counts_df = (
        slots_df.groupBy("side", "slot").count().observe(observation, *side_totals)
    )
    candidate_slots = counts_df.where(F.col("count") > 2 * MIN_ROWS_PER_SALT).collect()

    # Target a quarter of an average task's rows per salt bucket, as buckets may share a task.
    num_buckets = min(
        4 * int(slots_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALT_BUCKETS,
    )
    row_totals = observation.get if candidate_slots else {}
    for side, slot, count in candidate_slots:
        rows_per_bucket = max(MIN_ROWS_PER_SALT, row_totals[str(side)] / num_buckets)
        if count > 2 * rows_per_bucket:
            salt_counts[side][slot] = math.ceil(count / rows_per_bucket)
    return salt_counts


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_salts: SaltCounts,
    right_salts: SaltCounts | None = None,
) -> DataFrame:
    """Perform ``left.join(right, key, how)``, distributing each hot key across its salt buckets.

    For each hot key, the more skewed side is salted and the other side's rows are replicated to
    every bucket. ``right_salts`` is only supported for inner joins.
    """
    right_salts = right_salts or {}
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_salts and how != "inner"
    ):
        raise ValueError(f"Copying rows to several lanes would change a {how} join.")
    if not left_salts and not right_salts:
        return left.join(right, key, how)
    left_skewed = {
        slot: n for slot, n in left_salts.items() if n >= right_salts.get(slot, 0)
    }
    right_skewed = {
        slot: n for slot, n in right_salts.items() if slot not in left_skewed
    }
    left = _with_salt(left, key, scattered=left_skewed, copied=right_skewed)
    right = _with_salt(right, key, scattered=right_skewed, copied=left_skewed)
    return left.join(right, ["_lane", key], how).drop("_lane")


def _with_salt(
    df: DataFrame, key: str, scattered: SaltCounts, copied: SaltCounts
) -> DataFrame:
    bucket = F.lit(0)
    if scattered:
        # Adding the partition ID spreads identical rows across buckets. Unlike a random or
        # positional salt, it assigns each row to the same bucket when a lost task is retried.
        salt = F.hash(F.struct("*")).cast("long") + F.spark_partition_id()
        bucket = F.pmod(salt, _salt_count(key, scattered)).cast("int")
    df = df.withColumn("_lane", bucket)
    if copied:
        last_bucket = F.col("_lane") + _salt_count(key, copied) - 1
        df = df.where(F.col(key).isNotNull())
        df = df.withColumn("_lane", F.explode(F.sequence("_lane", last_bucket)))
    # Hashing the key with the salt makes the first join column selective, which keeps sorts fast.
    return df.withColumn("_lane", F.xxhash64(key, "_lane"))


def _salt_count(key: str, salt_counts: SaltCounts) -> Column:
    salt_map = F.expr(
        "map({})".format(", ".join(f"{slot}L, {n}" for slot, n in salt_counts.items()))
    )
    return F.coalesce(F.try_element_at(salt_map, _hash_slot(F.col(key))), F.lit(1))


def _hash_slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))
