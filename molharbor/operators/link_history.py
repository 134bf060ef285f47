"""Compute link validity periods across daily changes to the store.

A *period* runs from ``valid_from`` (inclusive; null if valid from the start) to ``valid_to``
(exclusive; null if still valid). Periods are converted to +1/-1 deltas for a running sum by date.
Deltas are aggregated by day first, so window partitions and arrays have at most one entry per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molharbor.functions.tsv import null_if_empty
from molharbor.operators.joins import many_to_many_join, many_to_one_join, prefilter
from molharbor.operators.linking import (
    EXACT,
    NO_STEREO,
    select_linkable_compounds,
    explode_join_keys,
)
from molharbor.schema import KEY
from molharbor.storage import checkpoint

PAIR_KEY = ["compound_id", KEY]


def link_periods(
    compounds: DataFrame, stored: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return the contiguous validity periods per ``compound_id``, ``chem_id`` and ``match_type``.

    ``stored`` is the initial snapshot of the store. ``updates_df`` contains the row stored for each
    compound on each ``feed_date``. Null and empty InChIs never match.
    """
    join_keys_df = explode_join_keys(select_linkable_compounds(compounds))
    versions_df = updates_df.select(KEY, "feed_date", "std_inchi").unionByName(
        stored.select(KEY, "std_inchi"), allowMissingColumns=True
    )
    versions_df = versions_df.select(
        KEY, F.col("feed_date").alias("day"), null_if_empty("std_inchi")
    )
    periods_df = _states_to_periods(
        versions_df.toDF(KEY, "day", "inchi"), [KEY], "inchi"
    )
    periods_df = checkpoint(prefilter(periods_df, join_keys_df, "inchi"))

    candidates_df = join_keys_df.groupBy("compound_id", "inchi").agg(
        F.bool_or("is_own").alias("is_own")
    )
    deltas_df = many_to_many_join(
        checkpoint(candidates_df), periods_df, "inchi"
    ).select(*PAIR_KEY, "is_own", _steps())
    deltas_df = checkpoint(deltas_df.where("step > 0 OR day IS NOT NULL"))

    # An ID is ineligible for the fallback tier while it has an exact link to any stored row.
    exact_by_day = deltas_df.where("is_own").groupBy("compound_id", "day")
    exact_deltas_df = exact_by_day.agg(F.sum("step").alias("any"))
    exact_deltas_df = exact_deltas_df.groupBy("compound_id").agg(
        F.collect_list(F.struct("day", "any")).alias("exact_steps")
    )
    fallback_pairs_df = deltas_df.where("NOT is_own").select(*PAIR_KEY).distinct()
    exclusions_df = many_to_one_join(fallback_pairs_df, exact_deltas_df, "compound_id")

    exact_delta = F.when(F.col("is_own"), F.col("step")).alias("own")
    changes_df = deltas_df.select(*PAIR_KEY, "day", "step", exact_delta).unionByName(
        exclusions_df.select(*PAIR_KEY, F.inline("exact_steps")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    is_active = {
        c: F.zeroifnull(F.sum(F.sum(c)).over(window)) > 0
        for c in ("own", "step", "any")
    }
    tier = F.when(is_active["own"], EXACT).when(
        is_active["step"] & ~is_active["any"], NO_STEREO
    )
    tiers_df = (
        changes_df.repartition(*PAIR_KEY)
        .groupBy(*PAIR_KEY, "day")
        .agg(tier.alias("match_type"))
    )
    return _states_to_periods(tiers_df, PAIR_KEY, "match_type")


def merge_histories(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Merge two histories, where ``later_df`` starts from the final state of ``earlier_df``."""
    has_open_end = F.col("valid_to").isNull()
    has_open_start = F.col("valid_from").isNull()
    end_dates_df = later_df.where(has_open_start).select(*PAIR_KEY, "valid_to")
    spanning_df = (
        earlier_df.where(has_open_end).drop("valid_to").join(end_dates_df, PAIR_KEY)
    )
    return (
        earlier_df.where(~has_open_end)
        .unionByName(spanning_df)
        .unionByName(later_df.where(~has_open_start))
    )


def _steps() -> Column:
    bounds = (("valid_from", 1), ("valid_to", -1))
    deltas = [
        F.struct(F.col(bound).alias("day"), F.lit(delta).alias("step"))
        for bound, delta in bounds
    ]
    return F.inline(F.array(*deltas))


def _states_to_periods(states_df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Collapse each key's daily states into periods where ``column`` is constant and non-null."""
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        states_df.withColumn(
            "_unchanged", F.col(column).eqNullSafe(F.lag(column).over(window))
        )
        .where(~F.col("_unchanged"))
        .withColumns(
            {"valid_from": F.col("day"), "valid_to": F.lead("day").over(window)}
        )
        .where(F.col(column).isNotNull())
        .select(*keys, column, "valid_from", "valid_to")
    )
