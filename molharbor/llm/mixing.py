"""Upsample and downsample documents to match target source weights.

Uses only built-in DataFrame functions. Source sizes are computed with map-side partial aggregation,
and sampling rates are joined back to the documents with a broadcast or salted join, so a dominant
source does not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.llm.frames import wrap_rows, unwrap_rows, with_rank
from molharbor.llm.text import word_count
from molharbor.operators.joins import lookup_join
from molharbor.operators.sizing import checkpoint_and_measure


@dataclass(frozen=True)
class Mixture:
    """Source weights and size limits for a data mixture.

    ``weights`` maps source names to weights; unlisted sources get weight 0. If it is a sequence,
    weights are assigned round-robin to the sources in code point order, nulls last. The total
    target size is ``budget`` times the corpus word count. Each source is capped at ``max_repeats``
    times its own size, and any excess is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.budget, self.max_repeats]
        if not weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "A mixture needs weights, and finite figures that are not negative."
            )


def source_rates(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and sampling ``rate`` for each ``source``."""
    size = word_count("text") if size is None else size
    totals_df = docs.groupBy("source").agg(
        F.zeroifnull(F.sum(size)).alias("source_size")
    )
    sources_df = checkpoint_and_measure(
        _with_weights(checkpoint_and_measure(totals_df).rows, mixture.weights)
    ).rows
    cap = F.col("source_size") * float(mixture.max_repeats)
    uncapped_target = F.col("weight") * _water_filling_level(
        sources_df, cap, mixture.budget
    )
    target = F.when(F.col("weight") > 0, F.least(cap, uncapped_target)).otherwise(0.0)
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return sources_df.withColumns({"target": target, "rate": rate})


def with_copies(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the number of ``copies``.

    ``copies`` is the source's rate, stochastically rounded: its integer part, plus one with
    probability equal to its fractional part. The draw is a hash of the seed and ``doc_id``, so it
    is deterministic, and rows with the same ID (including null) get the same draw. ``size``
    defaults to the word count of the full ``text``.

    Null or empty texts have size 0, and a null ``source`` is treated as a separate source. A source
    with no words has target 0 and gets no copies. Duplicate rows are all counted. The added columns
    overwrite input columns with the same names. Empty input returns an empty DataFrame.
    """
    size = word_count("text") if size is None else size
    join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    rates = checkpoint_and_measure(
        source_rates(docs, mixture, size).select(
            join_key, "source_size", "target", "rate"
        )
    )
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "row.doc_id"), 11
    ) / float(1 << 53)
    base_copies = F.floor("rate")
    copies = base_copies + (draw < F.col("rate") - base_copies).cast("long")
    joined_df = lookup_join(wrap_rows(docs, join_key, size.alias("size")), rates, "key")
    return unwrap_rows(
        joined_df.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged the number of times set by ``with_copies``."""
    size = word_count("text") if size is None else size
    copies_df = with_copies(
        wrap_rows(docs, "doc_id", "source", size.alias("size")), mixture, F.col("size")
    )
    return unwrap_rows(
        copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), copies_df.copies.cast("int")))
        )
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_array = F.lit([float(weight) for weight in weights])
        ranked_df = with_rank(sources_df, [F.asc_nulls_last("source")])
        weight_idx = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn("weight", F.get(weight_array, weight_idx)).drop(
            "rank"
        )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    for name, value in weights.items():
        weight = weight.when(F.col("source") == name, float(value))
    return sources_df.withColumn("weight", weight.otherwise(0.0))


def _water_filling_level(sources_df: DataFrame, cap: Column, budget: float) -> float:
    """Compute the words per unit of weight at which the capped targets sum to the budget.

    Each iteration redistributes the remaining budget among the uncapped sources, until no more
    sources reach their cap.
    """
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * level)
        remaining_budget, uncapped_weight = sources_df.agg(
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if remaining_budget / uncapped_weight <= level * (1 + 1e-12):
            return level
        level = remaining_budget / uncapped_weight
