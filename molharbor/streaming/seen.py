"""Track which feed lines a stream has processed, to deduplicate redelivered lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.operators.pruning import build_path_range_filter
from molharbor.sinks.table import VersionedTable
from molharbor.streaming.batches import apply_once

WORD_KEY = ["file_path", "word"]


def line_word() -> Column:
    """Return the bitmap ``word`` index for ``line_no``. Each word covers 64 consecutive lines."""
    return F.shiftright("line_no", 6).alias("word")


def line_bit() -> Column:
    return F.expr("shiftleft(1L, int(line_no & 63))")


class SeenLines:
    """An append-only bitmap table with one bit per line.

    Each micro-batch reads the bitmap words for the directories it touches and appends its new bits.
    """

    def __init__(self, parent_table: VersionedTable) -> None:
        self.table = VersionedTable(parent_table.spark, f"{parent_table.path}/seen")
        self.table.create_if_absent("file_path string, word bigint, bits bigint")

    def admit(self, bitmap_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's ``bits`` (one row per word) and return those not seen before.

        Replaying a micro-batch returns the same result.
        """

        def find_unseen_bits(state_df: DataFrame) -> DataFrame:
            seen_df = state_df.where(
                build_path_range_filter(bitmap_df)
            ).withColumnRenamed("bits", "known")
            combined_df = bitmap_df.select(*WORD_KEY, "bits").unionByName(
                seen_df, allowMissingColumns=True
            )
            unseen_bits = F.bit_or("bits").bitwiseAND(
                F.bitwise_not(F.zeroifnull(F.bit_or("known")))
            )
            unseen_df = (
                combined_df.groupBy(*WORD_KEY)
                .agg(unseen_bits.alias("bits"))
                .where("bits != 0")
            )
            return unseen_df.sortWithinPartitions(*WORD_KEY)

        version = apply_once(self.table, batch_id, find_unseen_bits, self.table.append)
        return self.table.read(replace(version, parts=version.parts[-1:]))
