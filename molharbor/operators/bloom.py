"""A Bloom filter of the store's InChIs, represented as a table so that it scales with the store.

This is a blocked filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): all bits of an InChI lie in one 256-bit block, and each block is a row. Building
it takes one aggregation and probing it takes one equi-join. It uses about four bytes per stored
row, exposes no chemical structures, and has a false positive rate of about 1 in 10,000.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.operators.joins import many_to_one_join
from molharbor.operators.linking import explode_join_keys

INCHIS_PER_BLOCK = 10
WORDS = ("word_0", "word_1", "word_2", "word_3")


def build_inchi_bloom_filter(stored: DataFrame) -> DataFrame:
    """Build one row per non-empty block. Each has ``block_total``, making it self-describing."""
    inchi = F.col("std_inchi")
    num_blocks = max(1, math.ceil(stored.count() / INCHIS_PER_BLOCK))
    return (
        stored.where(inchi.isNotNull())
        .select(*_address(inchi, num_blocks))
        .groupBy("block")
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _masks().items()])
        .withColumn("block_total", F.lit(num_blocks).cast("long"))
    )


def screen_inchis(compounds: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the filter for each distinct ``inchi``, returning its ``row_total`` and ``may_link``.

    ``may_link`` can have false positives but no false negatives.
    """
    first_block = bloom_filter.select("block_total").first()
    num_blocks = first_block.block_total if first_block else 1
    inchi_counts = compounds.groupBy("inchi").agg(F.count("*").alias("row_total"))
    probes = explode_join_keys(
        inchi_counts.withColumn("structure", F.col("inchi"))
    ).select("structure", "row_total", *_address(F.col("inchi"), num_blocks))
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) == mask for word, mask in _masks().items())
    )
    return (
        many_to_one_join(probes, bloom_filter.select("block", *WORDS), "block", "left")
        .groupBy(F.col("structure").alias("inchi"), "row_total")
        .agg(F.bool_or(all_bits_set.eqNullSafe(True)).alias("may_link"))
    )


def _address(inchi: Column, num_blocks: int) -> tuple[Column, Column]:
    """Return an InChI's block index and an independent hash that selects its bits in the block."""
    block = F.pmod(F.xxhash64(inchi), F.lit(num_blocks))
    return block.alias("block"), F.xxhash64(F.lit("bits"), inchi).alias("bits")


def _masks() -> dict[str, Column]:
    """Build each word's bitmask from two bits, each selected by a separate six bits of the hash."""

    def build_bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))"

    return {
        word: F.expr(f"{build_bit_expr(2 * i)} | {build_bit_expr(2 * i + 1)}")
        for i, word in enumerate(WORDS)
    }
