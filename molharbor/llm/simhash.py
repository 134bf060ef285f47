"""Find near-duplicate documents by joining SimHash fingerprints on covering-code anchor points.

The join follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (ICDT 2014). The anchors are the Hamming code of length 63 with one free bit added.
That code is perfect: each 64-bit fingerprint is within one bit of exactly one anchor, its *home*
anchor. A fingerprint probes every anchor within that radius plus the distance threshold, which
covers the home anchors of all its neighbours.

Fingerprints are deduplicated first. At most 64 then share a home anchor, so no group of duplicates
or near duplicates, however large, can turn an anchor into a hot key.

At distance 2, a fingerprint probes about 680 anchors, but most share their leading bits. The
anchors are therefore range-partitioned into *regions* with equal numbers of fingerprints. A
fingerprint is shuffled once per region it probes, then replicated to that region's anchors.
Fingerprints whose home anchor is in a region form the build side of its join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from molharbor.llm.frames import (
    ROW_KEY,
    SaveFn,
    wrap_rows,
    row_key,
    unwrap_rows,
    with_components,
    workspace,
)
from molharbor.llm.hashing import xxh64
from molharbor.llm.text import LOWER_CASE, split_words, make_text_udf
from molharbor.operators.joins import lookup_join, many_to_one_join
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.storage import checkpoint

COVERING_RADIUS = 1
MAX_DISTANCE = 3

# Target maximum number of build-side fingerprints per region.
REGION_ROWS = 1 << 20

_PROBE_TO_BUILD_RATIO = 2
_PROBE_BATCH_SIZE = 1 << 18


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles all count. A text
    shorter than ``shingle_words`` is one shingle. Null texts and texts without words hash to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", 1 << 18
    )(text)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ID) for every
    row, including duplicates. Only ``doc_id`` and ``text`` are read, and texts are not truncated.
    Null and empty texts share fingerprint 0. A row with a null ID is linked like any other but
    never supplies the component ID. Empty input produces an empty result.
    """
    with workspace(docs.sparkSession, "simhash") as save:
        members = _assign_duplicate_groups(docs, shingle_words, max_distance, save)
        return checkpoint(members.select("doc_id", "fingerprint", "component_id"))


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group found by ``simhash_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text.
    """
    with workspace(docs.sparkSession, "simhash") as save:
        min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", *ROW_KEY)).alias("first")
        min_keys = (
            _assign_duplicate_groups(docs, shingle_words, max_distance, save)
            .groupBy("root")
            .agg(min_key)
        )
        keys_to_keep = checkpoint_and_measure(
            min_keys.select(*(f"first.{name}" for name in ROW_KEY))
        )
    rows = wrap_rows(docs, *row_key()).join(
        keys_to_keep.join_side(), ROW_KEY, "left_semi"
    )
    return unwrap_rows(rows.dropDuplicates(ROW_KEY))


def close_pairs(
    fingerprints: DataFrame, max_distance: int, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Return the unique pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A task holds about ``region_rows`` build rows and twice as many probe rows. A region with more
    probe rows is salted, with its build rows replicated to every salt (the ``lane`` column).
    Neither region size nor salting affects the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    fingerprints = fingerprints.select("fingerprint")
    offsets = anchor_offsets(COVERING_RADIUS + max_distance)
    assign = partial(
        _assign_regions,
        offsets=offsets,
        cuts=_compute_region_bounds(fingerprints, region_rows),
    )
    rows = checkpoint(
        fingerprints.mapInArrow(assign, "region int, fingerprint long, home boolean")
    )
    n_salts = F.ceil(F.count("*") / (region_rows * _PROBE_TO_BUILD_RATIO)).alias(
        "lanes"
    )
    rows = lookup_join(
        rows, checkpoint_and_measure(rows.groupBy("region").agg(n_salts)), "region"
    )

    probe_salt = F.pmod(F.xxhash64("fingerprint"), "lanes")
    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    salt = F.explode(F.when(F.col("home"), all_salts).otherwise(F.array(probe_salt)))
    rows = rows.withColumn("lane", salt).withColumn(
        "guest", F.col("lane") == probe_salt
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_at_anchors(
            pa.Table.from_batches(list(batches)), offsets, max_distance
        )

    return (
        rows.drop("lanes")
        .groupBy("region", "lane")
        .applyInArrow(compare, "a long, b long")
    )


def nearest_anchors(fingerprints: np.ndarray) -> np.ndarray:
    """Return the codeword within one bit of each fingerprint."""
    syndromes = _syndromes(fingerprints)
    return fingerprints ^ ((syndromes > 0).astype(np.uint64) << syndromes)


def anchor_offsets(radius: int) -> list[np.ndarray]:
    """Return, per syndrome, the XOR masks that map a fingerprint to anchors within ``radius``."""
    bits = [1 << pos for pos in range(64)]
    masks = [
        sum(flips) for size in range(radius + 1) for flips in combinations(bits, size)
    ]
    masks = np.array(masks, np.uint64)
    syndromes = _syndromes(masks)
    return [masks[syndromes == syndrome] for syndrome in range(64)]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, save: SaveFn
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = save(docs.select("doc_id", *row_key(), fingerprint))
    distinct = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    edges = close_pairs(distinct, max_distance)
    groups = with_components(
        distinct.withColumnRenamed("fingerprint", "node"), edges, save
    )
    groups = save(
        groups.select(F.col("node").alias("fingerprint"), "root", "component_id")
    )
    return many_to_one_join(rows, groups, "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWER_CASE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    ends = words.starts[first_words + np.repeat(widths, counts)] - 1
    hashes = xxh64(words.data, words.starts[first_words], ends)

    # Each addition updates eight packed one-byte counters, so sum at most 255 shingles at a time.
    run_bounds = np.append(
        np.flatnonzero(concat_ranges(0, counts) % 255 == 0), len(hashes)
    )
    sums = [
        run_sums(hashes >> bit & 0x0101010101010101, run_bounds) for bit in range(8)
    ]
    bit_counts = np.stack([packed.view(np.uint8) for packed in sums], axis=1).reshape(
        -1, 64
    )
    bit_counts = run_sums(bit_counts, lengths_to_offsets(-(-counts // 255)), np.int64)
    bits = np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
    return pa.array(bits.ravel().view(np.int64))


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Return the XOR of the positions of all set bits, which is 0 for a codeword. Bit 0 is free."""
    syndromes = np.zeros(len(values), np.uint8)
    for parity_bit in range(6):
        parity_mask = np.uint64(
            sum(1 << pos for pos in range(64) if pos >> parity_bit & 1)
        )
        syndromes |= (np.bitwise_count(values & parity_mask) & 1) << parity_bit
    return syndromes


def _compute_region_bounds(fingerprints: DataFrame, region_rows: int) -> np.ndarray:
    """Compute region boundaries as home anchor quantiles, so dense ranges are split more finely."""

    # Shift right by one bit so unsigned values keep their order as Spark's signed longs.
    def anchor_sort_key(values: pa.Array) -> pa.Array:
        return pa.array(
            (nearest_anchors(values.to_numpy().view(np.uint64)) >> 1).view(np.int64)
        )

    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_regions = max(2, parallelism, math.ceil(fingerprints.count() / region_rows))
    quantiles = F.expr(
        "array({})".format(", ".join(f"{n / n_regions}D" for n in range(1, n_regions)))
    )
    keys = fingerprints.select(
        F.arrow_udf(anchor_sort_key, "long")("fingerprint").alias("home")
    )
    (bounds,) = keys.agg(F.percentile_approx("home", quantiles, 20 * n_regions)).first()
    return np.unique(np.array(bounds or [], np.uint64) << 1)


def _iter_nearby_anchors(
    fingerprints: np.ndarray, offsets: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of fingerprints with the home anchor and a row of nearby anchors for each."""
    step = _PROBE_BATCH_SIZE // max(map(len, offsets))
    syndromes = _syndromes(fingerprints)
    for syndrome in np.unique(syndromes):
        group = fingerprints[syndromes == syndrome]
        for probes in np.split(group, range(step, len(group), step)):
            yield probes, nearest_anchors(probes), probes[:, None] ^ offsets[syndrome]


def _assign_regions(
    batches: Iterator[pa.RecordBatch], offsets: list[np.ndarray], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the regions each fingerprint probes. A pair is compared at its larger home anchor."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for probes, home_anchors, anchors in _iter_nearby_anchors(
            fingerprints, offsets
        ):
            regions = np.searchsorted(
                cuts, np.sort(np.maximum(anchors, home_anchors[:, None])), "right"
            )
            rows, cols = np.nonzero(np.diff(regions, prepend=-1))
            yield pa.record_batch(
                [
                    regions[rows, cols].astype(np.int32),
                    probes[rows].view(np.int64),
                    cols == 0,
                ],
                ["region", "fingerprint", "home"],
            )


def _compare_at_anchors(
    group: pa.Table, offsets: list[np.ndarray], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join a region's probe and build fingerprints by anchor, then filter by Hamming distance."""
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    build_side = fingerprints[group["home"].to_numpy()]
    if not len(build_side):
        return
    build_side = build_side[np.argsort(nearest_anchors(build_side))]
    build_keys = nearest_anchors(build_side)
    for probes, home_anchors, anchors in _iter_nearby_anchors(
        fingerprints[group["guest"].to_numpy()], offsets
    ):
        in_range = (anchors >= np.maximum(home_anchors, build_keys[0])[:, None]) & (
            anchors <= build_keys[-1]
        )
        probe_idx = lengths_to_run_ids(in_range.sum(axis=1))
        anchors = anchors[in_range]
        starts = np.searchsorted(build_keys, anchors)
        matched = build_keys[starts] == anchors
        counts = (
            np.searchsorted(build_keys, anchors[matched], "right") - starts[matched]
        )
        probe_idx = np.repeat(probe_idx[matched], counts)
        build_idx = concat_ranges(starts[matched], counts)
        a, b = build_side[build_idx], probes[probe_idx]
        # Fingerprints with the same home anchor match in both directions, so keep only one.
        is_canonical = (build_keys[build_idx] != home_anchors[probe_idx]) | (a < b)
        if (close := is_canonical & (np.bitwise_count(a ^ b) <= max_distance)).any():
            yield pa.record_batch(
                [a[close].view(np.int64), b[close].view(np.int64)], ["a", "b"]
            )
