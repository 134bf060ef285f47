"""Partition the suffixes of a corpus by variable-length prefix into groups that fit in memory.

A prefix is *oversized* if the suffixes that start with it exceed the target group size. Each suffix
is assigned to its shortest prefix that is not oversized, so the oversized prefixes form the top of
the suffix tree, above all subtrees. As with a range partitioner, sizes are estimated from a sample.
Sampling error affects only partition balance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.llm.arrays import lengths_to_run_ids, concat_ranges
from molharbor.llm.hashing import xxh64
from molharbor.llm.text import split_words, text_batches
from molharbor.storage import checkpoint

# Every task needs the oversized prefixes, so only this many of the largest (128 MB) are extended.
# Past this limit, some groups exceed the target size.
MAX_OVERSIZED_PREFIXES = 1 << 24

_SAMPLES_PER_GROUP = 64
_WHOLE_SUFFIX = 1 << 30


class Suffixes:
    """The first ``n_suffixes`` suffixes of each ``text`` in a batch, by row and word offset."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        counts = batch["n_suffixes"].to_numpy()
        self._words = words = split_words(batch["text"])
        self.rows = lengths_to_run_ids(counts)
        self.skipped = concat_ranges(0, counts)
        self._firsts = words.bounds[self.rows] + self.skipped
        self.lengths = words.counts[self.rows] - self.skipped
        self.sizes = (
            words.starts[self._firsts + self.lengths] - words.starts[self._firsts]
        )

    def prefixes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` words of the suffixes at ``indices``."""
        first_words = self._firsts[indices]
        starts = self._words.starts
        ends = starts[first_words + np.minimum(self.lengths[indices], length)]
        return (
            xxh64(self._words.data, starts[first_words], ends) + np.uint64(length)
        ).view(np.int64)

    def texts(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self._words.joined(self._firsts[indices], lengths)


@dataclass(frozen=True)
class PrefixPartitioner:
    """The top of the suffix tree, stored as sorted hashes of oversized prefixes of ``lengths``."""

    lengths: list[int]
    overfull: np.ndarray

    def descend(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's assigned prefix hash and the depth of its longest oversized prefix.

        If the whole suffix is oversized, that depth is its full length and it needs no subtree.
        """
        prefixes, depths = np.zeros((2, len(suffixes.rows)), np.int64)
        active = np.arange(len(prefixes))
        for length in self.lengths:
            prefixes[active] = hashes = suffixes.prefixes(active, length)
            lo, hi = (
                np.searchsorted(self.overfull, hashes, side)
                for side in ("left", "right")
            )
            if not len(active := active[hi > lo]):
                break
            depths[active] = np.minimum(suffixes.lengths[active], length)
        return prefixes, depths


def build_prefix_partitioner(
    phrases: DataFrame, window: int, group_bytes: int
) -> PrefixPartitioner:
    """Find oversized prefixes at power-of-two lengths, at ``window`` and at full suffix length."""
    lengths = sorted(
        {*(1 << n for n in range(window.bit_length())), window, _WHOLE_SUFFIX}
    )
    sample = partial(
        _sample_prefixes, lengths=lengths, unit=group_bytes / _SAMPLES_PER_GROUP
    )
    sizes = phrases.select("n_suffixes", "text").mapInArrow(
        sample, "prefix long, size double"
    )
    sizes = sizes.groupBy("prefix").agg(
        F.sum("size").alias("size"), F.count("*").alias("suffixes")
    )
    oversized = checkpoint(
        sizes.where((F.col("size") > group_bytes) & (F.col("suffixes") > 1))
    )
    limit = min(oversized.count(), MAX_OVERSIZED_PREFIXES)
    largest = oversized.orderBy(F.desc("size")).limit(limit).select("prefix").toArrow()
    return PrefixPartitioner(lengths, np.sort(largest["prefix"].to_numpy()))


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], lengths: list[int], unit: float
) -> Iterator[pa.RecordBatch]:
    """Sample about one suffix per ``unit`` bytes and yield its prefixes with weighted sizes."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        units = pc.binary_length(batch["text"]).to_numpy() / unit
        probs = np.minimum(units * batch["n_suffixes"].to_numpy(), 1)
        sample = batch.append_column("odds", pa.array(probs)).filter(
            rng.random(len(probs)) < probs
        )
        for chunk in text_batches([sample]):
            suffixes = Suffixes(chunk)
            weights = suffixes.sizes / chunk["odds"].to_numpy()[suffixes.rows]
            prefixes = [
                suffixes.prefixes(np.arange(len(weights)), length) for length in lengths
            ]
            yield pa.record_batch(
                {
                    "prefix": np.concatenate(prefixes),
                    "size": np.tile(weights, len(lengths)),
                }
            )
