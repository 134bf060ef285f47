"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens (those that contribute to
the loss). Packing uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011): among the examples that fit, select the one whose demand vector has the largest
weighted dot product with the remaining capacity.

Examples are hash-partitioned into pools of a few thousand, and each pool is packed by one task.
This is the only shuffle, and it costs at most one partially filled sequence per pool.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from molharbor.llm.hashing import mix64
from molharbor.llm.text import text_batches
from molharbor.llm.tokenizing import TOKEN_BYTES, TOKEN_TYPE, broadcast_encoder

# Upper bounds on the average pool size.
POOL_TOKENS = 6_000_000
POOL_EXAMPLES = 4096

_TEXT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    By default, an example is split only if it exceeds a limit on its own. If ``max_padding`` is
    set, examples are also split to fill sequences that would otherwise have more than
    ``max_padding`` unused tokens.
    """

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.max_padding or 0) < 0
        ):
            raise ValueError(
                "Limits must be positive, and the padding cannot be negative."
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and pack as in ``pack_examples``.

    All tokens contribute to the loss. A null or empty text becomes an example with only ``eos_id``.
    """
    # Use the byte count as an upper bound on the token count to avoid tokenizing twice.
    totals = docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _TEXT_BATCH_BYTES):
            examples = batch.append_column(
                "token_ids", encoder.value.closed(batch["text"], eos_id)
            )
            yield examples.append_column("loss_mask", pa.nulls(len(batch), pa.binary()))

    return _pack(docs.select("doc_id", "text"), tokenize, limits, _pool_count(*totals))


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pools: int | None = None,
) -> DataFrame:
    """Assign every token of every example to exactly one sequence, and return the segments.

    Each example has a ``doc_id``, binary ``token_ids`` and an optional ``loss_mask`` with one byte
    per token. A token contributes to the loss unless its mask byte is present and 0. Other columns
    are ignored. If ``pools`` is not given, an initial pass derives it from the input size.

    Each segment has a ``doc_id``, a ``start`` and ``length`` within the example's ``doc_tokens``, a
    ``sequence_id`` and ``offset`` within that sequence, and its own ``loss_tokens``, ``token_ids``
    and ``loss_mask``. Segments in a sequence are contiguous. Sequence IDs are unique but not
    consecutive.

    Duplicate rows and rows with a null ``doc_id`` are all packed, and are distinguished by
    ``example_id``. Examples with null or empty ``token_ids`` produce no segments, and oversized
    examples produce several. Ties go to the lowest ``example_id``, so packing is deterministic for
    the same input partitions. Empty input returns an empty DataFrame.
    """
    mask = (
        F.col("loss_mask")
        if "loss_mask" in examples.columns
        else F.lit(None).cast("binary")
    )
    examples = examples.select("doc_id", "token_ids", mask.alias("loss_mask"))
    if pools is None:
        num_tokens = F.zeroifnull(F.sum(F.octet_length("token_ids"))) / TOKEN_BYTES
        pools = _pool_count(*examples.agg(F.count("*"), num_tokens).first())
    return _pack(examples, iter, limits, pools)


def assemble_sequences(
    segments_df: DataFrame, length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    Returns ``sequence_id``, ``token_ids``, ``loss_mask`` and ``segment_lengths``. Each sequence is
    padded to ``length`` unless its unpadded length is a power of two. Padding tokens are masked out
    of the loss.
    """
    mask = F.coalesce(
        F.hex("loss_mask"), F.repeat(F.lit("01"), F.col("length").cast("int"))
    )
    segment = F.struct(
        "offset", "length", F.hex("token_ids").alias("ids"), mask.alias("mask")
    )
    sequences = segments_df.repartition("sequence_id").groupBy("sequence_id")
    sequences = sequences.agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("used"),
    )
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(length - F.col("used"))
        .cast("int")
    )
    pad_values = {"ids": pad_id.to_bytes(TOKEN_BYTES, "little").hex(), "mask": "00"}
    ids, mask = (
        F.unhex(
            F.concat(
                F.array_join(f"pieces.{name}", ""),
                F.repeat(F.lit(pad_value), pad_length),
            )
        )
        for name, pad_value in pad_values.items()
    )
    return sequences.select(
        "sequence_id",
        ids.alias("token_ids"),
        mask.alias("loss_mask"),
        F.col("pieces.length").alias("segment_lengths"),
    )


def place_by_dot_product(masks: list[np.ndarray], limits: SequenceLimits) -> np.ndarray:
    """Pack items, given as loss masks, into sequences. Each item must fit in an empty sequence.

    Returns one row per segment: item index, start, length, loss token count, sequence and offset.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array(
        [[len(mask), 1, np.count_nonzero(mask)] for mask in masks], float
    ).T.copy()
    # Weight each dimension by its mean demand, with all quantities normalised by capacity.
    weights = demands.mean(axis=1) / capacity**3
    token_counts, _, loss_token_counts = demands
    segments = []
    for sequence_id in count():
        if not token_counts.any():
            return np.array(segments, np.int64)
        remaining = capacity.copy()
        while remaining[0] and remaining[1] and (pending := token_counts > 0).any():
            candidates = (
                pending
                & (token_counts <= remaining[0])
                & (loss_token_counts <= remaining[2])
            )
            if not candidates.any():
                if (
                    limits.max_padding is None
                    or remaining[0] <= limits.max_padding
                    or not remaining[2]
                ):
                    break
                candidates = pending
            item_idx = np.argmax(
                np.where(candidates, (weights * remaining) @ demands, -1)
            )
            start = len(masks[item_idx]) - int(token_counts[item_idx])
            length = _fitting_length(
                masks[item_idx][start:], int(remaining[0]), int(remaining[2])
            )
            loss_tokens = np.count_nonzero(masks[item_idx][start : start + length])
            segments.append(
                (
                    item_idx,
                    start,
                    length,
                    loss_tokens,
                    sequence_id,
                    capacity[0] - remaining[0],
                )
            )
            remaining -= (length, 1, loss_tokens)
            demands[:, item_idx] -= (length, 0, loss_tokens)


def _pack(
    rows: DataFrame,
    to_examples: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    limits: SequenceLimits,
    pools: int,
) -> DataFrame:
    id_type = rows.schema["doc_id"].dataType.simpleString()
    metadata_schema = f"doc_id {id_type}, example_id long, doc_tokens long, start long"
    payload_schema = "token_ids binary, loss_mask binary"
    segments_df = rows.withColumn(
        "salt", F.xxhash64("doc_id", F.spark_partition_id())
    ).mapInArrow(
        lambda batches: _split_oversized(to_examples(batches), limits),
        f"{metadata_schema}, {payload_schema}",
    )
    segments_df = segments_df.withColumn(
        "pool", F.pmod(F.xxhash64("example_id", "start"), F.lit(pools))
    )
    return segments_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits),
        f"{metadata_schema}, length long, sequence_id long, offset long, loss_tokens long, {payload_schema}",
    )


def _pool_count(num_examples: int, num_tokens: float) -> int:
    return max(
        1, math.ceil(num_examples / POOL_EXAMPLES), math.ceil(num_tokens / POOL_TOKENS)
    )


def _fitting_length(mask: np.ndarray, max_tokens: int, max_loss_tokens: int) -> int:
    """Return the length of the longest prefix that satisfies both limits."""
    prefix = mask[:max_tokens]
    if np.count_nonzero(prefix) <= max_loss_tokens:
        return len(prefix)
    return int(np.flatnonzero(prefix)[max_loss_tokens])


class _TokenBuffer:
    """Holds the token IDs and loss masks of a batch of rows for slicing into segments."""

    def __init__(self, rows: pa.RecordBatch | pa.Table) -> None:
        ids, offsets = from_binary_array(rows["token_ids"], TOKEN_TYPE)
        self._ids = np.split(ids, offsets[1:-1])
        self._given = rows["loss_mask"].to_pylist()
        default_mask = np.ones(np.diff(offsets).max(initial=0), np.uint8)
        self.masks = [
            (
                default_mask[:n]
                if mask is None
                else np.frombuffer(mask[:n].ljust(n, b"\1"), np.uint8)
            )
            for n, mask in zip(np.diff(offsets).tolist(), self._given)
        ]

    def cut(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> dict[str, pa.Array]:
        spans = [
            (row, slice(a, b)) for row, a, b in zip(rows, starts, starts + lengths)
        ]
        ids = np.concatenate([self._ids[row][span] for row, span in spans])
        masks = [
            None if self._given[row] is None else self.masks[row][span].tobytes()
            for row, span in spans
        ]
        return {
            "token_ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            "loss_mask": pa.array(masks, pa.binary()),
        }

    def digests(self) -> np.ndarray:
        pairs = zip(self._ids, self._given)
        checksums = (zlib.crc32(mask or b"", zlib.crc32(ids)) for ids, mask in pairs)
        return np.fromiter(checksums, np.uint64)


def _split_oversized(
    batches: Iterator[pa.RecordBatch], limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    """Split examples into segments that fit in an empty sequence, and assign each example an ID.

    Duplicate rows are numbered in order of occurrence. This spreads duplicates across pools, and a
    retried task generates the same IDs regardless of input row order.
    """
    key_counts: Counter[int] = Counter()
    for batch in batches:
        token_buffer = _TokenBuffer(batch)
        keys = batch["salt"].to_numpy().view(np.uint64) ^ mix64(token_buffer.digests())
        segments = []
        for row, (key, mask) in enumerate(zip(keys.tolist(), token_buffer.masks)):
            key_counts[key] += 1
            start = 0
            while start < len(mask):
                length = _fitting_length(
                    mask[start:], limits.tokens, limits.loss_tokens
                )
                segments.append((row, key_counts[key], len(mask), start, length))
                start += length
        if segments:
            rows, occurrences, doc_tokens, starts, lengths = np.array(
                segments, np.int64
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "example_id": keys[rows].view(np.int64) + occurrences,
                    "doc_tokens": doc_tokens,
                    "start": starts,
                    **token_buffer.cut(rows, starts, lengths),
                }
            )


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    pool = pool.sort_by([("example_id", "ascending"), ("start", "ascending")])
    token_buffer = _TokenBuffer(pool)
    placements = place_by_dot_product(token_buffer.masks, limits)
    rows, starts, lengths, loss_token_counts, sequence_ids, offsets = placements.T
    return pa.table(
        {
            **{
                name: pool[name].take(rows)
                for name in ("doc_id", "example_id", "doc_tokens")
            },
            "start": pool["start"].to_numpy()[rows] + starts,
            "length": lengths,
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_ids,
            "offset": offsets,
            "loss_tokens": loss_token_counts,
            **token_buffer.cut(rows, starts, lengths),
        }
    )
