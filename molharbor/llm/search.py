"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of segments, each holding the bit slices of a few thousand quantised vectors.
Every query block is paired with every segment to form a *tile*. Within a tile, all scores are
summed with bitmap arithmetic, the top rows are selected from the most significant slice down, and
ties at the cutoff are broken by ID. Each segment emits at most k candidates per query, which a
final step reduces to the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molharbor.llm import bitslices
from molharbor.llm.arrays import concat_ranges
from molharbor.llm.vectors import as_matrix, is_finite
from molharbor.storage import checkpoint

# Average number of vector components per index segment and per query block.
SEGMENT_CELLS = 1 << 20
BLOCK_CELLS = 1 << 14

# Number of (segment, block) pairs per task. Bounds task memory and the cost of a retry.
TILES_PER_TASK = 512

_GROUP_SCHEMA = (
    "part long, scale double, ids binary, lows binary, depth int, slices binary"
)
_WORDS_PER_BATCH = 1 << 16


def build_index(
    vectors: DataFrame, scale: float = 256, cells: int = SEGMENT_CELLS
) -> DataFrame:
    """Quantise each ``embedding`` to ``floor(scale * x)`` and index it by its integer ``vec_id``.

    The result is a regular table with one row per segment, so it can be written and read back.

    A row is skipped if its ID or vector is null, a component is null or not finite, or its
    quantised norm is so large (2 ** 31) that a score could overflow 64 bits. Vectors with fewer
    dimensions are zero-padded. Exact duplicate rows are indexed once. Other columns are ignored,
    and empty input produces an empty index.
    """
    is_valid = F.col("vec_id").isNotNull() & is_finite("embedding")
    valid_rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        is_valid
    )
    (total_cells,) = valid_rows.agg(F.count("*") * F.max(F.size("embedding"))).first()
    segment_id = F.pmod(
        F.xxhash64("vec_id"), F.lit(max(1, math.ceil((total_cells or 0) / cells)))
    )
    grouped = valid_rows.distinct().withColumn("part", segment_id).groupBy("part")
    return checkpoint(
        grouped.applyInArrow(lambda rows: _build_segment(rows, scale), _GROUP_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return up to ``k`` indexed rows with the highest inner products for each query.

    Queries are filtered and quantised as in ``build_index``, and never match a row with their own
    ``vec_id``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller ID. Different queries with the same ID share one ranking. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    max_segment, scale = index.agg(F.max("part"), F.max("scale")).first()
    blocks = build_index(queries, scale or 1, cells)
    (max_block,) = blocks.agg(F.max("part")).first()

    def replicate(
        df: DataFrame, key: str, other_key: str, max_id: int | None
    ) -> DataFrame:
        other_id = F.explode(
            F.sequence(F.lit(0), F.lit(max_id or 0).cast("long"))
        ).alias(other_key)
        return df.select(
            F.col("part").alias(key), other_id, F.struct("*").alias(f"{key}_rows")
        )

    # Spark would coalesce these few small rows into one task, though each is expensive to process.
    n_tasks = _task_count(
        index.sparkSession, ((max_segment or 0) + 1) * ((max_block or 0) + 1)
    )
    segments, blocks = (
        side.repartition(n_tasks, "segment", "block")
        for side in (
            replicate(index, "segment", "block", max_block),
            replicate(blocks, "block", "segment", max_segment),
        )
    )
    tiles = segments.join(blocks.hint("shuffle_hash"), ["segment", "block"])
    hits = tiles.mapInArrow(
        partial(_search_tiles, k=k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _task_count(spark: SparkSession, n_tiles: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(n_tiles, shuffle_partitions), math.ceil(n_tiles / TILES_PER_TASK))


class _Segment:
    """Vectors sorted by ID and stored as bit-sliced offsets from each dimension's minimum."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], "<i8")
        self._lows = np.frombuffer(row["lows"], "<i8")
        self.slices = np.frombuffer(row["slices"], "<u8").reshape(
            len(self._lows), row["depth"], -1
        )

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return bitslices.values_at(self.slices, rows) + self._lows


def _build_segment(rows: pa.Table, scale: float) -> pa.Table:
    rows = rows.sort_by("vec_id")
    with np.errstate(over="ignore"):
        values = np.floor(as_matrix(rows["embedding"]).astype(np.float64) * scale)
        in_range = (values**2).sum(axis=1) < 2.0**62
    values = values[in_range].astype(np.int64)
    if not values.shape[1]:
        values = np.zeros((len(values), 1), np.int64)
    min_values = values.min(axis=0, initial=1 << 31)
    slices = bitslices.to_slices(values - min_values)
    segment = {
        "part": rows["part"][:1],
        "scale": [float(scale)],
        "ids": [rows["vec_id"].to_numpy()[in_range].tobytes()],
        "lows": [min_values.tobytes()],
        "depth": pa.array([slices.shape[1]], pa.int32()),
        "slices": [slices.tobytes()],
    }
    return pa.table(segment).filter([bool(in_range.any())])


def _search_tiles(tiles: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for segment, block in zip(batch["segment_rows"], batch["block_rows"]):
            segment, block = _Segment(segment.as_py()), _Segment(block.as_py())
            n_dims, _, n_words = segment.slices.shape
            step = max(1, _WORDS_PER_BATCH // (n_dims * n_words))
            chunks = np.split(
                np.arange(len(block.ids)), range(step, len(block.ids), step)
            )
            yield pa.concat_batches(
                [
                    _segment_top_k(segment, block.ids[rows], block.vectors(rows), k)
                    for rows in chunks
                ]
            )


def _segment_top_k(
    segment: _Segment, ids: np.ndarray, weights: np.ndarray, k: int
) -> pa.RecordBatch:
    n_dims = min(len(segment.slices), weights.shape[1])
    sums = bitslices.weighted_sums(segment.slices[:n_dims], weights[:, :n_dims])
    top, tied = bitslices.top_rows(
        sums, bitslices.to_bitmaps(segment.ids != ids[:, None]), k
    )

    # Rows are sorted by ID, so filling the remaining slots in order breaks ties by smallest ID.
    (queries, rows), (tied_queries, tied_rows) = bitslices.set_bits(
        top
    ), bitslices.set_bits(tied)
    remaining_slots = k - np.bincount(queries, minlength=len(ids))
    selected = (
        concat_ranges(0, np.bincount(tied_queries)) < remaining_slots[tied_queries]
    )
    queries = np.append(queries, tied_queries[selected])
    rows = np.append(rows, tied_rows[selected])
    scores = (segment.vectors(rows)[:, :n_dims] * weights[queries, :n_dims]).sum(axis=1)
    return pa.record_batch(
        {"query_id": ids[queries], "vec_id": segment.ids[rows], "score": scores}
    )
