"""Connected components of a graph with 64-bit node IDs.

The algorithm alternates the large-star and small-star steps from Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), and needs a roughly logarithmic number of
iterations even on long chains. Before each iteration, every task also contracts the edges in its
partition. Edges are range-partitioned by ID, and corrections mostly link neighbouring IDs, so this
local contraction alone resolves most chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.operators.joins import lookup_join
from molharbor.session import register_pickle_by_value
from molharbor.storage import checkpoint, scratch_folder, written_to

# Limits how many edges a task contracts at once, to bound its memory use.
CHUNK_EDGES = 2_000_000

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum ID in its component.

    Root nodes get no row of their own.
    """
    a, b = edges[0], edges[1]
    edges = edges.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    edges = checkpoint(edges.distinct())
    with scratch_folder(edges.sparkSession, "components") as folder:
        for step in count():
            edges = checkpoint(
                edges.repartitionByRange("node", "root")
                .sortWithinPartitions("node", "root")
                .mapInArrow(
                    lambda batches: _contract(batches, chunk_size),
                    "node long, root long",
                )
            )
            if _is_star_forest(edges):
                return edges
            # A checkpoint would propagate Spark's size estimate, which every self-join squares.
            edges = written_to(
                f"{folder}/{step}", _small_star(checkpoint(_large_star(edges)))
            )


def merge_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find forest. ``roots[n]`` is the minimum node in n's tree."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that points to a smaller node has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "node").alias("points")
    )
    return degrees.where(F.col("points") & (F.col("degree") > 1)).isEmpty()


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _least_neighbours(edges).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _least_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _contract(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    num_buffered = 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            num_buffered += buffer[-1].num_rows
            if num_buffered >= chunk_size:
                yield _as_stars(pa.Table.from_batches(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _as_stars(pa.Table.from_batches(buffer))


def _as_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace each connected component of ``edges`` with a star centred on its minimum node."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    ids, inverse = np.unique(endpoints, return_inverse=True)
    roots = merge_trees(np.arange(len(ids)), *np.split(inverse, 2))
    is_leaf = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_leaf], "root": ids[roots[is_leaf]]})
