"""Near-duplicate embeddings, found exactly by a subspace pigeonhole join.

Unit vectors with a cosine of at least t lie within the squared distance 2 - 2t. A random rotation
spreads that distance evenly over the coordinates, which are then split into small blocks. By the
pigeonhole principle, some block holds no more than its share of the distance. So each block is
range-joined under its share, and the union of these candidates is verified in double precision.
No link can be missed.

A block's range join uses a grid. A vector lives in one cell and visits the cells that its ball
touches. Crowded cells are cut into tiles of bounded size, which are swept along one coordinate.
Each pair is counted only in the first block that admits it. Pairs never leave their tile: it
reports how many links each vector has, and a spanning forest. Equal vectors are merged beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sparse_flatnonzero,
)
from molharbor.llm.frames import SaveFn, with_components, workspace
from molharbor.llm.vectors import as_matrix, is_finite
from molharbor.operators.components import merge_trees
from molharbor.operators.joins import lookup_join
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.storage import checkpoint

# Rotated coordinates are rounded to multiples of 1 / _SCALE. Block distances are then integers
# below 2 ** 24, which every task computes alike and exactly in single precision.
_QUANTIZATION_SCALE = 1024
_DIGEST_COLUMNS = ["long_hash", "short_hash"]
_PROBE_TO_BUILD_RATIO = 4
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class JoinLayout:
    """How the join is divided. None of this changes its result.

    A block has up to ``block_width`` coordinates. Its grid aims at ``cell_rows`` vectors per cell,
    with cuts taken from at most ``sample_rows`` vectors. A tile holds up to twice ``cell_rows``
    residents, and four times as many visitors.
    """

    block_width: int = 8
    cell_rows: int = 4096
    sample_rows: int = 4096
    seed: int = 0


def embedding_groups(
    vectors: DataFrame, min_cosine: float = 0.9, layout: JoinLayout = JoinLayout()
) -> DataFrame:
    """Link all rows whose ``embedding`` values have at least ``min_cosine``, and group them.

    Returns for every row its ``vec_id``, ``n_links`` to other rows, ``component_id``, the least ID
    that links reach, and whether it is ``kept`` as that one. Other columns are ignored.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing.
    A shorter vector is continued with zeros. A cosine equal to the threshold links. Repeated rows
    link with each other. A row with a null ID links, but names no group and is not kept. An empty
    table gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1.")
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding")
    with workspace(vectors.sparkSession, "embeddings") as save:
        nodes = rows.where(usable).groupBy("embedding")
        nodes = nodes.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        nodes = save(
            nodes.select(
                "*", *_digests(), F.monotonically_increasing_id().alias("node")
            )
        )
        groups = _cluster_vectors(nodes, min_cosine, layout, save)
        component = F.coalesce("component_id", "vec_id")
        labelled = rows.select("vec_id", *_digests()).join(
            groups, _DIGEST_COLUMNS, "left"
        )
        return checkpoint(
            labelled.select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
            )
        )


def _digests() -> list[Column]:
    """96 bits by which rows find the result of their vector, without shuffling it again."""
    # The hashes skip null components, so the length goes in too.
    hashes = [
        digest("embedding", F.size("embedding")) for digest in (F.xxhash64, F.hash)
    ]
    return [column.alias(name) for column, name in zip(hashes, _DIGEST_COLUMNS)]


@dataclass(frozen=True)
class _Subspaces:
    """The rotation, each block's coordinates and budget, and the grid's cuts on each coordinate."""

    rotation: np.ndarray
    blocks: list[slice]
    budgets: list[int]
    cuts: list[np.ndarray]

    def codes(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = _rescale_rows(as_matrix(embeddings, len(self.rotation)))
        matrix *= _QUANTIZATION_SCALE / np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.rint(matrix @ self.rotation).astype(np.int16)

    def cells(
        self, codes: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own cell, and pairs of a row and a higher cell in its reach."""
        budget = self.budgets[block]
        radius = math.sqrt(self.budgets[block])
        rows = np.arange(len(codes))
        homes, cells, spent = np.zeros((3, len(codes)), np.int64)
        for values, cuts in zip(
            codes.T[self.blocks[block]], self.cuts[self.blocks[block]]
        ):
            homes = homes * (len(cuts) + 1) + np.searchsorted(cuts, values, "right")
            low, high = np.searchsorted(
                cuts, values[rows] + [[-radius], [radius]], "right"
            )
            slabs = concat_ranges(low, high - low + 1)
            origins = lengths_to_run_ids(high - low + 1)
            rows, edges = rows[origins], np.r_[-np.inf, cuts, np.inf]
            gaps = np.clip(values[rows], edges[slabs], edges[slabs + 1]) - values[rows]
            cells, spent = (
                cells[origins] * (len(cuts) + 1) + slabs,
                spent[origins] + gaps**2,
            )
            rows, cells, spent = (
                column[spent <= budget] for column in (rows, cells, spent)
            )
        return homes, rows[cells > homes[rows]], cells[cells > homes[rows]]


def _fit_subspaces(
    nodes: DataFrame, min_cosine: float, layout: JoinLayout
) -> _Subspaces:
    size = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    node_total, width = (figure or 1 for figure in size)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(layout.seed).normal(size=(width, width))
    )
    parts = np.array_split(np.arange(width), math.ceil(width / layout.block_width))
    # Rounding moves a difference by at most one unit per coordinate, which the budget allows for.
    reach = _QUANTIZATION_SCALE * math.sqrt((2 - 2 * min_cosine) / width) + 1
    budgets = [math.ceil(reach**2 * len(part)) for part in parts]
    subspaces = _Subspaces(
        rotation, [slice(p[0], p[-1] + 1) for p in parts], budgets, []
    )

    draw = F.pmod(_DIGEST_COLUMNS[0], F.lit(node_total))
    sample = nodes.where(draw < layout.sample_rows).select("embedding").toArrow()
    codes = (
        subspaces.codes(sample["embedding"]) if len(sample) else np.zeros((1, width))
    )
    halvings = max(0, math.ceil(math.log2(node_total / layout.cell_rows)))
    cuts = []
    for part in parts:
        for place, coordinate in enumerate(part):
            slabs = 1 << (halvings + len(part) - 1 - place) // len(part)
            cuts.append(
                np.unique(
                    np.quantile(codes[:, coordinate], np.arange(1, slabs) / slabs)
                )
            )
    return replace(subspaces, cuts=cuts)


def _cluster_vectors(
    nodes: DataFrame, min_cosine: float, layout: JoinLayout, save: SaveFn
) -> DataFrame:
    """The digests of each distinct vector, with its rows' ``n_links`` and ``component_id``."""
    subspaces = _fit_subspaces(nodes, min_cosine, layout)
    tiles = _build_tiles(nodes, subspaces, 2 * layout.cell_rows, save).groupBy(
        "cell", "across", "down"
    )
    reports = tiles.applyInArrow(
        lambda tile: _join_tile(tile, subspaces, min_cosine),
        "node long, links long, root long",
    )
    reports = save(reports)
    links = reports.groupBy("node").agg(F.sum("links").alias("links"))
    forest = reports.select("node", "root")
    groups = with_components(
        nodes.drop("embedding").join(links, "node", "left"), forest, save
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return save(
        groups.select(*_DIGEST_COLUMNS, n_links.alias("n_links"), "component_id")
    )


def _build_tiles(
    nodes: DataFrame, subspaces: _Subspaces, tile_rows: int, save: SaveFn
) -> DataFrame:
    """Send vectors to cells, and cut each cell so that a resident meets a visitor in one tile.

    In its ``home`` cell a vector is both: resident in one column of tiles, and visitor in one row.
    """
    nodes = nodes.select("node", "copies", "embedding")
    schema = f"{nodes.schema.toDDL()}, code binary, stays array<struct<cell: long, home: boolean>>"
    placed = save(nodes.mapInArrow(partial(_assign_cells, subspaces=subspaces), schema))
    stays = placed.select("node", "copies", "embedding", "code", F.inline("stays"))

    home = F.col("home")
    shapes = stays.groupBy("cell").agg(
        F.ceil(F.count_if(home) / tile_rows).alias("across"),
        F.ceil(F.count("*") / (tile_rows * _PROBE_TO_BUILD_RATIO)).alias("down"),
    )
    stays = lookup_join(
        stays, checkpoint_and_measure(shapes.where("across > 0")), "cell"
    )
    column, row = (
        F.pmod(F.xxhash64("node", F.lit(axis)), axis) for axis in ("across", "down")
    )
    columns, rows = (
        F.sequence(F.lit(0), F.col(axis) - 1) for axis in ("across", "down")
    )
    return (
        stays.withColumns({"column": column, "row": row})
        .withColumn("across", F.explode(columns))
        .withColumn("resident", home & (F.col("across") == F.col("column")))
        .withColumn(
            "down", F.explode(F.when(F.col("resident"), rows).otherwise(F.array("row")))
        )
        .withColumn("visitor", F.col("down") == F.col("row"))
        .drop("column", "row")
    )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], subspaces: _Subspaces
) -> Iterator[pa.RecordBatch]:
    """Add each vector's rotated ``code`` and its ``stays`` in the cells of all blocks."""
    block_total = len(subspaces.blocks)
    for batch in (
        whole[n : n + 512] for whole in batches for n in range(0, len(whole), 512)
    ):
        codes = subspaces.codes(batch["embedding"])
        everyone = np.arange(len(batch))
        stays = []
        for block in range(block_total):
            homes, rows, cells = subspaces.cells(codes, block)
            stays.append([everyone, homes * block_total + block, np.ones_like(homes)])
            stays.append([rows, cells * block_total + block, np.zeros_like(cells)])
        stays = np.concatenate(stays, axis=1)
        rows, cells, home = stays[:, np.argsort(stays[0], kind="stable")]
        stays = pa.StructArray.from_arrays([cells, home > 0], ["cell", "home"])
        stays = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)).astype(np.int32), stays
        )
        code = to_binary_array(
            codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
        )
        yield batch.append_column("code", code).append_column("stays", stays)


def _join_tile(tile: pa.Table, subspaces: _Subspaces, min_cosine: float) -> pa.Table:
    """For each linked vector of a tile, its links there and the root of its tree."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b in _find_verified_pairs(tile, subspaces, min_cosine):
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots = merge_trees(roots, a, b)
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _find_verified_pairs(
    tile: pa.Table, subspaces: _Subspaces, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify a tile's candidates, and keep the links that no earlier block admits."""
    block = tile["cell"][0].as_py() % len(subspaces.blocks)
    codes = (
        from_binary_array(tile["code"], np.int16)[0]
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    vectors = _rescale_rows(as_matrix(tile["embedding"], len(subspaces.rotation)))
    norms = _squared_norms(vectors)
    earlier = [codes[:, part] for part in subspaces.blocks[:block]]
    earlier = [(part, _squared_norms(part)) for part in earlier]

    nodes = tile["node"].to_numpy()
    home = tile["home"].to_numpy()
    sides = [np.flatnonzero(tile[role].to_numpy()) for role in ("visitor", "resident")]
    for a, b in _range_join(
        codes[:, subspaces.blocks[block]], *sides, subspaces.budgets[block]
    ):
        # Two vectors of one cell visit each other, and only one of these visits counts.
        once = ~home[a] | (nodes[a] < nodes[b])
        a, b = a[once], b[once]
        linked = (
            _pair_dot_products(vectors, a, b) / np.sqrt(norms[a] * norms[b])
            >= min_cosine
        )
        a, b = a[linked], b[linked]
        for (part, squares), budget in zip(earlier, subspaces.budgets):
            apart = (
                squares[a] + squares[b] - 2 * _pair_dot_products(part, a, b) > budget
            )
            a, b = a[apart], b[apart]
        yield a, b


def _range_join(
    points: np.ndarray, visitors: np.ndarray, residents: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a visitor and a resident within a squared distance, in bounded portions.

    Both are sorted along the coordinate with the fewest cuts. A strip of visitors then meets only
    the band of residents that is in reach along it.
    """
    along, radius = points[:, -1], math.isqrt(budget)
    visitors, residents = (
        rows[np.argsort(along[rows])] for rows in (visitors, residents)
    )
    squares = _squared_norms(points)
    ones = np.ones(len(points), np.float32)
    left = np.column_stack([-2 * points, squares, ones])
    right = np.column_stack([points, ones, squares])[residents].T.copy()
    places = along[residents]
    step = max(1, _PAIR_BATCH_SIZE // max(len(residents), 1))
    held, held_pairs = [], 0
    for start in range(0, len(visitors), step):
        strip = visitors[start : start + step]
        low = np.searchsorted(places, along[strip[0]] - radius)
        high = np.searchsorted(places, along[strip[-1]] + radius, "right")
        near = sparse_flatnonzero(left[strip] @ right[:, low:high] <= budget)
        a, b = np.divmod(near, max(high - low, 1))
        held.append((strip[a], residents[low + b]))
        held_pairs += len(near)
        if held_pairs >= _PAIR_BATCH_SIZE // 64 or start + step >= len(visitors):
            yield tuple(map(np.concatenate, zip(*held)))
            held, held_pairs = [], 0


def _pair_dot_products(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of pairs of rows. Dense sets of pairs take one matrix product."""
    used_a, used_b = (np.bincount(rows, minlength=1) > 0 for rows in (a, b))
    if 0 < used_a.sum() * used_b.sum() <= 32 * len(a):
        products = matrix[np.flatnonzero(used_a)] @ matrix[np.flatnonzero(used_b)].T
        return products[np.cumsum(used_a)[a] - 1, np.cumsum(used_b)[b] - 1]
    return np.einsum("ij,ij->i", matrix[a], matrix[b])


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled by powers of two where their squares could overflow."""
    if matrix.itemsize < 8:
        return matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
