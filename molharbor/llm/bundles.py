"""Pack many small numeric rows into a single Spark row to reduce shuffle overhead.

A bundle holds one task's rows for one ``shard``, with each column encoded as a binary value.
Within a task, rows are represented as a dict of NumPy arrays keyed by column name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from molharbor.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_run_ids,
    run_sums,
)

Columns = dict[str, np.ndarray]


def bundle_schema(*column_names: str) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in column_names)])


def pack_bundles(
    columns: Columns, shards: np.ndarray, dtypes: Mapping[str, type]
) -> pa.RecordBatch:
    """Pack rows into one bundle per non-empty shard, preserving row order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_bounds(shards[order])
    binary_columns = {
        name: to_binary_array(column.astype(dtypes[name], copy=False)[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shards[order[offsets[:-1]]], **binary_columns})


def unpack_bundles(bundles: pa.Table, dtypes: Mapping[str, type]) -> Columns:
    """Unpack all bundles into one NumPy array per column."""
    column_names = bundles.drop_columns("shard").column_names
    return {
        name: from_binary_array(bundles[name], dtypes[name])[0] for name in column_names
    }


def concat_bundles(
    batches: Sequence[pa.RecordBatch], column_names: Sequence[str]
) -> pa.Table:
    """Concatenate bundles with different schemas, filling missing ``column_names`` with nulls."""
    schema = pa.schema(
        [("shard", pa.int64()), *((name, pa.binary()) for name in column_names)]
    )
    tables = [schema.empty_table(), *map(pa.table, batches)]
    return pa.concat_tables(tables, promote_options="default")


def taken(columns: Columns, indexer: np.ndarray) -> Columns:
    return {name: column[indexer] for name, column in columns.items()}


def sum_by_key(columns: Columns, keys: Sequence[str], value_column: str) -> Columns:
    """Group by ``keys`` and sum ``value_column``, returning groups in ascending key order."""
    order, offsets = sorted_runs([columns[key] for key in keys])
    distinct_keys = taken({key: columns[key] for key in keys}, order[offsets[:-1]])
    return {
        **distinct_keys,
        value_column: run_sums(columns[value_column][order], offsets),
    }


def sorted_runs(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by key, and the offsets of the resulting equal-key runs."""
    index_bits = len(keys[0]).bit_length()
    codes = sort_codes(keys, 63 - index_bits)
    if codes.min(initial=0) < 0 or codes.max(initial=0) >> (63 - index_bits):
        order = np.argsort(codes)
        return order, run_bounds(codes[order])
    # Sorting with the row index packed into the low bits is several times faster than ``argsort``.
    packed = (codes << index_bits) | np.arange(len(codes))
    packed.sort()
    return packed & ((1 << index_bits) - 1), run_bounds(packed >> index_bits)


def sort_codes(keys: Sequence[np.ndarray], max_bits: int = 63) -> np.ndarray:
    """Encode each row's keys as a single order-preserving integer.

    Negative values are supported only with a single key column. If adding a key would exceed
    ``max_bits``, the existing codes are first replaced with their dense ranks.
    """
    codes = keys[0].astype(np.int64, copy=False)
    for key in keys[1:]:
        radix = int(key.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << max_bits:
            order, offsets = sorted_runs([codes])
            codes = np.empty_like(codes)
            codes[order] = lengths_to_run_ids(np.diff(offsets))
        codes = codes * radix + key
    return codes


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)
