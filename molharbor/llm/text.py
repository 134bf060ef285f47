"""Vectorised word splitting for Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slices_by_size,
)
from molharbor.llm.hashing import xxh64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 16


def byte_table(separators: Iterable[int] = WHITESPACE, lower: bool = False) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in table)


PRESERVE_CASE = byte_table()
LOWER_CASE = byte_table(lower=True)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds every word followed by one space. Word ``i`` begins at ``starts[i]``, and text
    ``t`` has the words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spaced(self) -> pa.Array:
        """Return each word with its trailing space."""
        return to_binary_array(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts[:-1], self.starts[1:] - 1)

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Return the distinct words as a single text, and each original word's index into it."""
        encoded = self.spaced().dictionary_encode()
        data, starts = from_binary_array(encoded.dictionary)
        return (
            Words(data, starts, np.array([0, len(starts) - 1])),
            encoded.indices.to_numpy(),
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return spans of ``counts`` words starting at ``indices``, as space-joined binary values.

        Each span must have at least one word.
        """
        data = self.data.data
        ends = self.starts[indices + counts] - 1
        spans = [
            data[lo:hi] for lo, hi in zip(self.starts[indices].tolist(), ends.tolist())
        ]
        offsets = lengths_to_offsets(ends - self.starts[indices])
        return to_binary_array(np.frombuffer(b"".join(spans), np.uint8), offsets)


def split_words(
    texts: pa.Array | pa.ChunkedArray, table: bytes = PRESERVE_CASE
) -> Words:
    """Split texts on the bytes that ``table`` maps to spaces. A null text has no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    raw, text_starts = from_binary_array(padded)
    data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    is_space = data == SPACE
    is_extra_space = is_space.copy()
    is_extra_space[1:] &= is_space[:-1]
    drop_indices = np.flatnonzero(is_extra_space)
    if len(drop_indices):
        data = data[~is_extra_space]
        is_space = data == SPACE
        text_starts = text_starts - np.searchsorted(drop_indices, text_starts)
    starts = np.concatenate([[0], np.flatnonzero(is_space) + 1])
    return Words(data, starts, np.searchsorted(starts, text_starts))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function over Arrow arrays, the first of which holds texts.

    ``func`` receives slices of about ``slice_bytes`` bytes, however large Spark's batches are.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = list(text_slices(columns[0], slice_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")
