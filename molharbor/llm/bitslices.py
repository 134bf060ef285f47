"""Arithmetic on bit-sliced integers.

Slice ``k`` of an attribute is a bitmap of the rows that have bit ``k`` set, so one machine word
covers 64 rows. Sums and top-k selection follow Rinfret, O'Neil and O'Neil, "Bit-Sliced Index
Arithmetic" (SIGMOD 2001). All functions are vectorized over a batch of queries.
"""

from __future__ import annotations

import numpy as np

from molharbor.llm.arrays import concat_ranges


def to_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap indices and row indices of all set bits, ordered by bitmap, then row."""
    bitmap_indices, word_indices = np.nonzero(bitmaps)
    bits = np.unpackbits(
        bitmaps[bitmap_indices, word_indices].view(np.uint8), bitorder="little"
    )
    positions, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
    return bitmap_indices[positions], word_indices[positions] * 64 + bit_offsets


def to_slices(values: np.ndarray) -> np.ndarray:
    """Encode a non-negative (rows, attributes) matrix as bitmaps indexed by attribute and slice."""
    bit_depth = max(1, int(values.max(initial=0)).bit_length())
    return np.stack(
        [to_bitmaps(values.T >> k & 1 > 0) for k in range(bit_depth)], axis=1
    )


def values_at(slices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Decode the given rows of a matrix encoded by ``to_slices``."""
    bits = (
        slices[:, :, row_indices >> 6] >> (row_indices & 63).astype(np.uint64) & 1
    ).view(np.int64)
    return (bits << np.arange(slices.shape[1])[:, None]).sum(axis=1).T


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return each query's weighted sum of the attributes as bit slices, least significant first.

    Each weight is decomposed into signed powers of two, each of which adds the attribute's slices
    at a shift. A negative term adds their complement, which offsets all rows of a query by the
    same constant.
    """
    num_attributes, bit_depth, num_words = slices.shape
    flat_slices = slices.reshape(-1, num_words)
    bitmaps = np.concatenate(
        [flat_slices, ~flat_slices, np.zeros((1, num_words), np.uint64)]
    )
    digits = _signed_digits(weights)
    query_ids, attribute_ids, shifts = np.nonzero(digits)
    lsb_indices = (
        attribute_ids + num_attributes * (digits[query_ids, attribute_ids, shifts] < 0)
    ) * bit_depth

    sum_slices, carries = [], []
    while len(sum_slices) < shifts.max(initial=0) + bit_depth or carries:
        slice_indices = len(sum_slices) - shifts
        in_range = (slice_indices >= 0) & (slice_indices < bit_depth)
        counts = np.bincount(query_ids[in_range], minlength=len(weights))
        terms = np.full(
            (max(1, counts.max()) if not carries else counts.max(), len(weights)), -1
        )
        terms[concat_ranges(0, counts), query_ids[in_range]] = (
            lsb_indices + slice_indices
        )[in_range]
        sum_slice, carries = _carry_save_add(np.concatenate([bitmaps[terms], *carries]))
        sum_slices.append(sum_slice)
    return sum_slices


def top_rows(
    sum_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the candidates confirmed in the top ``k`` and those tied at the cutoff."""
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bits in reversed(sum_slices):
        tentative = confirmed | tied & bits
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, tentative)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    return confirmed, tied


def _signed_digits(weights: np.ndarray) -> np.ndarray:
    """Return each weight's non-adjacent form: digits -1, 0 and 1, with the fewest nonzero."""
    digits = []
    while weights.any() or not digits:
        digits.append((weights & 1) * (2 - (weights & 3)))
        weights = (weights - digits[-1]) >> 1
    return np.stack(digits, axis=-1)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight bitmaps in place with carry-save adders and return the sum and carries."""
    carries = []
    while len(bitmaps) >= 3:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0].copy(), carries
