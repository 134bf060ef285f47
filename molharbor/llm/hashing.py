"""Vectorized 64-bit hash functions for NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

# The seed of Spark's ``xxhash64``, and the five primes of the XXH64 specification.
SEED = 42
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> 33
    values *= _P2
    values ^= values >> 29
    values *= _P3
    values ^= values >> 32
    return values


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the unsigned XXH64 of each span of a byte array, matching Spark's ``xxhash64``."""
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    state = lengths.astype(np.uint64) + (_P5 + SEED)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate(state[rows] ^ lane, 27) * _P1 + _P4
    tail_lengths = lengths.astype(np.uint8) & 7
    rows = np.flatnonzero(tail_lengths >= 4)
    lane = (uint64_view[ends[rows] - tail_lengths[rows]] & 0xFFFFFFFF) * _P1
    state[rows] = _rotate(state[rows] ^ lane, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        rows = np.flatnonzero(tail_lengths & 3 >= remaining)
        state[rows] = (
            _rotate(state[rows] ^ data[ends[rows] - remaining] * _P5, 11) * _P1
        )
    hashes = mix64(state)

    # Few words or shingles fill a whole stripe, so fall back to the C library for those.
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), ends[rows].tolist())
    digests = (xxhash.xxh64_intdigest(padded[start:end], SEED) for start, end in spans)
    hashes[rows] = np.fromiter(digests, np.uint64, len(rows))
    return hashes


class RollingHash:
    """Rabin-Karp rolling hash that hashes any contiguous span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        inverse = np.uint64(pow(int(_P1), -1, 1 << 64))
        self._unshift = np.cumprod(np.full(len(symbols), inverse))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * np.cumprod(np.full(len(symbols), _P1)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
