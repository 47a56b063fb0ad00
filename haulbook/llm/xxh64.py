"""Vectorized XXH64 over byte ranges. Most shingles are short, so one library call per shingle would be much slower."""

from itertools import repeat

import numpy as np
import xxhash

# The five primes from the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_STRIPE_BYTES = 32


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Return the unsigned hash of each half-open range of ``data``."""
    hashes = _hash_short_inputs(
        data + bytes(_STRIPE_BYTES),
        starts,
        np.minimum(ends - starts, _STRIPE_BYTES - 1),
        seed,
    )
    long_indices = np.flatnonzero(ends - starts >= _STRIPE_BYTES)
    long_inputs = map(
        data.__getitem__,
        map(slice, starts[long_indices].tolist(), ends[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_inputs, repeat(seed)),
        np.uint64,
        len(long_indices),
    )
    return hashes


def _hash_short_inputs(
    padded: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash inputs shorter than one stripe, consuming 8-byte lanes, then a 4-byte word, then the remaining bytes."""
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        active = np.flatnonzero(lengths >= offset + 8)
        hashes[active] = (
            _rotate_left(
                hashes[active]
                ^ _rotate_left(lanes[starts[active] + offset] * _P2, 31) * _P1,
                27,
            )
            * _P1
            + _P4
        )

    tails = lanes[starts + (lengths & ~7)]
    active = np.flatnonzero(lengths & 4 > 0)
    hashes[active] = (
        _rotate_left(hashes[active] ^ (tails[active] & 0xFFFFFFFF) * _P1, 23) * _P2
        + _P3
    )
    tails[active] >>= 32
    for byte_index in range(3):
        active = np.flatnonzero(lengths & 3 > byte_index)
        hashes[active] = (
            _rotate_left(
                hashes[active] ^ (tails[active] >> 8 * byte_index & 0xFF) * _P5, 11
            )
            * _P1
        )

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
