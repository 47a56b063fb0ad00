"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding a word
and its one-bit neighbours gives at most six codewords. Two words that differ in one or two bits share such a
neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

MAX_HAMMING_DISTANCE = 5

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_CODEWORDS = 6

# (bit offset, width) of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a table of XOR masks, indexed by syndrome and padded with -1.

    Each mask converts a word's top twelve bits into the index of a nearby codeword.
    """
    errors = np.array(flip_masks(_WORD_BITS, 3))
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    flips = np.array(flip_masks(_WORD_BITS, 1))
    masks = np.sort(
        (flips ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _syndromes(flips)])
        >> _CHECK_BITS
    )
    masks[:, 1:][masks[:, 1:] == masks[:, :-1]] = -1
    return np.sort(masks)[:, -_MAX_CODEWORDS:].astype(np.int16)


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices that each word and its one-bit neighbours decode to, padded to six with -1."""
    corrections = _CORRECTIONS[_syndromes(words)]
    return np.where(corrections < 0, -1, (words >> _CHECK_BITS)[:, None] ^ corrections)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys and their fingerprint indices. Fingerprints within ``max_distance`` bits share a key.

    Each key combines two of the three segments. By the pigeonhole principle, two bit errors leave one segment
    unchanged, so its raw value is combined with a codeword of the next: up to 18 keys of 33 bits. Five bit errors
    leave two segments with at most two each, so codewords are used for both: up to 108 keys of 24 bits.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    keys, fingerprint_indices = [], []
    for segment_index, segment in enumerate(segments):
        left = (
            segment[:, None, None]
            if max_distance <= 2
            else codewords[segment_index][:, :, None]
        )
        right = codewords[(segment_index + 1) % len(segments)][:, None, :]
        is_valid = (left >= 0) & (right >= 0)
        keys.append(
            ((segment_index << _WORD_BITS | left) << _INDEX_BITS | right)[is_valid]
        )
        fingerprint_indices.append(np.nonzero(is_valid)[0])
    return np.concatenate(keys), np.concatenate(fingerprint_indices)
