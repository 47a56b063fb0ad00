"""Vectorized word splitting and hashing on UTF-8 bytes, without creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.arrays import ODD_MULTIPLIER, sizes_to_offsets, explode_indices, mix64


def _build_byte_table(characters: str) -> bytes:
    """Build a lookup table that marks the given ASCII characters and all non-ASCII bytes as word bytes."""
    return bytes(byte > 127 or chr(byte) in characters for byte in range(256))


NON_BLANK = _build_byte_table(
    "".join(chr(code) for code in range(128) if chr(code) not in string.whitespace)
)
ALPHANUMERIC = _build_byte_table(string.ascii_letters + string.digits)
LETTERS = _build_byte_table(string.ascii_letters)

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode texts and replace non-ASCII punctuation with spaces, preserving character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7F]", " "
    )


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts, indexed consecutively across the chunk. Null texts have no words."""

    data: bytes  # Concatenated texts, each followed by one space
    text_bounds: np.ndarray  # Byte offset of each text in data
    starts: np.ndarray  # Byte offset of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # Index of each text's first word

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes = NON_BLANK) -> "Words":
        """Split texts into words, defined as maximal runs of bytes in ``alphabet``."""
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_bounds = sizes_to_offsets(pc.binary_length(padded_texts).to_numpy())
        data = (
            bytes(padded_texts.buffers()[2] or b"")[: text_bounds[-1]]
            + b" " * _LANE_BYTES
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(alphabet), bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.packed_bytes(self.starts, sizes)
            + sizes.astype(np.uint64) * ODD_MULTIPLIER
        )
        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        if len(long_words):
            extra_lanes = (sizes[long_words] - 1) // _LANE_BYTES
            word_indices, lanes = explode_indices(extra_lanes)
            offsets = self.starts[long_words][word_indices] + _LANE_BYTES * (lanes + 1)
            tail_hashes = mix64(
                self.packed_bytes(
                    offsets, self.ends[long_words][word_indices] - offsets
                )
                + lanes.astype(np.uint64) * ODD_MULTIPLIER
            )
            hashes[long_words] = mix64(
                hashes[long_words] * ODD_MULTIPLIER
                + np.add.reduceat(tail_hashes, sizes_to_offsets(extra_lanes)[:-1])
            )
        return hashes

    def packed_bytes(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack the first ``sizes`` bytes at each offset, up to eight, into a uint64."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return lanes[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, _LANE_BYTES)]

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the start index of every shingle of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(width, len(self) + width)
            <= np.repeat(self.bounds[1:], self.counts)
        )

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words. Only the hashes at :meth:`shingle_starts` are valid."""
        n_windows = max(len(self) - width + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, width):
            hashes *= ODD_MULTIPLIER
            hashes += self.hashes[offset : offset + n_windows]
        return mix64(hashes)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each non-empty range, joined by single spaces."""
        joined, offsets = self.joined
        return map(
            joined.__getitem__,
            map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
        )

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        sizes = self.ends[word_indices] - self.starts[word_indices]
        parent_indices, byte_indices = explode_indices(sizes)
        word_bytes = np.frombuffer(self.data, np.uint8)[
            self.starts[word_indices][parent_indices] + byte_indices
        ]
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def character_places(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the corresponding texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.text_bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    @cached_property
    def joined(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and the byte offset of each word in it."""
        gap_starts = np.append(0, self.ends + 1)
        gap_ends = np.append(self.starts, len(self.data))
        nonempty_gaps = np.flatnonzero(gap_ends > gap_starts)
        gap_indices, offsets = explode_indices(
            gap_ends[nonempty_gaps] - gap_starts[nonempty_gaps]
        )
        joined = np.delete(
            np.frombuffer(self.data, np.uint8),
            gap_starts[nonempty_gaps][gap_indices] + offsets,
        )
        word_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        joined[word_offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), word_offsets
