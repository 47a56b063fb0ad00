"""Exact token counts using a SentencePiece model or a ``tokenizers`` file. Python workers return only the counts.

Texts are split at spaces that no token can span, so long texts are tokenized in small segments. With a SentencePiece
model, long segments without spaces, such as Chinese text or encoded data, are split further between characters that
are not adjacent in any token. Segments are deduplicated within each chunk and encoded in batches of roughly equal
byte size.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from haulbook.llm.arrays import sizes_to_offsets
from haulbook.llm.batches import annotate, byte_ranges, broadcast_model
from haulbook.llm.words import Words

_CHUNK_BYTES = 8 * 2**20
_ENCODER_BATCH_BYTES = 2**19
_LONG_PIECE_CHARS = 2**12

_SPACE = ord(" ")
_NON_SPACE_TABLE = bytes(byte != _SPACE for byte in range(256))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each row's full text, without a shuffle.

    ``tokenizer_path`` is a ``.model`` or ``.json`` file on the driver; its contents are broadcast. BOS, EOS and padding
    tokens are not counted, and truncation is disabled. Special tokens that appear in a text get the tokenizer's default
    handling. Texts are encoded unsplit if the tokenizer has no known safe split points.

    Null and empty texts have 0 tokens. Duplicate rows get the same count, and empty input returns an empty DataFrame.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is neither of: {', '.join(_LOADERS)}")
    tokenizer_broadcast = broadcast_model(
        docs.sparkSession, _TokenizerFile(path.suffix, path.read_bytes())
    )
    return annotate(
        docs,
        lambda texts: [tokenizer_broadcast.value.encoder.count(texts)],
        "n_tokens long",
        _CHUNK_BYTES,
    )


@dataclass(frozen=True)
class _Encoder:
    encode: Callable[
        [list[str]], list
    ]  # Returns one encoding per text, each supporting len()
    may_cut: (
        bool  # Safe to split at spaces: no token merges a space with the preceding word
    )
    adds_space: bool  # The tokenizer adds a prefix space, which replaces the space at the split point
    joined_pairs: frozenset[str] | None = (
        None  # All character bigrams that occur within tokens, if known
    )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.may_cut:
            return self._lengths(texts.fill_null(""))
        segments, bounds = self._cut(texts)
        return np.diff(sizes_to_offsets(self._lengths(segments))[bounds])

    def _lengths(self, segments: pa.Array) -> np.ndarray:
        dict_array = segments.dictionary_encode()
        token_counts = np.zeros(len(dict_array.dictionary), np.int64)
        is_long = (
            pc.utf8_length(dict_array.dictionary).to_numpy() > _LONG_PIECE_CHARS
        ) & (self.joined_pairs is not None)
        short_segments = dict_array.dictionary.filter(~is_long)
        short_indices = np.flatnonzero(~is_long)
        for batch in byte_ranges(short_segments, _ENCODER_BATCH_BYTES):
            token_counts[short_indices[batch]] = list(
                map(len, self.encode(short_segments[batch].to_pylist()))
            )
        token_counts[is_long] = [
            self._long_length(segment.as_py())
            for segment in dict_array.dictionary.filter(is_long)
        ]
        return token_counts[dict_array.indices.to_numpy()]

    def _long_length(self, segment: str) -> int:
        """Count the tokens in a long segment by encoding it in parts.

        Each part is prefixed with the preceding character, which absorbs the space added by the tokenizer. The token
        count of that prefix is then subtracted.
        """
        n_tokens = 0
        for start, end in self._parts(segment):
            prefix_start = max(start - 1, 0)
            with_prefix, prefix_only = self.encode(
                [segment[prefix_start:end], segment[prefix_start:start]]
            )
            n_tokens += len(with_prefix) - len(prefix_only)
        return n_tokens

    def _parts(self, segment: str) -> Iterator[tuple[int, int]]:
        """Yield ranges of the segment, each ending at the first safe split point once it reaches the minimum length."""
        start = 0
        while start < len(segment):
            candidate_ends = range(start + _LONG_PIECE_CHARS, len(segment))
            end = next(
                (
                    i
                    for i in candidate_ends
                    if segment[i - 1 : i + 1] not in self.joined_pairs
                ),
                len(segment),
            )
            yield start, end
            start = end

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at spaces where safe, returning the segments and the index of each text's first segment."""
        words = Words.split(texts, _NON_SPACE_TABLE)
        data = np.frombuffer(words.data, np.uint8)
        word_ends = words.ends
        text_ends = words.text_bounds[1:] - 1
        # In UTF-8, all non-ASCII whitespace and the SentencePiece space marker start with C2, E1, E2 or E3.
        after_whitespace = (
            (data[word_ends - 1] < _SPACE)
            | (data[word_ends - 2] == 0xC2)
            | np.isin(data[word_ends - 3], (0xE1, 0xE2, 0xE3))
        )
        split_points = word_ends[
            ~after_whitespace & (word_ends + 1 < text_ends[words.owners])
        ]

        boundaries = np.sort(np.concatenate([split_points, words.text_bounds]))
        dropped_offsets = (
            np.sort(np.concatenate([split_points, text_ends]))
            if self.adds_space
            else text_ends
        )
        offsets = (boundaries - np.searchsorted(dropped_offsets, boundaries)).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(np.delete(data, dropped_offsets))
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), np.searchsorted(boundaries, words.text_bounds)


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = model.id_to_piece(list(range(len(model))))
    has_cross_word_tokens = any(re.search("[^▁]▁", token) for token in tokens)
    probe = " A  ﬁ\té \x01 "
    only_escapes_spaces = model.normalize(probe) == "▁" + probe.replace(" ", "▁")
    return _Encoder(
        lambda texts: model.encode(texts, num_threads=1),
        may_cut=only_escapes_spaces and not has_cross_word_tokens,
        adds_space=True,
        joined_pairs=_joined_pairs(tokens) if only_escapes_spaces else None,
    )


def _joined_pairs(tokens: list[str]) -> frozenset[str]:
    """Return the character bigrams in SentencePiece tokens, with spaces in both marker and literal form."""
    bigrams = {bigram for token in tokens for bigram in pairwise(token)}
    variants = (
        product(*(char.replace("▁", "▁ ") for char in bigram)) for bigram in bigrams
    )
    return frozenset(map("".join, chain.from_iterable(variants)))


def _load_tokenizers(content: bytes) -> _Encoder:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    probe = "a b 1 2 . , é 中 'x 's"
    segments = [probe[:1], *re.findall(" [^ ]+", probe)]

    def pre_tokenize(text: str) -> list[str]:
        text = model.normalizer.normalize_str(text) if model.normalizer else text
        return [part for part, _ in model.pre_tokenizer.pre_tokenize_str(text)]

    splits_at_spaces = bool(model.pre_tokenizer) and pre_tokenize(probe) == sum(
        map(pre_tokenize, segments), []
    )
    added_tokens_consume_spaces = any(
        " " in token["content"] or token["rstrip"]
        for token in json.loads(content)["added_tokens"]
    )
    can_split = splits_at_spaces and not added_tokens_consume_spaces
    return _Encoder(
        lambda texts: model.encode_batch_fast(texts, add_special_tokens=False),
        can_split,
        False,
    )


_LOADERS = {".model": _load_sentencepiece, ".json": _load_tokenizers}


@dataclass(frozen=True)
class _TokenizerFile:
    """A serialized tokenizer that is broadcast and then loaded once per Python worker."""

    suffix: str
    content: bytes

    @cached_property
    def encoder(self) -> _Encoder:
        return _LOADERS[self.suffix](self.content)
