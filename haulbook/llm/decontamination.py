"""Find short benchmark items in long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that appear in a document. Jaccard similarity is not a
substitute, since it tends to zero as the document grows. Only the items are therefore reduced to fixed-size MinHash
sketches (their lowest shingle hashes), and the search counts how many of those appear in each document.

Items are partitioned by size in powers of two. Each partition's upper bound determines the maximum number of missing
shingles, and its sketches are a few hashes longer than that. A document that contains an item must match at least that
many extra hashes, so there are no false negatives. Candidates are verified by exact containment in the task that read
the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import (
    sizes_to_offsets,
    explode_indices,
    run_start_mask,
    find_run_bounds,
    build_struct_lists,
)
from haulbook.llm.batches import annotate, map_chunks, broadcast_model
from haulbook.llm.keyed import pack, unpack
from haulbook.llm.words import ALPHANUMERIC, Words, normalize_texts
from haulbook.settings import ConfigurableLimit
from haulbook.storage import materialize

# Approximate limit on item shingles per broadcast, at 8 bytes each. Larger benchmarks are searched in blocks.
MAX_INDEX_SHINGLES = ConfigurableLimit("spark.haulbook.llm.maxIndexShingles", 8_000_000)

_EXTRA_SKETCH_HASHES = 3
_PREFILTER_BITS = 22
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, shared_shingles: int, item_shingles: int>>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item (``item_id``, ``text``) it contains.

    Output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``, which is at
    least ``min_containment``. Words are alphanumeric runs, so matching ignores case, punctuation and whitespace. Items
    shorter than a shingle are matched as a whole. Documents are scanned in full and never shuffled.

    Null texts and texts without words never match, on either side. IDs pass through unchanged, including nulls, and
    duplicate rows produce duplicate results. Other columns are ignored. The result is empty if either input is empty.
    """
    texts = docs.select("doc_id", "text")
    leak_dfs = (
        _mark_leaks(texts, index).select("doc_id", F.inline("leaks"))
        for index in _build_indexes(items, shingle_words, min_containment)
    )
    return reduce(DataFrame.union, leak_dfs).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds an item, leaving the rest unchanged."""
    clean_df = pack(docs)
    for block, index in enumerate(
        _build_indexes(items, shingle_words, min_containment)
    ):
        # Materialize the previous block's output so that each task loads only one index.
        clean_df = materialize(clean_df, "uncontaminated") if block else clean_df
        clean_df = (
            _mark_leaks(clean_df, index).filter(F.size("leaks") == 0).drop("leaks")
        )
    return unpack(clean_df, docs)


@dataclass(frozen=True)
class _SketchIndex:
    """Sorted shingle hashes for a block of items, with an inverted index over their sketches."""

    item_ids: pa.Array
    widths: tuple[int, ...]  # the shingle lengths in use
    sizes: np.ndarray
    shingles: np.ndarray
    min_containment: float

    def search(self, texts: pa.Array) -> list:
        words = Words.split(normalize_texts(texts), ALPHANUMERIC)
        hashes_by_width = [(width, words.run_hashes(width)) for width in self.widths]
        doc_indices, items = self._candidates(words, hashes_by_width)
        overlaps = np.zeros(len(items), np.int64)
        for start, end in zip(*find_run_bounds(doc_indices)):
            low, high = words.bounds[doc_indices[start] : doc_indices[start] + 2]
            doc_hashes = np.concatenate(
                [
                    hashes[low : max(high - width + 1, low)]
                    for width, hashes in hashes_by_width
                ]
            )
            pair_indices, positions = explode_indices(self.sizes[items[start:end]])
            item_hashes = self.shingles[
                self._bounds[items[start:end]][pair_indices] + positions
            ]
            overlaps[start:end] = np.bincount(
                pair_indices[np.isin(item_hashes, doc_hashes)], minlength=end - start
            )
        is_match = overlaps / self.sizes[items] >= self.min_containment
        doc_indices = doc_indices[is_match]
        items = items[is_match]
        overlaps = overlaps[is_match]
        fields = {
            "item_id": self.item_ids.take(items),
            "shared_shingles": overlaps,
            "item_shingles": self.sizes[items],
        }
        return [build_struct_lists(doc_indices, len(texts), **fields)]

    def _candidates(
        self, words: Words, hashes_by_width: list[tuple[int, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (document, item) index pairs with enough matching sketch hashes, sorted by document."""
        sketch_hashes, sketch_items, prefilter = self._postings
        hits = [np.zeros(0, np.int64)]
        for width, hashes in hashes_by_width:
            starts = words.shingle_starts(width)
            starts = starts[
                prefilter[hashes[starts].view(np.int64) & len(prefilter) - 1]
            ]
            doc_indices, probes = np.unique(
                np.stack([words.owners[starts].astype(np.uint64), hashes[starts]]),
                axis=1,
            )
            low = np.searchsorted(sketch_hashes, probes)
            probe_indices, positions = explode_indices(
                np.searchsorted(sketch_hashes, probes, "right") - low
            )
            hits.append(
                doc_indices[probe_indices].astype(np.int64) * len(self.sizes)
                + sketch_items[low[probe_indices] + positions]
            )
        pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
        doc_indices, items = np.divmod(pairs, max(len(self.sizes), 1))
        is_candidate = counts >= self._sketch_sizes[items] - self._may_lack[items]
        return doc_indices[is_candidate], items[is_candidate]

    @cached_property
    def _bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @cached_property
    def _may_lack(self) -> np.ndarray:
        """Maximum number of missing shingles that ``min_containment`` allows in each item's size partition."""
        upper_bounds = 2 ** np.ceil(np.log2(self.sizes))
        return np.floor(upper_bounds * (1 - self.min_containment) + 1e-9).astype(
            np.int64
        )

    @cached_property
    def _sketch_sizes(self) -> np.ndarray:
        return np.minimum(self._may_lack + _EXTRA_SKETCH_HASHES, self.sizes)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted sketch hashes, their item indices, and a prefilter on their low bits that rejects most non-matches."""
        items, positions = explode_indices(self._sketch_sizes)
        sketch_hashes = self.shingles[self._bounds[items] + positions]
        order = np.argsort(sketch_hashes)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[sketch_hashes.view(np.int64) & len(prefilter) - 1] = True
        return sketch_hashes[order], items[order], prefilter


def _mark_leaks(docs: DataFrame, index: _SketchIndex) -> DataFrame:
    broadcast_index = broadcast_model(docs.sparkSession, index)
    return annotate(
        docs, lambda texts: broadcast_index.value.search(texts), _LEAKS_SCHEMA
    )


def _build_indexes(
    items: DataFrame, shingle_words: int, min_containment: float
) -> Iterator[_SketchIndex]:
    """Shingle the items on the cluster, count the shingles, and collect them into indexes of bounded size."""
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    shingles_df = map_chunks(
        items.select("item_id", "text"),
        lambda chunk: [chunk["item_id"], *_shingle_sets(chunk["text"], shingle_words)],
        "item_id long, width int, shingles array<long>",
    )
    shingles_df = materialize(
        shingles_df.filter(F.col("width") > 0), "benchmark-shingles"
    )
    total_shingles = shingles_df.agg(F.sum(F.size("shingles"))).first()[0] or 1
    num_blocks = math.ceil(total_shingles / MAX_INDEX_SHINGLES.of(items.sparkSession))
    for block in range(num_blocks):
        table = shingles_df.filter(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_blocks)) == block
        ).toArrow()
        shingle_sets = table["shingles"].combine_chunks()
        yield _SketchIndex(
            table["item_id"].combine_chunks(),
            tuple(table["width"].unique().to_pylist()),
            shingle_sets.value_lengths().to_numpy(),
            shingle_sets.flatten().to_numpy().view(np.uint64),
            min_containment,
        )


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each item's shingle length and its distinct shingle hashes in ascending order."""
    words = Words.split(normalize_texts(texts), ALPHANUMERIC)
    widths = np.minimum(words.counts, shingle_words)
    item_indices, positions = explode_indices(
        np.where(widths > 0, words.counts - widths + 1, 0)
    )
    hashes = np.zeros(len(item_indices), np.uint64)
    for width in np.unique(widths[widths > 0]):
        width_mask = widths[item_indices] == width
        hashes[width_mask] = words.run_hashes(width)[
            (words.bounds[item_indices] + positions)[width_mask]
        ]
    hashes = hashes[np.lexsort((hashes, item_indices))]
    is_first = run_start_mask(item_indices, hashes)
    offsets = sizes_to_offsets(
        np.bincount(item_indices[is_first], minlength=len(texts))
    )
    return widths, pa.ListArray.from_arrays(offsets, hashes[is_first].view(np.int64))
