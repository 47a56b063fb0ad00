"""Exact substring deduplication across a corpus, using a compacted sparse De Bruijn graph of word k-mers.

1. Represent each sliding window of words by its minimizer, the k-mer with the lowest hash. Identical windows have the
   same minimizer, and since k is just over half the window size, consecutive minimizers overlap. The minimizers are
   the graph's edges, about one per ten words, and each document is a walk through the graph.
2. Aggregate by edge to compute its multiplicity and whether it always has the same successor. Join the result back to
   the walks to split them into repeated non-branching paths, identified by their word offsets in the document.
3. Join the offsets to the source text and compute a digest for each candidate span: one per path, regardless of its
   length, and one per window that crosses a path boundary. A span is a duplicate if its digest occurs more than once.
4. Join the spans with a unique digest (false positives) back to their documents and remove all other candidate spans.

The graph only generates candidates. A collision in its 64-bit hashes cannot remove a word, because step 3 verifies the
actual words with a 128-bit digest. Edges and digests are counted with partial aggregation, and adaptive query execution
can split the joins, so neither a passage shared by every document nor a heavily duplicated row causes a skewed task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.llm.arrays import (
    range_coverage_mask,
    explode_indices,
    flatten_struct_lists,
    mix64,
    run_start_mask,
    find_run_bounds,
    build_struct_lists,
)
from haulbook.llm.batches import map_chunks
from haulbook.llm.keyed import JOIN_KEY_COLUMNS, JOIN_KEY_SCHEMA, pack, unpack
from haulbook.llm.words import Words
from haulbook.operators.joins import join_lookup

_ANNOTATION_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<first_word: int, end_word: int>>"
_MARKER_COLUMNS = ["paths", "refuted"]


def remove_repeated_spans(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within a document, and duplicates are detected on the original input. The remaining text keeps its
    formatting. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based
    word indices).

    All rows and other columns are preserved. Null, empty and short texts are unchanged, and long texts are processed
    in full. Duplicate rows are treated like any other duplicated text, so their words are removed. Null or duplicate
    ids do not affect the result. Empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    graph = _SparseGraph(window_words)
    annotation_schema = StructType.fromDDL(_ANNOTATION_SCHEMA)
    packed = pack(docs)

    walks = map_chunks(
        packed.select(*JOIN_KEY_COLUMNS, "text"),
        graph.walks,
        f"{JOIN_KEY_SCHEMA}, at int, edge long, next long",
    )
    paths = _find_repeated_paths(walks)
    # Both joins use all document columns so that Spark shuffles the documents once and reuses the exchange.
    docs_with_paths = join_lookup(packed, paths, JOIN_KEY_COLUMNS)
    spans = map_chunks(
        docs_with_paths,
        graph.digests,
        f"{JOIN_KEY_SCHEMA}, span_no int, digest_high long, digest_low long",
    )
    marked_docs = join_lookup(
        packed,
        paths.join(_find_unique_spans(spans), JOIN_KEY_COLUMNS, "left"),
        JOIN_KEY_COLUMNS,
    )
    deduplicated = map_chunks(
        marked_docs,
        graph.cut,
        StructType([*marked_docs.drop(*_MARKER_COLUMNS).schema, *annotation_schema]),
    )
    return unpack(deduplicated, docs, annotation_schema.names)


def _find_repeated_paths(walks: DataFrame) -> DataFrame:
    """Return each document's repeated non-branching ``paths`` as the word offsets of their first and last edges.

    An edge is merged with the next one if that is its only successor and both have the same multiplicity, which means
    the successor has no other predecessor. This rule is independent of the document, so every occurrence of an edge
    belongs to a complete copy of its path.
    """
    edge_aggregates = F.count("*").alias("multiplicity"), (
        F.min("next") == F.max("next")
    ).alias("one_way")
    repeated_edges = (
        walks.groupBy("edge").agg(*edge_aggregates).filter(F.col("multiplicity") > 1)
    )
    steps = join_lookup(walks.drop("next"), repeated_edges, ["edge"], "inner")
    # Duplicate rows have identical walks. collect_set deduplicates them before the shuffle, bounded by document size.
    distinct_steps = F.collect_set(F.struct("at", "multiplicity", "one_way")).alias(
        "steps"
    )
    steps = (
        steps.groupBy(*JOIN_KEY_COLUMNS)
        .agg(distinct_steps)
        .select(*JOIN_KEY_COLUMNS, F.inline("steps"))
    )

    doc_window = Window.partitionBy(*JOIN_KEY_COLUMNS).orderBy("at")
    continues_path = F.lag("one_way").over(doc_window) & (
        F.lag("multiplicity").over(doc_window) == F.col("multiplicity")
    )
    steps = steps.withColumn(
        "opening", F.when(continues_path, None).otherwise(F.col("at"))
    )
    steps = steps.withColumn("first_edge", F.max("opening").over(doc_window))
    paths = steps.groupBy(*JOIN_KEY_COLUMNS, "first_edge").agg(
        F.max("at").alias("last_edge")
    )
    return paths.groupBy(*JOIN_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("first_edge", "last_edge"))).alias("paths")
    )


def _find_unique_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans with a unique digest into ``refuted``.

    A unique digest has exactly one row, so ``max`` recovers its join key and span number.
    """
    span_key_aggregates = (
        F.max(name).alias(name) for name in (*JOIN_KEY_COLUMNS, "span_no")
    )
    unique_spans = (
        spans.groupBy("digest_high", "digest_low")
        .agg(F.count("*").alias("copies"), *span_key_aggregates)
        .filter("copies = 1")
    )
    return unique_spans.groupBy(*JOIN_KEY_COLUMNS).agg(
        F.collect_list(F.struct("span_no")).alias("refuted")
    )


@dataclass(frozen=True)
class _SparseGraph:
    """Per-chunk transformations that treat documents as walks through the sparse De Bruijn graph."""

    window_words: int

    @property
    def k(self) -> int:
        return self.window_words // 2 + 1

    def walks(self, chunk: pa.RecordBatch) -> list:
        """Emit one row per document edge with its word offset, its hash and a hash of the transition to the next."""
        words = Words.split(chunk["text"])
        kmer_hashes = words.run_hashes(self.k)
        _, minimizers = self._minimizers(words, kmer_hashes)
        edge_starts = minimizers[run_start_mask(minimizers)]
        text_indices = words.owners[edge_starts]
        edge_hashes = kmer_hashes[edge_starts]
        next_hashes = np.zeros(len(edge_starts), np.uint64)
        next_hashes[:-1] = np.where(
            text_indices[1:] == text_indices[:-1],
            mix64(edge_hashes[1:] + np.diff(edge_starts).astype(np.uint64)),
            0,
        )
        join_keys = chunk.select(JOIN_KEY_COLUMNS).take(text_indices).columns
        return [
            *join_keys,
            edge_starts - words.bounds[text_indices],
            edge_hashes.view(np.int64),
            next_hashes.view(np.int64),
        ]

    def digests(self, chunk: pa.RecordBatch) -> list:
        """Emit one row per candidate span with its index in the document and both halves of its 128-bit digest."""
        words = Words.split(chunk["text"])
        starts, ends = self._proposed_spans(words, chunk["paths"])
        text_indices, span_indices = explode_indices(
            np.diff(np.searchsorted(starts, words.bounds))
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, ends))), np.int64
        )
        return [
            *chunk.select(JOIN_KEY_COLUMNS).take(text_indices).columns,
            span_indices,
            digest_halves[0::2],
            digest_halves[1::2],
        ]

    def cut(self, chunk: pa.RecordBatch) -> list:
        """Remove the candidate spans not listed in ``refuted`` and append the annotation columns."""
        words = Words.split(chunk["text"])
        starts, ends = self._proposed_spans(words, chunk["paths"])
        text_indices, span_indices = flatten_struct_lists(chunk["refuted"], "span_no")
        false_positives = (
            np.searchsorted(starts, words.bounds)[text_indices] + span_indices
        )
        removal_mask = range_coverage_mask(
            len(words),
            np.delete(starts, false_positives),
            np.delete(ends, false_positives),
        )
        texts, *annotations = _remove_words(chunk["text"], words, removal_mask)
        return [
            *(
                texts if name == "text" else chunk[name]
                for name in chunk.drop_columns(_MARKER_COLUMNS).schema.names
            ),
            *annotations,
        ]

    def _proposed_spans(
        self, words: Words, paths: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of the candidate spans, sorted by start.

        Candidates are paths at least one window long, and windows that extend past the path holding their minimizer.
        """
        text_indices, first_edges, last_edges = flatten_struct_lists(
            paths, "first_edge", "last_edge"
        )
        if not len(text_indices):
            return text_indices, text_indices
        path_starts = first_edges + words.bounds[text_indices]
        last_edges = last_edges + words.bounds[text_indices]
        path_ends = last_edges + self.k

        window_starts, minimizers = self._minimizers(words, words.run_hashes(self.k))
        on_path = range_coverage_mask(len(words), path_starts, last_edges + 1)[
            minimizers
        ]
        window_starts = window_starts[on_path]
        path_indices = np.searchsorted(path_starts, minimizers[on_path], "right") - 1
        boundary_starts = window_starts[
            (window_starts < path_starts[path_indices])
            | (window_starts + self.window_words > path_ends[path_indices])
        ]
        is_long = path_ends - path_starts >= self.window_words
        starts = np.concatenate([path_starts[is_long], boundary_starts])
        order = np.argsort(starts, kind="stable")
        return (
            starts[order],
            np.concatenate([path_ends[is_long], boundary_starts + self.window_words])[
                order
            ],
        )

    def _minimizers(
        self, words: Words, kmer_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window and of its minimizer. Ties go to the leftmost k-mer."""
        window_starts = words.shingle_starts(self.window_words)
        if not len(window_starts):
            return window_starts, window_starts
        window_kmers = sliding_window_view(kmer_hashes, self.window_words - self.k + 1)
        minimizer_offsets = [
            batch.argmin(axis=1)
            for batch in np.array_split(window_kmers, len(window_kmers) // 2**13 + 1)
        ]
        return (
            window_starts,
            window_starts + np.concatenate(minimizer_offsets)[window_starts],
        )


def _remove_words(texts: pa.Array, words: Words, removal_mask: np.ndarray) -> list:
    """Remove the masked words and their trailing whitespace, returning the texts and the annotation columns."""
    starts, ends = find_run_bounds(removal_mask, words.owners)
    starts, ends = starts[removal_mask[starts]], ends[removal_mask[starts]]
    text_indices = words.owners[starts]

    text_ends = words.text_bounds[1:] - 1
    removed_starts = words.starts[starts]
    removed_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_indices]
    )
    cleaned_texts = []
    for start, end in zip(*find_run_bounds(text_indices)):
        retained_starts = [
            words.text_bounds[text_indices[start]],
            *removed_ends[start:end],
        ]
        retained_ends = [*removed_starts[start:end], text_ends[text_indices[start]]]
        cleaned_texts.append(
            b"".join(
                words.data[a:b] for a, b in zip(retained_starts, retained_ends)
            ).strip()
        )

    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    take_indices = np.where(
        n_removed > 0, len(texts) + np.cumsum(n_removed > 0) - 1, np.arange(len(texts))
    )
    word_offsets = words.bounds[text_indices]
    spans = build_struct_lists(
        text_indices,
        len(texts),
        first_word=starts - word_offsets,
        end_word=ends - word_offsets,
    )
    return [
        pa.concat_arrays([texts, pa.array(cleaned_texts, texts.type)]).take(
            take_indices
        ),
        words.counts,
        n_removed,
        spans,
    ]
