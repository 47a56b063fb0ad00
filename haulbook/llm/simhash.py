"""Near-duplicate detection using SimHash fingerprints, with candidate pairs from Golay-code fuzzy hashing.

Each text is read once and hashed to 64 bits. Later stages process only distinct fingerprints, so any number of exact
duplicates collapses to a single row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.arrays import explode_indices
from haulbook.llm.batches import map_chunks
from haulbook.llm.golay import flip_masks, fuzzy_keys
from haulbook.llm.keyed import (
    JOIN_KEY_COLUMNS,
    JOIN_KEY_SCHEMA,
    build_join_key,
    pack,
    unpack,
)
from haulbook.llm.words import Words
from haulbook.llm.xxh64 import xxh64
from haulbook.operators.components import connected_components
from haulbook.operators.joins import join_lookup
from haulbook.settings import ConfigurableLimit
from haulbook.storage import materialize, materialize_with_count

# Maximum bucket size for all-pairs comparison. Fingerprints in larger buckets are linked through their midpoints.
MAX_PAIRED_BUCKET = ConfigurableLimit("spark.haulbook.llm.maxPairedBucket", 32)

_MAX_HAMMING_DISTANCE = 4
_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` (0 to 4) are linked, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint zero and are linked like any other. Long texts are not truncated. Duplicate
    rows are all returned. A row with a null ``doc_id`` is grouped as usual; ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties on both id and text are broken arbitrarily.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    key_counts = members.groupBy(
        "group", F.isnull("doc_id").alias("lacks_id"), *JOIN_KEY_COLUMNS
    ).agg(F.count("*").alias("rows"))
    canonical_keys = (
        key_counts.groupBy("group")
        .agg(F.min(F.struct("lacks_id", *JOIN_KEY_COLUMNS, "rows")).alias("first"))
        .select("first.*")
    )
    is_duplicated = F.col("rows") > 1
    canonical_keys, n_duplicated = materialize_with_count(
        canonical_keys, "group-winners", is_duplicated
    )

    packed = pack(docs)
    deduplicated = join_lookup(
        packed, canonical_keys.filter(~is_duplicated), JOIN_KEY_COLUMNS, "left_semi"
    )
    if n_duplicated:
        # Only duplicated keys need a window. The rank limit is applied within each task before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(*JOIN_KEY_COLUMNS).orderBy("doc_id")
        )
        duplicates = join_lookup(
            packed, canonical_keys.filter(is_duplicated), JOIN_KEY_COLUMNS, "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicates.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
    return unpack(deduplicated, docs)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle forms a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, positions = explode_indices(shingle_counts)
    starts = words.bounds[text_indices] + positions
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    joined, word_starts = words.joined
    hashes = xxh64(
        joined, word_starts[starts], word_starts[ends] - 1, _HASH_SEED
    ).astype("<u8", copy=False)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def link_fingerprints(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``."""

    def generate_golay_keys(batches):
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, row_indices = fuzzy_keys(fingerprints, max_distance)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )

    keyed = distinct_fingerprints.mapInArrow(
        generate_golay_keys, "key long, fingerprint long"
    )
    buckets = keyed.groupBy("key").count().filter(F.col("count") > 1)
    is_oversized = F.col("count") > MAX_PAIRED_BUCKET.of(keyed.sparkSession)
    collisions, n_oversized_rows = materialize_with_count(
        join_lookup(keyed, buckets, ["key"], "inner"), "shared-keys", is_oversized
    )

    left, right = (
        collisions.filter(~is_oversized).select("key", F.col("fingerprint").alias(side))
        for side in "ab"
    )
    pairs = left.join(right, "key").filter(F.col("a") < F.col("b")).select("a", "b")
    if n_oversized_rows:
        pairs = pairs.union(
            _midpoint_pairs(
                collisions.filter(is_oversized).select("fingerprint").distinct(),
                max_distance,
            )
        )
    return pairs.filter(_hamming_distance("a", "b") <= max_distance).distinct()


def _midpoint_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate candidate pairs for oversized buckets. The pair count is linear in the number of fingerprints.

    Two close fingerprints share a 64-bit midpoint that each can reach with half of the bit flips. Fingerprints that
    reach a midpoint are paired only with the one nearest to it, which is close enough to all of them. The number of
    fingerprints per midpoint is bounded by the number of masks: 65 for a distance of two.
    """
    masks = np.array(flip_masks(64, (max_distance + 1) // 2), np.uint64).view(np.int64)
    with_masks = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    )
    midpoints = with_masks.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("midpoint")
    )
    by_distance = Window.partitionBy("midpoint").orderBy(
        _hamming_distance("fingerprint", "midpoint"), "fingerprint"
    )
    pairs = midpoints.withColumn(
        "hub", F.first("fingerprint").over(by_distance)
    ).filter("hub != fingerprint")
    return pairs.select(
        F.least("hub", "fingerprint").alias("a"),
        F.greatest("hub", "fingerprint").alias("b"),
    )


def _hamming_distance(left_column: str, right_column: str) -> Column:
    return F.bit_count(F.col(left_column).bitwiseXOR(F.col(right_column)))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, join key, fingerprint and ``group``, the lowest fingerprint in its connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and max_distance between 0 and {_MAX_HAMMING_DISTANCE}"
        )
    hashed = map_chunks(
        docs.select("text", "doc_id", *build_join_key()),
        lambda chunk: [
            compute_fingerprints(chunk["text"], shingle_words),
            *chunk.columns[1:],
        ],
        f"fingerprint long, doc_id long, {JOIN_KEY_SCHEMA}",
    )
    hashed = materialize(hashed, "fingerprints")
    components = connected_components(
        link_fingerprints(hashed.select("fingerprint").distinct(), max_distance)
    )
    members = join_lookup(
        hashed, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return members.withColumn("group", F.coalesce("component", "fingerprint"))
