"""Fuzzy matching by edit distance, using equi-joins to avoid comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.settings import parallelism


def match_within_edits(
    left: DataFrame, word_col: str, right: DataFrame, target_col: str, max_edits: int
) -> DataFrame:
    """Join rows where the Levenshtein distance between ``word_col`` and ``target_col`` is at most ``max_edits``.

    Adds ``edit_distance`` and deduplicates the result. A target split into ``max_edits + 1`` segments keeps at least
    one segment intact after that many edits, near its original position (Li, Deng, Wang and Feng, 2011). The segments
    serve as join keys, and the distance is computed only for the resulting candidate pairs.
    """
    num_segments = max_edits + 1
    segment_index = F.col("_piece_no")
    length = F.col("_length")
    shift = F.col("_shift")
    segment_start = F.floor(length * segment_index / num_segments).cast("int")
    segment_length = (
        F.floor(length * (segment_index + 1) / num_segments).cast("int") - segment_start
    )
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))

    target_segments = (
        right.withColumn("_length", F.length(target_col))
        .withColumn("_piece_no", segment_indices)
        .withColumn(
            "_piece", F.substring(target_col, segment_start + 1, segment_length)
        )
    )
    word_segments = (
        left.withColumn(
            "_length",
            F.explode(
                F.sequence(
                    F.length(word_col) - max_edits, F.length(word_col) + max_edits
                )
            ),
        )
        .withColumn("_piece_no", segment_indices)
        .withColumn("_shift", F.explode(F.sequence(-segment_index, segment_index)))
        .filter(F.abs(F.length(word_col) - length - shift) <= max_edits - segment_index)
        .withColumn(
            "_piece", F.substring(word_col, segment_start + shift + 1, segment_length)
        )
    )
    return (
        word_segments.join(target_segments, ["_length", "_piece_no", "_piece"])
        .select(
            *left.columns,
            *right.columns,
            F.levenshtein(word_col, target_col, max_edits).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def one_edit_patterns(words: DataFrame, id_col: str, word_col: str) -> DataFrame:
    """Return each word's id with every ``pattern`` formed by substituting or inserting a single wildcard.

    Two different words share a pattern if and only if they are one edit apart. A pattern is a 128-bit digest: the XOR
    of the (position, character) hashes, with positions counted from the start before the wildcard and from the end
    after it. Cumulative XORs produce all of a word's patterns in one pass, regardless of its length.
    """
    index, length = F.col("at"), F.col("length")
    chars_with_sentinel = F.regexp_extract_all(word_col, F.lit(r"(?s).|\z"), 0)
    exploded_chars = (
        words.repartition(parallelism(words.sparkSession), id_col)
        .select(
            id_col,
            F.length(word_col).alias("length"),
            chars_with_sentinel.alias("characters"),
        )
        .select(id_col, length, F.posexplode("characters").alias("at", "character"))
    )
    word_window = Window.partitionBy(id_col).orderBy(index)
    prefix_window = word_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_half_digests(seed: int) -> tuple[Column, Column]:
        forward_hash, reverse_hash = (
            F.xxhash64(F.lit(seed), pos, "character")
            for pos in (index, index - length - 1)
        )
        prefix_xor = F.zeroifnull(
            F.bit_xor(forward_hash.bitwiseXOR(reverse_hash)).over(prefix_window)
        )
        insertion_hash = (
            F.bit_xor(reverse_hash).over(full_window).bitwiseXOR(prefix_xor)
        )
        return insertion_hash.alias(f"half_{seed}"), insertion_hash.bitwiseXOR(
            reverse_hash
        ).alias(f"half_{seed}")

    insertion, substitution = (
        F.struct(*halves)
        for halves in zip(compute_half_digests(0), compute_half_digests(1))
    )
    patterns = F.when(index < length, F.array(insertion, substitution)).otherwise(
        F.array(insertion)
    )
    return exploded_chars.withColumn("patterns", patterns).select(
        id_col, F.explode("patterns").alias("pattern")
    )
