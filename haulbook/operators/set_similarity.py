"""An exact self-join of sets on Jaccard similarity."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import join_in_tiles, join_lookup
from haulbook.operators.ordered import order_within_keys, sum_preceding
from haulbook.storage import materialize

# Items per signature, keyed by the maximum size of the smaller set in a pair. Larger sets use single-item signatures.
_ITEMS_PER_SIGNATURE = {12: 4, 20: 3, 60: 2}


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` items whose Jaccard similarity is at least ``threshold``.

    ``members`` has ``set_id`` and ``item``; duplicates are ignored. Returns ``set_a`` < ``set_b`` and ``similarity``.
    Identical sets are deduplicated by content fingerprint before comparison, then expanded back to their set ids.
    """
    if min_size * threshold <= 1:
        raise ValueError(
            "similar sets must have at least two items in common; raise min_size or threshold"
        )
    members = materialize(members.select("set_id", "item").distinct(), "set-members")
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"digest_{seed}")
        for seed in range(2)
    )
    fingerprint = F.struct(F.count("*").alias("size"), *digests).alias("content")
    sets = materialize(
        members.groupBy("set_id")
        .agg(fingerprint)
        .filter(F.col("content.size") >= min_size),
        "sets",
    )

    distinct_sets = sets.groupBy("content").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("copies")
    )
    items = join_lookup(members, distinct_sets, ["set_id"], "inner").select(
        "content", "item"
    )
    identical_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        "content", "content", F.lit(1.0)
    )
    pairs = _find_similar_contents(items, threshold, min_size).union(identical_pairs)
    return (
        pairs.join(sets.toDF("one", "content_a"), "content_a")
        .transform(join_in_tiles, sets.toDF("other", "content_b"), ["content_b"])
        .filter(
            (F.col("content_a") != F.col("content_b")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("set_a"),
            F.greatest("one", "other").alias("set_b"),
            "similarity",
        )
    )


def _find_similar_contents(
    items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    item_rarity = (
        items.groupBy("item")
        .agg((-F.count("*")).alias("rarity"))
        .filter(F.col("rarity") < -1)
    )
    shared_items = materialize(
        join_lookup(items, item_rarity, ["item"], "inner"), "shared-items"
    )
    size_a = F.col("content_a.size")
    size_b = F.col("content_b.size")
    set_items = shared_items.select("content", "item")
    overlaps = (
        _candidates(
            materialize(
                _prefix_signatures(shared_items, threshold, min_size), "signatures"
            ),
            threshold,
        )
        .join(set_items.toDF("content_a", "item"), "content_a")
        .join(set_items.toDF("content_b", "item"), ["content_b", "item"], "left_semi")
        .groupBy("content_a", "content_b")
        .agg(F.count("*").alias("in_both"))
    )
    intersection_size = F.col("in_both")
    union_size = size_a + size_b - F.col("in_both")
    similar_pairs = overlaps.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    )
    return similar_pairs.select(
        "content_a", "content_b", (intersection_size / union_size).alias("similarity")
    )


def _prefix_signatures(
    shared_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Build join keys such that any two similar sets share at least one (prefix filtering; Chaudhuri et al., 2006).

    Two sets match on their rarest shared items, so their overlap is limited to those plus the more frequent items.
    This upper bound is the signature's ``reach``. Items whose bound is too low, including very frequent items, are
    pruned before the join. Smaller sets combine more items per signature, since even frequent items rarely co-occur
    in groups of four by chance. Each set also emits the longer signatures used by smaller sets it could match, with
    ``as_smaller`` set to false.
    """
    ranked = (
        order_within_keys(shared_items, ["content"], ["rarity", "item"])
        .with_running(commoner=sum_preceding(F.lit(1)))
        .rows
    )
    size, suffix_size, length, last_index = map(
        F.col, ("content.size", "commoner", "length", "last")
    )
    max_tier_size = max(_ITEMS_PER_SIGNATURE)
    max_length = max(_ITEMS_PER_SIGNATURE.values())
    single_item = ranked.filter(
        (size > max_tier_size) & _meets_threshold(suffix_size + 1, size, threshold)
    )

    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    tiers = (
        F.when(
            size.between(lower + 1, int(upper / threshold)),
            F.struct(
                F.lit(min(num_items, min_overlap)).alias("length"),
                (size <= upper).alias("as_smaller"),
            ),
        )
        for lower, (upper, num_items) in zip(
            [0, *_ITEMS_PER_SIGNATURE], _ITEMS_PER_SIGNATURE.items()
        )
    )
    prefix_size = F.size(
        F.filter(
            "rarest",
            lambda entry: _meets_threshold(entry["commoner"] + length, size, threshold),
        )
    )
    multi_item = (
        ranked.filter(
            (size <= int(max_tier_size / threshold))
            & _meets_threshold(suffix_size + max_length, size, threshold)
        )
        .groupBy("content")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(suffix_size, "item")), asc=False
            ).alias("rarest")
        )
        .select("*", F.inline(F.array_compact(F.array(*tiers))))
        .withColumns(
            {
                "usable": prefix_size,
                "last": F.lit(0),
                "signature": F.lit(0).cast("long"),
            }
        )
        .filter(F.col("usable") >= length)
    )
    selected_entry = F.element_at("rarest", last_index)
    for position in range(1, max_length + 1):
        next_indices = F.sequence(last_index + 1, F.col("usable") - length + position)
        candidate_indices = F.when(length >= position, next_indices).otherwise(
            F.array(last_index)
        )
        multi_item = multi_item.withColumn("last", F.explode(candidate_indices))
        multi_item = multi_item.withColumn(
            "signature", F.xxhash64("signature", selected_entry["item"])
        )
    return (
        single_item.select("content", suffix_size + 1, F.xxhash64("item"), F.lit(True))
        .union(
            multi_item.select(
                "content",
                selected_entry["commoner"] + length,
                "signature",
                "as_smaller",
            )
        )
        .toDF("content", "reach", "signature", "as_smaller")
    )


def _candidates(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (smaller, larger) set pairs that share a signature and pass the positional filter (Xiao et al., 2008).

    The smaller set must be mostly contained in the larger, so sets that only share a template never match in the join.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    size_a = F.col("content_a.size")
    size_b = F.col("content_b.size")
    larger_signatures = signatures.drop("as_smaller").toDF(
        "content_b", "reach_b", "signature"
    )
    return (
        signatures.toDF("content_a", "reach_a", "signature", "as_smaller")
        .filter(
            F.col("as_smaller")
            & _meets_threshold(F.col("reach_a"), 2 * size_a, min_overlap_ratio)
        )
        .transform(join_in_tiles, larger_signatures, ["signature"])
        .filter(F.col("content_a") < F.col("content_b"))
        .filter(
            _meets_threshold(
                F.least("reach_a", "reach_b"), size_a + size_b, min_overlap_ratio
            )
        )
        .select("content_a", "content_b")
        .distinct()
    )


def _meets_threshold(part: Column, whole: Column, threshold: Fraction) -> Column:
    """Check ``part / whole >= threshold`` using integer arithmetic."""
    return part * threshold.denominator >= whole * threshold.numerator
