"""Temperature mixing: rebalance the sources of a corpus and sample a training set with the resulting weights.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of 1 keeps the original
distribution, and 0 weights all sources equally. The exponent is found by bisection.

For sampling, each source is hash-partitioned into blocks, which are read in a new permutation every epoch until the
source's token budget is reached. With about ``sqrt(documents)`` blocks per source, both a source's list of blocks and
a block's list of documents fit in one task, regardless of source size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.batches import annotate
from haulbook.llm.keyed import JOIN_KEY_COLUMNS, pack, packed_name, unpack
from haulbook.llm.words import Words
from haulbook.storage import materialize

_ADDED_COLUMNS = ("n_tokens", "source_weight", "epoch", "position")
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Mixing limits: sources are rebalanced up to the target entropy or the epoch cap, whichever is reached first."""

    entropy_gain: float = (
        0.75  # target entropy, from the corpus's own (0) to that of uniform weights (1)
    )
    max_epochs: float = 4.0  # maximum number of passes over any source
    budget_tokens: int | None = (
        None  # total tokens in the mix; defaults to the corpus size
    )

    def __post_init__(self):
        if (
            not 0 <= self.entropy_gain <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "entropy_gain must be from 0 to 1, max_epochs positive and budget_tokens not negative"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a training set from ``docs``, with one row per sampled document and epoch. Requires a ``source`` column.

    Adds ``n_tokens``, ``source_weight``, a zero-based ``epoch`` and a ``position`` from 0 to 1. Sorting by ``position``
    gives a training order in which every contiguous range has the target weights. Each source meets its budget to
    within one document, and its documents' sample counts differ by at most one. Tokens are whitespace-separated words
    unless ``tokens_column`` provides counts. The result is deterministic for the same rows and ``seed``.

    Documents without tokens, such as null and empty texts, are never sampled. A null source is a separate source.
    Documents are never truncated. Duplicate rows count as separate documents, and ids may be null. Empty input gives
    an empty result. Raises ``ValueError`` if the budget exceeds ``max_epochs`` times the corpus size.
    """
    token_count = F.col(packed_name(docs, tokens_column)) if tokens_column else None
    source = F.col(packed_name(docs, "source")).cast("string")
    doc_hash = F.xxhash64(*JOIN_KEY_COLUMNS, F.lit(seed))
    bucketed = pack(docs).withColumns(
        {
            # Never null, so that the window and the join below can share one shuffle.
            "source_key": F.coalesce(F.concat(F.lit("="), source), F.lit("")),
            "block": F.pmod(doc_hash, F.lit(math.isqrt(docs.count()) + 1)),
        }
    )
    if token_count is None:
        bucketed = annotate(
            bucketed, lambda texts: [Words.split(texts).counts], "n_tokens long"
        )
    else:
        bucketed = bucketed.withColumn("n_tokens", token_count.cast("long"))
    bucketed = bucketed.filter(F.col("n_tokens") > 0)

    blocks = bucketed.groupBy("source_key", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    schedule = _explode_block_epochs(materialize(blocks, "source-blocks"), target, seed)
    window = (
        Window.partitionBy("source_key", "block")
        .orderBy(doc_hash, *JOIN_KEY_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(
        "offset", F.sum("n_tokens").over(window) - F.col("n_tokens")
    )
    sampled = with_offsets.join(schedule, ["source_key", "block"]).filter(
        F.col("start") + F.col("offset") < F.col("budget")
    )
    sampled = sampled.withColumn(
        "position", (F.col("start") + F.col("offset")) / F.col("budget")
    )
    return unpack(sampled, docs, _ADDED_COLUMNS)


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Solve for the mixing exponent of a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens each.

    Entropy and the smallest source's epoch count both rise as the exponent falls, so each constraint has one root.
    """
    total = float(sizes @ source_counts)
    budget = total if target.budget_tokens is None else target.budget_tokens
    if budget > target.max_epochs * total:
        raise ValueError(
            f"{budget:.0f} tokens cannot be drawn from {total:.0f} in {target.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        tempered = (sizes / total) ** exponent
        return tempered / (tempered @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ source_counts

    target_entropy = entropy(1) + target.entropy_gain * (
        math.log(source_counts.sum()) - entropy(1)
    )
    entropy_bound = _bisect(lambda exponent: entropy(exponent) < target_entropy)
    epoch_bound = _bisect(
        lambda exponent: (weights(exponent) * budget / sizes).max() <= target.max_epochs
    )
    return max(entropy_bound, epoch_bound)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies the monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _explode_block_epochs(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, with its ``start`` token offset and its source's ``budget``."""
    totals = blocks.groupBy("source_key").agg(F.sum("block_tokens").alias("size"))
    # Safe to collect: n tokens allow fewer than sqrt(2 n) distinct sizes, regardless of the number of sources.
    sizes, source_counts = (
        np.array(sorted(totals.groupBy("size").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent = solve_exponent(sizes, source_counts, target) if len(sizes) else 1.0
    budget = (
        float(sizes @ source_counts)
        if target.budget_tokens is None
        else target.budget_tokens
    )
    weight = F.pow("size", exponent) / (float(sizes**exponent @ source_counts) or 1.0)

    with_size = blocks.withColumn(
        "size", F.sum("block_tokens").over(Window.partitionBy("source_key"))
    )
    with_budget = with_size.withColumns(
        {"source_weight": weight, "budget": F.round(weight * budget).cast("long")}
    )
    epochs = with_budget.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("cast(budget div size as int)")))
    )
    permutation = Window.partitionBy("source_key").orderBy(
        "epoch", F.xxhash64("source_key", "epoch", "block", F.lit(seed)), "block"
    )
    schedule = epochs.withColumn(
        "start", F.sum("block_tokens").over(permutation) - F.col("block_tokens")
    )
    return schedule.filter(F.col("start") < F.col("budget")).drop(
        "block_tokens", "size"
    )
