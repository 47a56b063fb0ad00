"""Skew-tolerant joins and latest-record deduplication."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.buckets import BUCKET, prune_buckets
from haulbook.settings import MAX_TILE_PAIRS, parallelism
from haulbook.storage import materialize


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``facts_df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime and otherwise splits skewed fact
    partitions. Skew splitting requires both inputs to come directly from a shuffle, which is not true of a plain join
    to an aggregate on the same keys. The null-safe condition reshuffles the lookup, so splitting always applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts_df.join(
        lookup_df.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def prefilter_lookup(
    small_facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized facts and the rows of a large lookup that match their join keys.

    Spark cannot broadcast the left side of a left join and would shuffle the whole lookup. Materializing the facts
    gives Spark their size, so their keys can filter the lookup as it is scanned. If the lookup is bucketed by these
    keys, only the matching buckets are read.
    """
    facts_df = materialize(small_facts_df, "few-facts")
    if BUCKET in lookup_df.columns:
        lookup_df = prune_buckets(lookup_df, facts_df, keys)
    return facts_df, join_lookup(
        lookup_df, facts_df.select(*keys).distinct(), keys, "left_semi"
    )


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Salted inner join for keys that may have many rows on both sides. ``right`` is read more than once.

    AQE detects skew from input size, so it would leave all output pairs of such a key to one task. Instead, the key's
    ``n`` right rows are hashed into ``sqrt(n)`` tiles, and its left rows are replicated to every tile.
    """
    spark = left.sparkSession
    key_counts_df = right.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys_df = key_counts_df.filter(
        F.col("_rows") > math.isqrt(MAX_TILE_PAIRS.of(spark))
    )
    num_tiles = F.ceil(F.sqrt(F.coalesce("_rows", F.lit(1))))
    replicated_df = join_lookup(left, hot_keys_df, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_df = join_lookup(right, hot_keys_df, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    )
    replicated_df, salted_df = (
        df.drop("_rows").repartition(parallelism(spark), *keys, "_tile")
        for df in (replicated_df, salted_df)
    )
    return replicated_df.join(salted_df, [*keys, "_tile"]).drop("_tile")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Uses an aggregate, so a task shuffles at most one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*")
