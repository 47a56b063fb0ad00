"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.ordered import order_within_keys, sum_preceding, sum_over_key
from haulbook.storage import materialize


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and count (``samples``) of the non-null values for each key.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This instead counts each distinct
    value in a single pass over ``df``, ranks the values in sorted slices, and keeps the one or two at the midpoint.
    For an even count, the median is the mean of the two middle values.
    """
    frequency = F.col("count")
    count_below = F.col("below")
    total_count = F.col("samples")
    value_counts_df = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count(),
        "value-counts",
    )
    ranked_df = (
        order_within_keys(value_counts_df, keys, [value_col])
        .with_running(below=sum_preceding(frequency), samples=sum_over_key(frequency))
        .rows
    )
    middle_df = ranked_df.filter(
        (2 * count_below <= total_count)
        & (2 * (count_below + frequency) >= total_count)
    )
    return middle_df.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max(total_count).alias("samples")
    )
