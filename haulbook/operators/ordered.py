"""Skew-tolerant running aggregates that never sort a hot key in a single task.

A window partitioned by vehicle would send every trip of the placeholder vehicle to one task. This module samples the
data to find keys that are too large for one task and range-partitions each into consecutive slices. Windows run within
each slice, and values carried over from other slices come from a summary with one row per slice. Sampling only affects
load balancing: results are exact for any slice boundaries, and without hot keys the plan is a plain window.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulbook.operators.joins import join_lookup
from haulbook.settings import MIN_SLICE_ROWS, parallelism

_log = logging.getLogger(__name__)

SLICE = "_slice"

_IS_HOT = "_is_hot"
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 24
_MAX_BOUNDARIES = 50_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window ``frame`` of a key's rows that can be computed slice by slice.

    ``in_summary`` reduces a slice to one value, given each row's value and sort key. ``in_window`` aggregates both the
    rows within a slice and the slice summaries, and ``combine`` merges the two results.
    """

    value: Column
    frame: tuple[int, int]
    in_window: Callable[[Column], Column]
    in_summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, value: Column) -> Column:
        return self.in_window(value).over(window.rowsBetween(*self.frame))


def previous_non_null(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` before the current row."""
    return RunningAggregate(
        value,
        _PRECEDING_ROWS,
        in_window=lambda column: F.last(column, ignorenulls=True),
        in_summary=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=lambda local, carryover: F.coalesce(local, carryover),
    )


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum ``value`` over all preceding rows. The result is 0 for a key's first row."""
    return RunningAggregate(
        value,
        _PRECEDING_ROWS,
        in_window=F.sum,
        in_summary=lambda column, _: F.sum(column),
        combine=lambda local, carryover: F.coalesce(local, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def sum_over_key(value: Column) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    return RunningAggregate(
        value,
        _ALL_ROWS,
        in_window=F.sum,
        in_summary=lambda column, _: F.sum(column),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame whose rows are assigned to ordered slices within each key. Created by :func:`order_within_keys`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, _IS_HOT)

    def with_running(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add running aggregate columns. Chained calls can reference earlier results and need no extra shuffle."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        df = self.sliced.withColumns(
            {
                name: agg.over(slice_window, agg.value)
                for name, agg in aggregates.items()
            }
        )
        if not self.has_hot_keys:
            carryover = {name: F.lit(None) for name in aggregates}
        else:
            df = join_lookup(
                df, F.broadcast(self._carried(aggregates)), [*self.keys, SLICE]
            )
            carryover = {name: F.col("_carried")[name] for name in aggregates}
        combined = {
            name: agg.combine(F.col(name), carryover[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop("_carried"))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carryover for each slice of a hot key. At most two rows per boundary, so safe to broadcast."""
        sort_key = F.struct(*self.order)
        summaries_df = (
            self.sliced.filter(F.col(_IS_HOT))
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg.in_summary(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carryover = F.struct(
            *(
                agg.over(key_window, F.col(name)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return summaries_df.select(*self.keys, SLICE, carryover.alias("_carried"))


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    only: Sequence[str] | None = None,
) -> Ordered:
    """Prepare ``df`` for running aggregates partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    The sort order should be unique within a key, since tied rows cannot be split across slices. The key and order
    columns are counted and sampled eagerly, so ``df`` should be cheap to recompute.

    ``only`` lists the additional columns to keep; all others are dropped. The slice summaries then reuse the window's
    shuffle. Without it, Spark prunes columns separately for each consumer and reads ``df`` once for each.
    """
    if only is not None:
        df = df.select(*dict.fromkeys([*keys, *order_by, *only]))
    sort_key = F.struct(*keys, *order_by)
    boundaries = _sample_slice_boundaries(df.select(*keys, *order_by), keys, order_by)
    if not boundaries:
        return Ordered(
            df.withColumn(SLICE, F.lit(0)), keys, order_by, has_hot_keys=False
        )
    boundaries_type = ArrayType(df.select(*keys, *order_by).schema)
    sorted_boundaries = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(boundary.position for boundary in boundaries)}]"),
            boundaries_type,
        )
    )
    hot_key_hashes = sorted({boundary.key_hash for boundary in boundaries})
    _log.info(
        "cutting %d hot keys of %s into %d slices",
        len(hot_key_hashes),
        list(keys),
        len(boundaries) + len(hot_key_hashes),
    )
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    slice_id = F.when(
        is_hot, _count_at_or_below(sorted_boundaries, len(boundaries), sort_key)
    ).otherwise(0)
    sliced_df = df.withColumns({SLICE: slice_id, _IS_HOT: is_hot})
    return Ordered(
        (
            sliced_df
            if only is None
            else _repartition_for_reuse(sliced_df, [*keys, SLICE])
        ),
        keys,
        order_by,
        has_hot_keys=True,
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all consumers reuse the same shuffle exchange.

    Non-key columns are packed into a single value for the shuffle. This blocks predicate pushdown and column pruning
    on them, either of which would give a consumer its own shuffle.
    """
    packed_df = df.select(
        *keys, F.array(F.struct(*df.drop(*keys).columns)).alias("_others")
    )
    return (
        packed_df.repartition(*keys)
        .select(*keys, F.inline_outer("_others"))
        .select(*df.columns)
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Return every nth sampled row per key as a boundary. Keys smaller than a slice get too few samples to have one."""
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(_SLICES_PER_TASK * parallelism(spark), _MAX_BOUNDARIES)
    rows_per_slice = max(MIN_SLICE_ROWS.of(spark), row_count // num_slices, 1)
    if row_count <= rows_per_slice:
        return []
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return (
        df.sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col("_rank") % stride == 0)
        .select(
            F.xxhash64(*keys).alias("key_hash"),
            F.to_json(F.struct(*keys, *order_by)).alias("position"),
        )
        .collect()
    )


def _count_at_or_below(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted constant array that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_values, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(size.bit_length()))]),
        F.lit(0),
        advance,
    )
