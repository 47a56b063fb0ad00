"""Validation of logged distance against purchased fuel.

Trips and receipts are aggregated by vehicle, day and jurisdiction into log days and fuel days. Each log day is joined
to every fuel day with the same vehicle and jurisdiction, and each resulting row gets five anomaly flags. A vehicle is
anomalous if any of its rows is flagged.

This many-to-many join is far larger than its inputs, so it runs only when the rows are published. Verdicts and counts
come from :func:`count_daily_flags`, which computes each day's contribution without the join.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.domain import FLAG_COUNT_COLUMNS
from haulbook.functions.breakdowns import entry_count
from haulbook.functions.dates import written_date
from haulbook.functions.economy import (
    is_unreasonable,
    exceeds_odometer_tolerance,
    reasonable_miles,
    sum_or_zero,
    to_gallons,
    to_miles,
)
from haulbook.functions.places import is_province
from haulbook.operators.ordered import order_within_keys, previous_non_null
from haulbook.plans.ledger import explode_breakdown, entry_km
from haulbook.settings import MAX_TILE_PAIRS, parallelism

VERDICT = "vehicle_has_any_anomaly"

TRIP_COLUMNS = [
    "vehicle_id",
    "raw_date",
    "distance_km",
    "start_odometer",
    "end_odometer",
    "jurisdiction_breakdown",
]
RECEIPT_COLUMNS = ["vehicle_id", "purchase_date", "jurisdiction", "quantity"]


@dataclass(frozen=True)
class Rules:
    """Validation options.

    ``by``: grouping columns; each group is validated independently.
    ``tie_break``: columns that order trips with the same date and start odometer; must be unique per trip.
    ``whole_trips``: check for odometer gaps between trips. By default each breakdown entry is compared with the
    previous entry, even within one trip, so every border crossing counts as a gap.
    ``ignore_unread``: do not flag a gap when an odometer reading is missing (zero).
    ``read_dates``: normalize dates in any supported format to ISO. By default dates are sorted as raw strings.
    ``check_receipt_jurisdictions``: flag unmatched fuel days outside the provinces in addition to log days.
    """

    by: tuple[str, ...] = ("vehicle_id",)
    tie_break: tuple[str, ...] = ("trip_id",)
    whole_trips: bool = False
    ignore_unread: bool = False
    read_dates: bool = False
    check_receipt_jurisdictions: bool = False

    @property
    def trip_order(self) -> list[str]:
        return ["raw_date", "start_odometer", *self.tie_break]

    def dated(self, trips: DataFrame) -> DataFrame:
        """Normalize parseable ``raw_date`` values for sorting and grouping if ``read_dates`` is enabled."""
        raw = F.col("raw_date")
        return (
            trips.withColumn("raw_date", F.coalesce(written_date(raw), raw))
            if self.read_dates
            else trips
        )

    def compared_end(self) -> Column:
        """Return the end odometer reading to compare the next trip against, or null if this trip is skipped."""
        has_entries = entry_count(F.col("jurisdiction_breakdown")) > 0
        return F.when(has_entries | F.lit(self.whole_trips), F.col("end_odometer"))

    def entry_has_gap(self, previous_end: Column) -> Column:
        """Check whether a breakdown entry has an odometer gap, given the previous trip's end reading."""
        start = F.col("start_odometer")
        reference_end = previous_end
        if not self.whole_trips:
            reference_end = F.when(is_first_entry(), previous_end).otherwise(
                F.col("end_odometer")
            )
        has_gap = exceeds_odometer_tolerance(start, reference_end)
        return (
            has_gap & (start != 0) & (reference_end != 0)
            if self.ignore_unread
            else has_gap
        )

    def unknown_jurisdiction(self) -> Column:
        """Return the unknown-jurisdiction flag. Null for rows without a log day, unless receipts are also checked."""
        if self.check_receipt_jurisdictions:
            return ~is_province(F.col("jurisdiction"))
        return F.col("has_unknown_jur") == 1


def is_first_entry() -> Column:
    """Check whether a breakdown entry is the first in its trip. Also true for the null entry of an empty breakdown."""
    return F.col("jurisdiction").eqNullSafe(
        F.array_min(F.map_keys("jurisdiction_breakdown"))
    )


def daily_log_totals(trips: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Sum distance by vehicle, ``log_date`` string and jurisdiction, with 0/1 unknown-jurisdiction and gap flags."""
    ordered = order_within_keys(
        rules.dated(trips), rules.by, rules.trip_order, only=TRIP_COLUMNS
    )
    return (
        explode_breakdown(
            ordered.with_running(
                previous_end=previous_non_null(rules.compared_end())
            ).rows
        )
        .groupBy(*rules.by, F.col("raw_date").alias("log_date"), "jurisdiction")
        .agg(
            F.sum(entry_km()).alias("total_km"),
            (~is_province(F.col("jurisdiction"))).cast("int").alias("has_unknown_jur"),
            F.max(rules.entry_has_gap(F.col("previous_end")))
            .cast("int")
            .alias("has_odo_gap"),
        )
    )


def receipt_liters() -> Column:
    """Return the receipt quantity used for validation, rounded to single precision."""
    return F.col("quantity").cast("float").cast("double")


def daily_fuel_totals(receipts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Sum liters by vehicle, ``fuel_date`` and jurisdiction. Null dates and jurisdictions form their own groups."""
    grouped = receipts.groupBy(
        *rules.by, F.col("purchase_date").alias("fuel_date"), "jurisdiction"
    )
    return grouped.agg(sum_or_zero(receipt_liters()).alias("total_liters"))


def union_daily_totals(
    log_days: DataFrame, fuel_days: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Union log and fuel days, tagged by ``is_log``, and add day counts per vehicle and jurisdiction.

    The counts are ``log_days``, ``fuel_days``, the fuel days with ``nonzero_fuel`` and ``positive_fuel``, and for each
    log day the fuel days with ``reasonable_fuel`` for its distance. Each fuel day defines an interval of plausible
    miles, so a single sweep-line pass over the interval bounds counts the intervals that contain each log day's miles.

    A vehicle's row count is bounded by its distinct dates rather than its trip count, so it is safe to partition by
    vehicle from this point on.
    """
    is_log = F.col("is_log")
    step = F.col("_step")
    gallons = F.col("_gallons")
    logs = log_days.withColumns(
        {
            "is_log": F.lit(True),
            "_miles": to_miles(F.col("total_km")),
            "_step": F.lit(0),
        }
    )
    interval_delta = (
        F.when(F.col("_end") == 0, 1).when(F.col("_end") == 1, -1).otherwise(0)
    )
    fuel = (
        fuel_days.withColumn("_gallons", to_gallons(F.col("total_liters")))
        .select(
            "*", F.posexplode_outer(reasonable_miles(gallons)).alias("_end", "_miles")
        )
        .withColumns({"is_log": F.lit(False), "_step": interval_delta})
        .drop("_gallons", "_end")
    )

    sweep_window = Window.partitionBy(*rules.by, "jurisdiction").orderBy(
        "_miles", step.desc()
    )
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "log_days": F.count_if(is_log).over(full_window),
        "fuel_days": F.count_if(~is_log & (step >= 0)).over(full_window),
        "nonzero_fuel": F.count_if(step > 0).over(full_window),
        "positive_fuel": F.count_if((step > 0) & (F.col("total_liters") > 0)).over(
            full_window
        ),
        "reasonable_fuel": F.sum(step).over(running_window),
    }
    sweep_events = logs.unionByName(fuel, allowMissingColumns=True).repartition(
        *rules.by
    )
    return sweep_events.withColumns(counts).filter(step >= 0).drop("_miles", "_step")


def count_daily_flags(
    log_days: DataFrame, fuel_days: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count the validated rows each log or fuel day contributes: ``row_count``, ``flagged_rows`` and a count per flag.

    A log day contributes all of its joined rows. A fuel day contributes one row only if it has no matching log day.
    """
    is_log = F.col("is_log")
    miles = to_miles(F.col("total_km"))
    gallons = to_gallons(F.col("total_liters"))
    n_rows = F.when(is_log, F.greatest("fuel_days", F.lit(1))).otherwise(
        (F.col("log_days") == 0).cast("long")
    )
    counts = {
        "mpg_rows": F.when(
            miles.isNotNull(), F.col("nonzero_fuel") - F.col("reasonable_fuel")
        ),
        "missing_fuel_rows": F.when((miles > 0) & (F.col("fuel_days") == 0), n_rows),
        "mismatch_rows": F.when(gallons > 0, n_rows).when(
            is_log & (F.zeroifnull(miles) == 0), F.col("positive_fuel")
        ),
        "unknown_rows": F.when(rules.unknown_jurisdiction(), n_rows),
        "gap_rows": F.when(F.col("has_odo_gap") == 1, n_rows),
    }
    # For a given day, the row sets of any two flags are nested, so the largest count is the size of their union.
    return (
        union_daily_totals(log_days, fuel_days, rules)
        .withColumns(
            {
                "row_count": n_rows,
                **{name: count.otherwise(0) for name, count in counts.items()},
            }
        )
        .withColumn("flagged_rows", F.greatest(*counts))
        .drop("nonzero_fuel", "positive_fuel", "reasonable_fuel")
    )


def compute_daily_flag_counts(
    trips: DataFrame, receipts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Aggregate trips and receipts by day and apply :func:`count_daily_flags`."""
    return count_daily_flags(
        daily_log_totals(trips, rules), daily_fuel_totals(receipts, rules), rules
    )


def verdicts(daily_counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one row per vehicle with its validated row count, per-flag row counts and verdict."""
    counts = (
        F.sum(name).alias(name) for name in ("row_count", *FLAG_COUNT_COLUMNS.values())
    )
    return daily_counts.groupBy(*rules.by).agg(
        *counts, (F.max("flagged_rows") > 0).alias(VERDICT)
    )


def with_verdict(daily_counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the vehicle's verdict to each day, so valid and anomalous vehicles can be split before the join."""
    return daily_counts.withColumn(
        VERDICT, F.max("flagged_rows").over(Window.partitionBy(*rules.by)) > 0
    )


def join_log_and_fuel_days(days: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Join the log and fuel days in ``days``, adding ``miles``, ``gallons`` and ``mpg``. Unmatched days appear once.

    Skewed (vehicle, jurisdiction) keys are salted: log days are distributed across several salt values (``_tile``),
    and fuel days are replicated for each value.
    """
    spark = days.sparkSession
    keys = [*rules.by, "jurisdiction", "_tile"]
    fuel_columns = ["fuel_date", "total_liters"]
    target_salts = F.ceil(
        F.col("log_days") * F.col("fuel_days") / MAX_TILE_PAIRS.of(spark)
    )
    n_salts = F.greatest(F.least(target_salts, "log_days"), F.lit(1))
    logs = (
        days.filter("is_log")
        .drop(*fuel_columns)
        .withColumn("_tile", F.pmod(F.xxhash64("log_date"), n_salts))
    )
    fuel = days.filter(~F.col("is_log")).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Set the partition count explicitly; otherwise AQE would size the join based on its small input.
    joined = logs.repartition(parallelism(spark), *keys).join(
        fuel.select(*keys, *fuel_columns), keys, "left"
    )
    return (
        joined.unionByName(fuel.filter(F.col("log_days") == 0))
        .withColumns(
            {
                "miles": to_miles(F.col("total_km")),
                "gallons": to_gallons(F.col("total_liters")),
            }
        )
        .withColumn("mpg", F.try_divide("miles", "gallons"))
        .drop("_tile")
    )


def build_validated_rows(days: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Join log and fuel days and add the five anomaly flags. ``days`` must include the verdict column.

    Log days are scanned once and fuel days twice, so ``days`` is best stored partitioned by ``is_log``.
    """
    miles = F.zeroifnull(F.col("miles"))
    liters = F.col("total_liters")
    flags = {
        "anomaly_unreasonable_mpg": is_unreasonable(F.col("mpg")),
        "anomaly_missing_fuel": (miles > 0) & liters.isNull(),
        "anomaly_logical_mismatch": (F.zeroifnull(liters) > 0) & (miles == 0),
        "anomaly_unknown_jurisdiction": rules.unknown_jurisdiction(),
        "anomaly_gap_miles": F.col("has_odo_gap") == 1,
    }
    return join_log_and_fuel_days(days, rules).select(
        *rules.by,
        "jurisdiction",
        "log_date",
        "total_km",
        "has_unknown_jur",
        "has_odo_gap",
        "fuel_date",
        "total_liters",
        "miles",
        "gallons",
        "mpg",
        *(flag.alias(name) for name, flag in flags.items()),
        VERDICT,
    )


def any_flag() -> Column:
    """Check whether any of a row's five anomaly flags is true. Never null."""
    return reduce(operator.or_, map(F.col, FLAG_COUNT_COLUMNS)).eqNullSafe(True)
