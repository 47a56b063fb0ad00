"""Score vehicles on anomalies that the five fixed checks do not cover."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.plans.odometer import (
    continuity_breaks,
    distance_mismatches,
    overlapping_trips,
)
from haulbook.plans.receipt_audits import (
    duplicate_claims,
    price_outliers,
    without_nearby_trip,
)
from haulbook.plans.validation import TRIP_COLUMNS
from haulbook.storage import cached, materialize

# Maps each signal to the record type it applies to.
SIGNALS = {
    "overlapping_trips": "trips",
    "broken_routes": "trips",
    "mismatched_distances": "trips",
    "duplicate_claims": "receipts",
    "odd_prices": "receipts",
    "unexplained_purchases": "receipts",
}

# Trip columns required by the signals, which all share a single scan.
_TRIP_COLUMNS = [
    *TRIP_COLUMNS,
    "trip_id",
    "source_key",
    "row_no",
    "origin_jurisdiction",
    "destination_jurisdiction",
]

# Smooth each vehicle's rates with this many average records, so one error in three receipts is not an extreme outlier.
_PRIOR_RECORDS = 20


def compute_risk_scores(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the signal counts, ``risk_score`` and ``main_reason`` for each vehicle.

    Each signal's rate is shrunk towards the fleet rate and converted to a z-score across vehicles. The risk score is
    the Euclidean norm of the positive z-scores, so it is 0 for a vehicle with no above-average rate.
    """
    with cached(
        trips.select(*_TRIP_COLUMNS), receipts.drop("receipt_index", "fuel_type")
    ) as cached_dfs:
        signal_counts = materialize(_count_signals(*cached_dfs), "risk-signals")
    mean_rates = (
        F.zeroifnull(F.avg(F.try_divide(name, total_col)))
        for name, total_col in SIGNALS.items()
    )
    fleet_rates = signal_counts.agg(*mean_rates).first()
    smoothed_rates = [
        (F.col(name) + _PRIOR_RECORDS * fleet_rate)
        / (F.col(total_col) + _PRIOR_RECORDS)
        for (name, total_col), fleet_rate in zip(SIGNALS.items(), fleet_rates)
    ]
    rate_stats = signal_counts.agg(
        *(F.struct(F.avg(rate), F.stddev_pop(rate)) for rate in smoothed_rates)
    ).first()

    def positive_z_score(
        name: str, rate: Column, mean: float | None, stddev: float | None
    ) -> Column:
        return F.when(
            (F.col(name) > 0) & (rate > mean), F.try_divide(rate - mean, F.lit(stddev))
        )

    z_scores = {
        name: positive_z_score(name, rate, *stats)
        for name, rate, stats in zip(SIGNALS, smoothed_rates, rate_stats)
    }
    max_z_score = F.greatest(*z_scores.values())
    return signal_counts.withColumns(
        {
            "risk_score": F.round(
                F.sqrt(sum(F.zeroifnull(value) ** 2 for value in z_scores.values())), 6
            ),
            "main_reason": F.coalesce(
                *(
                    F.when(value == max_z_score, name)
                    for name, value in z_scores.items()
                )
            ),
        }
    )


def _count_signals(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    one = F.lit(1)
    sources = {
        "trips": (trips, one),
        "receipts": (receipts, one),
        "overlapping_trips": (overlapping_trips(trips), one),
        "broken_routes": (continuity_breaks(trips), one),
        "mismatched_distances": (distance_mismatches(trips), F.col("mismatched_trips")),
        "duplicate_claims": (duplicate_claims(receipts), one),
        "odd_prices": (price_outliers(receipts), one),
        "unexplained_purchases": (without_nearby_trip(trips, receipts), one),
    }
    count_dfs = (
        df.select("vehicle_id", F.lit(name), count)
        for name, (df, count) in sources.items()
    )
    totals = (
        F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(name)
        for name in sources
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .toDF("vehicle_id", "kind", "count")
        .groupBy("vehicle_id")
        .agg(*totals)
    )
