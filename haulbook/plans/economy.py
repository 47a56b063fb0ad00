"""Fuel economy over periods more meaningful than a single day: fill-to-fill, rolling month and quarter.

The windows run over daily totals, so each vehicle contributes at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.dates import iso_day, quarter_of
from haulbook.functions.economy import is_unreasonable, compute_mpg, sum_or_zero
from haulbook.functions.places import is_province
from haulbook.plans.ledger import dated_facts, fact_totals
from haulbook.plans.odometer import gap_kind, with_previous_trip
from haulbook.plans.validation import any_flag


def _daily_totals(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    return dated_facts(trips, receipts).groupBy("vehicle_id", "day").agg(*fact_totals())


def fill_to_fill_economy(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute MPG for each fill day after a vehicle's first, from distance since the previous fill and fuel bought."""
    fill_day = F.when(F.col("receipts") > 0, F.col("day"))
    lookahead_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_fill = F.lag("fill_day").over(
        Window.partitionBy("vehicle_id").orderBy("fill_day")
    )
    return (
        _daily_totals(trips, receipts.filter(F.col("quantity") > 0))
        .withColumn("fill_day", F.min(fill_day).over(lookahead_window))
        .filter(F.col("fill_day").isNotNull())
        .groupBy("vehicle_id", "fill_day")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("total_km").alias("total_km"),
            F.sum("total_liters").alias("liters"),
        )
        .select(
            "vehicle_id",
            "fill_day",
            previous_fill.alias("previous_fill_day"),
            "trips",
            "total_km",
            "liters",
        )
        .filter(F.col("previous_fill_day").isNotNull())
        .withColumn("mpg", compute_mpg(F.col("total_km"), F.col("liters")))
        .withColumn("anomaly_unreasonable_mpg", is_unreasonable(F.col("mpg")))
    )


def rolling_economy(trips: DataFrame, receipts: DataFrame, days: int = 30) -> DataFrame:
    """Compute MPG over a trailing window of ``days`` calendar days, for each day on which a vehicle has a record."""
    window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        _daily_totals(trips, receipts)
        .select(
            "vehicle_id",
            F.col("day").alias("activity_day"),
            F.sum("total_km").over(window).alias("window_km"),
            F.sum("total_liters").over(window).alias("window_liters"),
        )
        .withColumn("mpg", compute_mpg(F.col("window_km"), F.col("window_liters")))
        .withColumn("anomaly_unreasonable_mpg", is_unreasonable(F.col("mpg")))
    )


def validate_quarters(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Run the five anomaly checks on each vehicle's quarterly totals.

    Odometer gaps are measured between whole trips with both readings present. Receipt jurisdictions are also checked.
    """
    # Reduce each breakdown to a boolean flag before sorting the trips, to avoid shuffling the maps.
    has_unknown_jurisdiction = F.exists(
        F.map_keys("jurisdiction_breakdown"), lambda key: ~is_province(key)
    )
    trip_facts = with_previous_trip(
        trips.withColumn("outside", has_unknown_jurisdiction)
    ).select(
        "vehicle_id",
        quarter_of(iso_day(F.col("raw_date"))).alias("quarter"),
        F.col("distance_km").alias("km"),
        "outside",
        (gap_kind() != "unread").alias("gap"),
    )
    fuel_facts = receipts.select(
        "vehicle_id",
        quarter_of(iso_day(F.col("purchase_date"))).alias("quarter"),
        F.col("quantity").alias("liters"),
        (~is_province(F.col("jurisdiction"))).alias("outside"),
    )
    km = sum_or_zero("km")
    liters = sum_or_zero("liters")
    return (
        trip_facts.unionByName(fuel_facts, allowMissingColumns=True)
        .groupBy("vehicle_id", "quarter")
        .agg(
            km.alias("total_km"),
            liters.alias("total_liters"),
            compute_mpg(km, liters).alias("mpg"),
            is_unreasonable(compute_mpg(km, liters)).alias("anomaly_unreasonable_mpg"),
            ((km > 0) & (liters <= 0)).alias("anomaly_missing_fuel"),
            ((liters > 0) & (km <= 0)).alias("anomaly_logical_mismatch"),
            (F.count_if("outside") > 0).alias("anomaly_unknown_jurisdiction"),
            (F.count_if("gap") > 0).alias("anomaly_gap_miles"),
        )
        .withColumn("has_any_anomaly", any_flag())
    )
