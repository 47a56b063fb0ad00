"""Trips and receipts conformed to the common grains that the reports aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.dates import iso_day
from haulbook.functions.economy import sum_or_zero
from haulbook.functions.places import is_province


def explode_breakdown(trips: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per trip and breakdown entry, with ``jurisdiction`` and ``split_percentage``.

    Trips with no entries are dropped unless ``keep_empty`` is set, which keeps one row with nulls in both columns.
    """
    explode = F.explode_outer if keep_empty else F.explode
    return trips.select(
        "*", explode("jurisdiction_breakdown").alias("jurisdiction", "split_percentage")
    )


def entry_km() -> Column:
    """Return the distance of a breakdown entry. Percentages are not validated or rescaled."""
    return F.col("distance_km") * F.col("split_percentage") / 100


def apportioned_km(trips: DataFrame) -> DataFrame:
    """Return each trip's distance by jurisdiction, flagging jurisdictions that are not provinces."""
    return explode_breakdown(trips).select(
        "trip_id",
        "vehicle_id",
        "raw_date",
        "jurisdiction",
        "split_percentage",
        entry_km().alias("jurisdiction_km"),
        (~is_province(F.col("jurisdiction"))).alias("anomaly_unknown_jurisdiction"),
    )


def visits(trips: DataFrame) -> DataFrame:
    """Return one row per dated trip and jurisdiction with a positive split percentage, including the trip's ``day``."""
    entries = explode_breakdown(trips.withColumn("day", iso_day(F.col("raw_date"))))
    valid_entries = entries.filter(
        F.col("day").isNotNull() & (F.col("split_percentage") > 0)
    )
    return valid_entries.select("trip_id", "vehicle_id", "jurisdiction", "day")


def jurisdiction_facts(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union breakdown entries (``km``) and receipts (``liters``) into one fact table with ``jurisdiction`` and ``day``.

    The measure that does not apply to a row is null, as is ``day`` for undated records. A union followed by a single
    aggregation needs one shuffle, whereas joining the separate totals would need three.
    """
    trip_facts = explode_breakdown(
        trips.withColumn("day", iso_day(F.col("raw_date")))
    ).select(
        "vehicle_id",
        "day",
        "jurisdiction",
        "processed_at",
        F.coalesce(entry_km(), F.lit(0.0)).alias("km"),
    )
    fuel_facts = receipts.select(
        "vehicle_id",
        iso_day(F.col("purchase_date")).alias("day"),
        F.coalesce("jurisdiction", F.lit(UNKNOWN)).alias("jurisdiction"),
        "processed_at",
        F.col("quantity").alias("liters"),
    )
    return trip_facts.unionByName(fuel_facts, allowMissingColumns=True)


def dated_facts(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union whole trips (``km``) and receipts (``liters``) into one fact table, keeping rows with a valid ``day``."""
    trip_facts = trips.select(
        "vehicle_id",
        iso_day(F.col("raw_date")).alias("day"),
        F.col("distance_km").alias("km"),
    )
    fuel_facts = receipts.select(
        "vehicle_id",
        iso_day(F.col("purchase_date")).alias("day"),
        F.col("quantity").alias("liters"),
    )
    return trip_facts.unionByName(fuel_facts, allowMissingColumns=True).filter(
        F.col("day").isNotNull()
    )


def fact_totals() -> list[Column]:
    """Return the aggregates for either fact table: ``trips``, ``receipts``, ``total_km`` and ``total_liters``."""
    return [
        F.count("km").alias("trips"),
        F.count("liters").alias("receipts"),
        sum_or_zero("km").alias("total_km"),
        sum_or_zero("liters").alias("total_liters"),
    ]
