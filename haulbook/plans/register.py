"""Validate trips and receipts against the vehicle register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import FUEL_TYPE_ALIASES
from haulbook.functions.dates import iso_day
from haulbook.functions.economy import sum_or_zero
from haulbook.functions.numbers import array_sum
from haulbook.operators.joins import join_lookup, latest_per_key


def join_register_entry(
    records: DataFrame, vehicles: DataFrame, **attributes: Column
) -> DataFrame:
    """Join each record to its vehicle's register ``entry`` as of ``day``, or the latest entry if ``day`` is null.

    ``entry`` is a struct of ``attributes`` evaluated on the register, or null if no entry is in effect. Each vehicle's
    history (at most one entry per day) is collected into a single array to avoid join fan-out.
    """
    entries = vehicles.withColumns(attributes).select(
        "vehicle_id", "valid_from", "entry_id", *attributes
    )
    deduplicated = latest_per_key(entries, ["vehicle_id", "valid_from"], ["entry_id"])
    newest_first = F.sort_array(
        F.collect_list(F.struct("valid_from", *attributes)), asc=False
    )
    histories = deduplicated.groupBy("vehicle_id").agg(newest_first.alias("_history"))
    effective = F.filter(
        "_history",
        lambda entry: F.col("day").isNull() | (entry["valid_from"] <= F.col("day")),
    )
    return (
        join_lookup(records, histories, ["vehicle_id"])
        .withColumn("entry", F.get(effective, 0))
        .drop("_history")
    )


def capacity_breaches(receipts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return purchases that exceed the vehicle's tank capacity individually (``single``) or as a ``day`` total.

    The check applies only if the register entry has a positive size for every tank. Fuel consumed between purchases
    is ignored.
    """
    tanks = F.col("tank_liters")
    capacity = F.when(
        (F.size(tanks) > 0) & F.forall(tanks, lambda liters: liters > 0),
        F.round(array_sum(tanks), 6),
    )
    purchases = receipts.filter(F.col("quantity") > 0).withColumn(
        "day", iso_day(F.col("purchase_date"))
    )
    by_day = purchases.dropna(subset="day").groupBy("vehicle_id", "day")
    # Most days have a single purchase whose quantity is already the daily total, so omit them from the lookup.
    daily_totals = by_day.agg(
        F.sum("quantity").alias("bought"), F.count("*").alias("stops")
    ).filter(F.col("stops") > 1)

    day_liters = F.when(
        F.col("day").isNotNull(), F.round(F.coalesce("bought", "quantity"), 6)
    )
    limit = F.col("entry.capacity_liters")
    kind = F.when(F.col("quantity") > limit, "single").when(day_liters > limit, "day")
    with_capacity = join_register_entry(
        purchases, vehicles, capacity_liters=capacity
    ).filter(limit.isNotNull())
    return (
        join_lookup(with_capacity, daily_totals, ["vehicle_id", "day"])
        .withColumns({"day_liters": day_liters, "kind": kind})
        .filter(F.col("kind").isNotNull())
        .select(
            "receipt_id",
            "vehicle_id",
            "purchase_date",
            "quantity",
            "day_liters",
            limit,
            "kind",
        )
    )


def audit_register(
    vehicles: DataFrame, trips: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Count total records, unregistered records and fuel type mismatches for every vehicle in any input table."""
    trip_records = trips.select("vehicle_id", iso_day(F.col("raw_date")).alias("day"))
    purchase_day = iso_day(F.col("purchase_date")).alias("day")
    purchases = receipts.select(
        "vehicle_id", purchase_day, _normalized_fuel_type().alias("fuel"), "quantity"
    )
    records = trip_records.unionByName(purchases, allowMissingColumns=True).withColumn(
        "is_record", F.lit(True)
    )
    daily_totals = (
        records.unionByName(vehicles.select("vehicle_id"), allowMissingColumns=True)
        .groupBy("vehicle_id", "day", "fuel")
        .agg(F.count("is_record").alias("records"), F.sum("quantity").alias("liters"))
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    is_wrong_fuel = F.col("fuel") != F.col("entry.fuel")
    finding = (
        F.when(F.col("records") == 0, "no_records")
        .when(F.col("unregistered_records") > 0, "unregistered")
        .when(F.col("wrong_fuel_receipts") > 0, "wrong_fuel")
        .otherwise("matched")
    )
    return (
        join_register_entry(daily_totals, vehicles, fuel=_normalized_fuel_type())
        .groupBy("vehicle_id")
        .agg(
            F.sum("records").alias("records"),
            count_records_if(F.col("entry").isNull()).alias("unregistered_records"),
            count_records_if(is_wrong_fuel).alias("wrong_fuel_receipts"),
            sum_or_zero(F.when(is_wrong_fuel, F.col("liters"))).alias(
                "wrong_fuel_liters"
            ),
        )
        .withColumn("finding", finding)
    )


def _normalized_fuel_type() -> Column:
    """Map ``fuel_type`` to its canonical name, or null if it is not recognized."""
    fuel_text = F.upper(F.trim("fuel_type"))
    return F.coalesce(
        *(
            F.when(fuel_text.isin(aliases), fuel)
            for fuel, aliases in FUEL_TYPE_ALIASES.items()
        )
    )
