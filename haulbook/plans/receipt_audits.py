"""Audit stored receipts for price outliers, purchases without a nearby trip and duplicate claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.dates import iso_day, to_year_month
from haulbook.operators.components import group_by_shared_links
from haulbook.operators.joins import join_lookup
from haulbook.operators.median import exact_medians
from haulbook.plans.ledger import visits
from haulbook.storage import materialize

# Maximum days between a purchase and a trip in the same jurisdiction for the two to match.
NEARBY_DAYS = 1

_PURCHASE_KEY = [
    "purchase_date",
    "jurisdiction",
    "station_city",
    "quantity",
    "total_amount",
]


def price_outliers(receipts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return receipts priced more than ``factor`` times above or below the jurisdiction's monthly median per litre."""
    group_keys = ["jurisdiction", "purchase_month"]
    price = F.col("price_per_liter")
    median = F.col("median_price")
    prices = (
        receipts.filter((F.col("quantity") > 0) & (F.col("total_amount") > 0))
        .select(
            "receipt_id",
            "vehicle_id",
            "jurisdiction",
            to_year_month(iso_day(F.col("purchase_date"))).alias("purchase_month"),
            F.try_divide("total_amount", "quantity").alias("price_per_liter"),
        )
        .dropna(subset=group_keys)
    )
    medians = exact_medians(prices, group_keys, "price_per_liter").select(
        *group_keys, F.col("median").alias("median_price")
    )
    direction = F.when(price < median / factor, "low").when(
        price > median * factor, "high"
    )
    return (
        join_lookup(prices, medians, group_keys)
        .withColumn("direction", direction)
        .filter(direction.isNotNull())
    )


def without_nearby_trip(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return purchases with no trip in the same jurisdiction within ``NEARBY_DAYS``, plus the nearest trip date.

    The nearest date is found on a calendar with one row per vehicle, jurisdiction and day, which avoids a
    many-to-many join between receipts and trips.
    """
    keys = ["vehicle_id", "jurisdiction", "day"]
    day = F.col("day")
    valid_receipts = receipts.filter(F.col("quantity") > 0)
    purchases = valid_receipts.withColumn(
        "day", iso_day(F.col("purchase_date"))
    ).dropna(subset=keys)
    calendar = (
        visits(trips)
        .select(*keys, F.lit(True).alias("is_visit"))
        .union(purchases.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.bool_or("is_visit").alias("visited"),
            F.bool_or(~F.col("is_visit")).alias("bought"),
        )
    )
    visit_day = F.when(F.col("visited"), day)
    window = Window.partitionBy("vehicle_id", "jurisdiction")
    before, after = F.col("before"), F.col("after")
    nearest = F.when(F.datediff(after, day) < F.datediff(day, before), after).otherwise(
        F.coalesce(before, after)
    )
    unmatched_days = (
        calendar.withColumn("before", F.max(visit_day).over(window.orderBy(day)))
        .withColumn("after", F.min(visit_day).over(window.orderBy(day.desc())))
        .filter("bought")
        .select(
            *keys,
            nearest.alias("nearest_trip_day"),
            F.abs(F.datediff(nearest, day)).alias("days_apart")
        )
        .filter(F.col("days_apart").isNull() | (F.col("days_apart") > NEARBY_DAYS))
    )
    return join_lookup(purchases, unmatched_days, keys, "inner").select(
        "receipt_id",
        "vehicle_id",
        "jurisdiction",
        "purchase_date",
        "quantity",
        "nearest_trip_day",
        "days_apart",
    )


def infer_jurisdictions(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Infer missing receipt jurisdictions from the vehicle's last known destination as of the purchase date."""
    arrival = F.struct("end_odometer", "trip_id", "destination_jurisdiction", "day")
    last_arrivals = (
        trips.withColumn("day", iso_day(F.col("raw_date")))
        .filter(
            F.col("day").isNotNull() & (F.col("destination_jurisdiction") != UNKNOWN)
        )
        .groupBy("vehicle_id", "day")
        .agg(F.max(arrival).alias("arrival"))
    )
    unresolved = receipts.filter(F.col("jurisdiction").isNull()).withColumn(
        "day", iso_day(F.col("purchase_date"))
    )
    lookup_keys = unresolved.select(
        "vehicle_id", "day", F.lit(True).alias("is_asked")
    ).distinct()
    window = (
        Window.partitionBy("vehicle_id")
        .orderBy("day", "is_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_arrivals = (
        last_arrivals.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("arrival", F.last("arrival", ignorenulls=True).over(window))
        .filter("is_asked")
    )
    return join_lookup(unresolved, as_of_arrivals, ["vehicle_id", "day"]).select(
        "receipt_id",
        "vehicle_id",
        "arrival.trip_id",
        F.col("arrival.destination_jurisdiction").alias("inferred_jurisdiction"),
        F.datediff("day", "arrival.day").alias("days_since"),
    )


def _filter_identifiable(receipts: DataFrame) -> DataFrame:
    """Keep receipts that have the date, positive quantity and positive total needed for duplicate detection."""
    return receipts.filter(
        F.col("purchase_date").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("total_amount") > 0)
    )


def duplicate_claims(receipts: DataFrame) -> DataFrame:
    """Return every claim for a purchase after the first, classified by whether its vehicle or document differs."""
    claims = _filter_identifiable(receipts)
    first_claim = F.min(
        F.struct("processed_at", "receipt_id", "vehicle_id", "source_key")
    ).alias("first")
    duplicates = (
        claims.groupBy(*_PURCHASE_KEY)
        .agg(first_claim, F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    kind = (
        F.when(F.col("vehicle_id") != F.col("first.vehicle_id"), "other_vehicle")
        .when(F.col("source_key") != F.col("first.source_key"), "other_document")
        .otherwise("same_document")
    )
    return (
        join_lookup(claims, duplicates, _PURCHASE_KEY, "inner")
        .withColumns({"first_receipt_id": F.col("first.receipt_id"), "kind": kind})
        .filter(F.col("receipt_id") != F.col("first_receipt_id"))
        .select(
            "receipt_id", "vehicle_id", "quantity", "first_receipt_id", "claims", "kind"
        )
    )


def sharing_groups(receipts: DataFrame) -> DataFrame:
    """Group vehicles that claimed the same purchase into connected components."""
    claims = _filter_identifiable(receipts)
    shared = (
        claims.groupBy(*_PURCHASE_KEY)
        .agg(
            (F.min("vehicle_id") != F.max("vehicle_id")).alias("is_shared"),
            F.min("receipt_id").alias("link"),
        )
        .filter("is_shared")
    )
    claimants = join_lookup(claims, shared, _PURCHASE_KEY, "inner").select(
        F.col("vehicle_id").alias("node"), "link"
    )
    claimants = materialize(claimants.distinct(), "shared-purchases")
    components = group_by_shared_links(claimants)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return (
        join_lookup(components, component_sizes, ["component"])
        .join(
            claimants.groupBy("node").agg(F.count("*").alias("shared_purchases")),
            "node",
        )
        .withColumnsRenamed({"node": "vehicle_id", "component": "group_id"})
    )
