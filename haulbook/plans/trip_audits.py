"""Trip data quality checks: invalid breakdowns and distances, unknown jurisdictions, and duplicate trips or logs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_COLUMNS, UNKNOWN
from haulbook.functions.breakdowns import entry_count, percent_sum
from haulbook.functions.economy import sum_or_zero
from haulbook.functions.places import is_province
from haulbook.operators.joins import join_lookup
from haulbook.operators.median import exact_medians
from haulbook.operators.set_similarity import find_similar_sets
from haulbook.plans.ledger import explode_breakdown, entry_km
from haulbook.storage import materialize

_TRIP_DEDUP_KEY = ["vehicle_id", "raw_date", "start_odometer", "end_odometer"]


def breakdown_problems(trips: DataFrame) -> DataFrame:
    """Find trips with an invalid jurisdiction breakdown, reporting the first failed check and the unapportioned km."""
    breakdown = F.col("jurisdiction_breakdown")
    total_pct = F.col("percent_sum")

    def is_endpoint_missing(column: str) -> Column:
        return (F.col(column) != UNKNOWN) & (
            F.zeroifnull(breakdown[F.col(column)]) <= 0
        )

    problem = (
        F.when(entry_count(breakdown) == 0, "no_entries")
        .when(
            F.exists(
                F.map_values(breakdown),
                lambda value: value.isNull() | ~value.between(0, 100),
            ),
            "bad_percent",
        )
        .when(total_pct != 100, "bad_sum")
        .when(
            is_endpoint_missing("origin_jurisdiction")
            | is_endpoint_missing("destination_jurisdiction"),
            "end_missing",
        )
    )
    return (
        trips.withColumn("percent_sum", F.round(percent_sum(breakdown), 6))
        .withColumns(
            {
                "problem": problem,
                "unapportioned_km": F.col("distance_km") * (100 - total_pct) / 100,
            }
        )
        .filter(F.col("problem").isNotNull())
        .select("trip_id", "vehicle_id", "problem", "percent_sum", "unapportioned_km")
    )


def implausible_distances(
    trips: DataFrame, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Find trips whose distance is missing, negative, or more than ``factor`` times above or below the route median.

    ``typical_km`` is computed only for routes between two distinct known places with at least ``min_trips`` positive
    distances. ``suggested_km`` is the trip's odometer distance if plausible (``basis`` is ``odometer``), and otherwise
    falls back to the route median (``basis`` is ``route``).
    """
    origin = F.array(*ROUTE_COLUMNS[:2])
    destination = F.array(*ROUTE_COLUMNS[2:])
    is_geocoded = (F.col("origin_jurisdiction") != UNKNOWN) & (
        F.col("destination_jurisdiction") != UNKNOWN
    )
    intercity_trips = trips.filter(is_geocoded & (origin != destination))
    medians = exact_medians(
        intercity_trips.filter(F.col("distance_km") > 0), ROUTE_COLUMNS, "distance_km"
    )
    routes = medians.filter(F.col("samples") >= min_trips).select(
        *ROUTE_COLUMNS, F.col("median").alias("typical_km")
    )

    typical_km = F.col("typical_km")
    odometer_km = F.col("end_odometer") - F.col("start_odometer")
    plausible_range = typical_km / factor, typical_km * factor
    is_odometer_plausible = (F.col("start_odometer") > 0) & odometer_km.between(
        *plausible_range
    )
    return (
        join_lookup(intercity_trips, routes, ROUTE_COLUMNS, "inner")
        .filter(~F.col("distance_km").between(*plausible_range))
        .select(
            "trip_id",
            "vehicle_id",
            "distance_km",
            typical_km,
            F.when(is_odometer_plausible, odometer_km)
            .otherwise(typical_km)
            .alias("suggested_km"),
            F.when(is_odometer_plausible, "odometer").otherwise("route").alias("basis"),
        )
    )


def unknown_jurisdictions(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate breakdown entries and receipts for each jurisdiction that is not a province code, including null."""
    trip_rows = explode_breakdown(trips).select(
        "jurisdiction", "vehicle_id", F.zeroifnull(entry_km()).alias("km")
    )
    receipt_rows = receipts.select(
        "jurisdiction", "vehicle_id", F.col("quantity").alias("liters")
    )
    return (
        trip_rows.unionByName(receipt_rows, allowMissingColumns=True)
        .filter(~is_province(F.col("jurisdiction")))
        .groupBy("jurisdiction")
        .agg(
            F.count("km").alias("trips"),
            F.count("liters").alias("receipts"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            sum_or_zero("km").alias("total_km"),
            sum_or_zero("liters").alias("total_liters"),
        )
    )


def mark_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Add ``replaced_by``: the ID of the retained trip for superseded duplicates, and null for retained trips.

    Duplicates match on vehicle, date and both odometer readings, which must be present. The most recently processed
    trip is retained. The lookup holds only duplicated keys, which avoids shuffling the wide table when there are few.
    """
    duplicate_keys = (
        trips.filter((F.col("start_odometer") > 0) & (F.col("end_odometer") > 0))
        .groupBy(*_TRIP_DEDUP_KEY)
        .agg(
            F.max(F.struct("processed_at", "trip_id"))["trip_id"].alias("kept_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    joined = join_lookup(
        trips, materialize(duplicate_keys, "repeated-trips"), _TRIP_DEDUP_KEY
    )
    return joined.withColumn("replaced_by", F.nullif("kept_id", "trip_id")).drop(
        "kept_id"
    )


def deduplication_summary(
    retained_trips: DataFrame, removed_trips: DataFrame
) -> DataFrame:
    """Return each retained trip with its number of ``copies`` (including itself) and the km of removed duplicates."""
    removed_totals = removed_trips.groupBy(F.col("replaced_by").alias("trip_id")).agg(
        F.count("*").alias("removed"), F.sum("distance_km").alias("removed_km")
    )
    return retained_trips.join(removed_totals, "trip_id", "left").select(
        "trip_id",
        "vehicle_id",
        "source_key",
        "distance_km",
        (F.zeroifnull("removed") + 1).alias("copies"),
        F.zeroifnull("removed_km").alias("removed_km"),
    )


def near_duplicate_logs(
    trips: DataFrame, threshold: Fraction = Fraction(3, 5), min_trips: int = 5
) -> DataFrame:
    """Find all pairs of log files that share at least ``threshold`` of their distinct (date, cities, distance) rows."""
    # Adding zero normalizes -0.0 to 0.0 before hashing.
    content = F.struct(
        "raw_date",
        "origin_city",
        "destination_city",
        (F.col("distance_km") + 0.0).alias("km"),
    )
    row_hashes = trips.select(
        F.col("source_key").alias("set_id"),
        F.unhex(F.md5(F.to_json(content))).alias("item"),
    )
    vehicles = trips.groupBy("source_key").agg(F.min("vehicle_id"))
    return (
        find_similar_sets(row_hashes, threshold, min_trips)
        .toDF("source_key_a", "source_key_b", "similarity")
        .transform(
            join_lookup, vehicles.toDF("source_key_a", "vehicle_a"), ["source_key_a"]
        )
        .transform(
            join_lookup, vehicles.toDF("source_key_b", "vehicle_b"), ["source_key_b"]
        )
        .withColumn("same_vehicle", F.col("vehicle_a") == F.col("vehicle_b"))
        .drop("vehicle_a", "vehicle_b")
    )
