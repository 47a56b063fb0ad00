"""Data quality audits and repairs for stored trip records."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import bookkeeping, mend
from haulbook.plans import chains, odometer, towns, trip_audits
from haulbook.sources.tables import Tables
from haulbook.storage import new_scratch_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["trip_records"]


def odometer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose start odometer differs from the end odometer of the vehicle's previous trip."""
    return odometer.odometer_gaps(_trips(spark, data_dir))


def false_gap_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify vehicles flagged for odometer gaps only because their trips cross jurisdictions or lack a breakdown."""
    return odometer.compare_gap_counts(_trips(spark, data_dir))


def unlogged_km_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unlogged distance in odometer gaps, by vehicle and jurisdiction."""
    return odometer.unlogged_km(_trips(spark, data_dir))


def route_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlogged border crossings: trips whose origin province differs from the previous trip's destination."""
    return odometer.continuity_breaks(_trips(spark, data_dir))


def overlapping_odometer_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose odometer range overlaps that of another trip by the same vehicle."""
    return odometer.overlapping_trips(_trips(spark, data_dir))


def distance_odometer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files whose reported distances do not match their odometer readings, e.g. logs recorded in miles."""
    return odometer.distance_mismatches(_trips(spark, data_dir))


def repair_odometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's odometer readings, imputing missing values from distances and adjacent rows."""
    return odometer.repair_readings(_trips(spark, data_dir))


def odometer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link trips into continuous chains by location and odometer, to separate trucks that share a vehicle ID."""
    return chains.odometer_chains(_trips(spark, data_dir))


def placeholder_file_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each log with the placeholder vehicle ID to a known vehicle by odometer continuity."""
    return mend.reassign_placeholder_logs(
        spark, data_dir, new_scratch_path(spark, "reassigned")
    )


def split_percent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose jurisdiction breakdown undercounts, overcounts or misallocates distance."""
    return trip_audits.breakdown_problems(_trips(spark, data_dir))


def implausible_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose distance is missing, negative or an outlier for the route, and suggest a corrected value."""
    return trip_audits.implausible_distances(_trips(spark, data_dir))


def unknown_jurisdiction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and fuel by unrecognised jurisdiction label."""
    return trip_audits.unknown_jurisdictions(*Tables(spark, data_dir).records())


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate double-entered and resubmitted trips, reporting the duplicates each retained trip replaced."""
    return bookkeeping.deduplicate_trips(
        spark, data_dir, new_scratch_path(spark, "deduplicated")
    )


def near_duplicate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate log files uploaded under a different name or vehicle."""
    return trip_audits.near_duplicate_logs(_trips(spark, data_dir))


def misspelt_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match place names that failed geocoding to known towns."""
    return towns.suggest_towns(
        _trips(spark, data_dir), Tables(spark, data_dir)["gazetteer"]
    )


def unknown_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of unrecognised places to identify towns missing from the gazetteer."""
    return towns.cluster_unknown_places(_trips(spark, data_dir))


def town_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest driving distances between known towns from logged trips."""
    return towns.town_distances(
        _trips(spark, data_dir), Tables(spark, data_dir)["gazetteer"]
    )
