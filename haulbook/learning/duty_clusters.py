"""K-means clustering of vehicles by driving and fuelling patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.breakdowns import entry_count
from haulbook.operators.k_means import fit_centroids, nearest_centroid
from haulbook.operators.median import exact_medians
from haulbook.storage import materialize_with_count

FEATURES = ["median_trip_km", "crossing_share", "receipts_per_trip"]


def build_duty_features(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute median trip distance, share of cross-border trips and receipts per trip for each vehicle with trips."""
    is_split = entry_count(F.col("jurisdiction_breakdown")) > 1
    records = trips.select("vehicle_id", is_split.alias("is_split")).union(
        receipts.select("vehicle_id", F.lit(None))
    )
    trip_count = F.count("is_split")
    ratios = records.groupBy("vehicle_id").agg(
        F.try_divide(F.count_if("is_split"), trip_count).alias("crossing_share"),
        F.try_divide(F.count("*") - trip_count, trip_count).alias("receipts_per_trip"),
    )
    medians = exact_medians(trips, ["vehicle_id"], "distance_km").withColumnRenamed(
        "median", "median_trip_km"
    )
    return medians.join(ratios, "vehicle_id").select("vehicle_id", *FEATURES)


def cluster_vehicles_by_duty(
    trips: DataFrame, receipts: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return the features with a ``cluster_id`` from k-means on their z-scores, numbered by ascending trip distance."""
    features, vehicle_count = materialize_with_count(
        build_duty_features(trips, receipts), "duty-features"
    )
    if not vehicle_count:
        return features.withColumn("cluster_id", F.lit(0))
    feature_stats = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    # Round for reproducibility: the last floating-point digits depend on the order in which partitions are aggregated.
    rounded_stats = (
        [float(f"{value:.7g}") for value in stats] for stats in feature_stats
    )
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, rounded_stats)
    ]
    return features.withColumn(
        "cluster_id",
        nearest_centroid(z_scores, fit_centroids(features, z_scores, num_clusters)),
    )
