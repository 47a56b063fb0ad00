"""Queries that train ML models on the input tables and score the same tables."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.learning import (
    duty_clusters,
    expected_fuel,
    receipt_provinces,
    risk,
    routes,
)
from haulbook.sources.tables import Tables


def learn_route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the origin province's share of each cross-border trip, to replace the 50/50 fallback."""
    return routes.predict_origin_shares(Tables(spark, data_dir)["trip_records"])


def learn_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's distance from its origin and destination, to impute missing distances."""
    return routes.predict_distances(Tables(spark, data_dir)["trip_records"])


def learn_receipt_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each receipt's most likely province, for use when none can be parsed from the address."""
    return receipt_provinces.predict_provinces(Tables(spark, data_dir)["fuel_receipts"])


def learn_expected_fuel(
    spark: SparkSession, data_dir: str, held_out_from: str = "2025-03"
) -> DataFrame:
    """Predict each vehicle's monthly fuel consumption from its distance, to detect missing or inflated receipts."""
    return expected_fuel.predict_expected_fuel(
        *Tables(spark, data_dir).records(), held_out_from
    )


def vehicle_duty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles by driving and fueling patterns for peer comparison."""
    return duty_clusters.cluster_vehicles_by_duty(*Tables(spark, data_dir).records())


def vehicle_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vehicles for anomalous driving and purchasing patterns to prioritize manual audits."""
    return risk.compute_risk_scores(*Tables(spark, data_dir).records())
