"""Infer the actual vehicle for logs filed under the placeholder vehicle.

Two logs are linked if one starts in the city and at the odometer reading where the other ends. Matching runs on
distinct endpoints rather than logs, which avoids a quadratic join when many logs share an endpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import ODOMETER_TOLERANCE_KM, PLACEHOLDER_VEHICLE
from haulbook.functions.economy import exceeds_odometer_tolerance
from haulbook.operators.components import connected_components
from haulbook.operators.joins import join_lookup
from haulbook.storage import materialize

_POINT = ["city", "reading", "opens"]


def infer_log_owners(
    trips: DataFrame, order_by: tuple[str, ...] = ("row_no", "trip_id")
) -> DataFrame:
    """Return one row per placeholder log with the number of known vehicles reachable through placeholder logs.

    A log with exactly one candidate is ``assigned`` to it as ``owner_vehicle_id``; otherwise it is ``unmatched`` or
    ``ambiguous``. A log's endpoints are its first start reading and last end reading, sorted by ``order_by``.
    """
    endpoints = F.array(_log_endpoint(True, order_by), _log_endpoint(False, order_by))
    by_log = trips.groupBy("vehicle_id", "source_key")
    logs = materialize(
        by_log.agg(
            F.count("*").alias("trips"), F.array_compact(endpoints).alias("ends")
        ),
        "log-ends",
    )
    is_placeholder = F.col("vehicle_id") == PLACEHOLDER_VEHICLE
    placeholder_endpoints = logs.filter(is_placeholder).select(
        "source_key", F.inline("ends")
    )
    known_endpoints = (
        logs.filter(~is_placeholder).select("vehicle_id", F.inline("ends")).distinct()
    )

    components = materialize(
        connected_components(_build_edges(placeholder_endpoints)), "log-chains"
    )
    log_chains = logs.filter(is_placeholder).join(
        components.withColumnRenamed("node", "source_key"), "source_key", "left"
    )
    log_chains = log_chains.withColumn("chain", F.coalesce("component", "source_key"))
    matches = _match_endpoints(
        log_chains.select("chain", F.inline("ends")).distinct(), known_endpoints
    )
    owners = matches.groupBy("chain").agg(
        F.count_distinct("other.vehicle_id").alias("candidates"),
        F.min("other.vehicle_id").alias("owner"),
    )
    candidates = F.zeroifnull("candidates")
    return join_lookup(log_chains, owners, ["chain"]).select(
        "source_key",
        "trips",
        candidates.alias("candidates"),
        F.when(candidates == 0, "unmatched")
        .when(candidates == 1, "assigned")
        .otherwise("ambiguous")
        .alias("status"),
        F.when(candidates == 1, F.col("owner")).alias("owner_vehicle_id"),
    )


def reassign_placeholder_trips(trips: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the placeholder vehicle's trips, replacing ``vehicle_id`` where the log has an assigned owner."""
    joined = join_lookup(
        trips.filter(F.col("vehicle_id") == PLACEHOLDER_VEHICLE), owners, ["source_key"]
    )
    return joined.withColumn(
        "vehicle_id", F.coalesce("owner_vehicle_id", "vehicle_id")
    ).select(*trips.columns)


def _log_endpoint(is_start: bool, order_by: tuple[str, ...]) -> Column:
    """Build the aggregate for a log's start or end point; null if none of its trips has that reading."""
    city, reading = (
        ("origin_city", "start_odometer")
        if is_start
        else ("destination_city", "end_odometer")
    )
    point = F.struct(
        F.lower(city).alias("city"),
        F.col(reading).alias("reading"),
        F.lit(is_start).alias("opens"),
    )
    return (F.min_by if is_start else F.max_by)(
        point, F.when(F.col(reading) > 0, F.struct(*order_by))
    )


def _build_edges(endpoints: DataFrame) -> DataFrame:
    """Build edges between the representative logs (minimum ``source_key``) of matching endpoints.

    Every other log at a matched endpoint is linked to that endpoint's representative.
    """
    points = endpoints.groupBy(*_POINT).agg(F.min("source_key").alias("a"))
    matches = materialize(
        _match_endpoints(points, points).select(
            *_POINT, "a", F.col("other.a").alias("b")
        ),
        "meeting-points",
    )
    star_edges = join_lookup(
        endpoints, matches.drop("b").distinct(), _POINT, "inner"
    ).select("a", "source_key")
    return matches.select("a", "b").union(star_edges).filter(F.col("a") != F.col("b"))


def _match_endpoints(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join start points to end points, and vice versa, in the same city and within the odometer tolerance.

    The matching ``right`` row is returned in the ``other`` struct.
    """
    bucket = F.rint(F.col("reading") / (2 * ODOMETER_TOLERANCE_KM))
    probes = left.withColumn(
        "cell", F.explode(F.array_distinct(F.array(bucket - 1, bucket, bucket + 1)))
    )
    lookup = right.select(
        "city",
        (~F.col("opens")).alias("opens"),
        bucket.alias("cell"),
        F.struct("*").alias("other"),
    )
    candidates = join_lookup(probes, lookup, ["city", "opens", "cell"], "inner")
    return candidates.filter(
        ~exceeds_odometer_tolerance(F.col("reading"), F.col("other.reading"))
    )
