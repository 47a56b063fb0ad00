"""Allocate trip distance across jurisdictions, using LLM estimates for cross-border trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_COLUMNS, ROUTE_REQUEST_COLUMNS
from haulbook.functions.breakdowns import (
    breakdown_in_reply,
    crosses_border,
    split_evenly,
)
from haulbook.functions.numbers import plain_decimal
from haulbook.operators.joins import join_lookup, latest_per_key
from haulbook.plans.geocoding import Gazetteer


def sheet_routes(sheet_rows: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add the route request columns to exported log rows. An unparseable distance defaults to 0."""
    geocoded = gazetteer.locate_ends(sheet_rows, "raw_origin", "raw_destination")
    return geocoded.withColumn(
        "distance_km", F.coalesce(plain_decimal(F.col("raw_distance_km")), F.lit(0.0))
    )


def latest_replies(route_replies: DataFrame) -> DataFrame:
    """Return the latest ``reply`` for each distinct request."""
    return latest_per_key(
        route_replies.select(*ROUTE_REQUEST_COLUMNS, "reply_id", "reply"),
        ROUTE_REQUEST_COLUMNS,
        ["reply_id"],
    )


def parse_model_splits(replies: DataFrame) -> DataFrame:
    """Parse each reply into ``model_breakdown``, or null if it is unusable. Expects one reply per request."""
    return replies.select(
        *ROUTE_REQUEST_COLUMNS,
        breakdown_in_reply(F.col("reply")).alias("model_breakdown")
    )


def with_breakdown(trips: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``jurisdiction_breakdown`` and its ``split_source``.

    - ``same``: 100% to the jurisdiction containing both the origin and the destination.
    - ``model``: the breakdown from :func:`parse_model_splits`, used without validation.
    - ``fallback``: an even split between the origin and the destination.
    """
    origin = F.col("origin_jurisdiction")
    destination = F.col("destination_jurisdiction")
    same_jurisdiction = ~crosses_border(origin, destination)
    model_breakdown = F.col("model_breakdown")
    origin_breakdown = F.when(same_jurisdiction, F.create_map(origin, F.lit(100.0)))
    breakdown = F.coalesce(
        origin_breakdown, model_breakdown, split_evenly(origin, destination)
    )
    source = (
        F.when(same_jurisdiction, "same")
        .when(model_breakdown.isNotNull(), "model")
        .otherwise("fallback")
    )
    joined = join_lookup(trips, splits, ROUTE_REQUEST_COLUMNS)
    return joined.withColumns(
        {"jurisdiction_breakdown": breakdown, "split_source": source}
    ).drop("model_breakdown")


def reply_consistency(route_replies: DataFrame) -> DataFrame:
    """Count unusable, empty and usable replies per route, with the min, mean and max origin percent of usable ones."""
    breakdown = F.col("breakdown")
    num_entries = F.when(breakdown.isNotNull(), F.size(breakdown))
    origin_percent = F.when(
        num_entries > 0, F.zeroifnull(breakdown[F.col("origin_jurisdiction")])
    )
    return (
        route_replies.withColumn("breakdown", breakdown_in_reply(F.col("reply")))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(num_entries.isNull()).alias("fallback_calls"),
            F.count_if(num_entries == 0).alias("empty_calls"),
            F.count_if(num_entries > 0).alias("usable_calls"),
            F.min(origin_percent).alias("min_origin_percent"),
            F.avg(origin_percent).alias("mean_origin_percent"),
            F.max(origin_percent).alias("max_origin_percent"),
        )
    )
