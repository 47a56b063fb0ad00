"""Predict a route's distance and its split between provinces from historical trips.

Both models use the median per route, which is robust to detours and typos. Unseen routes fall back to routes that
share a city, then to routes between the same jurisdictions, then to all routes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_COLUMNS, UNKNOWN
from haulbook.functions.breakdowns import percent_sum
from haulbook.learning.holdout import is_held_out
from haulbook.operators.joins import join_lookup
from haulbook.operators.median import exact_medians
from haulbook.storage import materialize

_REVERSE_ROUTE_COLUMNS = [*ROUTE_COLUMNS[2:], *ROUTE_COLUMNS[:2]]
_JURISDICTION_COLUMNS = ["origin_jurisdiction", "destination_jurisdiction"]

# (fallback level, join keys) pairs for matching unseen routes to seen ones. Lower levels take precedence.
_FALLBACK_JOIN_KEYS = [
    (1, [*_JURISDICTION_COLUMNS, "origin_city"]),
    (1, [*_JURISDICTION_COLUMNS, "destination_city"]),
    (2, _JURISDICTION_COLUMNS),
    (3, []),
]


def predict_distances(trips: DataFrame) -> DataFrame:
    """Return each trip's ``predicted_km``, based only on its endpoints, and its reported distance as ``label_km``."""
    label = F.when(F.col("distance_km") > 0, F.col("distance_km"))
    predictions = _fit_predict(trips, label, label, untrained=1.0)
    return predictions.toDF("trip_id", "held_out", "label_km", "predicted_km")


def predict_origin_shares(trips: DataFrame) -> DataFrame:
    """Return the ``predicted_percent`` driven in the origin jurisdiction for trips between two known jurisdictions.

    ``label_percent`` comes from breakdowns that sum to 100 and are not the 50/50 fallback.
    """
    origin, destination = map(F.col, _JURISDICTION_COLUMNS)
    breakdown = F.col("jurisdiction_breakdown")
    is_valid = (F.abs(percent_sum(breakdown) - 100) <= 0.01) & (
        F.map_values(breakdown) != F.lit([50.0, 50.0])
    )

    def get_share(jurisdiction: Column) -> Column:
        return F.when(
            is_valid & breakdown[jurisdiction].between(0, 100), breakdown[jurisdiction]
        )

    cross_border_trips = trips.filter(
        (origin != destination) & (origin != UNKNOWN) & (destination != UNKNOWN)
    )
    predictions = _fit_predict(
        cross_border_trips, get_share(origin), get_share(destination), untrained=50.0
    )
    return predictions.toDF("trip_id", "held_out", "label_percent", "predicted_percent")


def _fit_predict(
    trips: DataFrame, label: Column, reverse_label: Column, untrained: float
) -> DataFrame:
    """Fit route medians and predict every trip. Each training trip counts for both its route and the reverse route."""
    labelled = trips.withColumns(
        {
            "held_out": is_held_out(F.col("trip_id")),
            "label": label,
            **{city: F.lower(city) for city in ("origin_city", "destination_city")},
        }
    )

    def build_example(columns: list[str], value: Column) -> Column:
        return F.struct(
            *(F.col(src).alias(name) for src, name in zip(columns, ROUTE_COLUMNS)),
            value.alias("label")
        )

    example_pair = F.array(
        build_example(ROUTE_COLUMNS, F.col("label")),
        build_example(_REVERSE_ROUTE_COLUMNS, reverse_label),
    )
    examples = labelled.filter(~F.col("held_out")).select(F.inline(example_pair))
    seen = materialize(
        exact_medians(examples, ROUTE_COLUMNS, "label").select(
            *ROUTE_COLUMNS, "median"
        ),
        "route-medians",
    )
    unseen = (
        labelled.select(*ROUTE_COLUMNS)
        .distinct()
        .join(seen, ROUTE_COLUMNS, "left_anti")
    )
    return join_lookup(
        labelled, seen.unionByName(_impute_unseen_routes(unseen, seen)), ROUTE_COLUMNS
    ).select("trip_id", "held_out", "label", F.coalesce("median", F.lit(untrained)))


def _impute_unseen_routes(unseen: DataFrame, seen: DataFrame) -> DataFrame:
    """Impute each unseen route's ``median`` from the seen routes at the lowest matching fallback level."""
    fallback_keys = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(level).alias("degree"),
                    F.xxhash64(F.lit(index), *join_keys).alias("kin"),
                )
                for index, (level, join_keys) in enumerate(_FALLBACK_JOIN_KEYS)
            )
        )
    )
    medians = exact_medians(
        seen.select(fallback_keys, F.col("median").alias("label")), ["kin"], "label"
    )
    level_estimates = (
        F.avg(F.when(F.col("degree") == level, F.col("median")))
        for level in sorted(dict(_FALLBACK_JOIN_KEYS))
    )
    candidates = join_lookup(
        unseen.select(*ROUTE_COLUMNS, fallback_keys), medians, ["kin"], "inner"
    )
    return candidates.groupBy(*ROUTE_COLUMNS).agg(
        F.coalesce(*level_estimates).alias("median")
    )
