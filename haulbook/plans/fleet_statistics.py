"""Fleet-wide statistics: audit rankings, fuel economy distribution, and activity by jurisdiction and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_COLUMNS
from haulbook.functions.breakdowns import crosses_border
from haulbook.functions.dates import to_year_month, quarter_of
from haulbook.functions.economy import sum_or_zero
from haulbook.functions.places import is_province
from haulbook.plans.ledger import explode_breakdown, entry_km, visits
from haulbook.plans.validation import (
    daily_fuel_totals,
    join_log_and_fuel_days,
    union_daily_totals,
)
from haulbook.storage import materialize

_MPG_QUANTILES = {"mpg_p05": 0.05, "mpg_p50": 0.5, "mpg_p95": 0.95}
_QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers estimate distinct counts with a standard error below 1%.
_SKETCH_LG_K = 14


def rank_audit_candidates(daily_counts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` vehicles per province by number of flagged log days, from the daily validation counts."""
    window = Window.partitionBy("jurisdiction").orderBy(
        F.desc("flagged_days"), F.desc("flagged_rows"), "vehicle_id"
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a province's vehicles.
    return (
        daily_counts.filter(
            is_province(F.col("jurisdiction")) & (F.col("flagged_rows") > 0)
        )
        .groupBy("jurisdiction", "vehicle_id")
        .agg(
            F.count("log_date").alias("flagged_days"),
            F.sum("flagged_rows").alias("flagged_rows"),
            sum_or_zero(F.when(F.col("log_date").isNotNull(), F.col("total_km"))).alias(
                "flagged_km"
            ),
        )
        .withColumn("audit_rank", F.row_number().over(window))
        .filter(F.col("audit_rank") <= top_n)
        .select(
            "jurisdiction",
            "audit_rank",
            "vehicle_id",
            "flagged_days",
            "flagged_rows",
            "flagged_km",
        )
    )


def mpg_quantiles(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute approximate MPG quantiles of the validated rows per jurisdiction, with a rank error of at most 0.1%.

    The joined rows are aggregated into a sketch in the same task, so they are never materialized or shuffled.
    """
    log_days = (
        explode_breakdown(trips)
        .groupBy("vehicle_id", F.col("raw_date").alias("log_date"), "jurisdiction")
        .agg(F.sum(entry_km()).alias("total_km"))
    )
    daily_totals = materialize(
        union_daily_totals(log_days, daily_fuel_totals(receipts)), "days"
    )
    sketch = F.percentile_approx(
        "mpg", list(_MPG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (sketch[index].alias(name) for index, name in enumerate(_MPG_QUANTILES))
    rows_with_mpg = join_log_and_fuel_days(daily_totals).filter(
        F.col("mpg").isNotNull()
    )
    return rows_with_mpg.groupBy("jurisdiction").agg(
        F.count("*").alias("row_count"), *quantiles
    )


def monthly_vehicle_sketches(trips: DataFrame) -> DataFrame:
    """Return the ``visits`` count and a mergeable HLL ``sketch`` of vehicle ids per jurisdiction and ``month``."""
    visits_by_month = visits(trips).groupBy(
        "jurisdiction", F.trunc("day", "month").alias("month")
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), _SKETCH_LG_K)
    return visits_by_month.agg(F.count("*").alias("visits"), sketch.alias("sketch"))


def active_vehicles(sketches: DataFrame) -> DataFrame:
    """Roll up visits and estimated distinct vehicles per jurisdiction by month, quarter and ``all`` time."""
    periods = F.array(
        to_year_month(F.col("month")), quarter_of(F.col("month")), F.lit("all")
    )
    return (
        sketches.withColumn("report_period", F.explode(periods))
        .groupBy("jurisdiction", "report_period")
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all cross-border trips.

    Counts are partially aggregated before the shuffle, so exact counting costs no more than a sketch and
    ``estimated_trips`` is exact.
    """
    cross_border_trips = trips.filter(
        crosses_border(F.col("origin_jurisdiction"), F.col("destination_jurisdiction"))
    )
    return (
        cross_border_trips.groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("estimated_trips"))
        .withColumn("total_trips", cross_border_trips.agg(F.count("*")).scalar())
        .filter(F.col("estimated_trips") >= min_share * F.col("total_trips"))
    )
