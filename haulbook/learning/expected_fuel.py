"""Model that predicts a vehicle's monthly fuel consumption from distance driven."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.domain import GALLONS_PER_LITER, MAX_MPG, MILES_PER_KM, MIN_MPG
from haulbook.functions.dates import to_year_month
from haulbook.operators.median import exact_medians
from haulbook.plans.ledger import dated_facts
from haulbook.storage import materialize

# Fallback rate when there is no training data: the midpoint of the plausible MPG range, in litres per km.
_DEFAULT_LITERS_PER_KM = MILES_PER_KM / GALLONS_PER_LITER / ((MIN_MPG + MAX_MPG) / 2)

# Deviating from the fleet rate by more than this factor indicates misread or missing records, not real consumption.
_OUTLIER_FACTOR = 2.0


def predict_expected_fuel(
    trips: DataFrame, receipts: DataFrame, held_out_from: str
) -> DataFrame:
    """Return ``expected_liters`` and ``bought_liters`` for each vehicle and month with recorded distance.

    A vehicle's rate is the median litres per km of its non-outlier months before ``held_out_from`` (``yyyy-MM``).
    Vehicles with no such months fall back to the fleet rate: the median of the monthly median rates across vehicles.
    """
    vehicle_months = materialize(
        dated_facts(
            trips.filter(F.col("distance_km") > 0),
            receipts.filter(F.col("quantity") > 0),
        )
        .groupBy("vehicle_id", to_year_month(F.col("day")).alias("activity_month"))
        .agg(F.sum("km").alias("total_km"), F.sum("liters").alias("bought_liters"))
        .filter(F.col("total_km").isNotNull())
        .withColumn("held_out", F.col("activity_month") >= held_out_from),
        "vehicle-months",
    )
    training = vehicle_months.filter(~F.col("held_out")).withColumn(
        "rate", F.col("bought_liters") / F.col("total_km")
    )
    monthly_rates = exact_medians(training, ["activity_month"], "rate")
    fleet_rate = (
        monthly_rates.agg(F.median("median")).first()[0] or _DEFAULT_LITERS_PER_KM
    )
    inliers = training.filter(
        F.col("rate").between(
            fleet_rate / _OUTLIER_FACTOR, fleet_rate * _OUTLIER_FACTOR
        )
    )
    vehicle_rates = inliers.groupBy("vehicle_id").agg(
        F.median("rate").alias("own_rate")
    )
    expected_liters = F.col("total_km") * F.coalesce("own_rate", F.lit(fleet_rate))
    return vehicle_months.join(vehicle_rates, "vehicle_id", "left").select(
        "vehicle_id",
        "activity_month",
        "held_out",
        "total_km",
        "bought_liters",
        expected_liters.alias("expected_liters"),
    )
