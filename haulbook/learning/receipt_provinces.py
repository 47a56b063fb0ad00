"""Predict a receipt's province from its other fields, using naive Bayes on counts aggregated in Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import PROVINCES
from haulbook.functions.places import is_province
from haulbook.learning.holdout import is_held_out
from haulbook.operators.joins import join_lookup

# Smoothing weight, in receipts, given to the fleet-wide priors in the estimate for each feature value.
_PRIOR_WEIGHT = 1.0
_PRICE_BIN_WIDTH = 0.04


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions: station city, vehicle, and purchase month combined with binned unit price."""
    price_bin = F.round(F.try_divide("total_amount", "quantity") / _PRICE_BIN_WIDTH)
    return {
        "city": F.lower("station_city"),
        "vehicle": F.col("vehicle_id"),
        "price": F.concat_ws(
            " ", F.substring("purchase_date", 1, 7), price_bin.cast("string")
        ),
    }


def predict_provinces(receipts: DataFrame) -> DataFrame:
    """Return each receipt's ``predicted_jurisdiction``, its posterior probability and the known ``label``."""
    features = _feature_columns()
    label = F.col("label")
    features_df = receipts.select(
        "receipt_id",
        is_held_out(F.col("receipt_id")).alias("held_out"),
        F.when(is_province(F.col("jurisdiction")), F.col("jurisdiction")).alias(
            "label"
        ),
        *(feature.alias(name) for name, feature in features.items()),
    )
    train_df = features_df.filter(~F.col("held_out") & label.isNotNull())
    counts = train_df.agg(
        *(F.count_if(label == province) for province in PROVINCES)
    ).first()
    priors = {
        province: (count + 1) / (sum(counts) + len(PROVINCES))
        for province, count in zip(PROVINCES, counts)
    }

    log_lifts = [
        F.log(
            (F.count_if(label == province) / prior + _PRIOR_WEIGHT)
            / (F.count("*") + _PRIOR_WEIGHT)
        ).alias(province)
        for province, prior in priors.items()
    ]
    for name in features:
        features_df = join_lookup(
            features_df,
            train_df.groupBy(name).agg(F.struct(*log_lifts).alias(f"{name}_lift")),
            [name],
        )

    def unnormalised_posterior(province: str) -> Column:
        total_log_lift = sum(
            F.zeroifnull(f"{name}_lift.{province}") for name in features
        )
        return priors[province] * F.exp(total_log_lift)

    max_odds = F.array_max("odds")
    total_odds = sum(F.col("odds")[index] for index in range(len(PROVINCES)))
    return features_df.withColumn(
        "odds", F.array(*map(unnormalised_posterior, PROVINCES))
    ).select(
        "receipt_id",
        "held_out",
        "label",
        F.element_at(
            F.lit(PROVINCES), F.array_position("odds", max_odds).cast("int")
        ).alias("predicted_jurisdiction"),
        (max_odds / total_odds).alias("confidence"),
    )
