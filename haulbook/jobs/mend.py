"""Jobs that repair stored records: deduplicate, impute missing values and reassign placeholder logs to vehicles."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.concurrency import run_concurrently
from haulbook.plans.odometer import with_repaired_readings
from haulbook.plans.owners import infer_log_owners, reassign_placeholder_trips
from haulbook.plans.receipt_audits import duplicate_claims, infer_jurisdictions
from haulbook.plans.trip_audits import mark_duplicate_trips
from haulbook.plans.validation import Rules, compute_daily_flag_counts
from haulbook.sinks.folders import overwrite_folder
from haulbook.sources.tables import Tables
from haulbook.storage import HadoopPath, materialize

_REPAIRED_ODOMETER_COLUMNS = {
    "start_odometer": "repaired_start",
    "end_odometer": "repaired_end",
}


def repair_and_revalidate(
    spark: SparkSession, input_dir: str, output_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Write repaired ``trip_records`` and ``fuel_receipts``, then write and return a per-vehicle ``mending_summary``.

    Trips are deduplicated and missing odometer readings imputed; then receipts are deduplicated and missing provinces
    inferred from the repaired trips. ``trip_changes`` and ``receipt_changes`` hold the original values of each affected
    record and its ``change`` type. The summary's ``outcome`` compares validation results before and after the repair.
    """
    if HadoopPath(spark, input_dir).uri() == HadoopPath(spark, output_dir).uri():
        raise ValueError(
            "the mended tables would overwrite the originals; choose another output folder"
        )
    outputs = Tables(spark, output_dir)
    trips, receipts = Tables(spark, input_dir).records()
    repaired_trips, trip_changes = _repair_trips(trips, outputs)
    repaired_receipts, receipt_changes = _repair_receipts(
        receipts, repaired_trips, outputs
    )

    def change_indicator(change_type: str) -> Column:
        return (F.col("change") == change_type).cast("long")

    count_dfs = [
        trip_changes.select(
            "vehicle_id",
            change_indicator("removed").alias("removed_trips"),
            change_indicator("repaired").alias("repaired_trips"),
        ),
        receipt_changes.select(
            "vehicle_id",
            change_indicator("removed").alias("removed_receipts"),
            change_indicator("placed").alias("placed_receipts"),
        ),
        compute_daily_flag_counts(trips, receipts, rules).select(
            "vehicle_id", F.col("flagged_rows").alias("flagged_before")
        ),
        compute_daily_flag_counts(repaired_trips, repaired_receipts, rules).select(
            "vehicle_id", F.col("flagged_rows").alias("flagged_after")
        ),
        # Validation skips trips without a breakdown, but their vehicles must still appear in the summary.
        trips.select("vehicle_id"),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = all_counts.groupBy("vehicle_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns[1:])
    )
    was_flagged = F.col("flagged_before") > 0
    is_flagged = F.col("flagged_after") > 0
    outcome = (
        F.when(was_flagged & is_flagged, "anomalous")
        .when(was_flagged, "cleared")
        .when(is_flagged, "flagged")
        .otherwise("clean")
    )
    return overwrite_folder(
        totals.withColumn("outcome", outcome), outputs.path("mending_summary")
    )


def reassign_placeholder_logs(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``log_owners``, and write placeholder trips with their inferred vehicles to ``refiled_trips``.

    Reads ``trip_records`` and unions it with ``further_trips``, a later load, if that table exists.
    """
    inputs = Tables(spark, input_dir)
    outputs = Tables(spark, output_dir)
    loads = [
        inputs["trip_records"],
        *([inputs["further_trips"]] if "further_trips" in inputs else []),
    ]
    trips = reduce(
        DataFrame.union,
        (
            load.withColumn("load_no", F.lit(load_no))
            for load_no, load in enumerate(loads)
        ),
    )
    owners = overwrite_folder(
        infer_log_owners(trips, ("row_no", "trip_id", "load_no")),
        outputs.path("log_owners"),
    )
    overwrite_folder(
        reassign_placeholder_trips(trips.drop("load_no"), owners),
        outputs.path("refiled_trips"),
    )
    return owners


def _repair_trips(trips: DataFrame, outputs: Tables) -> list[DataFrame]:
    marked_trips = mark_duplicate_trips(trips)
    is_duplicate = F.col("replaced_by").isNotNull()
    deduplicated = with_repaired_readings(
        materialize(marked_trips.filter(~is_duplicate), "kept-trips")
    )
    imputed_columns = {
        name: F.coalesce(F.nullifzero(name), F.round(repaired_name, 6), F.col(name))
        for name, repaired_name in _REPAIRED_ODOMETER_COLUMNS.items()
    }
    repaired = deduplicated.filter(
        F.col("repair").isin("distance", "carried")
    ).withColumn("change", F.lit("repaired"))
    changes = (
        marked_trips.filter(is_duplicate)
        .withColumn("change", F.lit("removed"))
        .unionByName(repaired, True)
    )
    return run_concurrently(
        outputs.spark,
        lambda: overwrite_folder(
            deduplicated.withColumns(imputed_columns).select(*trips.columns),
            outputs.path("trip_records"),
        ),
        lambda: overwrite_folder(changes, outputs.path("trip_changes")),
    )


def _repair_receipts(
    receipts: DataFrame, trips: DataFrame, outputs: Tables
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate receipts and infer missing jurisdictions.

    A receipt's inferred jurisdiction does not depend on other receipts, so both steps can run on the original data.
    """
    duplicates = duplicate_claims(receipts).select("receipt_id", "first_receipt_id")
    jurisdictions = (
        infer_jurisdictions(trips, receipts)
        .select("receipt_id", "inferred_jurisdiction")
        .dropna()
    )
    change_type = F.when(F.col("first_receipt_id").isNotNull(), "removed").otherwise(
        "placed"
    )
    changes = materialize(
        duplicates.join(jurisdictions, "receipt_id", "outer").withColumn(
            "change", change_type
        ),
        "receipt-findings",
    )
    deduplicated = receipts.join(changes, "receipt_id", "left").filter(
        F.col("first_receipt_id").isNull()
    )
    repaired = deduplicated.withColumn(
        "jurisdiction", F.coalesce("jurisdiction", "inferred_jurisdiction")
    )
    return (
        overwrite_folder(
            repaired.select(*receipts.columns), outputs.path("fuel_receipts")
        ),
        overwrite_folder(
            receipts.join(changes, "receipt_id"), outputs.path("receipt_changes")
        ),
    )
