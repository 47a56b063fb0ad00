"""Fleet validation queries: intermediate steps, verdicts, and the jobs that publish and update them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.jobs import incremental, mend, validate
from haulbook.plans import economy, ledger, validation
from haulbook.plans.validation import VERDICT, Rules
from haulbook.sources.tables import Tables
from haulbook.storage import new_scratch_path


def trip_jurisdiction_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each trip's distance across the jurisdictions in its breakdown."""
    return ledger.apportioned_km(Tables(spark, data_dir)["trip_records"])


def daily_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance by vehicle, log date and jurisdiction, with unknown-jurisdiction and odometer-gap flags."""
    return validation.daily_log_totals(Tables(spark, data_dir)["trip_records"])


def daily_fuel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate litres purchased by vehicle, purchase date and jurisdiction."""
    return validation.daily_fuel_totals(Tables(spark, data_dir)["fuel_receipts"])


def vehicle_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's verdict and its flagged row count per anomaly type."""
    return validation.verdicts(
        validation.compute_daily_flag_counts(*Tables(spark, data_dir).records())
    )


def whole_trip_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verdicts using gaps between whole trips with odometer readings, and also check receipt jurisdictions."""
    rules = Rules(
        whole_trips=True, ignore_unread=True, check_receipt_jurisdictions=True
    )
    return validation.verdicts(
        validation.compute_daily_flag_counts(*Tables(spark, data_dir).records(), rules),
        rules,
    )


def validate_vehicle_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five checks on each vehicle's quarterly totals, avoiding the false positives of day-level joins."""
    return economy.validate_quarters(*Tables(spark, data_dir).records())


def validate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the rows for both anomalous and clean vehicles."""
    trips_path, receipts_path = map(
        Tables(spark, data_dir).path, ("trip_records", "fuel_receipts")
    )
    result = validate.validate_fleet(
        spark,
        "validate fleet",
        trips_path,
        receipts_path,
        new_scratch_path(spark, "validated"),
    )
    return result.all_rows()


def mend_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, fill missing readings and provinces, and report which vehicles then pass validation."""
    return mend.repair_and_revalidate(
        spark, data_dir, new_scratch_path(spark, "mended")
    )


def validate_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill validation for every processing month, and count output and flagged rows per month and vehicle."""
    monthly_dir = new_scratch_path(spark, "months")
    validate.lay_out_by_month(spark, data_dir, monthly_dir)
    validated_df = validate.validate_months(
        spark, monthly_dir, new_scratch_path(spark, "validated")
    ).all_rows()
    flagged_count = F.count_if(validation.any_flag())
    return validated_df.groupBy(validate.RUN_MONTH, "vehicle_id").agg(
        F.count("*").alias("row_count"),
        flagged_count.alias("flagged_rows"),
        (flagged_count > 0).alias(VERDICT),
    )


def load_clean_vehicles(
    spark: SparkSession, data_dir: str, initial_load_cutoff: str = "2025-02-01"
) -> DataFrame:
    """Load the clean-vehicles table with records processed before the cutoff, then with all records, and return it."""
    target_path = new_scratch_path(spark, "clean-vehicles")
    incremental.load_clean_vehicles(
        spark, data_dir, target_path, processed_before=initial_load_cutoff
    )
    return incremental.load_clean_vehicles(spark, data_dir, target_path)


def revalidate_changed_vehicles(
    spark: SparkSession, data_dir: str, since: str = "2025-04-01"
) -> DataFrame:
    """Store the verdicts as of ``since``, revalidate vehicles with newer records, and report how each changed."""
    table_path = new_scratch_path(spark, "verdicts")
    incremental.store_verdicts(spark, data_dir, table_path, processed_before=since)
    return incremental.revalidate_changed(spark, data_dir, table_path, since)
