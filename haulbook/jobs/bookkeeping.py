"""Jobs that store something derived from the records: the tax return, deduplicated trips, vehicle sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.concurrency import run_concurrently
from haulbook.plans.fleet_statistics import monthly_vehicle_sketches
from haulbook.plans.tax import return_lines, filter_undated
from haulbook.plans.trip_audits import deduplication_summary, mark_duplicate_trips
from haulbook.sinks.folders import overwrite_folder
from haulbook.sources.tables import Tables


def file_tax_return(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``return_lines`` by quarter, and ``undated_trips`` and ``undated_receipts`` for follow-up."""
    inputs = Tables(spark, input_dir)
    outputs = Tables(spark, output_dir)
    trips = inputs["trip_records"]
    receipts = inputs["fuel_receipts"]
    rates = inputs["fuel_tax_rates"]
    lines, *_ = run_concurrently(
        spark,
        lambda: overwrite_folder(
            return_lines(trips, receipts, rates),
            outputs.path("return_lines"),
            ["quarter"],
        ),
        lambda: overwrite_folder(
            filter_undated(trips, "raw_date"), outputs.path("undated_trips")
        ),
        lambda: overwrite_folder(
            filter_undated(receipts, "purchase_date"), outputs.path("undated_receipts")
        ),
    )
    return lines


def deduplicate_trips(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``kept_trips``, and ``removed_trips`` with the trip each was ``replaced_by``. Returns a summary."""
    outputs = Tables(spark, output_dir)
    marked = mark_duplicate_trips(Tables(spark, input_dir)["trip_records"])
    is_kept = F.col("replaced_by").isNull()
    kept, removed = run_concurrently(
        spark,
        lambda: overwrite_folder(
            marked.filter(is_kept).drop("replaced_by"), outputs.path("kept_trips")
        ),
        lambda: overwrite_folder(
            marked.filter(~is_kept), outputs.path("removed_trips")
        ),
    )
    return deduplication_summary(kept, removed)


def store_vehicle_sketches(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``vehicle_sketches``, from which distinct vehicles can be counted over any months without the trips."""
    sketches = monthly_vehicle_sketches(Tables(spark, input_dir)["trip_records"])
    return overwrite_folder(
        sketches, Tables(spark, output_dir).path("vehicle_sketches")
    )
