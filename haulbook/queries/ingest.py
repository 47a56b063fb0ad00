"""Queries that run the ingestion jobs end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.domain import OCR_ANSWER_COLUMNS, ROUTE_COLUMNS
from haulbook.functions.cells import NUMBER_COLUMNS
from haulbook.jobs import end_to_end, ingest, ingest_text, merge
from haulbook.plans.ledger import explode_breakdown
from haulbook.plans.receipts import CLEANED_COLUMNS
from haulbook.storage import new_scratch_path


def _select_receipt_columns(receipts: DataFrame) -> DataFrame:
    key = F.col("source_key").alias("object_key")
    return receipts.select(
        key,
        "receipt_index",
        "vehicle_id",
        *OCR_ANSWER_COLUMNS.values(),
        *CLEANED_COLUMNS,
    )


def ingest_driver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks referenced by upload events and return the written trips, one row per breakdown entry."""
    trips = ingest.ingest_driver_logs(
        spark, data_dir, new_scratch_path(spark, "ingested")
    ).records
    return explode_breakdown(trips, keep_empty=True).select(
        F.col("source_key").alias("object_key"),
        "row_no",
        "vehicle_id",
        "raw_date",
        *ROUTE_COLUMNS,
        *NUMBER_COLUMNS,
        "jurisdiction",
        "split_percentage",
    )


def ingest_fuel_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice documents referenced by upload events and return the written receipts."""
    return _select_receipt_columns(
        ingest.ingest_fuel_invoices(
            spark, data_dir, new_scratch_path(spark, "ingested")
        ).records
    )


def ingest_receipt_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean previously extracted receipt text and return the written receipts."""
    return _select_receipt_columns(
        ingest_text.ingest_receipt_texts(
            spark, data_dir, new_scratch_path(spark, "ingested")
        )
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion status, record count and output key of each file referenced by an upload event."""
    return ingest.report_ingests(
        spark, data_dir, new_scratch_path(spark, "report")
    ).drop("reason")


def merge_uploaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workbooks from upload events into a copy of the trip store and report trips per source file."""
    return merge.merge_trips(spark, data_dir, new_scratch_path(spark, "store"))


def merge_uploaded_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge documents from upload events into a copy of the receipt store and report the change in claimed liters."""
    return merge.merge_receipts(spark, data_dir, new_scratch_path(spark, "store"))


def uploads_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingestion jobs and validation on the upload events, returning one verdict per vehicle."""
    return end_to_end.uploads_to_verdicts(
        spark, data_dir, new_scratch_path(spark, "run"), run_id="uploads-to-verdicts"
    )
