"""Queries over uploaded files and their storage notifications."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.domain import INVOICE_BUCKET, LOG_BUCKET
from haulbook.plans import log_rows, upload_audits
from haulbook.sources.documents import decode_documents, explode_images
from haulbook.sources.events import explode_event_objects
from haulbook.sources.tables import Tables
from haulbook.sources.workbooks import decode_workbooks, explode_sheet_cells


def _load_file_bytes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Tables(spark, data_dir).spread(table).select("upload_id", "file_bytes")


def upload_event_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects referenced by storage notifications, with their decoded keys and vehicle IDs."""
    return explode_event_objects(Tables(spark, data_dir)["upload_events"])


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with notifications to find uploads that never trigger ingestion and events without a file."""
    tables = Tables(spark, data_dir)
    uploads_by_bucket = {
        LOG_BUCKET: tables["log_workbooks"],
        INVOICE_BUCKET: tables["invoice_documents"],
    }
    return upload_audits.reconcile_uploads(tables["upload_events"], uploads_by_bucket)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cells from readable driver-log workbooks, with dates as strings and blanks as nulls."""
    return explode_sheet_cells(
        decode_workbooks(_load_file_bytes(spark, data_dir, "log_workbooks"))
    )


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required workbook headers, since a renamed column silently yields unknown places or zero km."""
    return log_rows.find_header_problems(
        decode_workbooks(_load_file_bytes(spark, data_dir, "log_workbooks"))
    )


def document_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipt photos in each readable invoice document, with their index, size and hash."""
    return explode_images(
        decode_documents(_load_file_bytes(spark, data_dir, "invoice_documents"))
    )


def reused_receipt_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate photos among current invoice documents."""
    return upload_audits.find_duplicate_photos(
        Tables(spark, data_dir)["invoice_documents"]
    )
