"""Queries for the individual steps that transform driver log rows into trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.domain import ROUTE_COLUMNS
from haulbook.functions.cells import NUMBER_COLUMNS
from haulbook.plans import log_rows
from haulbook.plans.geocoding import Gazetteer
from haulbook.plans.ledger import explode_breakdown
from haulbook.plans.route_splits import (
    latest_replies,
    parse_model_splits,
    reply_consistency,
    sheet_routes,
    with_breakdown,
)
from haulbook.sources.tables import Tables


def _load_cleaned_workbooks(tables: Tables) -> DataFrame:
    uploads = tables.spread("log_workbooks").select("upload_id", "file_bytes")
    return log_rows.decode_with_cleanups(
        uploads, log_rows.latest_cleanups(tables["cleanup_replies"])
    )


def _load_sheet_routes(tables: Tables) -> DataFrame:
    return sheet_routes(tables.spread("log_sheet_rows"), Gazetteer(tables["gazetteer"]))


def model_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbook rows from the model's cleanup response, falling back to the sheet, with defaults applied."""
    rows = log_rows.cleaned_rows(
        _load_cleaned_workbooks(Tables(spark, data_dir)), "rows", "upload_id", "source"
    )
    fields = ["raw_date", "origin", "destination", *NUMBER_COLUMNS, "rejected"]
    return rows.select("upload_id", "row_no", "source", *fields)


def model_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model-cleaned rows with the source sheet to detect dropped rows and changed distances."""
    return log_rows.audit_model_edits(_load_cleaned_workbooks(Tables(spark, data_dir)))


def rule_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize exported log rows to ISO dates and numeric distances using rules instead of the model."""
    return log_rows.clean_by_rule(Tables(spark, data_dir).spread("log_sheet_rows"))


def geocode_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the origin and destination of each exported log row to a city and province."""
    return _load_sheet_routes(Tables(spark, data_dir)).select("row_id", *ROUTE_COLUMNS)


def route_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported row's percentage split by jurisdiction: single province, model response, or 50/50."""
    tables = Tables(spark, data_dir)
    trips = with_breakdown(
        _load_sheet_routes(tables),
        parse_model_splits(latest_replies(tables["route_replies"])),
    )
    entries = explode_breakdown(trips, keep_empty=True)
    return entries.select(
        "row_id",
        "jurisdiction",
        "split_percentage",
        F.col("split_source").alias("source"),
    )


def route_reply_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the model's split is invalid and how much its responses vary for each route."""
    return reply_consistency(Tables(spark, data_dir).spread("route_replies"))
