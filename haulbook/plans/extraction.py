"""Record extraction from uploaded files: trips from workbooks and receipts from invoice documents.

Both extractors use the same two steps, so batch and streaming ingestion can handle them uniformly. ``assess`` reads
each file once and accepts or rejects it as a whole; ``records`` converts the successful files into rows for the store.

An ``incremental`` extractor expects few files relative to the full response history, and avoids shuffling that history.
"""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.domain import OCR_ANSWER_COLUMNS, RAW_PREFIX, ROUTE_REQUEST_COLUMNS
from haulbook.functions.cells import has_invalid_number
from haulbook.functions.keys import record_id, vehicle_of
from haulbook.operators.buckets import write_bucketed_copy
from haulbook.operators.joins import join_lookup, latest_per_key, prefilter_lookup
from haulbook.plans.geocoding import Gazetteer
from haulbook.plans.log_rows import (
    cleaned_rows,
    latest_cleanups,
    decode_with_cleanups,
    with_parsed_numbers,
)
from haulbook.plans.receipts import clean_receipts, latest_answers
from haulbook.plans.route_splits import (
    latest_replies,
    parse_model_splits,
    with_breakdown,
)
from haulbook.schemas import EXTRACTED_RECEIPTS, EXTRACTED_TRIPS
from haulbook.sources.documents import decode_documents
from haulbook.sources.workbooks import row_count

UPLOAD_COLUMNS = ["upload_id", "object_key", "uploaded_at"]
SUCCESS = "success"


class Extractor(Protocol):
    """Interface for ingesting one file type."""

    schema: ClassVar[StructType]
    output_ending: ClassVar[str]
    incremental: bool

    def for_stream(self) -> Self:
        """Return a copy of the extractor optimized for streaming micro-batches."""

    def assess(self, uploads: DataFrame) -> DataFrame:
        """Return one row per upload with ``status``, failure ``reason``, ``records_processed`` and ``content``."""

    def records(self, files: DataFrame, run_date: date | None = None) -> DataFrame:
        """Extract records conforming to ``schema`` from assessed files. Unsuccessful files produce no records."""


@dataclass(frozen=True)
class TripExtractor:
    """Extracts trips from workbooks. A workbook fails if any of its rows has an unparseable number."""

    schema: ClassVar[StructType] = EXTRACTED_TRIPS
    output_ending: ClassVar[str] = ".parquet"

    cleanup_replies: DataFrame
    gazetteer: Gazetteer
    route_replies: DataFrame
    incremental: bool = False

    def for_stream(self) -> Self:
        bucketed_cleanups = write_bucketed_copy(self.cleanup_replies, ["upload_id"])
        bucketed_splits = write_bucketed_copy(self.route_replies, ROUTE_REQUEST_COLUMNS)
        return replace(
            self,
            cleanup_replies=bucketed_cleanups,
            route_replies=bucketed_splits,
            incremental=True,
        )

    def assess(self, uploads: DataFrame) -> DataFrame:
        responses = self.cleanup_replies
        if self.incremental:
            _, responses = prefilter_lookup(
                uploads.select("upload_id"), responses, ["upload_id"]
            )
        workbooks = decode_with_cleanups(uploads, latest_cleanups(responses))
        workbooks = workbooks.withColumn("content", with_parsed_numbers(F.col("rows")))
        first_invalid_row = F.get(
            F.filter("content", lambda run: has_invalid_number(run["numbers"])), 0
        )["first_row"]
        error_template = "row %d has an unreadable distance or odometer reading"
        return _with_file_status(
            workbooks, row_count(F.col("content")), first_invalid_row, error_template
        )

    def routes(self, files: DataFrame) -> DataFrame:
        """Return the geocoded rows of assessed files, which contain everything a route request needs."""
        rows = cleaned_rows(files, "content", "upload_id", "object_key")
        return self.gazetteer.locate_ends(rows, "origin", "destination")

    def records(self, files: DataFrame, run_date: date | None = None) -> DataFrame:
        raw_cells = F.map_filter("row", lambda name, _: name.startswith(RAW_PREFIX))
        # Keep the join input narrow: project only the cell text, and add derived columns after the join.
        raw_texts = F.transform_values(raw_cells, lambda _, cell: cell["text"])
        routes = self.routes(files).withColumn("raw_columns", raw_texts).drop("row")
        responses = self.route_replies
        if self.incremental:
            routes, responses = prefilter_lookup(
                routes, responses, ROUTE_REQUEST_COLUMNS
            )
        trips = with_breakdown(routes, parse_model_splits(latest_replies(responses)))
        return trips.withColumns(
            {
                **provenance(run_date),
                "trip_id": record_id(F.col("upload_id"), F.col("row_no")),
                "raw_notes": F.col("raw_columns")["raw_Notes"],
            }
        ).select(*self.schema.names)


@dataclass(frozen=True)
class ReceiptExtractor:
    """Receipts from invoice documents. A document fails if any of its photos has no usable reading."""

    schema: ClassVar[StructType] = EXTRACTED_RECEIPTS
    output_ending: ClassVar[str] = "_extracted.parquet"

    responses: DataFrame
    unit_aware: bool = False
    incremental: bool = False

    def for_stream(self) -> Self:
        return replace(
            self,
            responses=write_bucketed_copy(self.responses, ["image_sha256"]),
            incremental=True,
        )

    def assess(self, uploads: DataFrame) -> DataFrame:
        images = decode_documents(uploads).select(
            *UPLOAD_COLUMNS, "read_error", F.inline_outer("images")
        )
        responses = self.responses
        if self.incremental:
            images, responses = prefilter_lookup(images, responses, ["image_sha256"])
        index = F.col("receipt_index")
        # collect_list is bounded: it only rebuilds the list that each document's row held before the join.
        documents = (
            join_lookup(images, latest_answers(responses), ["image_sha256"])
            .groupBy(*UPLOAD_COLUMNS, "read_error")
            .agg(
                F.collect_list(
                    F.when(
                        index.isNotNull(), F.struct(index, *OCR_ANSWER_COLUMNS.values())
                    )
                ).alias("content"),
                F.min(F.when(~F.col("usable").eqNullSafe(True), index)).alias(
                    "first_unread"
                ),
            )
        )
        return _with_file_status(
            documents,
            F.size("content"),
            F.col("first_unread"),
            "photo %d has no usable reading",
        )

    def records(self, files: DataFrame, run_date: date | None = None) -> DataFrame:
        receipts = clean_receipts(
            files.select("upload_id", "object_key", F.inline("content")),
            self.unit_aware,
        )
        receipt_id = record_id(F.col("upload_id"), F.col("receipt_index"))
        return receipts.withColumns(
            {**provenance(run_date), "receipt_id": receipt_id}
        ).select(*self.schema.names)


def provenance(run_date: date | None) -> dict[str, Column]:
    """Return lineage columns derived from ``object_key`` and ``run_date``, which defaults to today in UTC."""
    return {
        "source_key": F.col("object_key"),
        "vehicle_id": vehicle_of(F.col("object_key")),
        "processed_at": F.lit((run_date or datetime.now(UTC).date()).isoformat()),
    }


def latest_upload_versions(uploads: DataFrame) -> DataFrame:
    """Return the id, key and timestamp of the latest upload per object key, without reading file contents."""
    return latest_per_key(
        uploads.select(*UPLOAD_COLUMNS), ["object_key"], ["uploaded_at", "upload_id"]
    )


def latest_upload_rows(
    df: DataFrame, position_col: str, load_order_col: str
) -> DataFrame:
    """Return the text rows of each object key's latest upload, keeping the last loaded row per position."""
    latest_uploads = df.groupBy("object_key").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    latest_rows = join_lookup(
        df, latest_uploads, ["object_key", "uploaded_at"], "left_semi"
    )
    return latest_per_key(latest_rows, ["object_key", position_col], [load_order_col])


def _with_file_status(
    files: DataFrame, record_count: Column, first_invalid: Column, error_template: str
) -> DataFrame:
    error_position = F.col("_first_bad")
    status = (
        F.when(F.col("read_error").isNotNull(), "unreadable")
        .when(error_position > 0, "failed")
        .when(record_count == 0, "empty")
        .otherwise(SUCCESS)
    )
    return files.withColumn("_first_bad", first_invalid).select(
        *UPLOAD_COLUMNS,
        status.alias("status"),
        F.coalesce(
            "read_error",
            F.when(error_position > 0, F.format_string(error_template, error_position)),
        ).alias("reason"),
        F.when(status == SUCCESS, record_count)
        .otherwise(0)
        .cast("long")
        .alias("records_processed"),
        F.when(status == SUCCESS, F.col("content")).alias("content"),
    )
