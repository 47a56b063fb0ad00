"""Jobs that ingest text sources: exported driver logs and previously extracted receipt OCR text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.concurrency import run_concurrently
from haulbook.domain import OCR_ANSWER_COLUMNS
from haulbook.functions.cells import EXPORTED_NUMBER_COLUMNS
from haulbook.functions.numbers import cell_number
from haulbook.functions.text import empty_to_null
from haulbook.jobs.ingest import IngestOptions
from haulbook.plans.extraction import latest_upload_rows, provenance
from haulbook.plans.geocoding import Gazetteer
from haulbook.plans.receipts import clean_receipts
from haulbook.plans.route_splits import (
    latest_replies,
    parse_model_splits,
    with_breakdown,
)
from haulbook.schemas import FUEL_RECEIPTS, TRIP_RECORDS
from haulbook.sinks.folders import overwrite_folder
from haulbook.sources.exports import read_exports
from haulbook.sources.tables import Tables
from haulbook.storage import materialize


@dataclass(frozen=True)
class LogExportResult:
    """Exported log rows, split into accepted trips and quarantined rows."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_log_exports(
    spark: SparkSession,
    exports_dir: str,
    input_dir: str,
    output_dir: str,
    options: IngestOptions = IngestOptions(),
) -> LogExportResult:
    """Ingest the latest upload of each exported log into ``trip_records``.

    A row with an unparseable number is written to ``quarantined_rows`` with its raw values and the ``bad_column``.
    Unlike workbook ingestion, the rest of the file is still processed.
    """
    inputs = Tables(spark, input_dir)
    outputs = Tables(spark, output_dir)
    # Parse everything once up front so that a malformed file fails the job before either output is modified.
    exports = materialize(read_exports(spark, exports_dir), "exports")
    geocoded = Gazetteer(inputs["gazetteer"]).locate_ends(
        latest_upload_rows(exports, "row_no", "row_id"), "raw_origin", "raw_destination"
    )
    cleaned = geocoded.withColumns(
        {
            **provenance(options.run_date),
            **{
                name: cell_number(F.col(raw_column))
                for name, raw_column in EXPORTED_NUMBER_COLUMNS.items()
            },
            **{name: empty_to_null(F.col(name)) for name in ("raw_date", "raw_notes")},
        }
    )
    bad_column = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in EXPORTED_NUMBER_COLUMNS)
    )
    rows = materialize(cleaned.withColumn("bad_column", bad_column), "export-rows")

    splits = parse_model_splits(
        latest_replies(Tables(spark, options.replies_dir or input_dir)["route_replies"])
    )
    is_valid = F.col("bad_column").isNull()
    trips = with_breakdown(rows.filter(is_valid), splits).withColumnRenamed(
        "row_id", "trip_id"
    )
    accepted, quarantined = run_concurrently(
        spark,
        lambda: overwrite_folder(
            trips.select(*TRIP_RECORDS.names), outputs.path("trip_records")
        ),
        lambda: overwrite_folder(
            rows.filter(~is_valid), outputs.path("quarantined_rows")
        ),
    )
    return LogExportResult(accepted, quarantined)


def ingest_receipt_texts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Clean each document's latest upload in ``receipt_texts`` and write ``fuel_receipts``, keeping raw OCR fields."""
    texts = latest_upload_rows(
        Tables(spark, input_dir)["receipt_texts"], "receipt_index", "text_id"
    )
    receipts = (
        clean_receipts(texts, options.unit_aware)
        .withColumns({**provenance(options.run_date), "receipt_id": F.col("text_id")})
        .select(*FUEL_RECEIPTS.names, *OCR_ANSWER_COLUMNS.values())
    )
    return overwrite_folder(receipts, Tables(spark, output_dir).path("fuel_receipts"))
