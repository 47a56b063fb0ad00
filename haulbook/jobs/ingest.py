"""Jobs that ingest uploaded workbooks and invoice documents into the trip and receipt tables."""

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.concurrency import run_concurrently
from haulbook.domain import INVOICE_BUCKET, LOG_BUCKET
from haulbook.functions.keys import replace_extension, vehicle_of
from haulbook.plans.extraction import (
    SUCCESS,
    Extractor,
    ReceiptExtractor,
    TripExtractor,
    latest_upload_versions,
)
from haulbook.plans.geocoding import Gazetteer
from haulbook.settings import MAX_BROADCAST_IDS
from haulbook.sinks.folders import overwrite_folder
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.events import get_triggering_keys
from haulbook.sources.tables import Tables
from haulbook.storage import materialize, materialize_with_count

_log = logging.getLogger(__name__)

# If less than this fraction of uploads is pending, prefiltering cached replies is assumed faster than parsing them all.
_SMALL_UPLOAD_FRACTION = 0.25


@dataclass(frozen=True)
class IngestOptions:
    """Options shared by the ingestion jobs.

    ``trigger``: select the files referenced by an event's ``first_record`` or ``any_record``, or all ``stored`` files.
    ``replies_dir``: location of the cached model replies; defaults to the input directory.
    ``run_date``: the records' ``processed_at`` value; defaults to today in UTC.
    ``unit_aware``: convert receipt quantities in gallons to litres.
    ``skip_stored``: skip files whose latest version already has records in the output.
    """

    log_bucket: str = LOG_BUCKET
    invoice_bucket: str = INVOICE_BUCKET
    trigger: Literal["first_record", "any_record", "stored"] = "first_record"
    replies_dir: str | None = None
    run_date: date | None = None
    unit_aware: bool = False
    skip_stored: bool = False


@dataclass(frozen=True)
class Feed:
    """Configuration for one upload type: its bucket, source table, target table and extractor."""

    bucket: str
    uploads_table: str
    records_table: str
    extractor: Extractor

    def store(self, outputs: Tables) -> KeyedTable:
        """Return the feed's target table, keyed by ``source_key`` so that a file's records are replaced together."""
        return KeyedTable(
            outputs.spark,
            outputs.path(self.records_table),
            ["source_key"],
            self.extractor.schema,
        )


@dataclass(frozen=True)
class IngestResult:
    """The updated records table and the per-file report of an ingestion run."""

    records: DataFrame
    report: DataFrame


def log_feed(inputs: Tables, options: IngestOptions = IngestOptions()) -> Feed:
    reply_tables = Tables(inputs.spark, options.replies_dir or inputs.folder)
    extractor = TripExtractor(
        cleanup_replies=reply_tables["cleanup_replies"],
        gazetteer=Gazetteer(inputs["gazetteer"]),
        route_replies=reply_tables["route_replies"],
        incremental=options.skip_stored,
    )
    return Feed(options.log_bucket, "log_workbooks", "trip_records", extractor)


def invoice_feed(inputs: Tables, options: IngestOptions = IngestOptions()) -> Feed:
    reply_tables = Tables(inputs.spark, options.replies_dir or inputs.folder)
    extractor = ReceiptExtractor(
        reply_tables.spread("ocr_responses"),
        options.unit_aware,
        incremental=options.skip_stored,
    )
    return Feed(options.invoice_bucket, "invoice_documents", "fuel_receipts", extractor)


def ingest_driver_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: IngestOptions = IngestOptions(),
) -> IngestResult:
    """Ingest the latest version of each triggered workbook into ``trip_records``, one row per trip."""
    inputs = Tables(spark, input_dir)
    return _ingest(
        log_feed(inputs, options), inputs, Tables(spark, output_dir), options
    )


def ingest_fuel_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: IngestOptions = IngestOptions(),
) -> IngestResult:
    """Ingest the latest version of each triggered invoice document into ``fuel_receipts``, one row per photo."""
    inputs = Tables(spark, input_dir)
    return _ingest(
        invoice_feed(inputs, options), inputs, Tables(spark, output_dir), options
    )


def report_ingests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Write ``ingest_report`` with the status of every triggered file in both feeds. No records are written."""
    inputs = Tables(spark, input_dir)

    def build_feed_report(feed: Feed) -> DataFrame:
        return build_file_report(feed, assess_files(feed, inputs, options))

    feeds = log_feed(inputs, options), invoice_feed(inputs, options)
    log_report, invoice_report = run_concurrently(
        spark, *(partial(build_feed_report, feed) for feed in feeds)
    )
    return overwrite_folder(
        log_report.unionByName(invoice_report),
        Tables(spark, output_dir).path("ingest_report"),
    )


def _ingest(
    feed: Feed, inputs: Tables, outputs: Tables, options: IngestOptions
) -> IngestResult:
    """Replace the records of every file in the run. Old records are deleted even if the file's new version fails."""
    table = feed.store(outputs)
    files = materialize(assess_files(feed, inputs, options, table), "files")
    source_keys = files.select(F.col("object_key").alias("source_key"))
    _, report = run_concurrently(
        inputs.spark,
        lambda: table.replace(
            source_keys, feed.extractor.records(files, options.run_date)
        ),
        lambda: publish_report(feed, files, outputs),
    )
    return IngestResult(table.read(), report)


def assess_files(
    feed: Feed, inputs: Tables, options: IngestOptions, table: KeyedTable | None = None
) -> DataFrame:
    """Parse and assess the latest upload of each pending key. Triggered keys with no upload get status ``missing``.

    File contents are never shuffled. If there are few enough pending ids, they are broadcast to filter the scan;
    otherwise every file is parsed in its input partition and the results are filtered instead. A run that covers only
    a small fraction of the uploads parses only their cached replies.
    """
    pending = latest_upload_versions(inputs[feed.uploads_table])
    if options.trigger != "stored":
        triggered_keys = get_triggering_keys(
            inputs["upload_events"],
            feed.bucket,
            every_record=options.trigger == "any_record",
        )
        pending = triggered_keys.join(pending, "object_key", "left")
    is_incremental = options.skip_stored and table is not None
    if is_incremental:
        pending = pending.join(
            table.read().select("upload_id").distinct(), "upload_id", "left_anti"
        )
    pending, pending_count = materialize_with_count(pending, "due-uploads")
    _log.info("%d files of %s are due", pending_count, feed.uploads_table)

    uploads = inputs.spread(feed.uploads_table)
    pending_ids = pending.select("upload_id")
    if is_incremental:
        # If upload ids increase over time, predicate pushdown lets the scan skip older uploads.
        uploads = uploads.filter(
            F.col("upload_id") >= pending_ids.agg(F.min("upload_id")).first()[0]
        )
    if pending_count <= MAX_BROADCAST_IDS.of(inputs.spark):
        should_prefilter = (
            is_incremental
            or pending_count
            < _SMALL_UPLOAD_FRACTION * inputs[feed.uploads_table].count()
        )
        extractor = (
            replace(feed.extractor, incremental=True)
            if should_prefilter
            else feed.extractor
        )
        assessed_files = extractor.assess(
            uploads.join(F.broadcast(pending_ids), "upload_id", "left_semi")
        )
    else:
        assessed_files = feed.extractor.assess(uploads).join(
            pending_ids, "upload_id", "left_semi"
        )
    missing_files = pending.filter(F.col("upload_id").isNull()).select(
        "object_key",
        F.lit("missing").alias("status"),
        F.lit(0).alias("records_processed"),
    )
    return assessed_files.unionByName(missing_files, allowMissingColumns=True)


def build_file_report(feed: Feed, files: DataFrame) -> DataFrame:
    """Return one row per assessed file. ``output_key`` is the downstream object key for that file's records."""
    object_key = F.col("object_key")
    return files.select(
        F.lit(feed.bucket).alias("bucket_name"),
        object_key,
        vehicle_of(object_key).alias("vehicle_id"),
        "upload_id",
        "status",
        "records_processed",
        F.when(
            F.col("status") == SUCCESS,
            replace_extension(object_key, feed.extractor.output_ending),
        ).alias("output_key"),
        "reason",
    )


def publish_report(feed: Feed, files: DataFrame, outputs: Tables) -> DataFrame:
    """Write the output of :func:`build_file_report` to ``log_workbooks_report`` or ``invoice_documents_report``."""
    return overwrite_folder(
        build_file_report(feed, files), outputs.path(f"{feed.uploads_table}_report")
    )
