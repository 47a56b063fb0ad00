"""Poll landing directories for workbooks and invoice documents, calling the models on each file as it arrives.

Spark's file source reads each path once and does not detect overwrites. A watcher instead lists its directory and
compares each file's modification time and size against its report table. That table is written last, so it also acts
as the checkpoint: an interrupted poll is rerun in full, upserting the same records and reusing cached model replies.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.concurrency import run_concurrently
from haulbook.functions.economy import sum_or_zero
from haulbook.jobs.consult_models import (
    fill_route_cache,
    run_photo_ocr,
    open_reply_cache,
    clean_workbooks,
)
from haulbook.jobs.ingest import Feed, IngestOptions, build_file_report
from haulbook.operators.model_calls import Model
from haulbook.plans.extraction import ReceiptExtractor, TripExtractor
from haulbook.plans.geocoding import Gazetteer
from haulbook.schemas import FILE_REPORT
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.files import list_files
from haulbook.sources.landing import to_upload_versions, key_matches, with_file_bytes
from haulbook.sources.tables import Tables
from haulbook.storage import materialize, materialize_with_count, temporary_scratch

_log = logging.getLogger(__name__)


class Watcher:
    """Incrementally ingests files in ``landing_dir`` that match ``pattern`` into a feed's table in ``output_dir``.

    A file's latest version replaces its existing records only if it is processed successfully. Either way, the outcome
    is recorded in the keyed table ``log_workbooks_landed`` or ``invoice_documents_landed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        landing_dir: str,
        output_dir: str,
        pattern: str = "*",
    ):
        output_tables = Tables(spark, output_dir)
        self.spark = spark
        self.feed = feed
        self.landing_dir = landing_dir
        self.pattern = pattern
        self._extractor = feed.extractor.for_stream()
        self.records = feed.store(output_tables)
        self.report = KeyedTable(
            spark,
            output_tables.path(f"{feed.uploads_table}_landed"),
            ["object_key"],
            FILE_REPORT,
        )

    def poll(self, retry_failed: bool = False) -> int:
        """Ingest new or modified files, optionally retrying failed ones, and return the number processed."""
        with temporary_scratch(self.spark):
            landed = to_upload_versions(
                list_files(self.spark, self.landing_dir).filter(
                    key_matches(self.pattern)
                )
            )
            processed = self.report.read().filter(
                (F.col("status") != "failed") | F.lit(not retry_failed)
            )
            pending, pending_count = materialize_with_count(
                landed.join(processed, ["object_key", "upload_id"], "left_anti"), "due"
            )
            _log.info(
                "%d files in %s are new or changed", pending_count, self.landing_dir
            )
            if pending_count:
                uploads = materialize(
                    with_file_bytes(pending, self.landing_dir), "uploads"
                )
                files = materialize(self._extractor.assess(uploads), "files")
                self.records.upsert(self._extractor.records(files))
                self.report.upsert(build_file_report(self.feed, files))
            return pending_count


def watch(
    watchers: Sequence[Watcher],
    poll_interval_seconds: float | None = None,
    retry_failed: bool = False,
) -> None:
    """Poll all watchers concurrently, sleeping ``poll_interval_seconds`` between polls. If it is None, poll once.

    ``retry_failed`` applies only to the first poll.
    """
    while True:
        run_concurrently(
            watchers[0].spark,
            *(partial(watcher.poll, retry_failed) for watcher in watchers),
        )
        if poll_interval_seconds is None:
            return
        retry_failed = False
        time.sleep(poll_interval_seconds)


def summarize_landed_files(log_watcher: Watcher, invoice_watcher: Watcher) -> DataFrame:
    """Return one row per landed file with its latest ``status`` and the version and totals of its stored records."""
    origin_km = (
        F.col("distance_km")
        * F.col("jurisdiction_breakdown")[F.col("origin_jurisdiction")]
        / 100
    )
    zero = F.lit(0.0)

    def summarize_feed(kind: str, watcher: Watcher, **metrics) -> DataFrame:
        sum_exprs = (
            sum_or_zero(metric).alias(name) for name, metric in metrics.items()
        )
        by_file = watcher.records.read().groupBy(
            F.col("source_key").alias("object_key")
        )
        file_totals = by_file.agg(
            F.max("upload_id").alias("upload_id"),
            F.count("*").alias("records"),
            *sum_exprs,
        )
        files = watcher.report.read().select(
            F.lit(kind).alias("kind"), "object_key", "status"
        )
        joined = files.join(file_totals, "object_key", "left").fillna(
            0, ["records", *metrics]
        )
        return joined.select(*files.columns, *file_totals.columns[1:])

    return summarize_feed(
        "log",
        log_watcher,
        total_km="distance_km",
        origin_km=origin_km,
        total_liters=zero,
    ).union(
        summarize_feed(
            "invoice",
            invoice_watcher,
            total_km=zero,
            origin_km=zero,
            total_liters="quantity",
        )
    )


def create_model_log_feed(
    gazetteer: DataFrame,
    cache_dir: str,
    cleanup_client: Model | None,
    route_client: Model | None,
    options: IngestOptions = IngestOptions(),
) -> Feed:
    """Create a workbook feed that calls the cleanup and route-splitting models during ingestion.

    Replies are cached in ``cache_dir``. New caches are seeded from ``options.replies_dir``, if set. If a client is
    None, only its cached replies are used.
    """
    spark = gazetteer.sparkSession
    cache_names = ("cleanup_replies", "route_replies")
    caches = (
        open_reply_cache(spark, cache_dir, name, options.replies_dir)
        for name in cache_names
    )
    extractor = _ModelTripExtractor(
        Gazetteer(gazetteer), *caches, cleanup_client, route_client
    )
    return Feed(options.log_bucket, "log_workbooks", "trip_records", extractor)


def create_model_invoice_feed(
    spark: SparkSession,
    cache_dir: str,
    ocr_client: Model | None,
    options: IngestOptions = IngestOptions(),
) -> Feed:
    """Create an invoice feed that runs OCR on photos during ingestion.

    Caching works as in :func:`create_model_log_feed`.
    """
    ocr_cache = open_reply_cache(spark, cache_dir, "ocr_responses", options.replies_dir)
    extractor = _ModelReceiptExtractor(ocr_cache, ocr_client, options.unit_aware)
    return Feed(options.invoice_bucket, "invoice_documents", "fuel_receipts", extractor)


@dataclass(frozen=True)
class _ModelTripExtractor:
    schema: ClassVar[StructType] = TripExtractor.schema
    output_ending: ClassVar[str] = TripExtractor.output_ending

    gazetteer: Gazetteer
    cleanups: KeyedTable
    splits: KeyedTable
    tidier: Model | None
    splitter: Model | None

    def for_stream(self) -> Self:
        return self

    def assess(self, uploads: DataFrame) -> DataFrame:
        if self.tidier:
            clean_workbooks(uploads, self.cleanups, self.tidier)
        return self._from_caches().assess(uploads)

    def records(self, files: DataFrame, run_date: date | None = None) -> DataFrame:
        if self.splitter:
            fill_route_cache(
                self._from_caches().routes(files), self.splits, self.splitter
            )
        return self._from_caches().records(files, run_date)

    def _from_caches(self) -> TripExtractor:
        return TripExtractor(
            self.cleanups.read(), self.gazetteer, self.splits.read(), incremental=True
        )


@dataclass(frozen=True)
class _ModelReceiptExtractor:
    schema: ClassVar[StructType] = ReceiptExtractor.schema
    output_ending: ClassVar[str] = ReceiptExtractor.output_ending

    responses: KeyedTable
    reader: Model | None
    unit_aware: bool

    def for_stream(self) -> Self:
        return self

    def assess(self, uploads: DataFrame) -> DataFrame:
        if self.reader:
            run_photo_ocr(uploads, self.responses, self.reader)
        return self._from_cache().assess(uploads)

    def records(self, files: DataFrame, run_date: date | None = None) -> DataFrame:
        return self._from_cache().records(files, run_date)

    def _from_cache(self) -> ReceiptExtractor:
        return ReceiptExtractor(
            self.responses.read(), self.unit_aware, incremental=True
        )
