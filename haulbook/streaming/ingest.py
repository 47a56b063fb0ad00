"""Streaming ingestion of workbooks and invoice documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.jobs.ingest import Feed
from haulbook.operators.joins import join_lookup
from haulbook.plans.extraction import SUCCESS, latest_upload_versions
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.tables import Tables
from haulbook.storage import materialize
from haulbook.streaming.batches import (
    StreamingTable,
    start_table_stream,
    get_state_path,
)
from haulbook.streaming.history import read_history, write_batch_history

_UPLOAD_LOG = "uploads"


def start_ingest(
    uploads: DataFrame, feed: Feed, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that upserts records from each file's latest successful upload into the feed's table.

    Failed or empty uploads and late-arriving older versions leave existing records unchanged. Every upload's status is
    logged; see :func:`read_upload_log`. A feed backed by recorded replies uses those available at startup, while a feed
    from ``arrivals`` calls its models for every batch.
    """
    table = feed.store(Tables(uploads.sparkSession, output_dir))
    extractor = feed.extractor.for_stream()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = materialize(extractor.assess(batch_df), "files")
        history = write_batch_history(
            get_state_path(table, _UPLOAD_LOG),
            batch_id,
            files.drop("content"),
            "object_key",
        )
        affected_keys = history.new.select("object_key").distinct()
        successful_versions = join_lookup(
            history.so_far.filter(F.col("status") == SUCCESS),
            affected_keys,
            ["object_key"],
            "left_semi",
        )
        table.upsert(
            extractor.records(
                files.join(
                    latest_upload_versions(successful_versions),
                    "upload_id",
                    "left_semi",
                )
            )
        )

    return start_table_stream(table, uploads, ingest_batch, interval)


def read_upload_log(table: KeyedTable) -> DataFrame:
    """Return every upload processed by the stream writing to ``table``, with its ``status`` and failure ``reason``."""
    return read_history(table.spark, get_state_path(table, _UPLOAD_LOG))
