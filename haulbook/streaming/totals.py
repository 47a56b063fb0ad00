"""Running totals backed by Spark's state store. Each micro-batch upserts only the totals that changed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.domain import PLACEHOLDER_VEHICLE
from haulbook.functions.dates import hour_of
from haulbook.functions.keys import vehicle_of
from haulbook.plans.tax import RETURN_LINE_KEY, quarter_totals
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.events import parse_event_records
from haulbook.streaming.batches import StreamingTable, start_table_stream


def start_quarter_totals(
    trips: DataFrame, receipts: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that totals distance and fuel by vehicle, quarter and jurisdiction, including all late records."""
    return _start_totals_upsert(
        quarter_totals(trips, receipts), RETURN_LINE_KEY, path, interval
    )


def start_upload_counts(
    events: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that counts notifications and their records per bucket and hour.

    An event can be redelivered after any delay, so every event ID stays in the state store for deduplication.
    """
    keys = ["bucket_name", "sent_hour"]
    records = (
        events.mapInArrow(_deduplicate_before_shuffle, events.schema)
        .dropDuplicates(["event_id"])
        .select(
            hour_of(F.col("sent_at")).alias("sent_hour"),
            parse_event_records(F.col("payload")).alias("records"),
        )
        .select(
            "sent_hour",
            F.col("records.bucket_name").alias("buckets"),
            F.posexplode("records"),
        )
        .select("sent_hour", "buckets", "pos", "col.*")
    )
    is_first_for_bucket = (
        F.array_position("buckets", F.col("bucket_name")) == F.col("pos") + 1
    )
    counts = records.groupBy(*keys).agg(
        F.count_if(is_first_for_bucket).alias("event_count"),
        F.count("*").alias("record_count"),
        F.count_if(vehicle_of(F.col("object_key")) == PLACEHOLDER_VEHICLE).alias(
            "placeholder_records"
        ),
    )
    return _start_totals_upsert(counts, keys, path, interval)


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``event_id`` to reduce skew.

    Spark does not deduplicate a stream before the shuffle, so all copies of an event would otherwise go to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"], return_index=True)
        yield batch.take(first_indices)


def _start_totals_upsert(
    totals: DataFrame, keys: list[str], path: str, interval: str | None
) -> StreamingTable:
    table = KeyedTable(totals.sparkSession, path, keys, totals.schema)
    return start_table_stream(
        table, totals, lambda batch_df, _: table.upsert(batch_df), interval
    )
