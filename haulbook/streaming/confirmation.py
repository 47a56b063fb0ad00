"""Confirm receipts by matching them to trips, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.dates import iso_day, to_year_month
from haulbook.operators.joins import join_lookup
from haulbook.plans.ledger import visits
from haulbook.plans.receipt_audits import NEARBY_DAYS
from haulbook.schemas import LONG, STRING, schema_of
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.streaming.batches import (
    StreamingTable,
    start_table_stream,
    union_streams,
    get_state_path,
)
from haulbook.streaming.history import BatchHistory, write_batch_history

_CONFIRMATION_SCHEMA = schema_of(
    receipt_id=LONG, vehicle_id=STRING, status=STRING, trip_id=LONG
)
_VISIT_KEYS = ["vehicle_id", "jurisdiction", "day"]


def start_confirmations(
    trips: DataFrame, receipts: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that maintains each receipt's ``status``: ``uncheckable``, ``pending`` or ``confirmed``.

    A trip confirms a receipt if it places the vehicle in the receipt's jurisdiction within one day of the purchase.
    A stream-stream join would have to drop late records and would emit a row for every matching trip. Instead, trips
    are aggregated to the minimum trip ID for each day they cover, and receipts are joined to that lookup.
    """
    table = KeyedTable(trips.sparkSession, path, ["receipt_id"], _CONFIRMATION_SCHEMA)

    def confirm_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_receipts = batch_df.filter(~F.col("is_trip"))
        new_records = _aggregate_covered_days(batch_df.filter("is_trip")).unionByName(
            new_receipts, allowMissingColumns=True
        )
        history = write_batch_history(
            get_state_path(table, "whereabouts"),
            batch_id,
            new_records,
            "vehicle_id",
            to_year_month(F.col("day")),
        )
        table.upsert(_get_status_updates(history))

    purchases = receipts.withColumn("day", iso_day(F.col("purchase_date"))).select(
        "receipt_id", *_VISIT_KEYS
    )
    return start_table_stream(
        table, union_streams(visits(trips), purchases), confirm_batch, interval
    )


def _aggregate_covered_days(new_visits: DataFrame) -> DataFrame:
    nearby_dates = F.array(
        *(F.date_add("day", offset) for offset in range(-NEARBY_DAYS, NEARBY_DAYS + 1))
    )
    covered_days = new_visits.withColumn("day", F.explode(nearby_dates))
    return covered_days.groupBy(*_VISIT_KEYS, "is_trip").agg(
        F.min("trip_id").alias("trip_id")
    )


def _get_status_updates(history: BatchHistory) -> DataFrame:
    """Return statuses for new receipts and for earlier ones whose minimum matching trip ID arrived in this batch."""
    is_trip = F.col("is_trip")
    trip_id = F.col("trip_id")
    is_checkable = F.col("day").isNotNull() & F.col("jurisdiction").isNotNull()

    affected_vehicles = history.new.select("vehicle_id").distinct()
    vehicle_history = join_lookup(
        history.so_far, affected_vehicles, ["vehicle_id"], "left_semi"
    )
    trip_lookup = (
        vehicle_history.filter(is_trip)
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.min(trip_id).alias("trip_id"),
            F.min(F.when(F.col("is_new"), trip_id)).alias("lowest_new"),
        )
    )
    status = (
        F.when(~is_checkable, "uncheckable")
        .when(trip_id.isNull(), "pending")
        .otherwise("confirmed")
    )
    return (
        join_lookup(
            vehicle_history.filter(~is_trip).drop("trip_id"), trip_lookup, _VISIT_KEYS
        )
        .filter(F.col("is_new") | (trip_id == F.col("lowest_new")))
        .withColumn("status", status)
    )
