"""Streaming odometer gap alerts and validation verdicts that support out-of-order records.

A late trip can fall anywhere in a vehicle's log, so bounded state is not sufficient, and keying state by vehicle
would send all of the placeholder vehicle's rows to one task. Trips are instead stored in a history partitioned by
month and vehicle, and each micro-batch reads back only the log segments it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.places import is_province
from haulbook.jobs.incremental import open_verdict_table
from haulbook.operators.joins import join_lookup
from haulbook.operators.ordered import order_within_keys, previous_non_null
from haulbook.plans.ledger import explode_breakdown, entry_km
from haulbook.plans.odometer import describe_gaps, gap_kind, with_previous_trip
from haulbook.plans.validation import (
    RECEIPT_COLUMNS,
    TRIP_COLUMNS,
    Rules,
    daily_fuel_totals,
    count_daily_flags,
    verdicts,
)
from haulbook.schemas import LONG, DOUBLE, STRING, schema_of
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.storage import materialize
from haulbook.streaming.batches import (
    StreamingTable,
    start_table_stream,
    union_streams,
    get_state_path,
)
from haulbook.streaming.history import write_batch_history

_ALERT_SCHEMA = schema_of(
    trip_id=LONG, vehicle_id=STRING, previous_trip_id=LONG, gap_km=DOUBLE, kind=STRING
)


def start_gap_alerts(
    trips: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain a table of open odometer gaps. A late trip between two others updates or deletes an alert."""
    table = KeyedTable(trips.sparkSession, path, ["trip_id"], _ALERT_SCHEMA)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        with_previous = with_previous_trip(
            _with_adjacent_trips(table, batch_id, batch, Rules()), "is_new"
        )
        # A new trip has no alert to delete; an existing trip is affected only if its predecessor is new.
        affected = with_previous.filter(
            F.when(F.col("is_new"), gap_kind().isNotNull()).otherwise(
                F.col("previous.is_new")
            )
        )
        table.upsert(describe_gaps(affected), deleted=F.col("kind").isNull())

    readings = trips.select(
        "trip_id", "vehicle_id", "raw_date", "start_odometer", "end_odometer"
    )
    return start_table_stream(table, readings, upsert_alerts, interval)


def start_verdicts(
    trips: DataFrame,
    receipts: DataFrame,
    path: str,
    interval: str | None = None,
    rules: Rules = Rules(),
) -> StreamingTable:
    """Incrementally update the verdict table to match a full validation of all records received so far.

    Each micro-batch is reduced to deltas on the daily totals. Affected vehicles are then revalidated from the
    aggregated deltas, without reprocessing their trips and receipts.
    """
    table = open_verdict_table(trips.sparkSession, path)
    trip_columns = [*TRIP_COLUMNS, *rules.tie_break]

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        new_trips = batch.filter("is_trip").select(*trip_columns)
        log_deltas = _compute_log_day_deltas(
            _with_adjacent_trips(table, batch_id, new_trips, rules), rules
        )
        fuel_deltas = daily_fuel_totals(batch.filter(~F.col("is_trip")), rules)
        deltas = log_deltas.unionByName(fuel_deltas, allowMissingColumns=True)
        delta_history = write_batch_history(
            get_state_path(table, "days"), batch_id, deltas, "vehicle_id"
        )
        affected_deltas = join_lookup(
            delta_history.so_far,
            delta_history.new.select("vehicle_id").distinct(),
            ["vehicle_id"],
            "left_semi",
        )
        table.upsert(
            verdicts(
                count_daily_flags(*_aggregate_deltas(affected_deltas), rules), rules
            )
        )

    # Keep trips that validation skips out of the history, or they would be treated as predecessors of later trips.
    eligible_trips = rules.dated(trips.filter(rules.compared_end().isNotNull())).select(
        *trip_columns
    )
    return start_table_stream(
        table,
        union_streams(eligible_trips, receipts.select(*RECEIPT_COLUMNS)),
        validate_batch,
        interval,
    )


def _with_adjacent_trips(
    table: KeyedTable, batch_id: int, trips: DataFrame, rules: Rules
) -> DataFrame:
    """Return the batch's trips (``is_new``) with enough history to include each one's predecessor and successor.

    Trips with the same seven-character date prefix, normally a month, form a contiguous segment (``stretch``) of the
    log. Affected segments are read in full; a vehicle's other segments only need their first and last trips.
    """
    segment_keys = ["vehicle_id", "stretch"]
    trips = trips.withColumn("stretch", F.substring("raw_date", 1, 7))
    history = write_batch_history(
        get_state_path(table, "trips"),
        batch_id,
        trips,
        "vehicle_id",
        month=F.col("stretch"),
    )

    trip = F.struct(*trips.columns)
    sort_key = F.struct(*rules.trip_order)
    first_and_last = F.array(F.min_by(trip, sort_key), F.max_by(trip, sort_key))
    boundaries = history.new.groupBy(*segment_keys).agg(
        F.slice(first_and_last, 1, F.least(F.count("*"), F.lit(2))).alias("ends")
    )
    boundary_history = write_batch_history(
        get_state_path(table, "outermost"),
        batch_id,
        boundaries.select(F.inline("ends")),
        "vehicle_id",
    )

    affected_segments = boundary_history.new.select(*segment_keys)
    boundary_trips = join_lookup(
        boundary_history.so_far,
        affected_segments.select("vehicle_id"),
        ["vehicle_id"],
        "left_semi",
    )
    segment_trips = join_lookup(
        history.so_far, affected_segments, segment_keys, "left_semi"
    )
    return materialize(
        segment_trips.unionByName(
            join_lookup(boundary_trips, affected_segments, segment_keys, "left_anti")
        ),
        "neighbours",
    )


def _compute_log_day_deltas(adjacent_trips: DataFrame, rules: Rules) -> DataFrame:
    """Compute distance and ``gaps`` deltas per log day. ``gaps`` is negative where new trips close existing gaps."""
    is_new = F.col("is_new")
    ordered = order_within_keys(
        adjacent_trips, ["vehicle_id"], rules.trip_order
    ).with_running(
        end_now=previous_non_null(rules.compared_end()),
        end_then=previous_non_null(F.when(~is_new, rules.compared_end())),
    )
    has_gap = rules.entry_has_gap(F.col("end_now"))
    had_gap = ~is_new & rules.entry_has_gap(F.col("end_then"))
    return (
        explode_breakdown(ordered.rows)
        .filter(is_new | (has_gap != had_gap))
        .groupBy("vehicle_id", F.col("raw_date").alias("log_date"), "jurisdiction")
        .agg(
            F.sum(F.when(is_new, entry_km())).alias("total_km"),
            (F.count_if(has_gap) - F.count_if(had_gap)).alias("gaps"),
        )
    )


def _aggregate_deltas(deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum the deltas from all batches into daily log totals and daily fuel totals."""
    is_log = F.col("gaps").isNotNull()
    log_days = deltas.filter(is_log).groupBy("vehicle_id", "log_date", "jurisdiction")
    fuel_days = deltas.filter(~is_log).groupBy(
        "vehicle_id", "fuel_date", "jurisdiction"
    )
    return (
        log_days.agg(
            F.sum("total_km").alias("total_km"),
            (~is_province(F.col("jurisdiction"))).cast("int").alias("has_unknown_jur"),
            (F.sum("gaps") > 0).cast("int").alias("has_odo_gap"),
        ),
        fuel_days.agg(F.sum("total_liters").alias("total_liters")),
    )
