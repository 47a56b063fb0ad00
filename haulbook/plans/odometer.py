"""Check vehicle logs for odometer gaps, overlaps and distance mismatches, and impute missing readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.breakdowns import entry_count
from haulbook.functions.dates import iso_day
from haulbook.functions.economy import exceeds_odometer_tolerance
from haulbook.operators.ordered import (
    Ordered,
    order_within_keys,
    previous_non_null,
    sum_preceding,
)
from haulbook.plans.ledger import explode_breakdown
from haulbook.plans.validation import Rules, is_first_entry


def order_vehicle_trips(trips: DataFrame, only: Sequence[str] | None = None) -> Ordered:
    """Order each vehicle's trips by raw date, start odometer and ID. If set, ``only`` limits the other columns kept."""
    return order_within_keys(trips, ["vehicle_id"], Rules().trip_order, only)


def with_previous_trip(
    trips: DataFrame, *columns: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``previous`` struct with the ID, end odometer and ``columns`` of the vehicle's previous trip.

    ``only`` lists the columns to keep in addition to those and the sort keys. All columns are kept by default.
    """
    lag_columns = ["trip_id", "end_odometer", *columns]
    ordered = order_vehicle_trips(
        trips, None if only is None else [*lag_columns, *only]
    )
    return ordered.with_running(previous=previous_non_null(F.struct(*lag_columns))).rows


def gap_km() -> Column:
    return F.col("start_odometer") - F.col("previous.end_odometer")


def gap_kind() -> Column:
    """Classify the gap from the previous trip as ``unread``, ``forward`` or ``backward``; null if within tolerance."""
    start = F.col("start_odometer")
    end = F.col("previous.end_odometer")
    kind = (
        F.when((start == 0) | (end == 0), "unread")
        .when(start > end, "forward")
        .otherwise("backward")
    )
    return F.when(exceeds_odometer_tolerance(start, end), kind)


def describe_gaps(linked_trips: DataFrame) -> DataFrame:
    """Return the odometer gap between each trip and its ``previous`` trip. ``kind`` is null if there is no gap."""
    return linked_trips.select(
        "trip_id",
        "vehicle_id",
        F.col("previous.trip_id").alias("previous_trip_id"),
        gap_km().alias("gap_km"),
        gap_kind().alias("kind"),
    )


def odometer_gaps(trips: DataFrame) -> DataFrame:
    """Return trips whose start odometer does not match the end odometer of the vehicle's previous trip."""
    return describe_gaps(with_previous_trip(trips, only=[])).filter(
        F.col("kind").isNotNull()
    )


def unlogged_km(trips: DataFrame) -> DataFrame:
    """Sum forward gap distance per vehicle and jurisdiction, splitting each gap evenly between its two endpoints."""
    jurisdictions = F.array_distinct(
        F.array("previous.destination_jurisdiction", "origin_jurisdiction")
    )
    return (
        with_previous_trip(
            trips, "destination_jurisdiction", only=["origin_jurisdiction"]
        )
        .filter(gap_kind() == "forward")
        .select(
            "vehicle_id",
            F.explode(jurisdictions).alias("jurisdiction"),
            (gap_km() / F.size(jurisdictions)).alias("km"),
        )
        .groupBy("vehicle_id", "jurisdiction")
        .agg(F.count("*").alias("gaps"), F.sum("km").alias("unlogged_km"))
    )


def compare_gap_counts(trips: DataFrame) -> DataFrame:
    """Compare each vehicle's trip-level gap count with the gaps that validation flags between breakdown entries."""
    rules = Rules()
    num_entries = entry_count(F.col("jurisdiction_breakdown"))
    is_first = is_first_entry()
    ordered = order_vehicle_trips(
        trips, only=["end_odometer", "jurisdiction_breakdown"]
    ).with_running(
        trip_end=previous_non_null(F.col("end_odometer")),
        entry_end=previous_non_null(rules.compared_end()),
    )
    counts = {
        "trip_gaps": F.count_if(
            is_first
            & exceeds_odometer_tolerance(F.col("start_odometer"), F.col("trip_end"))
        ),
        "flagged_day_rows": F.max(
            (num_entries > 0) & rules.entry_has_gap(F.col("entry_end"))
        ).cast("long"),
        "split_trips": F.count_if(is_first & (num_entries > 1)),
        "dropped_trips": F.count_if(num_entries == 0),
    }
    has_gap = F.col("trip_gaps") > 0
    flagged = F.col("flagged_day_rows") > 0
    finding = (
        F.when(has_gap & flagged, "confirmed")
        .when(flagged, "false_alarm")
        .when(has_gap, "missed")
        .otherwise("clean")
    )
    return (
        explode_breakdown(ordered.rows, keep_empty=True)
        .groupBy("vehicle_id", "raw_date", "jurisdiction")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("vehicle_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("finding", finding)
    )


def continuity_breaks(trips: DataFrame) -> DataFrame:
    """Return trips whose origin jurisdiction differs from the previous trip's destination, where both are known.

    Trips without a valid date are excluded before the comparison.
    """
    dated_trips = trips.withColumn("day", iso_day(F.col("raw_date"))).filter(
        F.col("day").isNotNull()
    )
    previous_destination = F.col("previous.destination_jurisdiction")
    origin = F.col("origin_jurisdiction")
    return (
        with_previous_trip(
            dated_trips, "destination_jurisdiction", "day", only=["origin_jurisdiction"]
        )
        .filter(
            (previous_destination != origin)
            & (previous_destination != UNKNOWN)
            & (origin != UNKNOWN)
        )
        .select(
            "trip_id",
            "vehicle_id",
            F.col("previous.trip_id").alias("previous_trip_id"),
            previous_destination.alias("from_jurisdiction"),
            origin.alias("to_jurisdiction"),
            F.datediff("day", "previous.day").alias("days_between"),
        )
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose odometer range overlaps others of the same vehicle, with the overlap count and distance.

    A sweep line avoids pairwise comparisons. One pass per vehicle keeps running totals of trips started, trips ended
    and overlapping distance. Each trip's results are the differences between the totals at its two endpoints.
    """
    start = F.col("start_odometer")
    end = F.col("end_odometer")
    reading = F.col("reading")
    is_start = F.col("opens")
    # End events sort before start events at equal readings, so adjacent trips do not count as overlapping.
    events = trips.filter((start > 0) & (end > start)).select(
        "vehicle_id",
        "trip_id",
        F.posexplode(F.array(end, start)).alias("opens", "reading"),
    )
    segment_overlap = F.when(
        F.col("opened") - F.col("closed") > 1, reading - F.col("last_reading")
    ).otherwise(0.0)
    running_totals = (
        order_within_keys(
            events, ["vehicle_id"], ["reading", "opens", "trip_id"], only=[]
        )
        .with_running(
            opened=sum_preceding(is_start),
            closed=sum_preceding(1 - is_start),
            last_reading=previous_non_null(reading),
        )
        .with_running(shared_before=sum_preceding(segment_overlap))
        .rows
    )

    def end_minus_start(at_end: Column, at_start: Column) -> Column:
        return F.sum(F.when(is_start == 1, -at_start).otherwise(at_end))

    running_overlap = F.col("shared_before") + segment_overlap
    overlaps = running_totals.groupBy("trip_id", "vehicle_id").agg(
        (end_minus_start(F.col("opened"), F.col("closed")) - 1).alias(
            "overlapping_trips"
        ),
        F.least(
            end_minus_start(running_overlap, running_overlap),
            end_minus_start(reading, reading),
        ).alias("shared_km"),
    )
    return overlaps.filter(F.col("overlapping_trips") > 0)


def distance_mismatches(trips: DataFrame) -> DataFrame:
    """Summarize log files containing trips whose stated distance does not match their odometer readings."""
    start = F.col("start_odometer")
    end = F.col("end_odometer")
    is_mismatch = exceeds_odometer_tolerance(F.col("distance_km"), end - start)
    return (
        trips.filter((start > 0) & (end > 0))
        .groupBy("vehicle_id", "source_key")
        .agg(
            F.count("*").alias("checked_trips"),
            F.count_if(is_mismatch).alias("mismatched_trips"),
            F.sum("distance_km").alias("stated_km"),
            F.sum(end - start).alias("odometer_km"),
            F.min(F.when(is_mismatch, F.struct("row_no", "trip_id")))["trip_id"].alias(
                "first_trip_id"
            ),
        )
        .filter(F.col("mismatched_trips") > 0)
    )


def repair_readings(trips: DataFrame) -> DataFrame:
    """Return each trip's ID, its readings from :func:`with_repaired_readings` and the ``repair`` method used."""
    repaired = with_repaired_readings(trips).select(
        "trip_id", "repaired_start", "repaired_end", "repair"
    )
    return repaired.toDF("trip_id", "start_odometer", "end_odometer", "repair")


def with_repaired_readings(trips: DataFrame) -> DataFrame:
    """Add ``repaired_start``, ``repaired_end`` and ``repair`` (``none``, ``distance``, ``carried`` or ``unknown``).

    A missing (zero) reading is derived from the trip's other reading and distance, or else carried forward from
    earlier rows in the same file. Consecutive trips with no readings continue from the last known end reading plus
    the cumulative distance since then. That is a difference of running sums, so no row-by-row pass is needed.
    """
    distance = F.col("distance_km")
    start = F.nullifzero("start_odometer")
    end = F.nullifzero("end_odometer")
    filled_start = F.coalesce(start, end - distance)
    filled_end = F.coalesce(end, start + distance)
    anchor = F.when(
        filled_end.isNotNull(), F.struct(filled_end.alias("reading"), "unread_km")
    )
    ordered = (
        order_within_keys(trips, ["vehicle_id", "source_key"], ["row_no", "trip_id"])
        .with_running(unread_km=sum_preceding(F.when(filled_end.isNull(), distance)))
        .with_running(anchor=previous_non_null(anchor))
    )
    carried_start = F.col("anchor.reading") + (
        F.col("unread_km") - F.col("anchor.unread_km")
    )
    repair_method = (
        F.when(start.isNotNull() & end.isNotNull(), "none")
        .when(filled_end.isNotNull(), "distance")
        .when(carried_start.isNotNull(), "carried")
        .otherwise("unknown")
    )
    return ordered.rows.select(
        *trips.columns,
        F.coalesce(filled_start, carried_start).alias("repaired_start"),
        F.coalesce(filled_end, carried_start + distance).alias("repaired_end"),
        repair_method.alias("repair"),
    )
