"""Reference results for queries that validate a subset of records, computed by running the validation SQL on it."""

import tempfile
from collections import Counter
from operator import itemgetter

from haulbook.queries.statements import build_statement
from tests.support import plain_audits
from tests.support.builders import write_tables
from tests.support.compare import run_sql
from tests.support.facts import (
    FLAG_COUNT_COLUMNS,
    INVOICE_BUCKET,
    LOG_BUCKET,
    ANOMALY_FLAG_COLUMN,
)
from tests.support.plain_ingest import ingested_records
from tests.support.plain_tables import group_by, table


def run_named_statement(name, trips, receipts=()):
    """Run the named SQL statement on the given trips and receipts and return its rows."""
    with tempfile.TemporaryDirectory() as tmp_dir:
        return run_sql(
            build_statement(name),
            write_tables(
                tmp_dir, trip_records=list(trips), fuel_receipts=list(receipts)
            ),
        )


def _filter_records(data_dir, predicate):
    return [
        [row for row in table(data_dir, name) if predicate(row["processed_at"])]
        for name in ("trip_records", "fuel_receipts")
    ]


def validate_monthly_runs(data_dir):
    for month in {
        row["processed_at"][:7]
        for rows in _filter_records(data_dir, bool)
        for row in rows
    }:
        validated = run_named_statement(
            "validate_fleet",
            *_filter_records(data_dir, lambda day, month=month: day.startswith(month))
        )
        for rows in group_by(validated, "vehicle_id").values():
            flagged_count = sum(
                any(row[flag] for flag in FLAG_COUNT_COLUMNS) for row in rows
            )
            yield dict(
                rows[0],
                run_month=month,
                row_count=len(rows),
                flagged_rows=flagged_count,
            )


def revalidate_changed_vehicles(data_dir, since="2025-04-01"):
    before, after = (
        {
            row["vehicle_id"]: row[ANOMALY_FLAG_COLUMN]
            for row in run_named_statement(
                "vehicle_verdicts", *_filter_records(data_dir, predicate)
            )
        }
        for predicate in (lambda day: day < since, bool)
    )
    for vehicle in {
        row["vehicle_id"]
        for rows in _filter_records(data_dir, lambda day: day >= since)
        for row in rows
    }:
        old_flag = before.get(vehicle)
        new_flag = after.get(vehicle)
        outcome = (
            "unchanged"
            if old_flag == new_flag
            else "new" if old_flag is None else "flagged" if new_flag else "cleared"
        )
        yield {
            "vehicle_id": vehicle,
            "was_anomalous": old_flag,
            "is_anomalous": new_flag,
            "outcome": outcome,
        }


def uploads_to_verdicts(data_dir):
    sorted_trips = sorted(
        ingested_records(data_dir, LOG_BUCKET), key=itemgetter("object_key", "row_no")
    )
    trips = (
        dict(trip, trip_id=i, jurisdiction_breakdown=trip["breakdown"])
        for i, trip in enumerate(sorted_trips)
    )
    return run_named_statement(
        "vehicle_verdicts", trips, ingested_records(data_dir, INVOICE_BUCKET)
    )


def mend_and_revalidate(data_dir):
    trips, receipts = _filter_records(data_dir, bool)
    counts = Counter()

    deduped_ids = {
        row["trip_id"] for row in run_named_statement("deduplicate_trips", trips)
    }
    counts.update(
        (trip["vehicle_id"], "removed_trips")
        for trip in trips
        if trip["trip_id"] not in deduped_ids
    )
    repaired_trips = {
        trip["trip_id"]: dict(trip) for trip in trips if trip["trip_id"] in deduped_ids
    }
    with tempfile.TemporaryDirectory() as tmp_dir:
        for row in plain_audits.repair_odometers(
            write_tables(tmp_dir, trip_records=list(repaired_trips.values()))
        ):
            if row["repair"] in ("distance", "carried"):
                trip = repaired_trips[row["trip_id"]]
                trip |= {
                    name: trip[name] or round(row[name], 6)
                    for name in ("start_odometer", "end_odometer")
                }
                counts[trip["vehicle_id"], "repaired_trips"] += 1

    duplicates = {
        row["receipt_id"]: row["vehicle_id"]
        for row in run_named_statement("duplicate_receipt_claims", [], receipts)
    }
    counts.update((vehicle, "removed_receipts") for vehicle in duplicates.values())
    repaired_receipts = {
        row["receipt_id"]: dict(row)
        for row in receipts
        if row["receipt_id"] not in duplicates
    }
    for row in run_named_statement(
        "infer_receipt_jurisdiction",
        repaired_trips.values(),
        repaired_receipts.values(),
    ):
        repaired_receipts[row["receipt_id"]]["jurisdiction"] = row[
            "inferred_jurisdiction"
        ]
        counts[row["vehicle_id"], "placed_receipts"] += (
            row["inferred_jurisdiction"] is not None
        )

    snapshots = {
        "flagged_before": (trips, receipts),
        "flagged_after": (repaired_trips.values(), repaired_receipts.values()),
    }
    for name, records in snapshots.items():
        for row in run_named_statement("validate_fleet", *records):
            counts[row["vehicle_id"], name] += any(
                row[flag] for flag in FLAG_COUNT_COLUMNS
            )
    metric_names = [
        "removed_trips",
        "repaired_trips",
        "removed_receipts",
        "placed_receipts",
        *snapshots,
    ]
    for vehicle in {row["vehicle_id"] for row in (*trips, *receipts)}:
        was_flagged, is_flagged = (counts[vehicle, name] > 0 for name in snapshots)
        outcome = [["clean", "flagged"], ["cleared", "anomalous"]][was_flagged][
            is_flagged
        ]
        yield {
            "vehicle_id": vehicle,
            **{name: counts[vehicle, name] for name in metric_names},
            "outcome": outcome,
        }
