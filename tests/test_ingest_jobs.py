"""Test the outputs and rerun behavior of the ingest jobs."""

from datetime import UTC, date, datetime

import pytest

from haulbook.domain import ROUTE_COLUMNS
from haulbook.jobs import ingest, ingest_text, merge, register
from haulbook.jobs.ingest import IngestOptions
from haulbook.sources.exports import write_exports
from haulbook.sources.tables import Tables
from tests.support import builders as build
from tests.support import plain_ingest
from tests.support.compare import assert_same_rows, rows_of
from tests.support.scenarios import PHOTO, make_log_workbook, write_uploads


def test_ingested_trips_include_raw_columns_breakdown_map_and_run_date(spark, tmp_path):
    input_dir = write_uploads(
        tmp_path / "in",
        logs=[("T1_log.xlsx", make_log_workbook(300, destination="near birch"))],
    )
    run_dates = {datetime.now(UTC).date().isoformat()}
    (trip,) = ingest.ingest_driver_logs(
        spark, input_dir, str(tmp_path / "out")
    ).records.collect()
    assert trip.jurisdiction_breakdown == {"ON": 50.0, "QC": 50.0}
    assert (
        trip.raw_columns.items()
        >= {"raw_Destination": "near birch", "raw_Trailer No.": "7"}.items()
    )
    assert trip.processed_at in run_dates | {datetime.now(UTC).date().isoformat()}


def test_rerun_replaces_trips_per_file_and_reports_failures(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    options = IngestOptions(run_date=date(2025, 1, 2))
    initial_logs = [
        (key, make_log_workbook(300, 300))
        for key in ("shorter", "broken", "emptied", "mistyped", "untouched")
    ]
    ingest.ingest_driver_logs(
        spark, write_uploads(tmp_path / "first", logs=initial_logs), output_dir, options
    )

    updated_logs = [
        ("shorter", make_log_workbook(250)),
        ("broken", b"PK"),
        ("emptied", make_log_workbook()),
        ("mistyped", make_log_workbook(300, "tbd")),
    ]
    rerun = ingest.ingest_driver_logs(
        spark,
        write_uploads(tmp_path / "second", logs=initial_logs[:4] + updated_logs),
        output_dir,
        options,
    )
    assert sorted(rerun.records.select("source_key", "distance_km").collect()) == [
        ("shorter", 250),
        *[("untouched", 300)] * 2,
    ]
    assert sorted(rerun.report.select("object_key", "status", "reason").collect()) == [
        ("broken", "unreadable", "BadZipFile: File is not a zip file"),
        ("emptied", "empty", None),
        ("mistyped", "failed", "row 2 has an unreadable distance or odometer reading"),
        ("shorter", "success", None),
    ]


def test_incremental_run_processes_only_new_versions_and_previous_failures(
    spark, tmp_path
):
    def run_ingest(day, logs):
        options = IngestOptions(run_date=date(2025, 1, day), skip_stored=True)
        input_dir = write_uploads(tmp_path / f"day {day}", logs=logs)
        result = ingest.ingest_driver_logs(
            spark, input_dir, str(tmp_path / "out"), options
        )
        processed_dates = dict(
            result.records.select("source_key", "processed_at").collect()
        )
        return {row.object_key for row in result.report.collect()}, processed_dates

    logs = [
        ("settled", make_log_workbook(1)),
        ("corrected", make_log_workbook(2)),
        ("broken", b""),
    ]
    run_ingest(1, logs)
    expected_dates = {"settled": "2025-01-01", "corrected": "2025-01-02"}
    assert run_ingest(2, [*logs, ("corrected", make_log_workbook(3))]) == (
        {"corrected", "broken"},
        expected_dates,
    )
    assert run_ingest(3, logs[:1]) == (set(), expected_dates)


def test_invoice_ingest_fails_document_with_missing_ocr_and_converts_gallons(
    spark, tmp_path
):
    documents = [
        ("T1_a.docx", build.make_document(PHOTO, PHOTO)),
        ("T2_b.docx", build.make_document(PHOTO, b"never read")),
    ]
    responses = [
        build.make_ocr_response(1, PHOTO, build.make_ocr_payload(VOLUME="26.4172 gal"))
    ]
    input_dir = write_uploads(
        tmp_path / "in", invoices=documents, ocr_responses=responses, upload_events=[]
    )
    result = ingest.ingest_fuel_invoices(
        spark,
        input_dir,
        str(tmp_path / "out"),
        IngestOptions(trigger="stored", unit_aware=True),
    )
    assert [
        (row.vehicle_id, round(row.quantity, 6)) for row in result.records.collect()
    ] == [("T1", 100.0)] * 2
    assert result.records.select("receipt_id").distinct().count() == 2
    assert (
        result.report.filter("status = 'failed'").first().reason
        == "photo 2 has no usable reading"
    )


def test_merge_replaces_corrected_files_retains_failed_files_and_is_idempotent(
    spark, tmp_path
):
    existing_trips = [
        build.make_trip(i, source_key=key)
        for i, key in enumerate(["corrected", "corrected", "broken"])
    ]
    input_dir = write_uploads(
        tmp_path / "in",
        logs=[
            ("corrected", make_log_workbook(10)),
            ("broken", b""),
            ("new", make_log_workbook(20)),
        ],
        trip_records=existing_trips,
    )
    store = Tables(spark, str(tmp_path / "store"))
    options = IngestOptions(run_date=date(2025, 1, 2))
    assert sorted(
        merge.merge_trips(spark, input_dir, store.folder, options).collect()
    ) == [
        ("broken", "kept", 1, 1, 300.0),
        ("corrected", "replaced", 2, 1, 10.0),
        ("new", "inserted", 0, 1, 20.0),
    ]
    first_run_rows = rows_of(store["trip_records"])
    merge.merge_trips(spark, input_dir, store.folder, options)
    assert_same_rows(store["trip_records"], first_run_rows)


def test_export_ingest_writes_trips_and_quarantined_rows_idempotently(
    spark, data_dir, tmp_path
):
    write_exports(Tables(spark, data_dir)["log_sheet_rows"], str(tmp_path / "csv"))
    for _ in range(2):
        result = ingest_text.ingest_log_exports(
            spark, str(tmp_path / "csv"), data_dir, str(tmp_path / "out")
        )
    expected = list(plain_ingest.ingest_log_exports(data_dir))
    assert_same_rows(
        result.accepted.drop("trip_id", "processed_at"),
        [row for row in expected if not row["bad_column"]],
    )
    quarantined_df = result.quarantined.select(
        "row_id", "bad_column", "origin_city", "distance_km", "raw_notes"
    )
    assert_same_rows(quarantined_df, [row for row in expected if row["bad_column"]])


def test_ingests_workbook_directory_without_other_tables(spark, tmp_path):
    expected_locations = {
        "Barrie, ON": ("Barrie", "ON"),
        "near brandon": ("Brandon", "MB"),
        "Victoria, British Columbia": ("Victoria", "BC"),
        "Charlottetown, PE": ("Charlottetown", "PE"),
        "from Regina to CALGARY": ("Calgary", "AB"),
        "trip on hwy 401": ("trip on hwy 401", "ON"),
        "Kelonwa": ("Kelonwa", "Unknown"),
        None: ("Unknown", "Unknown"),
    }
    (tmp_path / "landing").mkdir()
    rows = ([location, "Truro"] for location in expected_locations)
    (tmp_path / "landing" / "T1_log.xlsx").write_bytes(
        build.make_workbook(["Origin", "Destination"], *rows)
    )
    register.register_files(spark, str(tmp_path / "landing"), str(tmp_path / "in"))

    options = IngestOptions(trigger="stored")
    trips = ingest.ingest_driver_logs(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), options
    ).records
    assert trips.orderBy("row_no").select(*ROUTE_COLUMNS).collect() == [
        (*location, "Truro", "NS") for location in expected_locations.values()
    ]
    assert trips.select("trip_id").distinct().count() == len(expected_locations)
