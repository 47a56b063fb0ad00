"""Streaming tests for out-of-order input and recovery from a failure between a micro-batch's write and commit."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulbook.domain import INVOICE_BUCKET, LOG_BUCKET
from haulbook.jobs.ingest import IngestOptions, invoice_feed, log_feed
from haulbook.jobs.merge import merge_receipts
from haulbook.operators.buckets import write_bucketed_copy, prune_buckets
from haulbook.schemas import TABLES
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.landing import read_landing_stream
from haulbook.sources.tables import Tables
from haulbook.streaming import history
from haulbook.streaming.confirmation import start_confirmations
from haulbook.streaming.ingest import start_ingest, read_upload_log
from haulbook.streaming.totals import start_quarter_totals, start_upload_counts
from haulbook.streaming.validation import start_gap_alerts, start_verdicts
from tests.support import plain_ingest
from tests.support.builders import (
    make_arrow_table,
    make_document,
    make_receipt,
    make_trip,
)
from tests.support.compare import assert_same_rows
from tests.support.expected import expected_rows
from tests.support.plain_tables import table
from tests.support.scenarios import (
    PHOTO,
    make_log_workbook,
    make_upload_versions,
    write_uploads,
)
from tests.support.sessions import count_scanned_rows

RECORD_TABLES = ["trip_records", "fuel_receipts"]


class FileStreamSource:
    """Test source that writes rows to per-table landing directories and streams one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def deliver(self, name, rows):
        (self.folder / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            self.folder / name / f"{next(self.numbers)}.parquet",
        )

    def streams(self, table_names):
        return [
            read_landing_stream(
                self.spark, str(self.folder / name), TABLES[name], files_per_batch=1
            )
            for name in table_names
        ]


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_crash(inbox, odd_dir, monkeypatch):
    """Return a runner that streams the edge-case tables in three batches, replaying the second after a crash."""
    original_upsert = KeyedTable.upsert
    write_counter = count(1)

    def upsert_then_fail_once(*args, **kwargs):
        original_upsert(*args, **kwargs)
        if next(write_counter) == 2:
            raise InterruptedError("stopped before the commit")

    def run(start_stream, table_names):
        for name in table_names:
            rows = random.Random(6).sample(
                table(odd_dir, name), len(table(odd_dir, name))
            )
            for batch in (rows[40:], rows[10:40], rows[:10]):
                inbox.deliver(name, batch)
        monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail_once)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            start_stream(*inbox.streams(table_names)).result()
        return start_stream(*inbox.streams(table_names)).result()

    return run


@pytest.mark.parametrize(
    ("start", "names", "result"),
    [
        (start_upload_counts, ["upload_events"], "upload_counts"),
        (start_quarter_totals, RECORD_TABLES, "quarter_totals"),
        (start_gap_alerts, ["trip_records"], "odometer_gaps"),
        (start_verdicts, RECORD_TABLES, "vehicle_verdicts"),
        (start_confirmations, RECORD_TABLES, "receipt_confirmations"),
    ],
)
def test_stream_matches_batch_result_after_restart(
    run_with_a_crash, tiny_limits, odd_dir, output, start, names, result
):
    assert_same_rows(
        run_with_a_crash(lambda *streams: start(*streams, output), names),
        expected_rows(result, odd_dir),
    )


def test_workbook_stream_keeps_latest_successful_version_per_file(
    spark, run_with_a_crash, odd_dir, output
):
    trips = run_with_a_crash(
        lambda uploads: start_ingest(uploads, log_feed(Tables(spark, odd_dir)), output),
        ["log_workbooks"],
    )
    actual = trips.withColumnRenamed("jurisdiction_breakdown", "breakdown").drop(
        "trip_id", "raw_notes", "raw_columns", "processed_at"
    )
    assert_same_rows(actual, plain_ingest.streamed_records(odd_dir, LOG_BUCKET))


def test_document_stream_keeps_latest_successful_version_per_file(
    spark, run_with_a_crash, odd_dir, output
):
    feed = invoice_feed(Tables(spark, odd_dir))
    receipts = run_with_a_crash(
        lambda uploads: start_ingest(uploads, feed, output), ["invoice_documents"]
    )
    assert_same_rows(
        receipts.drop("receipt_id", "processed_at"),
        plain_ingest.streamed_records(odd_dir, INVOICE_BUCKET),
    )


def test_failed_or_stale_uploads_do_not_replace_trips(spark, inbox, tmp_path, output):
    stale, current, corrupt = make_upload_versions(
        [
            ("T1_log", make_log_workbook(1, 1)),
            ("T1_log", make_log_workbook(2)),
            ("T1_log", b""),
        ]
    )
    for upload in (current, corrupt, stale):
        inbox.deliver("log_workbooks", [upload])
    stream = start_ingest(
        *inbox.streams(["log_workbooks"]),
        log_feed(Tables(spark, write_uploads(tmp_path / "in"))),
        output,
    )
    assert [row.distance_km for row in stream.result().collect()] == [2.0]
    assert sorted(
        read_upload_log(stream.table).select("upload_id", "status").collect()
    ) == [
        (1, "success"),
        (2, "success"),
        (3, "unreadable"),
    ]


def test_failed_streamed_document_can_be_merged_once_ocr_response_arrives(
    spark, inbox, tmp_path, output
):
    invoices = [("T1_fuel", make_document(PHOTO))]
    inbox.deliver("invoice_documents", make_upload_versions(invoices))
    feed = invoice_feed(
        Tables(spark, write_uploads(tmp_path / "unread", ocr_responses=[]))
    )
    assert (
        start_ingest(*inbox.streams(["invoice_documents"]), feed, output)
        .result()
        .isEmpty()
    )

    options = IngestOptions(trigger="stored", skip_stored=True)
    merged = merge_receipts(
        spark, write_uploads(tmp_path / "read", invoices=invoices), output, options
    )
    assert merged.select("source_key", "action", "liters_after").collect() == [
        ("T1_fuel", "inserted", 100.0)
    ]


def test_late_trip_from_another_month_retracts_gap_alert_and_clears_anomaly_flag(
    inbox, output
):
    def run_validation_streams():
        alerts = start_gap_alerts(
            *inbox.streams(RECORD_TABLES[:1]), f"{output}/alerts"
        ).result()
        verdicts = start_verdicts(
            *inbox.streams(RECORD_TABLES), f"{output}/verdicts"
        ).result()
        return alerts.collect(), verdicts.first().vehicle_has_any_anomaly

    inbox.deliver("fuel_receipts", [make_receipt(1)])
    inbox.deliver(
        "trip_records",
        [
            make_trip(1),
            make_trip(
                3, raw_date="2024-12-01", start_odometer=1600.0, end_odometer=1900.0
            ),
        ],
    )
    assert run_validation_streams() == ([(3, "T1", 1, 300.0, "forward")], True)
    inbox.deliver(
        "trip_records",
        [
            make_trip(
                2, raw_date="2024-11-01", start_odometer=1300.0, end_odometer=1600.0
            )
        ],
    )
    assert run_validation_streams() == ([], False)


def test_previous_odometer_carries_forward_when_last_trip_of_month_has_no_breakdown(
    inbox, output
):
    readings = [
        {"start_odometer": start, "end_odometer": start + 300}
        for start in (1300.0, 1600.0)
    ]
    no_breakdown_trip = make_trip(3, raw_date="2024-10-31", jurisdiction_breakdown=None)
    inbox.deliver("fuel_receipts", [make_receipt(1)])
    for trips in (
        [make_trip(1), make_trip(2, **readings[0]), no_breakdown_trip],
        [make_trip(4, raw_date="2024-11-01", **readings[1])],
    ):
        inbox.deliver("trip_records", trips)
        assert (
            start_verdicts(*inbox.streams(RECORD_TABLES), output)
            .result()
            .first()
            .gap_rows
            == 0
        )


def test_receipt_stays_pending_until_matching_trip_arrives(inbox, output):
    def run_confirmations():
        return (
            start_confirmations(*inbox.streams(RECORD_TABLES), output)
            .result()
            .select("status", "trip_id")
            .collect()
        )

    inbox.deliver("fuel_receipts", [make_receipt(1)])
    inbox.deliver("trip_records", [])
    assert (
        start_verdicts(*inbox.streams(RECORD_TABLES), f"{output}-verdicts")
        .result()
        .first()
        .mismatch_rows
        == 1
    )
    assert run_confirmations() == [("pending", None)]
    inbox.deliver(
        "trip_records",
        [make_trip(9, raw_date="2024-09-30"), make_trip(1, raw_date="2024-10-03")],
    )
    assert run_confirmations() == [("confirmed", 9)]
    inbox.deliver("trip_records", [make_trip(4, raw_date="2024-10-02")])
    assert run_confirmations() == [("confirmed", 4)]


def test_history_is_idempotent_compacts_batches_and_reads_only_affected_months(
    spark, output, monkeypatch
):
    monkeypatch.setattr(history, "BLOCK_GROWTH", 2)
    days = [
        "2024-10-01",
        "2024-11-01",
        None,
        "2024-10-09",
        "Tue",
        "2024-10-31",
        "2024-11-02",
        "2024-10-05",
        "2024-10",
    ]

    def write_batch(batch_id):
        df = spark.range(1).select(
            F.lit(batch_id).alias("number"),
            F.lit(days[batch_id]).cast("string").alias("day"),
        )
        return history.write_batch_history(
            output, batch_id, df.coalesce(1), month=F.col("day")
        ).so_far

    history_by_batch = {
        batch_id: write_batch(batch_id).drop("day")
        for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8)
    }
    assert sorted(history_by_batch[4].collect()) == [(2, False), (4, True)]
    assert sorted(history_by_batch[7].collect()) == [
        (0, False),
        (3, False),
        (5, False),
        (7, True),
    ]
    assert sorted(history_by_batch[8].collect()) == [
        (0, False),
        (3, False),
        (5, False),
        (7, False),
        (8, True),
    ]
    assert {file.split("/")[-3] for file in history_by_batch[8].inputFiles()} == {
        "batches=0-to-7",
        "batches=8-to-8",
    }
    assert sorted(
        row.number for row in history.read_history(spark, output).collect()
    ) == list(range(9))


def test_single_vehicle_batch_prunes_history_and_lookup_scans(spark, output):
    fleet = spark.range(0, 400_000, numPartitions=2).select(
        (F.col("id") % 20_000).cast("string").alias("vehicle_id")
    )
    batch = spark.range(1).select(F.lit("7").alias("vehicle_id"))
    history.write_batch_history(output, 0, fleet, "vehicle_id")
    prior_rows = history.write_batch_history(
        output, 1, batch, "vehicle_id"
    ).so_far.filter("NOT is_new")
    for df in (
        prior_rows,
        prune_buckets(
            write_bucketed_copy(fleet, ["vehicle_id"]), batch, ["vehicle_id"]
        ),
    ):
        assert count_scanned_rows(df) < 400_000 / 50
        assert [row.vehicle_id for row in df.collect()].count("7") == 20
