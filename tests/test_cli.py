"""Smoke tests that run every CLI subcommand on a minimal fleet dataset."""

import pytest

from haulbook.cli import main
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.exports import write_exports
from haulbook.sources.tables import Tables
from tests.support import builders as build
from tests.support.scenarios import PHOTO, make_log_workbook, write_uploads


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    upload_metadata = {"object_key": "T1_x", "uploaded_at": build.NOON}
    return write_uploads(
        tmp_path_factory.mktemp("fleet"),
        logs=[("T1_log.xlsx", make_log_workbook(300))],
        invoices=[("T1_fuel.docx", build.make_document(PHOTO))],
        trip_records=[build.make_trip(1)],
        fuel_receipts=[build.make_receipt(1)],
        log_sheet_rows=[upload_metadata | {"row_id": 1, "row_no": 1}],
        receipt_texts=[upload_metadata | {"text_id": 1, "receipt_index": 1}],
    )


@pytest.fixture
def run(spark, inputs, tmp_path):
    return lambda command: main(command.format(inputs=inputs, out=tmp_path).split())


def count_rows(spark, path):
    is_keyed = (path / "_table.json").exists()
    return (
        KeyedTable.open(spark, str(path)).read()
        if is_keyed
        else spark.read.parquet(str(path))
    ).count()


@pytest.mark.parametrize(
    ("lines", "table"),
    [
        (
            "ingest-logs {inputs} {out} --run-date 2025-01-02; compact {out}/trip_records.parquet",
            "trip_records",
        ),
        (
            "ingest-invoices {inputs} {out} --unit-aware --trigger any_record",
            "fuel_receipts",
        ),
        ("ingest-report {inputs} {out} --log-bucket elsewhere", "ingest_report"),
        ("ingest-texts {inputs} {out}", "fuel_receipts"),
        ("merge-uploads receipts {inputs} {out}", "invoice_documents_report"),
        ("migrate-trips {inputs}/trip_records.parquet {out}", "trip_records"),
        ("migrate-receipts {inputs}/fuel_receipts.parquet {out}", "fuel_receipts"),
        (
            "adopt-archive {inputs}/trip_records.parquet {inputs}/fuel_receipts.parquet {out}",
            "clean_rows",
        ),
        ("mend-records {inputs} {out}; reassign-logs {out} {out}", "mending_summary"),
        (
            "--job-name nightly validate-fleet {inputs} {out} --whole-trips",
            "clean_rows",
        ),
        (
            "lay-out-months {inputs} {out}/months; validate-months {out}/months {out} --first 2024-11",
            "clean_rows",
        ),
        ("load-clean {inputs} {out}/clean.parquet", "clean"),
        (
            "update-verdicts {inputs} {out}/v.parquet; update-verdicts {inputs} {out}/v.parquet --since 2024-01-01",
            "v",
        ),
        ("tax-return {inputs} {out}", "return_lines"),
        ("deduplicate {inputs} {out}", "kept_trips"),
        ("query daily_fuel_totals {inputs} {out}", "daily_fuel_totals"),
        (
            "ask-models {inputs} {out} --tidier tests.support.scenarios:echo_rows",
            "cleanup_replies",
        ),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, lines, table):
    for command in lines.split(";"):
        run(command)
    assert count_rows(spark, tmp_path / f"{table}.parquet") == 1


def test_ingests_exports_and_streams_trips(spark, run, inputs, tmp_path):
    write_exports(Tables(spark, inputs)["log_sheet_rows"], f"{tmp_path}/csv")
    run("ingest-exports {out}/csv {inputs} {out}")
    run("ingest-texts {inputs} {out}")
    run("stream quarter-totals {out} {out} --files-per-batch 4")
    assert count_rows(spark, tmp_path / "quarter_totals.parquet") == 1


def test_landing_directory_supports_batch_validation_and_streaming_ingest(
    spark, run, inputs, tmp_path
):
    (tmp_path / "landing" / "yard").mkdir(parents=True)
    (tmp_path / "landing" / "yard" / "T1_driver log.xlsx").write_bytes(
        make_log_workbook(300)
    )
    (tmp_path / "landing" / "yard" / "T1_fuel.docx").write_bytes(
        build.make_document(PHOTO)
    )
    Tables(spark, inputs)["gazetteer"].write.parquet(f"{tmp_path}/in/gazetteer.parquet")
    run("register-files {out}/landing {out}/in")
    run("run-all {out}/in {out} --run-id one --trigger stored --replies-dir {inputs}")
    run("stream-ingest logs {inputs} {out}/streamed --landing {out}/landing")
    assert count_rows(spark, tmp_path / "clean_rows.parquet") == 1
    assert (
        Tables(spark, f"{tmp_path}/streamed")["trip_records"].first().source_key
        == "yard/T1_driver log.xlsx"
    )


def test_watch_without_models_uses_recorded_replies(spark, run, tmp_path):
    for subdir in ("logs", "invoices"):
        (tmp_path / subdir).mkdir()
    (tmp_path / "invoices" / "T1_fuel.docx").write_bytes(build.make_document(PHOTO))
    run("watch {out}/logs {out}/invoices {inputs} {out} --replies-dir {inputs}")
    assert count_rows(spark, tmp_path / "fuel_receipts.parquet") == 1
