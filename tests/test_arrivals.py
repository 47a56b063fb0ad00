"""Tests for the landing directory watchers, using synthetic files and stub models."""

import pytest

from haulbook.operators.model_calls import Model
from haulbook.sources.tables import Tables
from haulbook.streaming.arrivals import (
    Watcher,
    create_model_invoice_feed,
    create_model_log_feed,
    summarize_landed_files,
    watch,
)
from tests.support import builders as build
from tests.support.scenarios import TOWNS, make_log_workbook

OCR_PAYLOADS = {
    b"forty": build.make_ocr_payload(VOLUME="40 L"),
    b"sixty": build.make_ocr_payload(VOLUME="60 L"),
}


def make_watcher(spark, feed, base_dir):
    (base_dir / feed.uploads_table).mkdir(exist_ok=True)
    return Watcher(
        spark, feed, str(base_dir / feed.uploads_table), str(base_dir / "out")
    )


def make_invoice_watcher(spark, base_dir, ocr_payloads):
    ocr_client = Model(lambda request: ocr_payloads[request["image_bytes"]], attempts=1)
    return make_watcher(
        spark,
        create_model_invoice_feed(spark, str(base_dir / "out"), ocr_client),
        base_dir,
    )


def test_new_files_are_sent_to_models_and_replaced_on_overwrite(spark, tmp_path):
    cleanup_client = Model(
        lambda request: request["rows_json"].replace('"300 km"', "300")
    )
    route_client = Model(lambda _: '{"ON": 75, "QC": 25}')
    log_feed = create_model_log_feed(
        build.frame(spark, "gazetteer", TOWNS),
        str(tmp_path / "out"),
        cleanup_client,
        route_client,
    )
    watchers = make_watcher(spark, log_feed, tmp_path), make_invoice_watcher(
        spark, tmp_path, OCR_PAYLOADS
    )
    logs_dir = tmp_path / "log_workbooks"
    invoices_dir = tmp_path / "invoice_documents"

    (logs_dir / "_log.XLSX").write_bytes(
        make_log_workbook("300 km", destination="Birch")
    )
    (logs_dir / "empty").touch()
    for name in ("T1_fuel.docx", "T2_fuel.docx"):
        (invoices_dir / name).write_bytes(build.make_document(b"forty", b"forty"))
    watch(watchers)
    (invoices_dir / "T1_fuel.docx").write_bytes(build.make_document(b"sixty"))
    (invoices_dir / "T2_fuel.docx").write_bytes(build.make_document(b"blurred"))
    watch(watchers)

    assert sorted(summarize_landed_files(*watchers).drop("upload_id").collect()) == [
        ("invoice", "T1_fuel.docx", "success", 1, 0.0, 0.0, 60.0),
        ("invoice", "T2_fuel.docx", "failed", 2, 0.0, 0.0, 80.0),
        ("log", "_log.XLSX", "success", 1, 300.0, 225.0, 0.0),
        ("log", "empty", "unreadable", 0, 0.0, 0.0, 0.0),
    ]
    assert Tables(spark, str(tmp_path / "out"))["ocr_responses"].count() == len(
        OCR_PAYLOADS
    )


def test_interrupted_poll_is_retried_without_duplicate_records_or_model_calls(
    spark, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    failing_watcher = make_invoice_watcher(spark, tmp_path, OCR_PAYLOADS)
    (tmp_path / "invoice_documents" / "T1_fuel.docx").write_bytes(
        build.make_document(b"forty")
    )
    monkeypatch.setattr(failing_watcher.report, "upsert", interrupt)
    with pytest.raises(InterruptedError):
        failing_watcher.poll()

    resumed_watcher = make_invoice_watcher(spark, tmp_path, {})
    assert (resumed_watcher.poll(), resumed_watcher.poll(retry_failed=True)) == (1, 0)
    assert resumed_watcher.records.read().select(
        "vehicle_id", "quantity"
    ).collect() == [("T1", 40.0)]
