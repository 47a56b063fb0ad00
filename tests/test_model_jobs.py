"""Test the jobs that call external models. All models are stubs that return synthetic replies."""

import json
import time
import uuid

import pytest

from haulbook.domain import ROUTE_REQUEST_COLUMNS
from haulbook.jobs import consult_models as jobs
from haulbook.jobs import ingest
from haulbook.operators.model_calls import Model
from haulbook.sinks.keyed_table import KeyedTable
from tests.support import builders as build
from tests.support.scenarios import (
    PHOTO,
    PHOTO_OCR_PAYLOAD,
    make_log_workbook,
    make_upload_versions,
    write_uploads,
)
from tests.support.sessions import get_final_plan


class ModelCallRecorder:
    """Build model clients that log each request to a directory so tests can inspect calls made on executors."""

    def __init__(self, folder):
        self.folder = folder

    def model(self, handler, logged_field):
        folder = self.folder

        def record_and_reply(request):
            (folder / uuid.uuid4().hex).write_text(str(request[logged_field]))
            return handler(request)

        return Model(record_and_reply, attempts=1)

    def made(self):
        return sorted(file.read_text() for file in self.folder.iterdir())


@pytest.fixture
def calls(tmp_path_factory):
    return ModelCallRecorder(tmp_path_factory.mktemp("calls"))


def test_uncached_routes_are_requested_once_and_only_failures_are_retried(
    spark, tmp_path, calls
):
    def make_route(city):
        return build.make_trip(
            0,
            destination_city=city,
            destination_jurisdiction="ON" if city == "home" else "QC",
        )

    recorded_replies = [("known", "{}"), ("lapsed", "{}"), ("lapsed", None)]
    replies = [
        make_route(city) | {"reply_id": i, "reply": reply}
        for i, (city, reply) in enumerate(recorded_replies)
    ]
    cache = jobs.open_reply_cache(
        spark,
        str(tmp_path),
        "route_replies",
        build.write_tables(tmp_path / "in", route_replies=replies),
    )
    routes = build.frame(
        spark,
        "trip_records",
        list(map(make_route, ["home", "known", "lapsed", "new", "new", "hard"])),
    )
    model = calls.model(
        lambda request: {"new": '{"ON": 70}', "lapsed": "no idea"}[
            request["destination_city"]
        ],
        "destination_city",
    )

    requests = jobs.fill_route_cache(routes, cache, model)
    assert sorted(
        requests.select("destination_city", "sheet_rows", "source").collect()
    ) == [
        ("hard", 1, "failed"),
        ("known", 1, "cached"),
        ("lapsed", 1, "called"),
        ("new", 2, "called"),
    ]
    splits = jobs.estimate_splits(
        routes.select(*ROUTE_REQUEST_COLUMNS), cache, model
    ).collect()
    assert calls.made() == ["hard", "hard", "lapsed", "new"]
    even_split = {"ON": 50.0, "QC": 50.0}
    expected = {
        "hard": even_split,
        "known": {},
        "lapsed": even_split,
        "new": {"ON": 70.0},
    }
    assert {
        row.destination_city: row.jurisdiction_breakdown for row in splits
    } == expected


def test_ocr_requests_are_deduplicated_for_identical_photos(spark, tmp_path, calls):
    def fake_ocr(request, payload=PHOTO_OCR_PAYLOAD):
        assert len(request["questions"]) == 5 and request["image_bytes"] != b"blurred"
        return payload

    files = [
        ("a", build.make_document(b"logo", b"blurred")),
        ("b", build.make_document(b"logo", b"logo")),
        ("c", b"no zip"),
    ]
    uploads = build.frame(spark, "invoice_documents", make_upload_versions(files))
    cache = jobs.open_reply_cache(spark, str(tmp_path), "ocr_responses")
    for source in ("called", "cached"):
        images = jobs.run_photo_ocr(
            uploads, cache, calls.model(fake_ocr, "image_bytes")
        )
        ocr_results = images.orderBy("upload_id", "receipt_index").select(
            "source", "raw_volume"
        )
        logo_row = (source, "100 L")
        assert ocr_results.collect() == [logo_row, ("failed", None), logo_row, logo_row]
    assert calls.made() == ["b'blurred'", "b'blurred'", "b'logo'"]


def test_long_log_is_cleaned_in_batches_and_invalid_reply_affects_only_its_batch(
    spark, tmp_path, calls
):
    def double_distances(request):
        rows = json.loads(request["rows_json"])
        return json.dumps(
            [
                row | {"raw_Distance_km": 2 * row["raw_Distance_km"]}
                for row in rows
                if row["raw_Distance_km"] != 13
            ]
        )

    uploads = build.frame(
        spark,
        "log_workbooks",
        make_upload_versions(
            [("long", make_log_workbook(*range(1, 31))), ("empty", make_log_workbook())]
        ),
    )
    cache = jobs.open_reply_cache(spark, str(tmp_path), "cleanup_replies")
    rows = jobs.clean_workbooks(
        uploads, cache, calls.model(double_distances, "rows_json"), max_chars=500
    ).collect()

    fallback_row_numbers = {row.row_no for row in rows if row.source == "sheet"}
    expected = [
        row_no if row_no in fallback_row_numbers else 2 * row_no
        for row_no in range(1, 31)
    ]
    assert 13 in fallback_row_numbers and len(fallback_row_numbers) <= 3
    assert max(map(len, calls.made())) < 750
    assert sorted((row.row_no, row.distance_km) for row in rows) == list(
        enumerate(expected, 1)
    )
    assert cache.read().isEmpty()


def test_truncated_reply_bisects_batch_and_refusal_is_retried_on_next_run(
    spark, tmp_path
):
    def clean_and_truncate(request):
        return request["rows_json"].replace('"412 km"', "412")[:400]

    uploads = build.frame(
        spark,
        "log_workbooks",
        make_upload_versions([("T1_log", make_log_workbook(*range(1, 8), "412 km"))]),
    )
    cache = jobs.open_reply_cache(spark, str(tmp_path), "cleanup_replies")
    refused_df = jobs.clean_workbooks(
        uploads, cache, Model(lambda _: "I cannot help with that.")
    )
    assert refused_df.filter("rejected").select("row_no", "source").collect() == [
        (8, "sheet")
    ]

    cleaned_df = jobs.clean_workbooks(uploads, cache, Model(clean_and_truncate))
    assert cleaned_df.select("source", "rejected").distinct().collect() == [
        ("model", False)
    ]
    assert [
        row["raw_Distance_km"] for row in json.loads(cache.read().first().reply)
    ] == [*range(1, 8), 412]


def test_hanging_model_call_times_out():
    model = Model(
        lambda _: time.sleep(30), attempts=2, pause_seconds=0, timeout_seconds=0.05
    )
    assert model.reply_or_error({}) == (
        None,
        "TimeoutError: no reply within 0.05 seconds",
    )


def test_interrupted_run_resumes_without_repeating_committed_requests(
    spark, tmp_path, calls, monkeypatch
):
    def upsert_then_interrupt(*args, upsert=KeyedTable.upsert):
        upsert(*args)
        raise InterruptedError

    cross_border_trips = [
        build.make_trip(0, destination_jurisdiction="QC", distance_km=float(km))
        for km in range(10, 22)
    ]
    routes = build.frame(spark, "trip_records", cross_border_trips)
    cache = jobs.open_reply_cache(spark, str(tmp_path), "route_replies")
    model = Model(calls.model(lambda _: "{}", "distance_km").ask, requests_per_commit=6)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", upsert_then_interrupt)
        jobs.fill_route_cache(routes, cache, model)
    assert 0 < len(calls.made()) == cache.read().count() < 12
    jobs.fill_route_cache(routes, cache, model)
    assert calls.made() == [f"{km}.0" for km in range(10, 22)]


def test_multiple_commits_do_not_add_cache_reads_or_broadcast_splits(
    spark, tmp_path, monkeypatch
):
    def track_read(table, read=KeyedTable.read):
        reads.append(table)
        return read(table)

    cross_border_trips = [
        build.make_trip(0, destination_jurisdiction="QC", distance_km=float(km))
        for km in range(10, 22)
    ]
    routes = build.frame(spark, "trip_records", cross_border_trips).select(
        *ROUTE_REQUEST_COLUMNS
    )
    reads = []
    single_commit_cache, multi_commit_cache = (
        jobs.open_reply_cache(spark, str(tmp_path / name), "route_replies")
        for name in ("one", "many")
    )
    monkeypatch.setattr(KeyedTable, "read", track_read)
    jobs.estimate_splits(routes, single_commit_cache, Model(lambda _: "{}"))
    splits = jobs.estimate_splits(
        routes, multi_commit_cache, Model(lambda _: "{}", requests_per_commit=3)
    )

    assert reads.count(multi_commit_cache) == reads.count(single_commit_cache)
    assert "SortMergeJoin" in get_final_plan(splits).partition("Union")[0]
    assert sorted(splits.select("distance_km", "split_source").collect()) == [
        (km, "model") for km in range(10, 22)
    ]
    assert multi_commit_cache.read().select("reply_id").distinct().count() == 12


def test_ingest_jobs_use_cached_model_replies(spark, tmp_path):
    logs = [("T1_log", make_log_workbook("300 km", destination="Birch"))]
    invoices = [("T1_fuel", build.make_document(PHOTO))]
    input_dir = write_uploads(tmp_path / "in", logs, invoices, ocr_responses=[])
    replies_dir = str(tmp_path / "replies")
    jobs.update_reply_caches(
        spark,
        input_dir,
        replies_dir,
        tidier=Model(lambda request: request["rows_json"].replace('"300 km"', "300")),
        splitter=Model(
            lambda request: json.dumps({"ON": request["distance_km"] / 4, "QC": 25})
        ),
        reader=Model(lambda _, payload=PHOTO_OCR_PAYLOAD: payload),
    )
    ingest_args = (
        spark,
        input_dir,
        str(tmp_path / "out"),
        ingest.IngestOptions(replies_dir=replies_dir),
    )
    assert ingest.ingest_driver_logs(
        *ingest_args
    ).records.first().jurisdiction_breakdown == {"ON": 75.0, "QC": 25.0}
    assert ingest.ingest_fuel_invoices(*ingest_args).records.first().quantity == 100.0
