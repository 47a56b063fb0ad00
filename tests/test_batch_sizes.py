"""Test that tasks decode files in bounded batches. Models are stubs; all files, even corrupt ones, are synthetic."""

import uuid

import pyarrow as pa
import pytest

from haulbook.jobs.consult_models import open_reply_cache, clean_workbooks
from haulbook.operators.model_calls import Model
from haulbook.queries import ingest, logs, uploads
from haulbook.sources import archives
from haulbook.sources.tables import Tables
from haulbook.streaming.arrivals import Watcher, create_model_log_feed
from tests.support import builders as build
from tests.support.scenarios import TOWNS, echo_rows, make_log_workbook, write_uploads
from tests.support.sessions import configured

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 2**20


@pytest.fixture
def bulky_files(spark):
    """Return 8 MB of unreadable files per core."""
    return [
        (f"T{i}_scan", bytes(MEGABYTE // 4))
        for i in range(32 * spark.sparkContext.defaultParallelism)
    ]


@pytest.fixture
def largest_batch(spark, tmp_path_factory, monkeypatch):
    """Yield a function returning the size in bytes of the largest batch passed to a decoding task.

    The session's Arrow batch size limit is reset to Spark's default for the test.
    """
    sizes_dir = tmp_path_factory.mktemp("batches")

    def record_batch_sizes(batches, *args, original_fn=archives.in_bounded_batches):
        for batch in batches:
            (sizes_dir / uuid.uuid4().hex).write_text(str(batch.nbytes))
            yield from original_fn([batch], *args)

    monkeypatch.setattr(archives, "in_bounded_batches", record_batch_sizes)
    with configured(spark, {MAX_BATCH_BYTES_KEY: MEGABYTE}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield lambda: max(
            int(size_file.read_text()) for size_file in sizes_dir.iterdir()
        )


def test_small_file_results_are_flushed_in_bounded_batches():
    files = pa.record_batch({"number": range(5000), "content": range(5000)})
    batches = list(archives.in_bounded_batches([files], "content", str, len))
    assert max(len(results) for _, results in batches) <= 128
    pairs = [
        pair
        for rows, results in batches
        for pair in zip(rows["number"].to_pylist(), results, strict=True)
    ]
    assert pairs == [(number, str(number)) for number in range(5000)]


def test_explicitly_configured_batch_size_is_preserved(spark):
    with configured(spark, {MAX_BATCH_BYTES_KEY: 12345}):
        archives.decode_files(build.frame(spark, "log_workbooks", []), list)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "12345"


def test_landing_watcher_limits_batch_size(spark, tmp_path, bulky_files, largest_batch):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for key, content in bulky_files:
        (landing_dir / key).write_bytes(content)
    feed = create_model_log_feed(
        build.frame(spark, "gazetteer", TOWNS), output_dir, Model(echo_rows), None
    )
    assert Watcher(spark, feed, str(landing_dir), output_dir).poll() == len(bulky_files)
    assert largest_batch() < 3 * MEGABYTE


def test_uploads_to_verdicts_limits_batch_size(
    spark, tmp_path, bulky_files, largest_batch
):
    inputs = write_uploads(
        tmp_path, [*bulky_files, ("T1_log", make_log_workbook(300))], bulky_files
    )
    assert ingest.uploads_to_verdicts(spark, inputs).select("vehicle_id").collect() == [
        ("T1",)
    ]
    assert largest_batch() < 3 * MEGABYTE


def test_model_cleaned_rows_limits_batch_size(
    spark, tmp_path, bulky_files, largest_batch
):
    inputs = write_uploads(tmp_path, [*bulky_files, ("T1_log", make_log_workbook(300))])
    assert logs.model_cleaned_rows(spark, inputs).select("distance_km").collect() == [
        (300,)
    ]
    assert largest_batch() < 3 * MEGABYTE


def test_ingest_driver_logs_limits_batch_size(
    spark, tmp_path, bulky_files, largest_batch
):
    inputs = write_uploads(tmp_path, [*bulky_files, ("T1_log", make_log_workbook(300))])
    assert ingest.ingest_driver_logs(spark, inputs).select(
        "object_key", "distance_km"
    ).collect() == [("T1_log", 300)]
    assert largest_batch() < 3 * MEGABYTE


def test_merge_uploaded_trips_limits_batch_size(
    spark, tmp_path, bulky_files, largest_batch
):
    inputs = write_uploads(
        tmp_path, [*bulky_files, ("T1_log", make_log_workbook(300))], trip_records=[]
    )
    assert ingest.merge_uploaded_trips(spark, inputs).collect() == [
        ("T1_log", "inserted", 0, 1, 300)
    ]
    assert largest_batch() < 3 * MEGABYTE


def test_clean_workbooks_limits_batch_size(spark, tmp_path, bulky_files, largest_batch):
    inputs = Tables(
        spark,
        write_uploads(
            tmp_path / "in", [*bulky_files, ("T1_log", make_log_workbook(300))]
        ),
    )
    cache = open_reply_cache(spark, str(tmp_path), "cleanup_replies")
    cleaned_df = clean_workbooks(
        inputs.spread("log_workbooks"), cache, Model(echo_rows)
    )
    assert cleaned_df.select("source", "distance_km").collect() == [("model", 300)]
    assert largest_batch() < 3 * MEGABYTE


def test_reused_receipt_photos_limits_batch_size(
    spark, tmp_path, bulky_files, largest_batch
):
    inputs = write_uploads(
        tmp_path,
        invoices=[*bulky_files, ("T1_fuel", build.make_document(b"logo", b"logo"))],
    )
    assert uploads.reused_receipt_photos(spark, inputs).select(
        "uses", "first_object_key"
    ).collect() == [(2, "T1_fuel")]
    assert largest_batch() < 3 * MEGABYTE
