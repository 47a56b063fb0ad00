"""Tests for physical plan properties that determine whether a query scales to large tables."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from haulbook import settings
from haulbook.jobs.ingest import IngestOptions, assess_files, invoice_feed, log_feed
from haulbook.operators import set_similarity
from haulbook.plans import odometer, validation
from haulbook.plans.geocoding import Gazetteer
from haulbook.queries.catalog import QUERIES
from haulbook.sources.tables import Tables
from tests.support.builders import make_document, frame, make_trip
from tests.support.scenarios import PHOTO, write_uploads
from tests.support.sessions import configured, get_final_plan

ROW_WISE_QUERIES = [
    "trip_jurisdiction_km",
    "split_percent_audit",
    "geocode_trip_ends",
    "rule_cleaned_rows",
    "receipt_dates",
    "station_locations",
    "ocr_answers",
    "workbook_cells",
    "document_images",
]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Disable repartitioning and automatic broadcasts of small tables so they are planned like large ones."""
    monkeypatch.setattr(Tables, "spread", Tables.__getitem__)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_scanned_columns(plan):
    return {
        name
        for scanned in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scanned)
    }


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_final_plan(QUERIES[name](spark, sample_dir))


def test_verdicts_prune_columns_and_avoid_joins(spark, sample_dir):
    plan = get_final_plan(QUERIES["vehicle_verdicts"](spark, sample_dir))
    assert get_scanned_columns(plan) == {
        "trip_id",
        *validation.TRIP_COLUMNS,
        *validation.RECEIPT_COLUMNS,
    }
    assert "Join" not in plan


def test_verdicts_push_vehicle_filter_down_to_both_scans(spark, sample_dir, capsys):
    QUERIES["vehicle_verdicts"](spark, sample_dir).filter("vehicle_id = 'T1'").explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*EqualTo\(vehicle_id,T1\)", capsys.readouterr().out
            )
        )
        == 2
    )


def test_reconciliation_reads_no_file_contents(spark, sample_dir):
    plan = get_final_plan(QUERIES["upload_reconciliation"](spark, sample_dir))
    assert get_scanned_columns(plan) == {"event_id", "payload", "object_key"}


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_invoice_file_bytes_are_never_shuffled(
    spark, sample_dir, capsys, broadcast_limit
):
    inputs = Tables(spark, sample_dir)
    with configured(spark, {settings.MAX_BROADCAST_IDS.key: broadcast_limit}):
        assess_files(invoice_feed(inputs), inputs, IngestOptions()).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "file_bytes" in columns for columns in shuffle_inputs
    )


def test_incremental_ingest_filters_responses_before_parsing_or_shuffling(
    spark, sample_dir
):
    inputs = Tables(spark, sample_dir)
    extractor = invoice_feed(inputs, IngestOptions(skip_stored=True)).extractor
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_final_plan(extractor.assess(inputs["invoice_documents"].limit(1)))
    below_semi_join = plan.partition("LeftSemi")[2].partition(
        "FileScan parquet [response_id"
    )
    assert below_semi_join[1] and not re.search(
        "Exchange|from_json", below_semi_join[0]
    )


@pytest.mark.parametrize(("versions", "is_narrowed"), [(1, False), (5, True)])
def test_ingest_prefilters_responses_when_few_uploads_are_selected(
    spark, tmp_path, versions, is_narrowed
):
    inputs = Tables(
        spark,
        write_uploads(
            tmp_path, invoices=[("T1_fuel.docx", make_document(PHOTO))] * versions
        ),
    )
    files = assess_files(invoice_feed(inputs), inputs, IngestOptions())
    assert (
        bool(re.search(r"image_sha256.*LeftSemi", get_final_plan(files))) == is_narrowed
    )
    assert files.select("upload_id", "status", "records_processed").collect() == [
        (versions, "success", 1)
    ]


def test_workbook_bytes_are_not_shuffled_when_responses_can_be_broadcast(
    spark, sample_dir, capsys
):
    inputs = Tables(spark, sample_dir)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        log_feed(inputs).extractor.assess(inputs["log_workbooks"]).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "file_bytes" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name",
    [
        "odometer_gaps",
        "daily_log_totals",
        "vehicle_verdicts",
        "overlapping_odometer_trips",
        "unlogged_km_allocation",
        "false_gap_vehicles",
        "route_continuity_breaks",
    ],
)
def test_sliced_window_and_summaries_share_one_trip_scan(spark, sample_dir, name):
    with configured(spark, {settings.MIN_SLICE_ROWS.key: 50}):
        plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert (
        "_carried" in plan and len(re.findall(r"FileScan parquet \[trip_id", plan)) == 1
    )


def test_duplicate_trips_are_sorted_without_partition_skew(spark):
    duplicates = frame(spark, "trip_records", [make_trip(0)]).withColumn(
        "trip_id", F.explode(F.expr("sequence(1, 100000)"))
    )
    small_slice_conf = {
        settings.MIN_SLICE_ROWS.key: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, small_slice_conf):
        gaps = odometer.odometer_gaps(duplicates)
        assert (
            gaps.filter(F.col("previous_trip_id") == F.col("trip_id") - 1).count()
            == 99_999
        )
        assert max_partition_share(gaps) < 0.3


def test_identical_sets_are_paired_without_partition_skew(spark):
    members = spark.range(1500).select(
        F.col("id").alias("set_id"), F.explode(F.expr("sequence(1, 6)")).alias("item")
    )
    pairs = set_similarity.find_similar_sets(members, Fraction(3, 5), 5)
    sizes = [
        size for _, size in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1500 * 1499 // 2 and max(sizes) < 0.3 * sum(sizes)


def test_small_sets_of_frequent_items_generate_few_candidate_pairs(spark, monkeypatch):
    def candidates_spy(*args, original_candidates=set_similarity._candidates):
        counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    rng, counts = random.Random(1), []
    monkeypatch.setattr(set_similarity, "_candidates", candidates_spy)
    members = [
        (set_id, item) for set_id in range(1000) for item in rng.sample(range(62), 10)
    ]
    set_similarity.find_similar_sets(
        spark.createDataFrame(members, "set_id int, item int"), Fraction(3, 5), 5
    )
    assert counts[0] < 2500


def test_gazetteer_matches_both_very_long_and_very_short_town_names(spark):
    names = ["x" * 1200, "Oz"]
    towns = [
        {"match_rank": rank, "city": name, "jurisdiction": "PE"}
        for rank, name in enumerate(names)
    ]
    places = spark.createDataFrame(
        [(f"near {names[0]}", "OZ yard")], "start string, end string"
    )
    geocoded = (
        Gazetteer(frame(spark, "gazetteer", towns))
        .locate_ends(places, "start", "end")
        .first()
    )
    assert [geocoded.origin_city, geocoded.destination_city] == names
