"""Example-based tests for the validation rules and related jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from haulbook.domain import FLAG_COUNT_COLUMNS
from haulbook.jobs import bookkeeping, incremental
from haulbook.plans.validation import (
    Rules,
    any_flag,
    compute_daily_flag_counts,
    build_validated_rows,
    verdicts,
    with_verdict,
)
from haulbook.sources.tables import Tables
from haulbook.storage import materialize
from tests.support.builders import frame, make_receipt, make_trip, write_tables
from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import expected_rows

STRICT_RULES = Rules(
    whole_trips=True, ignore_unread=True, check_receipt_jurisdictions=True
)


def get_anomaly_flags(spark, trips, receipts, rules=Rules()):
    vehicle_verdicts = verdicts(
        compute_daily_flag_counts(
            frame(spark, "trip_records", trips),
            frame(spark, "fuel_receipts", receipts),
            rules,
        ),
        rules,
    )
    return {
        row.vehicle_id: {name for name in FLAG_COUNT_COLUMNS.values() if row[name]}
        for row in vehicle_verdicts.collect()
    }


def test_detects_each_anomaly_type(spark):
    trips = [
        *(
            make_trip(i, vehicle_id=name)
            for i, name in enumerate(
                ["clean", "thirsty", "dry", "unread volume", "jump"]
            )
        ),
        make_trip(10, vehicle_id="jump", raw_date="2024-10-02", start_odometer=1301.5),
        make_trip(11, vehicle_id="clean", raw_date="2024-10-02", start_odometer=1301.0),
        make_trip(12, vehicle_id="abroad", jurisdiction_breakdown={"ND": 0.0}),
        make_trip(13, vehicle_id="no breakdown", jurisdiction_breakdown=None),
    ]
    liters = {
        "clean": 100.0,
        "thirsty": 500.0,
        "unread volume": 0.0,
        "jump": 100.0,
        "parked": 100.0,
    }
    receipts = [
        make_receipt(i, vehicle_id=name, quantity=quantity)
        for i, (name, quantity) in enumerate(liters.items())
    ]
    assert get_anomaly_flags(spark, trips, receipts) == {
        "clean": set(),
        "unread volume": set(),
        "thirsty": {"mpg_rows"},
        "dry": {"missing_fuel_rows"},
        "parked": {"mismatch_rows"},
        "abroad": {"unknown_rows"},
        "jump": {"gap_rows"},
    }


def test_optional_rules_suppress_false_gaps_and_flag_missing_receipt_jurisdiction(
    spark,
):
    trips = [
        make_trip(
            1,
            vehicle_id="crossing",
            distance_km=0.0,
            jurisdiction_breakdown={"ON": 50.0, "QC": 50.0},
        ),
        make_trip(2, vehicle_id="unread", distance_km=0.0, end_odometer=0.0),
        make_trip(3, vehicle_id="unread", distance_km=0.0, raw_date="2024-10-02"),
    ]
    receipts = [make_receipt(1, vehicle_id="nowhere", jurisdiction=None, quantity=0.0)]
    assert get_anomaly_flags(spark, trips, receipts) == {
        "crossing": {"gap_rows"},
        "unread": {"gap_rows"},
        "nowhere": set(),
    }
    assert get_anomaly_flags(spark, trips, receipts, STRICT_RULES) == {
        "crossing": set(),
        "unread": set(),
        "nowhere": {"unknown_rows"},
    }


def test_mixed_date_formats_flag_a_gap_unless_dates_are_parsed(spark):
    trips = [
        make_trip(1),
        make_trip(2, raw_date="10/2/2024", start_odometer=1300.0, end_odometer=1600.0),
    ]
    assert get_anomaly_flags(spark, trips, [make_receipt(1)]) == {"T1": {"gap_rows"}}
    assert get_anomaly_flags(
        spark, trips, [make_receipt(1)], Rules(read_dates=True)
    ) == {"T1": set()}


@pytest.mark.parametrize("rules", [Rules(), STRICT_RULES])
def test_daily_flag_counts_match_validated_rows(spark, odd_dir, rules):
    daily_counts = materialize(
        with_verdict(
            compute_daily_flag_counts(*Tables(spark, odd_dir).records(), rules), rules
        ),
        "days",
    )
    keys = ["vehicle_id", "jurisdiction", "log_date"]
    count_columns = {
        **FLAG_COUNT_COLUMNS,
        "flagged": "flagged_rows",
        "any": "row_count",
    }
    validated_rows = build_validated_rows(daily_counts, rules).withColumns(
        {"flagged": any_flag(), "any": F.lit(True)}
    )
    expected = validated_rows.groupBy(*keys).agg(
        *(F.count_if(flag).alias(name) for flag, name in count_columns.items())
    )
    actual = (
        daily_counts.filter("row_count > 0")
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns.values()))
    )
    assert_same_rows(actual, rows_of(expected))


def test_load_removes_newly_anomalous_vehicles_and_adds_newly_clean_ones(
    spark, tmp_path
):
    trips = [
        make_trip(1, vehicle_id="spoilt", raw_date=None),
        make_trip(2, vehicle_id="cured"),
    ]
    late_arrival = {"processed_at": "2025-03-01"}
    receipts = [
        make_receipt(1, vehicle_id="spoilt"),
        make_receipt(2, vehicle_id="spoilt", **late_arrival),
        make_receipt(3, vehicle_id="cured", **late_arrival),
    ]
    input_dir = write_tables(
        tmp_path / "in", trip_records=trips, fuel_receipts=receipts
    )
    args = spark, input_dir, str(tmp_path / "clean")
    loads = [
        incremental.load_clean_vehicles(*args, cutoff)
        for cutoff in ("2025-02-01", "2025-02-01", None)
    ]
    assert [[row.vehicle_id for row in table.collect()] for table in loads] == [
        ["spoilt"],
        ["spoilt"],
        ["cured"],
    ]


def test_incremental_revalidation_is_idempotent_and_matches_full_run(
    spark, sample_dir, tmp_path
):
    incremental.store_verdicts(
        spark, sample_dir, str(tmp_path), processed_before="2025-04-01"
    )
    for _ in range(2):
        incremental.revalidate_changed(
            spark, sample_dir, str(tmp_path), since="2025-04-01"
        )
        assert_same_rows(
            incremental.open_verdict_table(spark, str(tmp_path)).read(),
            expected_rows("vehicle_verdicts", sample_dir),
        )


def test_tax_return_allocates_fuel_consumption_by_jurisdiction_and_quarantines_undated_records(
    spark, tmp_path
):
    rates = [
        {
            "rate_id": i,
            "jurisdiction": "ON",
            "valid_from": valid_from,
            "rate_per_liter": rate,
        }
        for i, (valid_from, rate) in enumerate(
            [
                (date(2024, 10, 1), 0.1),
                (date(2024, 10, 1), 0.25),
                (date(2024, 10, 2), 0.9),
            ]
        )
    ]
    trips = [
        make_trip(
            1, raw_date="2024-12-01", jurisdiction_breakdown={"ON": 60.0, "QC": 40.0}
        ),
        make_trip(2, raw_date="Tue"),
    ]
    receipts = [make_receipt(1), make_receipt(2, purchase_date=None)]
    input_dir = write_tables(
        tmp_path / "in",
        trip_records=trips,
        fuel_receipts=receipts,
        fuel_tax_rates=rates,
    )
    assert sorted(
        bookkeeping.file_tax_return(spark, input_dir, str(tmp_path)).collect()
    ) == [
        ("T1", "2024-Q4", "ON", 180.0, 100.0, 60.0, -40.0, 0.25, -10.0),
        ("T1", "2024-Q4", "QC", 120.0, 0.0, 40.0, 40.0, None, None),
    ]
    assert (tmp_path / "return_lines.parquet" / "quarter=2024-Q4").is_dir()
    for name in ("undated_trips", "undated_receipts"):
        assert [
            row[0] for row in spark.read.parquet(f"{tmp_path}/{name}.parquet").collect()
        ] == [2]


def test_deduplication_accounts_for_every_trip_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    bookkeeping.deduplicate_trips(spark, odd_dir, str(tmp_path))
    kept_trips, removed_trips = (
        spark.read.parquet(f"{tmp_path}/{prefix}_trips.parquet")
        for prefix in ("kept", "removed")
    )
    assert_same_rows(
        kept_trips.union(removed_trips.drop("replaced_by")),
        rows_of(Tables(spark, odd_dir)["trip_records"]),
    )
    assert removed_trips.join(
        kept_trips, removed_trips.replaced_by == kept_trips.trip_id, "left_anti"
    ).isEmpty()
    second_run = bookkeeping.deduplicate_trips(
        spark,
        write_tables(tmp_path / "kept", trip_records=rows_of(kept_trips)),
        f"{tmp_path}/again",
    )
    assert second_run.filter("copies > 1").isEmpty()
