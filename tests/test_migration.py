"""Test migration of per-upload file archives and repair of stored records. All records are synthetic."""

import math
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulbook.jobs import mend
from tests.support.builders import make_receipt, make_trip, write_tables

LEGACY_TRIP = {
    "vehicle_id": "T1",
    "raw_Date": "2024-10-01",
    "Distance_km": 300,
    "start_odometer": 1000.0,
    "end_odometer": 1300.0,
    "jurisdiction_breakdown": {"ON": 100},
    "processed_at": "2024-11-01",
}
LEGACY_RECEIPT = {
    "receipt_index": 1,
    "PurchaseDate": "2024-10-01",
    "Quantity": 100.0,
    "Jurisdiction": "ON",
}


def write_archive(archive_dir, files):
    for name, rows in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows), archive_dir / name)
    (archive_dir / "_SUCCESS").touch()
    return str(archive_dir)


def test_repair_writes_updated_records_and_change_log_with_original_values(
    spark, tmp_path
):
    trips = [
        make_trip(1),
        make_trip(2),
        make_trip(
            3, row_no=2, raw_date="2024-10-02", start_odometer=0.0, end_odometer=0.0
        ),
    ]
    receipts = [make_receipt(1, jurisdiction=None), make_receipt(2, jurisdiction=None)]
    input_dir = write_tables(
        tmp_path / "in", trip_records=trips, fuel_receipts=receipts
    )
    summary = mend.repair_and_revalidate(spark, input_dir, str(tmp_path / "out"))

    def read_output(table_name, *columns):
        return sorted(
            spark.read.parquet(f"{tmp_path}/out/{table_name}.parquet")
            .select(*columns)
            .collect()
        )

    assert summary.collect() == [("T1", 1, 1, 1, 1, 3, 0, "cleared")]
    assert read_output("trip_records", "trip_id", "end_odometer") == [
        (2, 1300.0),
        (3, 1600.0),
    ]
    assert read_output("trip_changes", "trip_id", "end_odometer", "change") == [
        (1, 1300, "removed"),
        (3, 0, "repaired"),
    ]
    assert read_output("fuel_receipts", "receipt_id", "jurisdiction") == [(1, "ON")]
    changes = read_output("receipt_changes", "receipt_id", "jurisdiction", "change")
    assert changes == [(1, None, "placed"), (2, None, "removed")]
    with pytest.raises(ValueError, match="overwrite the originals"):
        mend.repair_and_revalidate(spark, input_dir, f"{input_dir}/")


def test_chained_placeholder_logs_are_reassigned_by_odometer_continuity(
    spark, tmp_path
):
    def make_log_trip(trip_id, vehicle_id, start):
        readings = {"start_odometer": start, "end_odometer": start + 300}
        return make_trip(
            trip_id,
            vehicle_id=vehicle_id,
            source_key=f"scan {trip_id}",
            destination_city="ALDER",
            **readings,
        )

    placeholder_trips = [
        make_log_trip(2, "abcd", 1301.0),
        make_log_trip(3, "abcd", 1601.0),
        make_log_trip(4, "abcd", 1902.5),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        trip_records=[make_log_trip(1, "T1", 1000.0)],
        further_trips=placeholder_trips,
    )
    mend.reassign_placeholder_logs(spark, input_dir, str(tmp_path))
    reassigned_df = spark.read.parquet(f"{tmp_path}/refiled_trips.parquet")
    assert dict(reassigned_df.select("trip_id", "vehicle_id").collect()) == {
        2: "T1",
        3: "T1",
        4: "abcd",
    }
