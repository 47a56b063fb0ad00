"""Jobs that incrementally update the clean vehicle and verdict tables as new records arrive."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.joins import join_lookup
from haulbook.plans.validation import (
    TRIP_COLUMNS,
    VERDICT,
    Rules,
    compute_daily_flag_counts,
    build_validated_rows,
    verdicts,
    with_verdict,
)
from haulbook.schemas import CLEAN_ROWS, VERDICTS
from haulbook.sinks.keyed_table import KeyedTable
from haulbook.sources.tables import Tables
from haulbook.storage import materialize


class VehicleTable(Protocol):
    """A table keyed by ``vehicle_id``: a ``KeyedTable``, which needs no server, or a ``JdbcTable``."""

    def replace(self, keys: DataFrame, rows: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def open_clean_vehicle_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["vehicle_id"], CLEAN_ROWS)


def open_verdict_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["vehicle_id"], VERDICTS)


def load_clean_vehicles(
    spark: SparkSession,
    input_dir: str,
    target: str | VehicleTable,
    processed_before: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Validate the records, load the clean vehicles' rows into ``target`` and return the updated table.

    The existing rows of all validated vehicles are atomically replaced with the clean vehicles' new rows, so a vehicle
    that has become anomalous is removed. A string ``target`` is the path of a keyed Parquet table.
    ``processed_before`` is an optional exclusive cutoff date (``yyyy-MM-dd``).
    """
    table = (
        open_clean_vehicle_table(spark, target) if isinstance(target, str) else target
    )
    vehicle_days = materialize(
        with_verdict(
            compute_daily_flag_counts(
                *_read_records(spark, input_dir, processed_before), rules
            ),
            rules,
        ),
        "days",
    )
    table.replace(
        vehicle_days.select("vehicle_id").distinct(),
        build_validated_rows(vehicle_days.filter(~F.col(VERDICT)), rules),
    )
    return table.read()


def store_verdicts(
    spark: SparkSession,
    input_dir: str,
    path: str,
    processed_before: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Overwrite the verdict table at ``path``, with an optional ``processed_before`` cutoff (``yyyy-MM-dd``)."""
    table = open_verdict_table(spark, path)
    table.overwrite(
        verdicts(
            compute_daily_flag_counts(
                *_read_records(spark, input_dir, processed_before), rules
            ),
            rules,
        )
    )
    return table.read()


def revalidate_changed(
    spark: SparkSession, input_dir: str, path: str, since: str, rules: Rules = Rules()
) -> DataFrame:
    """Upsert verdicts for vehicles with records processed on or after ``since`` and return how each verdict changed.

    Their full history is revalidated because late-arriving records can fill earlier gaps or add missing fuel purchases.
    """
    table = open_verdict_table(spark, path)
    trips, receipts = _read_records(spark, input_dir)
    processed_dates = trips.select("vehicle_id", "processed_at").union(
        receipts.select("vehicle_id", "processed_at")
    )
    affected_vehicles = materialize(
        processed_dates.filter(F.col("processed_at") >= since)
        .select("vehicle_id")
        .distinct(),
        "touched",
    )
    affected_trips = join_lookup(
        trips.select(*TRIP_COLUMNS, *rules.tie_break),
        affected_vehicles,
        ["vehicle_id"],
        "left_semi",
    )
    affected_receipts = join_lookup(
        receipts, affected_vehicles, ["vehicle_id"], "left_semi"
    )

    previous_verdicts = table.read()
    table.upsert(
        verdicts(
            compute_daily_flag_counts(
                materialize(affected_trips, "touched-trips"), affected_receipts, rules
            ),
            rules,
        )
    )

    was_anomalous = F.col("was_anomalous")
    is_anomalous = F.col("is_anomalous")
    transition = F.when(is_anomalous, "flagged").otherwise("cleared")
    outcome = (
        F.when(was_anomalous.eqNullSafe(is_anomalous), "unchanged")
        .when(was_anomalous.isNull(), "new")
        .otherwise(transition)
    )
    return (
        affected_vehicles.join(
            previous_verdicts.select(
                "vehicle_id", F.col(VERDICT).alias("was_anomalous")
            ),
            "vehicle_id",
            "left",
        )
        .join(
            table.read().select("vehicle_id", F.col(VERDICT).alias("is_anomalous")),
            "vehicle_id",
            "left",
        )
        .withColumn("outcome", outcome)
    )


def _read_records(
    spark: SparkSession, input_dir: str, processed_before: str | None = None
) -> tuple[DataFrame, DataFrame]:
    inputs = Tables(spark, input_dir)
    is_before_cutoff = (
        F.col("processed_at") < processed_before if processed_before else F.lit(True)
    )
    return inputs["trip_records"].filter(is_before_cutoff), inputs[
        "fuel_receipts"
    ].filter(is_before_cutoff)
