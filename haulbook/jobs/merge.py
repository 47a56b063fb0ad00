"""Jobs that upsert new uploads into the trip and receipt tables, so a corrected file replaces its earlier records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.concurrency import run_concurrently
from haulbook.functions.economy import sum_or_zero
from haulbook.jobs.ingest import (
    Feed,
    IngestOptions,
    invoice_feed,
    assess_files,
    log_feed,
    publish_report,
)
from haulbook.plans.extraction import SUCCESS
from haulbook.sources.tables import Tables
from haulbook.storage import materialize


def merge_trips(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Upsert triggered workbooks into ``trip_records`` and return a change summary per source file."""
    inputs = Tables(spark, input_dir)
    changes = _merge_feed(
        log_feed(inputs, options),
        inputs,
        Tables(spark, store_dir),
        "distance_km",
        options,
    )
    column_mapping = {
        "records_before": "trips_before",
        "records_after": "trips_after",
        "amount_after": "total_km",
    }
    return changes.drop("amount_before").withColumnsRenamed(column_mapping)


def merge_receipts(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Upsert triggered documents into ``fuel_receipts`` and return a change summary per source file."""
    inputs = Tables(spark, input_dir)
    changes = _merge_feed(
        invoice_feed(inputs, options),
        inputs,
        Tables(spark, store_dir),
        "quantity",
        options,
    )
    return changes.toDF(
        "source_key",
        "action",
        "receipts_before",
        "receipts_after",
        "liters_before",
        "liters_after",
    )


def _merge_feed(
    feed: Feed,
    inputs: Tables,
    outputs: Tables,
    amount_column: str,
    options: IngestOptions,
) -> DataFrame:
    """Upsert a feed's records, seeding a new table from the input. Failed or empty files keep their stored records."""
    spark = inputs.spark
    table = feed.store(outputs)

    def seed_and_read_table() -> DataFrame:
        if table.is_new():
            table.overwrite(inputs[feed.records_table].to(table.schema))
        return table.read()

    records_before, files = run_concurrently(
        spark,
        seed_and_read_table,
        lambda: materialize(assess_files(feed, inputs, options, table), "files"),
    )
    _, report = run_concurrently(
        spark,
        lambda: table.upsert(feed.extractor.records(files, options.run_date)),
        lambda: publish_report(feed, files, outputs),
    )
    return _summarise_changes(
        records_before,
        table.read(),
        report.filter(F.col("status") == SUCCESS),
        amount_column,
    )


def _summarise_changes(
    records_before: DataFrame,
    records_after: DataFrame,
    merged_files: DataFrame,
    amount_column: str,
) -> DataFrame:
    """Return each source file's ``action``, plus its record count and total amount before and after the merge."""
    action = (
        F.when(F.count("merged") == 0, "kept")
        .when(F.count("before") == 0, "inserted")
        .otherwise("replaced")
    )
    return (
        records_before.select("source_key", F.col(amount_column).alias("before"))
        .unionByName(
            records_after.select("source_key", F.col(amount_column).alias("after")),
            allowMissingColumns=True,
        )
        .unionByName(
            merged_files.select("object_key", "status").toDF("source_key", "merged"),
            allowMissingColumns=True,
        )
        .groupBy("source_key")
        .agg(
            action.alias("action"),
            *(
                F.count(snapshot).alias(f"records_{snapshot}")
                for snapshot in ("before", "after")
            ),
            *(
                sum_or_zero(snapshot).alias(f"amount_{snapshot}")
                for snapshot in ("before", "after")
            ),
        )
    )
