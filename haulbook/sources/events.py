"""Parsing of storage event notifications for uploaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.json_text import parse_array_field
from haulbook.functions.keys import decode_key, vehicle_of

_RECORD_SCHEMA = (
    "struct<s3: struct<bucket: struct<name: string>, object: struct<key: string>>>"
)


def parse_event_records(payload: Column) -> Column:
    """Parse a notification's records, keeping those with both a bucket and a key. Returns null if it is malformed.

    Each record has ``record_no`` (1-based, assigned before filtering), ``bucket_name`` and the decoded ``object_key``.
    """

    def flatten_record(record: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("record_no"),
            record["s3"]["bucket"]["name"].alias("bucket_name"),
            decode_key(record["s3"]["object"]["key"]).alias("object_key"),
        )

    records = F.transform(
        parse_array_field(payload, "Records", _RECORD_SCHEMA), flatten_record
    )
    return F.filter(
        records,
        lambda record: record["bucket_name"].isNotNull()
        & record["object_key"].isNotNull(),
    )


def explode_event_objects(events: DataFrame) -> DataFrame:
    """Return one row per event and referenced file, with its ``vehicle_id``. Redelivered events are deduplicated."""
    records_df = events.select(
        "event_id", F.inline(parse_event_records(F.col("payload")))
    ).distinct()
    return records_df.withColumn("vehicle_id", vehicle_of(F.col("object_key")))


def get_triggering_keys(
    events: DataFrame, bucket: str, every_record: bool = False
) -> DataFrame:
    """Return the distinct object keys that trigger ingestion. By default, only each event's first record is used."""
    records_df = events.select(F.inline(parse_event_records(F.col("payload")))).filter(
        F.col("bucket_name") == bucket
    )
    triggers_df = (
        records_df if every_record else records_df.filter(F.col("record_no") == 1)
    )
    return triggers_df.select("object_key").distinct()
