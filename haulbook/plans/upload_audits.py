"""Upload audits: reconcile files with their event notifications and detect duplicate photos."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.keys import vehicle_of
from haulbook.plans.extraction import latest_upload_versions
from haulbook.sources.documents import decode_documents, explode_images
from haulbook.sources.events import explode_event_objects


def reconcile_uploads(
    events: DataFrame, uploads_by_bucket: Mapping[str, DataFrame]
) -> DataFrame:
    """Count stored versions and notifications per bucket and key, and report whether ingestion picks up the file."""
    stored_objects = (
        uploads.select(F.lit(bucket), "object_key", F.lit(None).cast("int"))
        for bucket, uploads in uploads_by_bucket.items()
    )
    notifications = explode_event_objects(events).select(
        "bucket_name", "object_key", "record_no"
    )
    status = (
        F.when(F.col("uploads") == 0, "no_file")
        .when(F.col("announcements") == 0, "unannounced")
        .when(F.col("first_announcements") == 0, "skipped")
        .otherwise("matched")
    )
    return (
        reduce(DataFrame.union, stored_objects, notifications)
        .groupBy("bucket_name", "object_key")
        .agg(
            F.count_if(F.col("record_no").isNull()).alias("uploads"),
            F.count("record_no").alias("announcements"),
            F.count_if(F.col("record_no") == 1).alias("first_announcements"),
        )
        .withColumn("status", status)
    )


def find_duplicate_photos(uploads: DataFrame) -> DataFrame:
    """Find photos that appear more than once across the latest versions of invoice documents."""
    # Decode before joining: few uploads are superseded, so hashing them is cheaper than shuffling every file's bytes.
    latest_documents = decode_documents(uploads).join(
        latest_upload_versions(uploads), "upload_id", "left_semi"
    )
    return (
        explode_images(latest_documents)
        .groupBy("image_sha256", "uploaded_at", "upload_id", "object_key")
        .count()
        .groupBy("image_sha256")
        .agg(
            F.sum("count").alias("uses"),
            F.count("*").alias("document_count"),
            F.count_distinct(vehicle_of(F.col("object_key"))).alias("vehicles"),
            F.min_by("object_key", F.struct("uploaded_at", "upload_id")).alias(
                "first_object_key"
            ),
        )
        .filter(F.col("uses") > 1)
    )
