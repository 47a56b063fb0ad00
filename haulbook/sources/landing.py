"""Read files from landing directories."""

import fnmatch
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.schemas import UPLOADS
from haulbook.settings import parallelism
from haulbook.sources.archives import in_bounded_batches
from haulbook.sources.files import file_system, list_files
from haulbook.storage import HadoopPath


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``landing_dir`` as a streaming DataFrame."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options)
        .parquet(landing_dir)
    )


def read_landing_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*"
) -> DataFrame:
    """Read files under ``landing_dir`` that match ``pattern`` as uploads, including empty and hidden files."""
    return with_file_bytes(
        to_upload_versions(list_files(spark, landing_dir).filter(key_matches(pattern))),
        landing_dir,
    )


def key_matches(pattern: str) -> Column:
    """Return a case-insensitive predicate matching the file key against a glob such as ``*.xlsx``."""
    return F.col("key").rlike(f"(?iu)\\A{fnmatch.translate(pattern)}")


def to_upload_versions(listing: DataFrame) -> DataFrame:
    """Convert a file listing to upload versions.

    ``upload_id`` is a hash of the key, modification time and size, so an overwritten file gets a new ID.
    """
    versions = listing.withColumn(
        "upload_id", F.xxhash64("key", "modified_at", "size")
    ).drop("size")
    return versions.withColumnsRenamed(
        {"key": "object_key", "modified_at": "uploaded_at"}
    )


def with_file_bytes(versions: DataFrame, landing_dir: str) -> DataFrame:
    """Add ``file_bytes`` to the output of :func:`to_upload_versions`. Files deleted since listing are read as empty."""
    spark = versions.sparkSession
    repartitioned = versions.select(
        "upload_id", "object_key", "uploaded_at", "path"
    ).repartition(parallelism(spark))
    return repartitioned.mapInArrow(
        partial(_read_files, HadoopPath(spark, landing_dir).uri()), UPLOADS
    )


def _read_files(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = file_system(root_uri)

    def read_bytes(path: str) -> bytes:
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except FileNotFoundError:
            return b""

    for versions, contents in in_bounded_batches(batches, "path", read_bytes, len):
        yield versions.append_column("file_bytes", pa.array(contents, pa.binary()))
