"""Bucket a table by key hash so that looking up a few keys reads only a few Parquet pages.

Rows are sorted by bucket within each file and written in small pages. A filter on the bucket can then skip data using
the Parquet page indexes, which avoids the many small files that one partition directory per bucket would create.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.storage import new_scratch_path

BUCKET = "_bucket"
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_NUM_BUCKETS = 4096


def bucket_id(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_NUM_BUCKETS))


def write_bucketed_copy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` to scratch space, bucketed by ``keys``, and return the copy."""
    bucketed_df = df.withColumn(BUCKET, bucket_id(keys))
    path = new_scratch_path(df.sparkSession, "filed")
    bucketed_df.sortWithinPartitions(BUCKET).write.options(
        **SMALL_PAGE_OPTIONS
    ).parquet(path)
    return df.sparkSession.read.schema(bucketed_df.schema).parquet(path)


def prune_buckets(
    bucketed_df: DataFrame, facts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose bucket is null or occurs in ``facts_df``. The filter is skipped if too many buckets match."""
    bucket_ids = facts_df.agg(F.collect_set(bucket_id(keys))).first()[0]
    if len(bucket_ids) <= _NUM_BUCKETS // 4:
        bucketed_df = bucketed_df.filter(
            f"{BUCKET} IS NULL OR {BUCKET} IN ({', '.join(map(str, bucket_ids or [-1]))})"
        )
    return bucketed_df.drop(BUCKET)
