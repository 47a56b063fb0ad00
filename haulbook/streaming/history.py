"""Persist micro-batch history in Parquet when per-key state would be too large for the state store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from haulbook.operators.buckets import (
    BUCKET,
    SMALL_PAGE_OPTIONS,
    bucket_id,
    prune_buckets,
)
from haulbook.schemas import STRING
from haulbook.sinks.folders import overwrite_folder
from haulbook.storage import HadoopPath

_BLOCK_COLUMN = "batches"
_MONTH_COLUMN = "month_folder"

# Compaction factor: this many batches are copied into one block, this many blocks into a larger one, and so on.
BLOCK_GROWTH = 16


@dataclass(frozen=True)
class BatchHistory:
    """The current batch (``new``) and the cumulative history (``so_far``), where ``is_new`` flags the current rows."""

    new: DataFrame
    so_far: DataFrame


def write_batch_history(
    path: str,
    batch_id: int,
    df: DataFrame,
    key: str | None = None,
    month: Column | None = None,
) -> BatchHistory:
    """Write a batch to the history at ``path``, overwriting any previous attempt at the same batch.

    The history is optionally hash-bucketed by ``key`` and partitioned by ``month`` (a string starting with ``yyyy-MM``;
    all other values share one partition). ``so_far`` is then pruned to the buckets and months present in this batch.
    Older batches are compacted into blocks, so even after a million batches fewer than 100 block directories are read.
    """
    spark = df.sparkSession
    columns = df.columns
    partition_cols = []
    if month is not None:
        valid_month = F.regexp_substr(month, F.lit(r"\A\d{4}-(?:0[1-9]|1[0-2])"))
        df = df.withColumn(_MONTH_COLUMN, F.coalesce(valid_month, F.lit("other")))
        partition_cols = [_MONTH_COLUMN]
    df = df.withColumn(BUCKET, bucket_id([key]) if key else F.lit(0))

    def write_block(block_df: DataFrame, block: range) -> DataFrame:
        return overwrite_folder(
            block_df.sortWithinPartitions(*partition_cols, BUCKET),
            _get_block_path(path, block),
            partition_cols,
            **SMALL_PAGE_OPTIONS,
        )

    def read_blocks(blocks: list[range]) -> DataFrame:
        reader = spark.read.schema(
            StructType([*df.schema, StructField(_BLOCK_COLUMN, STRING)])
        ).option("basePath", path)
        return reader.parquet(*(_get_block_path(path, block) for block in blocks))

    current_block = range(batch_id, batch_id + 1)
    batch_df = write_block(df, current_block)
    blocks = [*_get_prior_blocks(current_block.start), current_block]
    if (compacted_block := _get_prior_blocks(current_block.stop)[-1]) != current_block:
        source_blocks = [block for block in blocks if block.start in compacted_block]
        write_block(read_blocks(source_blocks).drop(_BLOCK_COLUMN), compacted_block)

    history_df = (
        prune_buckets(read_blocks(blocks), batch_df, [key])
        if key
        else read_blocks(blocks)
    )
    if partition_cols:
        history_df = history_df.filter(
            F.col(_MONTH_COLUMN).isin(
                HadoopPath(spark, _get_block_path(path, current_block)).partitions(
                    _MONTH_COLUMN
                )
            )
        )
    return BatchHistory(
        batch_df.select(*columns),
        history_df.select(
            *columns,
            (F.col(_BLOCK_COLUMN) == _format_block_label(current_block)).alias(
                "is_new"
            ),
        ),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the full history at ``path``, including each batch exactly once."""
    last_batch_id = max(
        int(label.rpartition("-")[2])
        for label in HadoopPath(spark, path).partitions(_BLOCK_COLUMN)
    )
    block_paths = (
        _get_block_path(path, block) for block in _get_prior_blocks(last_batch_id + 1)
    )
    return (
        spark.read.option("basePath", path)
        .parquet(*block_paths)
        .drop(_BLOCK_COLUMN, _MONTH_COLUMN, BUCKET)
    )


def _get_prior_blocks(batch_id: int) -> list[range]:
    """Return the fewest blocks that cover all batches before ``batch_id``, oldest first."""
    blocks = []
    end, size = batch_id, 1
    while end:
        while end % (size * BLOCK_GROWTH) == 0:
            size *= BLOCK_GROWTH
        blocks.insert(0, range(end - size, end))
        end -= size
    return blocks


def _format_block_label(block: range) -> str:
    return f"{block[0]}-to-{block[-1]}"


def _get_block_path(path: str, block: range) -> str:
    return f"{path}/{_BLOCK_COLUMN}={_format_block_label(block)}"
