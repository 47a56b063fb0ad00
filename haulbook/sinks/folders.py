"""Plain Parquet sinks with full or partition-level overwrite."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from haulbook.sinks.keyed_table import is_keyed_table
from haulbook.storage import HadoopPath

_log = logging.getLogger(__name__)


def overwrite_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet directory at ``path`` with ``df`` and return the written data."""
    _overwrite_writer(df, path, "static").options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return _read_back(df, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite only the partitions of ``path`` where ``partition_col`` is in ``values``.

    ``df`` must not contain other partition values. Spark's dynamic partition overwrite skips partitions with no new
    rows, leaving stale data, so those partitions are emptied explicitly. Returns the whole table.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.collect_set(partition_col).alias("values"))
    _overwrite_writer(observed_df, path, "dynamic").partitionBy(partition_col).parquet(
        path
    )
    for value in set(values) - set(observation.get.get("values", [])):
        if HadoopPath(df.sparkSession, path).holds(f"{partition_col}={value}"):
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition_col}={value}"
            )
    return _read_back(df, path)


def _overwrite_writer(df: DataFrame, path: str, partition_mode: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if ``path`` is a keyed table, to protect data from earlier runs."""
    if is_keyed_table(df.sparkSession, path):
        raise ValueError(
            f"{path} is a keyed table; write this output to another folder"
        )
    _log.info("writing %s", path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", partition_mode)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
