"""Read Parquet input tables with explicit schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.schemas import TABLES
from haulbook.sinks.keyed_table import KeyedTable, is_keyed_table
from haulbook.storage import HadoopPath

_TARGET_ROW_GROUP_BYTES = 128 * 2**20


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in actual_columns}
    if missing := [name for name in required_columns if name.lower() not in available]:
        raise MissingColumnsError(f"{source} lacks: {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file, Parquet directory or keyed table.

    The stored columns are validated first because Spark would silently fill missing ones with nulls.
    """
    if is_keyed_table(spark, path):
        table = KeyedTable.open(spark, path)
        require_columns(table.schema.names, schema.names, path)
        return table.read().to(schema)
    require_columns(spark.read.parquet(path).columns, schema.names, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return HadoopPath(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLES[name])

    def records(self) -> tuple[DataFrame, DataFrame]:
        """Return the trip records and fuel receipts."""
        return self["trip_records"], self["fuel_receipts"]

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if its files are too few and too small to use all cores.

        Intended for tables with expensive per-row processing.
        """
        df = self[name]
        num_cores = self.spark.sparkContext.defaultParallelism
        table_path = HadoopPath(self.spark, self.path(name))
        needs_repartition = (
            table_path.file_count() < num_cores
            and table_path.size() < num_cores * _TARGET_ROW_GROUP_BYTES
        )
        return df.repartition(num_cores) if needs_repartition else df
