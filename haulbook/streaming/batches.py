"""Write a stream to a keyed table in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.sinks.keyed_table import KeyedTable
from haulbook.storage import temporary_scratch


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_table_stream(
    table: KeyedTable,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingTable:
    """Start a query that triggers every ``interval`` (e.g. ``5 minutes``), or uses ``availableNow`` if it is None."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(table.spark):
            on_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", get_state_path(table, "checkpoint")
    )
    return StreamingTable(
        writer.trigger(**trigger).foreachBatch(run_batch).start(), table
    )


def get_state_path(table: KeyedTable, name: str) -> str:
    """Return a stream's checkpoint or history path. State is stored next to the table, as they must be used together."""
    return f"{table.folder.path}.stream/{name}"


def union_streams(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the trip and receipt streams with an ``is_trip`` flag, so they share one checkpoint."""
    tagged_receipts = receipts.withColumn("is_trip", F.lit(False))
    return trips.withColumn("is_trip", F.lit(True)).unionByName(
        tagged_receipts, allowMissingColumns=True
    )
