"""Size thresholds for choosing execution strategies. They affect how a result is computed, never the result itself."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden through the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with fewer rows than this are never split into slices, regardless of skew.
MIN_SLICE_ROWS = ConfigurableLimit("spark.haulbook.minSliceRows", 20_000)

# Maximum number of trips or edges that a single task links in memory.
MAX_TASK_ROWS = ConfigurableLimit("spark.haulbook.maxTaskRows", 100_000)

# Maximum number of row pairs (e.g. log date and purchase date) that a join key may produce before it is tiled.
MAX_TILE_PAIRS = ConfigurableLimit("spark.haulbook.maxTilePairs", 20_000)

# Maximum gazetteer size to inline in the query plan; larger gazetteers are joined.
MAX_INLINE_TOWNS = ConfigurableLimit("spark.haulbook.maxInlineTowns", 5_000)

# Maximum road network size to broadcast for shortest paths; larger networks use join-based edge relaxation.
MAX_BROADCAST_ROADS = ConfigurableLimit("spark.haulbook.maxBroadcastRoads", 500_000)

# Maximum number of upload IDs to broadcast to filter files before decoding; above this, they are filtered afterwards.
MAX_BROADCAST_IDS = ConfigurableLimit("spark.haulbook.maxBroadcastIds", 5_000_000)

# Maximum average number of trips and receipts per shuffle partition during validation.
MAX_PARTITION_ROWS = ConfigurableLimit("spark.haulbook.maxPartitionRows", 200_000)

_resize_lock = RLock()


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a wide stage: the larger of the core and shuffle partition counts."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def shuffles_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily scale the number of shuffle partitions with ``row_count`` to keep task size bounded.

    AQE never adds partitions, and coalesces them by compressed size, which is a fraction of the memory a sort needs.
    The session's settings are restored on exit, and a lock serializes the blocks that need to change them.
    """
    required_partitions = math.ceil(row_count / MAX_PARTITION_ROWS.of(spark))
    if required_partitions <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _resize_lock:
        overrides = {
            "spark.sql.shuffle.partitions": str(
                max(required_partitions, parallelism(spark))
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
