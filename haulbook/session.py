"""SparkSession setup for the CLI, and the settings the library needs on externally created sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Documents can arrive months late, so streams have no watermark. Use RocksDB to keep the unbounded state on disk.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20


def build_session(
    app_name: str = "haulbook", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about 2 MB, unless the session already sets a limit.

    Rows with file contents fill Spark's default 64 MB batches, and a worker retains memory for several batches. Spark
    reads the setting at execution time, not when the plan is built, so it is left set for the session.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
