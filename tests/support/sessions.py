from contextlib import contextmanager

from haulbook import settings

TINY_LIMITS = {
    settings.MIN_SLICE_ROWS.key: 1,
    settings.MAX_TASK_ROWS.key: 12,
    settings.MAX_TILE_PAIRS.key: 10,
    settings.MAX_INLINE_TOWNS.key: 2,
    settings.MAX_BROADCAST_ROADS.key: 2,
    settings.MAX_BROADCAST_IDS.key: 2,
}


@contextmanager
def configured(spark, overrides):
    """Temporarily override Spark session settings and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_scanned_rows(df):
    """Execute a DataFrame that only scans and filters files, and return the number of rows the scan decoded."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
