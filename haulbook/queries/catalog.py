"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulbook.queries import (
    ingest,
    logs,
    predictions,
    receipts,
    reports,
    trips,
    uploads,
    validation,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        validation,
        uploads,
        logs,
        receipts,
        trips,
        reports,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
