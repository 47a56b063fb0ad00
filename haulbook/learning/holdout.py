"""Deterministic holdout split for evaluating a model's accuracy directly from its output."""

from pyspark.sql import Column

_FOLDS = 5


def is_held_out(record_id: Column) -> Column:
    """Return whether a record is in the holdout set (every fifth id), which is scored but excluded from training."""
    return record_id % _FOLDS == 0
