"""Helpers for joining per-document results back to the input rows, regardless of their ids and other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_KEY_COLUMNS = ["key_id", "key_tag"]
JOIN_KEY_SCHEMA = "key_id long, key_tag int"


def build_join_key() -> list[Column]:
    """Build a non-null join key that distinguishes different texts with a duplicate or null ``doc_id``."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [
        key_id.alias(JOIN_KEY_COLUMNS[0]),
        F.hash("text").alias(JOIN_KEY_COLUMNS[1]),
    ]


def pack(docs: DataFrame) -> DataFrame:
    """Add the join key, and rename all but ``doc_id`` and ``text`` to avoid collisions with intermediate columns."""
    return docs.toDF(*_packed_name_mapping(docs)).select("*", *build_join_key())


def packed_name(docs: DataFrame, column: str) -> str:
    """Return the name that :func:`pack` assigns to a column of ``docs``."""
    for alias, name in _packed_name_mapping(docs).items():
        if name.lower() == column.lower():
            return alias
    raise ValueError(f"the documents lack the column {column}")


def unpack(
    packed_docs: DataFrame, original_docs: DataFrame, added_columns: Sequence[str] = ()
) -> DataFrame:
    """Undo :func:`pack`: restore the original columns, then append ``added_columns``, replacing any of the same name."""
    original_names = {
        alias: name
        for alias, name in _packed_name_mapping(original_docs).items()
        if name.lower() not in added_columns
    }
    return packed_docs.select(*original_names, *added_columns).toDF(
        *original_names.values(), *added_columns
    )


def _packed_name_mapping(docs: DataFrame) -> dict[str, str]:
    """Map each packed column name to its original name."""
    return {
        name.lower() if name.lower() in ("doc_id", "text") else f"_{index}": name
        for index, name in enumerate(docs.columns)
    }
