"""Corpus table loading and deterministic holdout folds that exclude labelled documents from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.sources.tables import Tables, require_columns

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read(
    spark: SparkSession, input_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns from ``<input_dir>/<table_name>.parquet``, defaulting to those listed in ``COLUMNS``."""
    path = Tables(spark, input_dir).path(table_name)
    df = spark.read.parquet(path)
    columns = columns or COLUMNS[table_name]
    require_columns(df.columns, columns, path)
    return df.select(*columns)


def is_language_holdout() -> Column:
    return _in_fold(2, 4)


def is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
