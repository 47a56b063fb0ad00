import duckdb
import pytest
from pyspark.sql import functions as F

from haulbook.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def awkward(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and ids, conflicting column names."""
    documents = materialize(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(1), "awkward"
    )
    return documents.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def nothing(spark):
    return materialize(spark.createDataFrame([], DOCUMENT_SCHEMA), "nothing")


@pytest.fixture(scope="session")
def stated(sample_dir):
    """Yield a function that runs SQL in DuckDB against the sample documents and benchmark tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.execute(sql).fetchall()
