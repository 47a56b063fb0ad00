"""Job that bootstraps the input tables from a landing directory of workbooks and invoice documents."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.domain import SEED_CITIES
from haulbook.schemas import TABLES
from haulbook.sinks.folders import overwrite_folder
from haulbook.sources.files import list_files
from haulbook.sources.landing import to_upload_versions, key_matches, with_file_bytes
from haulbook.sources.tables import Tables

FILE_PATTERNS = {"log_workbooks": "*.xlsx", "invoice_documents": "*.docx"}


def register_files(
    spark: SparkSession, landing_dir: str, tables_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the two upload tables with the files under ``landing_dir`` and return the tables keyed by name.

    Extensions are matched case-insensitively. Other files are listed in ``other_files`` rather than silently ignored.

    Any missing lookup tables required for ingestion are created: a seed gazetteer and empty reply tables. With no
    cached replies, logs fall back to their raw cell values and cross-border trips to a 50/50 split.
    """
    tables = Tables(spark, tables_dir)
    seed_cities = [
        (city, province) for province, cities in SEED_CITIES.items() for city in cities
    ]
    seed_rows = {
        "gazetteer": [(rank, *entry) for rank, entry in enumerate(seed_cities, 1)],
        "cleanup_replies": [],
        "route_replies": [],
        "ocr_responses": [],
    }
    for name, rows in seed_rows.items():
        spark.createDataFrame(rows, TABLES[name]).write.mode("ignore").parquet(
            tables.path(name)
        )
    unmatched_files = list_files(spark, landing_dir)
    upload_tables = {}
    for name, pattern in FILE_PATTERNS.items():
        uploads = with_file_bytes(
            to_upload_versions(unmatched_files.filter(key_matches(pattern))),
            landing_dir,
        )
        upload_tables[name], unmatched_files = overwrite_folder(
            uploads, tables.path(name)
        ), unmatched_files.filter(~key_matches(pattern))
    return upload_tables | {
        "other_files": overwrite_folder(
            unmatched_files.drop("path"), tables.path("other_files")
        )
    }
