"""Reader and writer for CSV exports of driver logs."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.schemas import LOG_SHEET_ROWS, STRING, schema_of
from haulbook.sources.tables import require_columns

# Use RFC 4180 quoting without trimming, because notes contain commas, quotes, backslashes and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A multiline CSV file is not splittable and is read by a single task, so keep files small.
_ROWS_PER_FILE = 500_000


def write_exports(sheet_rows: DataFrame, path: str) -> None:
    """Write log rows to a new directory of CSV files readable by :func:`read_exports`."""
    options = {
        **_CSV_OPTIONS,
        "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    sheet_rows.write.options(**options).csv(path)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports as ``log_sheet_rows``, allowing extra columns and any column order. Empty cells are null.

    Missing columns are reported before any row is read. All files must have the same header; a mismatched header or
    a malformed row fails the read instead of loading values into the wrong columns.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    headers = reader.csv(path).columns
    require_columns(headers, LOG_SHEET_ROWS.names, path)
    column_types = {field.name: field.dataType for field in LOG_SHEET_ROWS}
    schema = schema_of(
        **{header: column_types.get(header.lower(), STRING) for header in headers}
    )
    return reader.schema(schema).csv(path).select(*LOG_SHEET_ROWS.names)
