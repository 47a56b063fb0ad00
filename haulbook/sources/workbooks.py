"""Read driver-log workbooks (.xlsx). Spark has no built-in reader, so each file's XML is parsed in a task.

Rows are run-length encoded: each run holds a ``row`` that repeats from ``first_row`` to ``last_row``. Consecutive
blank rows form one run, so an isolated cell far down the sheet adds no overhead until Spark explodes the runs.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from haulbook.domain import RAW_PREFIX
from haulbook.schemas import INT, DOUBLE, STRING, schema_of
from haulbook.sources.archives import decode_files
from haulbook.sources.xlsx import EMPTY_CELL, NonEmptyRow, read_first_sheet

_ROW_RUN_SCHEMA = schema_of(
    first_row=INT,
    last_row=INT,
    row=MapType(STRING, schema_of(text=STRING, number=DOUBLE)),
)


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Replace each upload's ``file_bytes`` with ``headers``, run-length encoded ``sheet_rows`` and ``read_error``.

    Only the first sheet in tab order is read. Row 1 is the header row; for duplicate headers, the leftmost is used.
    Subsequent rows, up to the last non-empty one, become maps from ``raw_<header>`` to cell. Date cells are formatted
    as ``yyyy-MM-dd``.
    """
    return decode_files(
        uploads, _decode_workbook, headers=STRING, sheet_rows=_ROW_RUN_SCHEMA
    )


def to_row_runs(rows: Column) -> Column:
    """Convert an array of rows to runs of length one."""
    return F.transform(
        rows,
        lambda row, i: F.struct(
            (i + 1).alias("first_row"), (i + 1).alias("last_row"), row.alias("row")
        ),
    )


def row_count(runs: Column) -> Column:
    return F.zeroifnull(F.try_element_at(runs, F.lit(-1))["last_row"])


def explode_row_runs(workbooks: DataFrame, runs_col: str, *keep_cols: str) -> DataFrame:
    """Explode ``runs_col`` into individual rows with ``keep_cols``, a 1-based ``row_no`` and the run's values."""
    # A non-outer explode makes Spark add a filter on the array, which would evaluate it two more times.
    runs = workbooks.select(*keep_cols, F.inline_outer(runs_col))
    value_cols = runs.drop(*keep_cols, "first_row", "last_row").columns
    return runs.select(
        *keep_cols,
        F.explode(F.sequence("first_row", "last_row")).alias("row_no"),
        *value_cols
    )


def explode_sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Explode decoded workbooks into one row per cell.

    Either ``text_value`` or ``number_value`` is set; both are null for an empty cell.
    """
    rows = explode_row_runs(workbooks, "sheet_rows", "upload_id")
    return rows.select(
        "upload_id", "row_no", F.explode("row").alias("column_name", "cell")
    ).select(
        "upload_id",
        "row_no",
        "column_name",
        F.when(F.col("cell.number").isNull(), F.col("cell.text")).alias("text_value"),
        F.col("cell.number").alias("number_value"),
    )


def _decode_workbook(content: bytes) -> tuple[list[str], Iterator[tuple]]:
    rows = read_first_sheet(content)
    first_row = dict(islice(rows, 1))
    column_numbers = {}
    for col_no, (header, _) in sorted(first_row.pop(1, {}).items()):
        column_numbers.setdefault(header, col_no)
    return list(column_numbers), _encode_row_runs(
        chain(first_row.items(), rows),
        {RAW_PREFIX + name: col_no for name, col_no in column_numbers.items()},
    )


def _encode_row_runs(
    rows: Iterable[NonEmptyRow], column_numbers: dict[str, int]
) -> Iterator[tuple]:
    prev_row_no = 0
    for sheet_row_no, cells in rows:
        row_no = sheet_row_no - 1
        if row_no > prev_row_no + 1:
            yield prev_row_no + 1, row_no - 1, [
                (name, EMPTY_CELL) for name in column_numbers
            ]
        yield row_no, row_no, [
            (name, cells.get(col_no, EMPTY_CELL))
            for name, col_no in column_numbers.items()
        ]
        prev_row_no = row_no
