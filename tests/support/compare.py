import math

import duckdb

from haulbook.schemas import TABLES


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if table_name in sql:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def rows_of(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_same_rows(df, expected):
    """Assert that rows match on the columns of `df`, in any order. Doubles have a tolerance for summation order."""
    actual_rows, expected_rows = (
        _sort_rows(rows, df.columns) for rows in (rows_of(df), expected)
    )
    mismatches = [
        (got, want)
        for got, want in zip(actual_rows, expected_rows)
        if not all(map(_values_match, got, want))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ in {df.columns}; first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows, columns):
    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row[name] for name in columns) for row in rows), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-6)
    return type(actual) is type(expected) and actual == expected
