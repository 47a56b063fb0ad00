"""Expressions for parsing driver-log rows from a worksheet or from a model's cleaned version of it.

A row is a map from column name to cell, because headers vary by depot. A cell is a struct of ``text``
(its string value; null when empty) and ``number`` (set only when it was stored as a number).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.json_text import (
    JSON_STRING_PATTERN,
    is_json,
    json_number,
    deduplicate_map_keys,
    parse_strict_json,
    parse_json_object,
)
from haulbook.functions.numbers import cell_number
from haulbook.functions.text import empty_to_null, evaluate_once

# Maps each numeric trip column to its source sheet column. Exports use lower-case column names.
NUMBER_COLUMNS = {
    "distance_km": "raw_Distance_km",
    "start_odometer": "raw_Odometer_Start",
    "end_odometer": "raw_Odometer_End",
}
EXPORTED_NUMBER_COLUMNS = {
    name: column.lower() for name, column in NUMBER_COLUMNS.items()
}

# Matches from the first "[" to the last "]", across lines.
_JSON_ARRAY_PATTERN = r"(?s)\A[^\[]*+(\[.*\])"


def extract_json_array(reply: Column) -> Column:
    """Extract the JSON array string from a model reply, ignoring surrounding text; null if missing or invalid."""
    return evaluate_once(
        F.regexp_extract(reply, _JSON_ARRAY_PATTERN, 1),
        lambda text: F.when(is_json(text), text),
    )


def rows_in_list(json_array: Column) -> Column:
    """Parse a valid JSON array into rows. Non-object elements become null rows."""
    objects = F.coalesce(
        parse_strict_json(json_array, "array<map<string, variant>>"),
        _parse_object_elements(json_array),
    )
    return F.transform(objects, _object_to_row)


def rows_in_reply(reply: Column) -> Column:
    """Parse the rows in a model reply; null if it contains no valid JSON array."""
    return evaluate_once(extract_json_array(reply), rows_in_list)


def _parse_object_elements(text: Column) -> Column:
    """Parse array elements individually. Strings are masked to distinguish objects from strings containing JSON."""
    masked_elements = parse_strict_json(
        F.regexp_replace(text, JSON_STRING_PATTERN, '""'), "array<string>"
    )
    return F.zip_with(
        masked_elements,
        parse_strict_json(text, "array<string>"),
        lambda masked, element: F.when(
            masked.startswith("{"), parse_json_object(element)
        ),
    )


def _object_to_row(parsed_object: Column) -> Column:
    def to_cell(_: Column, value: Column) -> Column:
        return F.struct(
            value.try_cast("string").alias("text"), json_number(value).alias("number")
        )

    return deduplicate_map_keys(F.transform_values(parsed_object, to_cell))


def parse_number_cell(row: Column, column: str) -> Column:
    """Parse a numeric cell. Returns 0 if it is missing or empty, and null if it is invalid or the row is null."""
    return F.when(
        row.isNotNull(),
        F.coalesce(row[column]["number"], cell_number(row[column]["text"])),
    )


def parse_row_numbers(row: Column) -> Column:
    """Parse a row's distance and both odometer readings into a struct using :func:`parse_number_cell`."""
    return F.struct(
        *(
            parse_number_cell(row, column).alias(name)
            for name, column in NUMBER_COLUMNS.items()
        )
    )


def has_invalid_number(numbers: Column) -> Column:
    """Return whether any field from :func:`parse_row_numbers` failed to parse."""
    distance, start, end = (numbers[name] for name in NUMBER_COLUMNS)
    return distance.isNull() | start.isNull() | end.isNull()


def get_place_cell(row: Column, column: str, fallback_column: str) -> Column:
    """Return a row's origin or destination. If empty, try ``fallback_column``, as models sometimes rename columns."""
    fallback = F.when(row[fallback_column].isNull(), UNKNOWN).otherwise(
        F.coalesce(row[fallback_column]["text"], F.lit("None"))
    )
    return F.when(
        row.isNotNull(), F.coalesce(empty_to_null(row[column]["text"]), fallback)
    )
