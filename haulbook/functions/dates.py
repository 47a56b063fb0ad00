"""Expressions for parsing dates in driver logs and receipts and deriving reporting months and quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import UNDATED
from haulbook.functions.json_text import nested_literal
from haulbook.functions.text import evaluate_once

_MONTH_NAMES = "january february march april may june july august september october november december".split()

_PADDING = r"\p{IsWhite_Space}*+"
_TIME_OF_DAY = r"(?: \d\d?:\d\d(?::\d\d)?(?: [AP]M)?)?"
_YEAR = r"((?!0000)\d{4})"
_ABOVE_TWELVE = r"(1[3-9]|[2-9]\d)"

# Maps each supported date pattern to a replacement in year-month-day order. The first match takes precedence.
_NUMERIC_DATE_PATTERNS = {
    rf"{_YEAR}([-/])(\d\d?)\2(\d\d?)": "$1-$3-$4",
    rf"{_ABOVE_TWELVE}/(\d\d?)/{_YEAR}": "$3-$2-$1",
    rf"{_ABOVE_TWELVE}/(\d\d?)/(\d\d)": "20$3-$2-$1",
    rf"(\d\d?)/(\d\d?)/{_YEAR}": "$3-$1-$2",
    r"(\d\d?)/(\d\d?)/(\d\d)": "20$3-$1-$2",
}
_NAMED_MONTH_PATTERNS = {
    rf"([a-z]+) (\d\d?), {_YEAR}": "$3-$1-$2",
    rf"(\d\d?)-([a-z]+)-{_YEAR}": "$3-$2-$1",
}


def written_date(text: Column) -> Column:
    """Normalise a date in any supported format, with an optional time, to a ``yyyy-MM-dd`` string; null if invalid.

    Slash-separated dates are parsed month first unless the first number cannot be a month. Each value is parsed
    independently, so the result never depends on other rows.
    """
    numeric_date = _to_year_month_day(text, _NUMERIC_DATE_PATTERNS)
    named_month_date = evaluate_once(
        _to_year_month_day(text, _NAMED_MONTH_PATTERNS), _replace_month_name
    )
    return F.coalesce(numeric_date, named_month_date).try_cast("date").cast("string")


def _to_year_month_day(text: Column, patterns: dict[str, str]) -> Column:
    candidates = []
    for pattern, replacement in patterns.items():
        anchored_pattern = rf"(?i)\A{_PADDING}{pattern}{_TIME_OF_DAY}{_PADDING}\z"
        candidates.append(
            F.when(
                text.rlike(anchored_pattern),
                F.regexp_replace(text, anchored_pattern, replacement),
            )
        )
    return F.coalesce(*candidates)


def _replace_month_name(date_text: Column) -> Column:
    month_numbers = {
        spelling: number
        for number, name in enumerate(_MONTH_NAMES, 1)
        for spelling in (name, name[:3])
    }
    year, name, day = (
        F.split_part(date_text, F.lit("-"), F.lit(part)) for part in (1, 2, 3)
    )
    month = nested_literal(month_numbers, "map<string, int>")[F.lower(name)]
    return F.concat(year, F.lit("-"), month.cast("string"), F.lit("-"), day)


def iso_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null for any other format or an invalid date."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def to_year_month(timestamp: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy-MM``, regardless of the session time zone."""
    return F.substring(timestamp.cast("string"), 1, 7)


def hour_of(timestamp: Column) -> Column:
    """Format a wall-clock timestamp as ``yyyy-MM-dd HH``, regardless of the session time zone."""
    return F.substring(timestamp.cast("string"), 1, 13)


def quarter_of(day: Column) -> Column:
    """Return a date's quarter, e.g. ``2024-Q4``, or ``undated`` for null."""
    return F.coalesce(
        F.concat(F.substring(day.cast("string"), 1, 5), F.lit("Q"), F.quarter(day)),
        F.lit(UNDATED),
    )


def filing_deadline(day: Column) -> Column:
    """Return the tax filing deadline for a date's quarter: the last day of the month after the quarter ends."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 3))
