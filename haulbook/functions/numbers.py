"""Number parsers for spreadsheet cells and receipt text, ordered from strictest to most lenient."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import GALLONS_PER_LITER
from haulbook.functions.text import evaluate_once, strip

_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_VOLUME_NUMBER = r"[0-9]++(?:\.[0-9]++)?|\.[0-9]++"


def plain_decimal(text: Column) -> Column:
    """Parse trimmed text as a plain decimal with an optional sign; null for anything else."""
    return F.regexp_substr(strip(text), F.lit(_PLAIN_DECIMAL)).try_cast("double")


def cell_number(text: Column) -> Column:
    """Parse a numeric log cell. Returns 0 if it is empty, and null if it is not a plain decimal."""
    return F.when(text != "", plain_decimal(text)).otherwise(0.0)


def first_number(text: Column) -> Column:
    """Extract the first decimal number in any Unicode script, or 0 if none. Signs and commas are not parsed."""
    digits = F.regexp_substr(text, F.lit(r"\p{Nd}+(?:\.\p{Nd}+)?"))
    ascii_digits = F.translate(digits, *_build_unicode_digit_mapping())
    return F.coalesce(
        digits.try_cast("double"), ascii_digits.try_cast("double"), F.lit(0.0)
    )


@cache
def _build_unicode_digit_mapping() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def normalise_commas(text: Column) -> Column:
    """Remove commas used as thousands separators and replace the remaining commas with decimal points."""
    return F.replace(
        F.regexp_replace(text, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", ""),
        F.lit(","),
        F.lit("."),
    )


def written_number(text: Column) -> Column:
    """Extract the first number after normalising commas: ``1,204 km`` is 1204 and ``~88,5`` is 88.5. Null if none."""
    return F.regexp_substr(
        normalise_commas(text), F.lit(r"-?[0-9]+(?:\.[0-9]+)?")
    ).try_cast("double")


def volume_with_unit(text: Column) -> Column:
    """Parse a receipt's volume into ``struct<unit, liters>``.

    The first number with a unit takes precedence over earlier unitless ones, such as a pump number. ``unit`` is
    ``gallon``, ``liter``, ``assumed`` (unitless, treated as litres) or ``unreadable`` (``liters`` is null).
    """
    matches = F.regexp_extract_all(
        normalise_commas(text), F.lit(f"(?i)(?:{_VOLUME_NUMBER})(?: *+(?:gal|l))?"), 0
    )

    def select_best_match(candidates: Column) -> Column:
        return F.coalesce(
            F.get(F.filter(candidates, lambda candidate: candidate.rlike("[lL]")), 0),
            F.get(candidates, 0),
        )

    def parse_volume(volume_text: Column) -> Column:
        amount = F.regexp_extract(volume_text, _VOLUME_NUMBER, 0).try_cast("double")
        is_gallons = volume_text.rlike("[gG]")
        unit = (
            F.when(volume_text.isNull(), "unreadable")
            .when(is_gallons, "gallon")
            .when(volume_text.rlike("[lL]"), "liter")
            .otherwise("assumed")
        )
        liters = F.when(is_gallons, amount / GALLONS_PER_LITER).otherwise(amount)
        return F.struct(unit.alias("unit"), liters.alias("liters"))

    return evaluate_once(evaluate_once(matches, select_best_match), parse_volume)


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array's non-null elements, or 0 if there are none."""
    return F.coalesce(
        F.aggregate(F.array_compact(numbers), F.lit(0.0), lambda acc, x: acc + x),
        F.lit(0.0),
    )
