"""Small text helpers shared by the parsers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Manually entered cells can contain tabs and no-break spaces.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def extract_words(text: Column) -> Column:
    """Tokenise text into an ordered array of words made of Unicode letters, digits and underscores."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]+"), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]
