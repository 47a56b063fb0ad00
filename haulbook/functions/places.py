"""Column functions that extract cities and provinces from log locations and receipt addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import LOG_PROVINCE_CODES, PROVINCE_NAMES, PROVINCES, UNKNOWN
from haulbook.functions.text import empty_to_null, evaluate_once, strip, extract_words


def is_province(jurisdiction: Column) -> Column:
    """Return whether the value exactly matches one of the ten province codes. Never null."""
    return F.coalesce(jurisdiction.isin(PROVINCES), F.lit(False))


def normalise_place(cell: Column) -> Column:
    """Trim a log's origin or destination, defaulting to ``Unknown`` if the cell is null or empty."""
    return strip(F.coalesce(empty_to_null(cell), F.lit(UNKNOWN)))


def extract_province_code(place: Column) -> Column:
    """Return the province code in a place such as ``Barrie, ON``, or null. Matches whole words, ignoring case."""
    return F.get(
        F.array_intersect(F.lit(LOG_PROVINCE_CODES), extract_words(F.upper(place))), 0
    )


def extract_station_province(address: Column) -> Column:
    """Return an address's province code, preferring a full name over the leftmost code; null if neither is found."""

    def find_province(upper_address: Column) -> Column:
        name_matches = (
            F.when(upper_address.contains(name), code)
            for name, code in PROVINCE_NAMES.items()
        )
        return F.coalesce(
            *name_matches,
            F.get(F.array_intersect(extract_words(upper_address), F.lit(PROVINCES)), 0),
        )

    return evaluate_once(F.upper(address), find_province)


def station_city(address: Column, province: Column) -> Column:
    """Return the capitalised last word of an address as its city, ignoring digits and a trailing province."""
    without_digits = F.regexp_replace(F.upper(address), r"\p{Nd}+", "")
    normalised = F.trim(F.regexp_replace(without_digits, r"(?U)[-,\s]+", " "))
    one_word_names = [name for name in PROVINCE_NAMES if " " not in name]
    province_pattern = rf" (?:{'|'.join(one_word_names + PROVINCES)})\z"
    without_province = F.when(
        province.isNotNull(), F.regexp_replace(normalised, province_pattern, "")
    ).otherwise(normalised)
    return F.nullif(F.initcap(F.substring_index(without_province, " ", -1)), F.lit(""))
