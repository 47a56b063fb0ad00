"""Expressions for trip breakdowns, which map each jurisdiction to its percentage of the trip distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.json_text import (
    is_json,
    deduplicate_map_keys,
    parse_strict_json,
    parse_json_object,
)
from haulbook.functions.numbers import array_sum
from haulbook.functions.text import evaluate_once
from haulbook.schemas import BREAKDOWN

# Matches from the first "{" to the last "}" on the first line that contains both in that order.
_SINGLE_LINE_OBJECT_PATTERN = r"(?md)^[^{\n]*+(\{.*\})"


def crosses_border(origin: Column, destination: Column) -> Column:
    """Return whether a trip needs splitting because its jurisdictions differ or are both unknown."""
    return (origin != destination) | (origin == UNKNOWN)


def split_evenly(origin: Column, destination: Column) -> Column:
    """Return the 50/50 fallback for a missing model reply. Two unknown endpoints share a key and total only 50%."""
    jurisdictions = F.array_distinct(F.array(origin, destination))
    return F.map_from_arrays(
        jurisdictions, F.array_repeat(F.lit(50.0), F.size(jurisdictions))
    )


def breakdown_in_reply(reply: Column) -> Column:
    """Parse a breakdown from a single-line JSON object in a model reply, ignoring surrounding text.

    Returns null if there is no such object, or an empty map if any value is neither a number nor null.
    """

    def parse(text: Column) -> Column:
        percents = deduplicate_map_keys(parse_strict_json(text, BREAKDOWN))
        # A non-numeric value is tolerated if a later duplicate key overrides it with a number.
        deduped_json = F.to_json(deduplicate_map_keys(parse_json_object(text)))
        empty_map = F.create_map().cast(BREAKDOWN)
        return F.when(
            is_json(text),
            F.coalesce(percents, parse_strict_json(deduped_json, BREAKDOWN), empty_map),
        )

    return evaluate_once(F.regexp_extract(reply, _SINGLE_LINE_OBJECT_PATTERN, 1), parse)


def entry_count(breakdown: Column) -> Column:
    """Return the number of entries, or 0 for a null breakdown."""
    return F.when(breakdown.isNotNull(), F.size(breakdown)).otherwise(0)


def percent_sum(breakdown: Column) -> Column:
    """Return the sum of the non-null percentages, or 0 if there are none."""
    return array_sum(F.map_values(breakdown))
