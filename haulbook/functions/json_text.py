"""Strict parsing of JSON strings from external services."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from haulbook.functions.text import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
JSON_STRING_PATTERN = f'"{_STRING_CONTENT}"'

# Matches from the end of the previous match through the opening quote of the next string value, skipping keys.
_STRING_VALUE_PREFIX_PATTERN = rf'\G((?:[^"]++|{JSON_STRING_PATTERN}\s*+:)*+")'


def parse_strict_json(text: Column, schema: str | MapType) -> Column:
    """Call ``from_json`` with Spark's non-standard JSON extensions disabled."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. Never null.

    Spark stops parsing after the first value, so it would accept ``{...} or {...}`` as an object. To detect trailing
    content, the text is wrapped in an array that ends with its own hash, a sentinel the text cannot itself contain.
    """
    digest = F.xxhash64(text).cast("string")
    elements = parse_strict_json(
        F.concat(F.lit("["), text, F.lit(","), digest, F.lit("]")), "array<string>"
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(digest))


def parse_array_field(text: Column, key: str, element_type: str) -> Column:
    """Parse the array under ``key`` in a JSON object; null if there is none or the text is not entirely valid JSON.

    The fast path validates and parses in one pass, using a hash sentinel as in :func:`is_json`. Spark discards the
    whole array if any element has the wrong type, so the fallback parses elements individually to preserve the values
    and positions of the rest.
    """
    digest = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"digest":'), digest.cast("string"), F.lit("}]")
    )

    def extract_if_valid(parts: Column) -> Column:
        return F.when(
            F.slice(parts["digest"], 2, 2) == F.array(digest), F.get(parts, 0)[key]
        )

    fast_path = evaluate_once(
        parse_strict_json(
            wrapped_json, f"array<struct<{key}: array<{element_type}>, digest: long>>"
        ),
        extract_if_valid,
    )
    parsed_array = parse_strict_json(text, f"{key} array<{element_type}>")[key]
    raw_elements = parse_strict_json(text, f"{key} array<string>")[key]
    parsed_elements = F.transform(
        raw_elements, lambda element: parse_strict_json(element, element_type)
    )
    return F.coalesce(
        fast_path, F.when(is_json(text), F.coalesce(parsed_array, parsed_elements))
    )


def parse_json_object(text: Column) -> Column:
    """Parse a valid JSON object into a map of variants, preserving duplicate top-level keys.

    Spark cannot parse a variant that contains duplicate keys. In that case, nested values are kept as JSON text,
    and strings are temporarily prefixed so that numeric strings are not parsed as numbers.
    """

    def parse_value(_: Column, value: Column) -> Column:
        nested_json = F.regexp_replace(
            value, f'{_STRING_VALUE_PREFIX_PATTERN}s({_STRING_CONTENT}")', "$1$2"
        )
        string_value = F.when(value.startswith("s"), F.substr(value, F.lit(2))).when(
            value.rlike(r"\A[\[{]"), nested_json
        )
        return F.coalesce(string_value.cast("variant"), F.try_parse_json(value))

    prefixed_json = F.regexp_replace(
        text, f'{_STRING_VALUE_PREFIX_PATTERN}({_STRING_CONTENT}")', "$1s$2"
    )
    fallback = F.transform_values(
        parse_strict_json(prefixed_json, "map<string, string>"), parse_value
    )
    return F.coalesce(parse_strict_json(text, "map<string, variant>"), fallback)


def json_number(value: Column) -> Column:
    """Cast a numeric JSON variant to double. Strings and booleans return null even when they could be cast."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def deduplicate_map_keys(parsed_object: Column) -> Column:
    """Deduplicate the keys of a map parsed from JSON, keeping the last value for each key."""

    def deduplicate(entries: Column) -> Column:
        reversed_entries = F.reverse(F.map_entries(entries))
        keys = F.array_distinct(F.map_keys(entries))
        last_entries = F.transform(
            keys,
            lambda key: F.filter(reversed_entries, lambda entry: entry["key"] == key)[
                0
            ],
        )
        return F.when(F.size(keys) == F.size(entries), entries).otherwise(
            F.map_from_entries(last_entries)
        )

    return evaluate_once(parsed_object, deduplicate)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
