"""Geocoding of free-text trip origins and destinations to a city and province."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.functions.json_text import nested_literal
from haulbook.functions.places import normalise_place, extract_province_code
from haulbook.functions.text import strip
from haulbook.operators.joins import join_lookup
from haulbook.settings import MAX_INLINE_TOWNS

_MAX_JOIN_KEY_LENGTH = 8

# In the worst case the regex nests one level per character, and both Python and Java limit recursion depth.
_MAX_INLINE_NAME_LENGTH = 100


class Gazetteer:
    """A lookup of known towns (``match_rank``, ``city``, ``jurisdiction``) for matching against free text.

    A place is resolved by the first rule that applies: a province code in the text; the town with the lowest
    ``match_rank`` whose name occurs in the text, ignoring case; otherwise the text itself in jurisdiction ``Unknown``.

    A gazetteer within the inline limit is compiled into a single regex, so geocoding needs no shuffle. A larger one,
    or one with a very long name, is joined to the distinct texts using name prefixes as the join key.
    """

    def __init__(self, towns: DataFrame):
        self._towns = towns.select(
            "match_rank", "city", "jurisdiction", F.lower("city").alias("name")
        )
        limit = MAX_INLINE_TOWNS.of(towns.sparkSession)
        town_rows = self._towns.head(limit + 1)
        can_inline = len(town_rows) <= limit and all(
            len(town.name) <= _MAX_INLINE_NAME_LENGTH for town in town_rows
        )
        self._inline = sorted(town_rows) if can_inline else None

    def locate_ends(
        self, df: DataFrame, origin_col: str, destination_col: str
    ) -> DataFrame:
        """Add ``origin_city``, ``origin_jurisdiction``, ``destination_city`` and ``destination_jurisdiction``."""
        texts = {
            "origin": normalise_place(F.col(origin_col)),
            "destination": normalise_place(F.col(destination_col)),
        }
        with_town = self._town_finder(df, list(texts.values()))
        text = F.col("_text")
        province_code = F.col("_code")
        town = F.col("_town")
        parsed_city = F.when(
            province_code.isNotNull(), strip(F.substring_index(text, ",", 1))
        )
        city = F.coalesce(parsed_city, town["city"], text)
        jurisdiction = F.coalesce(province_code, town["jurisdiction"], F.lit(UNKNOWN))
        for prefix, place_text in texts.items():
            parsed_df = df.withColumn("_text", place_text).withColumn(
                "_code", extract_province_code(text)
            )
            geocoded_df = with_town(parsed_df).withColumns(
                {f"{prefix}_city": city, f"{prefix}_jurisdiction": jurisdiction}
            )
            df = geocoded_df.drop("_text", "_code", "_town")
        return df

    def _town_finder(
        self, df: DataFrame, texts: list[Column]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds the ``_town`` matching ``_text``, which must be one of ``texts`` in ``df``."""
        if self._inline is None:
            matches = self._match_by_join(df, texts)
            return lambda parsed_df: join_lookup(parsed_df, matches, ["_text"])
        town = F.when(
            F.col("_code").isNull(), _match_inline(self._inline, F.lower("_text"))
        )
        return lambda parsed_df: parsed_df.withColumn("_town", town)

    def _match_by_join(self, df: DataFrame, texts: list[Column]) -> DataFrame:
        towns = self._towns.withColumn(
            "opening", F.substring("name", 1, _MAX_JOIN_KEY_LENGTH)
        )
        prefix_lengths = towns.agg(F.collect_set(F.length("opening"))).first()[0]
        text = F.lower("_text")
        ngrams = F.concat(
            *(
                F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
                for length in prefix_lengths
            )
        )
        return (
            df.select(F.explode(F.array(*texts)).alias("_text"))
            .distinct()
            .withColumn("opening", F.explode(F.array_distinct(ngrams)))
            .join(towns, "opening")
            .filter(text.contains(F.col("name")))
            .groupBy("_text")
            .agg(
                F.min_by(F.struct("city", "jurisdiction"), "match_rank").alias("_town")
            )
        )


def _match_inline(towns: list[Row], lower_text: Column) -> Column:
    """Return the best-ranked town named in the text.

    The regex finds only the longest name at each position, so each name maps to the best-ranked town among its prefixes.
    """
    index_by_name = {
        town.name: index for index, town in reversed(list(enumerate(towns)))
    }
    best_by_name = {
        name: min(
            index_by_name.get(name[:length], index) for length in range(len(name) + 1)
        )
        for name, index in index_by_name.items()
    }
    matches = F.regexp_extract_all(
        lower_text, F.lit(f"(?=({_build_trie_regex(sorted(index_by_name))}))")
    )
    best_index = F.array_min(
        F.transform(
            matches, lambda name: nested_literal(best_by_name, "map<string, int>")[name]
        )
    )
    places = [{"city": town.city, "jurisdiction": town.jurisdiction} for town in towns]
    return F.get(
        nested_literal(places, "array<struct<city: string, jurisdiction: string>>"),
        best_index,
    )


def _build_trie_regex(sorted_words: list[str]) -> str:
    """Build a longest-match regex for the words, nested as a trie so that common prefixes are matched only once."""
    branches = [
        (char if char.isalnum() else f"\\x{{{ord(char):x}}}")
        + _build_trie_regex([word[1:] for word in words])
        for char, words in groupby(filter(None, sorted_words), key=lambda word: word[0])
    ]
    if "" in sorted_words:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
