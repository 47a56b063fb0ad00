"""Expressions for parsing OCR responses: arrays of blocks in which each query references its answers by id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import OCR_ANSWER_COLUMNS
from haulbook.functions.json_text import parse_array_field
from haulbook.functions.text import evaluate_once

_BLOCK_SCHEMA = (
    "struct<BlockType: string, Id: string, Text: string, Confidence: double, Query: struct<Alias: string>, "
    "Relationships: array<struct<Type: string, Ids: array<string>>>>"
)


def extract_ocr_answers(response: Column) -> Column:
    """Return a struct with the answer block (``Text``, ``Confidence``) for each of the five queries, keyed by alias.

    Returns null unless the response is a JSON object with a ``Blocks`` array. Block ids are scoped to a single
    response, so they are resolved within the row without a shuffle.
    """

    def resolve_answers(blocks: Column) -> Column:
        return F.when(
            blocks.isNotNull(),
            F.struct(
                *(
                    _find_answer_block(blocks, alias).alias(alias)
                    for alias in OCR_ANSWER_COLUMNS
                )
            ),
        )

    return evaluate_once(
        parse_array_field(response, "Blocks", _BLOCK_SCHEMA), resolve_answers
    )


def _find_answer_block(blocks: Column, alias: str) -> Column:
    """Find the last query with ``alias``, take its last resolvable answer id and return the last block with that id."""
    query_blocks = F.filter(
        blocks,
        lambda block: (block["BlockType"] == "QUERY")
        & (block["Query"]["Alias"] == alias),
    )
    last_query = _last_element(query_blocks)
    answer_links = F.filter(
        last_query["Relationships"],
        lambda link: (link["Type"] == "ANSWER") & link["Ids"].isNotNull(),
    )
    answer_blocks = F.transform(
        F.flatten(answer_links["Ids"]),
        lambda answer_id: F.filter(blocks, lambda block: block["Id"] == answer_id),
    )
    return _last_element(F.flatten(answer_blocks))


def _last_element(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))
