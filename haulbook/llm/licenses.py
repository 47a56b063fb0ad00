"""License notice detection using ordered signature rules.

Each text is tokenized into lower-cased words. A rule's regex runs only if the text contains one of its keywords. This
prefilter is vectorized over a whole chunk, so most texts skip regex matching entirely. Overlapping detections are
resolved by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulbook.llm.arrays import find_run_bounds
from haulbook.llm.batches import annotate, broadcast_model
from haulbook.llm.license_rules import RULES, TOP_PRIORITY, Rule
from haulbook.llm.words import ALPHANUMERIC, Words

_ANNOTATION_SCHEMA = (
    "n_words long, licenses array<string>, score double, "
    "detections array<struct<label: string, first_word: long, end_word: long, pinned: boolean, suppressed: boolean>>"
)


class _Match(NamedTuple):
    first_word: int
    end_word: int
    order: int
    rule: Rule


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's full text and add ``n_words``, ``licenses``, ``score`` and ``detections``, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. ``detections`` lists every match
    in text order, as a half-open range of zero-based word indices. A match is ``suppressed`` if it is contained in a
    longer match of equal or higher priority, or overlaps an unsuppressed match of higher priority. Ties go to the
    earlier rule. ``licenses`` holds the sorted, distinct labels of the unsuppressed or pinned matches, and ``score``
    is the highest priority among them, scaled to at most 1.

    Null and empty texts have no words, no detections and score 0. Duplicate rows get identical results, and empty
    input gives an empty result.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, _Scanner(rules))
    return annotate(
        docs, lambda texts: broadcast_scanner.value.scan(texts), _ANNOTATION_SCHEMA
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        self._gated: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword].append(rule_id)

    @cached_property
    def _keyword_hashes(self) -> pd.Index:
        return pd.Index(Words.split(pa.array(list(self._gated), pa.string())).hashes)

    @cached_property
    def _expressions(self) -> list[re.Pattern]:
        return [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in self._rules
        ]

    def scan(self, texts: pa.Array) -> list:
        words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
        keyword_ids = self._keyword_hashes.get_indexer(words.hashes)
        hits = np.flatnonzero(keyword_ids >= 0)
        starts, ends = find_run_bounds(words.owners[hits])
        candidate_rows = words.owners[hits[starts]]
        normalised_texts = words.phrases(
            words.bounds[candidate_rows], words.bounds[candidate_rows + 1]
        )
        keyword_rules = list(self._gated.values())

        licenses = [[]] * len(texts)
        scores = np.zeros(len(texts))
        detections = [[]] * len(texts)
        for row, text, start, end in zip(
            candidate_rows, normalised_texts, starts, ends
        ):
            rule_ids = {
                rule_id
                for i in np.unique(keyword_ids[hits[start:end]])
                for rule_id in keyword_rules[i]
            }
            matches = sorted(self._matches(b" %b " % text, rule_ids))
            unsuppressed = _resolve_overlaps(matches)
            reported_rules = [
                match.rule
                for match in matches
                if match in unsuppressed or match.rule.pinned
            ]
            licenses[row] = sorted({rule.label for rule in reported_rules})
            scores[row] = (
                max((rule.priority for rule in reported_rules), default=0)
                / TOP_PRIORITY
            )
            detections[row] = [
                _build_detection(match, match not in unsuppressed) for match in matches
            ]
        return [words.counts, licenses, scores, detections]

    def _matches(self, text: bytes, rule_ids: Iterable[int]) -> Iterator[_Match]:
        for rule_id in rule_ids:
            word_index = prev_offset = 0
            for match in self._expressions[rule_id].finditer(text):
                word_index += text.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                yield _Match(
                    word_index,
                    word_index + match[0].count(b" "),
                    rule_id,
                    self._rules[rule_id],
                )


def _resolve_overlaps(matches: Iterable[_Match]) -> set[_Match]:
    """Return the unsuppressed matches, resolving overlaps by priority, then length, then rule order."""
    matches_by_word: dict[int, list[_Match]] = defaultdict(list)
    unsuppressed = set()
    for match in sorted(
        matches, key=lambda m: (-m.rule.priority, m.first_word - m.end_word, m.order)
    ):
        span = range(match.first_word, match.end_word)
        if not any(
            other.rule.priority > match.rule.priority
            or (other.first_word <= span[0] and span[-1] < other.end_word)
            for word_index in span
            for other in matches_by_word[word_index]
        ):
            unsuppressed.add(match)
            for word_index in span:
                matches_by_word[word_index].append(match)
    return unsuppressed


def _build_detection(match: _Match, suppressed: bool) -> dict:
    span = {"first_word": match.first_word, "end_word": match.end_word}
    return {
        "label": match.rule.label,
        **span,
        "pinned": match.rule.pinned,
        "suppressed": suppressed,
    }
