import re
from random import Random
from re import _constants as opcodes
from re import _parser as regex_parser

from haulbook.llm import queries
from haulbook.llm.license_rules import RULES, Rule
from haulbook.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "the GNU Lesser General Public License, version 3": "lgpl-3",
    "GNU Affero General Public License as published by\n * the Free Software Foundation, either version 3": "agpl-3",
    "under the GNU General Public License.": "gpl",
    "Dual licensed: GPLv2 or BSD-3-Clause. All rights reserved.": "all-rights-reserved,bsd-3-clause,gpl-2",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "Copyright (c) 2021. Released under the MIT License.": "copyright,mit",
    "Er kam mit dem Apache-Hubschrauber; submit license plates.": "",
}
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    text = ""
    for opcode, value in parsed_pattern:
        match opcode:
            case opcodes.LITERAL:
                text += chr(value)
            case opcodes.NOT_LITERAL:
                text += "x"
            case opcodes.RANGE:
                text += chr(rng.randint(*value))
            case opcodes.IN:
                text += generate_matching_text([rng.choice(value)], rng)
            case opcodes.BRANCH:
                text += generate_matching_text(rng.choice(value[1]), rng)
            case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT:
                text += generate_matching_text(value[2], rng) * rng.randint(value[0], 1)
    return text


def test_every_rule_is_matchable_and_matches_contain_a_keyword():
    rng = Random(0)
    for rule in RULES:
        for example in {
            generate_matching_text(regex_parser.parse(rule.pattern), rng)
            for _ in range(40)
        }:
            assert re.fullmatch(
                rule.pattern.encode(), example.encode()
            ) and example == " ".join(example.split())
            assert set(rule.keywords) & set(example.split()), (rule.label, example)


def test_assigns_most_specific_labels_to_notices(spark):
    rows = scan_licenses(make_documents_df(spark, list(NOTICES))).collect()
    assert {row.text: ",".join(row.licenses) for row in rows} == NOTICES


def test_overlaps_are_resolved_by_priority_then_containment_then_order(spark):
    rule_specs = {
        "high": ("c d", 90),
        "crossed": ("d e f", 50),
        "freed": ("f g", 40),
        "inside": ("g", 40),
    }
    rule_specs |= {"twin": ("f g", 40), "peer": ("g h", 40)}
    rules = [
        Rule(label, (pattern[0],), pattern, priority)
        for label, (pattern, priority) in rule_specs.items()
    ]
    row = scan_licenses(
        make_documents_df(spark, ["a b C, d e f g h"]),
        [*rules, Rule("ungated", ("z",), "a b", 99)],
    ).first()
    assert (row.licenses, row.score) == (["freed", "high", "peer"], 0.9)
    assert [
        tuple(detection[:3]) for detection in row.detections if detection.suppressed
    ] == [
        ("crossed", 3, 6),
        ("twin", 5, 7),
        ("inside", 6, 7),
    ]


def test_query_base_columns_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "cc by nc cc by nc_cc by ncé",
        "x " * 50_000 + "Apache License, Version 2.0",
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts,
        sorted(queries.document_licenses(spark, str(tmp_path)).collect()),
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for size in (3, 4)
            for start in range(len(words) - size + 1)
        )
        matches = {
            start: BASE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in BASE_PHRASES
        }
        expected_stats = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert tuple(row[1:6]) == (
            *expected_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_edge_case_rows_are_preserved_with_no_detections(awkward):
    rows = (
        scan_licenses(awkward)
        .select("licenses", "score", "detections", "hits")
        .collect()
    )
    assert rows == [([], 0.0, [], "mine")] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_empty_result(nothing):
    assert scan_licenses(nothing).collect() == []
