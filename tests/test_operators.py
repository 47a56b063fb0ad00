"""Test the generic operators against brute-force results on both the small-input and large-input code paths."""

import random
from fractions import Fraction
from itertools import combinations, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from haulbook import settings
from haulbook.operators.components import connected_components, group_by_shared_links
from haulbook.operators.joins import join_lookup, latest_per_key
from haulbook.operators.median import exact_medians
from haulbook.operators.model_calls import Model, call_model
from haulbook.operators.ordered import (
    SLICE,
    order_within_keys,
    previous_non_null,
    sum_preceding,
    sum_over_key,
)
from haulbook.operators.set_similarity import find_similar_sets
from haulbook.operators.shortest_paths import shortest_paths
from haulbook.operators.spelling import match_within_edits, one_edit_patterns
from tests.support.plain_audits import components, is_within_edit_distance
from tests.support.sessions import configured, get_final_plan

WORDS = [
    "".join(letters)
    for length in range(6)
    for letters in product("a🚚:", repeat=length)
]


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("tiny_limits")


def test_running_aggregates_match_sequential_scan_per_key(spark, either_path):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    days = [None, "", "é", "z", "𝟐", "\uffff"]
    rows = [
        (rng.choice(keys), rng.choice(days), i, rng.choice([None] * 12 + [1, -4]))
        for i in range(600)
    ]
    expected = {}
    for key in set(keys):
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1:]),
        )
        preceding = []
        for _, _, i, value in key_rows:
            expected[i] = (
                preceding[-1] if preceding else None,
                sum(preceding),
                sum(row[3] or 0 for row in key_rows),
            )
            preceding += [value] if value else []

    value = F.col("value")
    ordered = order_within_keys(
        spark.createDataFrame(rows, "key string, day string, at int, value int"),
        ["key"],
        ["day", "at"],
    )
    result = ordered.with_running(
        last=previous_non_null(value), before=sum_preceding(value)
    ).with_running(whole=sum_over_key(value))
    assert {
        row.at: (row.last, row.before, row.whole) for row in result.rows.collect()
    } == expected


def test_only_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key"),
        "id",
    )
    with configured(spark, {settings.MIN_SLICE_ROWS.key: 10_000}):
        slices = (
            order_within_keys(df, ["key"], ["id"])
            .sliced.groupBy("key", SLICE)
            .count()
            .collect()
        )
    assert max(row["count"] for row in slices) < 20_000
    assert {row.key for row in slices if row[SLICE]} == {-1}


def test_medians_are_exact_with_ties_and_even_counts(spark, either_path):
    rng = random.Random(2)
    groups = {
        size: [float(rng.choice([7, rng.randrange(-50, 50)])) for _ in range(size)]
        for size in (1, 2, 3, 4, 400, 401)
    }
    groups[0] = [float(value) for value in range(300)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    ).collect()
    assert {row.key: row[1:] for row in result} == {
        key: (median(values), len(values)) for key, values in groups.items()
    }


def test_lookup_matches_null_keys(spark):
    facts = spark.createDataFrame(
        [(None, 1), ("a", 2), ("", 3), (None, 4)], "key string, at int"
    )
    latest_df = latest_per_key(facts, ["key"], ["at"]).withColumnRenamed("at", "newest")
    assert {
        row.at: row.newest for row in join_lookup(facts, latest_df, ["key"]).collect()
    } == {1: 4, 2: 2, 3: 3, 4: 4}


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    facts = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    counts = facts.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(join_lookup(facts, counts, ["key"]))
        assert "skew=true" not in get_final_plan(facts.join(counts, "key", "left"))


def test_connected_components_handles_long_chain_star_and_self_loop(spark, either_path):
    nodes = [f"n{number}" for number in random.Random(3).sample(range(900), 900)]
    edges = [
        *zip(nodes[:600], nodes[1:600]),
        *((nodes[600], leaf) for leaf in nodes[601:850]),
        ("x", "x"),
    ]
    edges += [*zip(nodes[850::2], nodes[851::2])] * 2
    result = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(result) == sorted(
        (node, min(group)) for node, group in components([*nodes, "x"], edges).items()
    )


def test_nodes_without_shared_links_are_not_grouped(spark):
    memberships = spark.createDataFrame(
        [(5, "p"), (3, "p"), (3, "q"), (9, "q"), (1, "r"), (1, "r")],
        "node long, link string",
    )
    assert sorted(group_by_shared_links(memberships).collect()) == [
        (3, 3),
        (5, 3),
        (9, 3),
    ]


def test_shortest_paths_finds_multi_hop_paths_and_omits_unreachable_pairs(
    spark, either_path
):
    edges = spark.createDataFrame(
        [(1, 2, 1.0), (2, 3, 1.5), (1, 3, 9.0), (3, 4, 1.0), (7, 8, 4.0)],
        "a long, b long, length double",
    )
    expected = [
        (1, 2, 1.0),
        (1, 3, 2.5),
        (1, 4, 3.5),
        (2, 3, 1.5),
        (2, 4, 2.5),
        (3, 4, 1.0),
        (7, 8, 4.0),
    ]
    assert sorted(shortest_paths(edges).collect()) == expected


@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, edits):
    words = spark.createDataFrame([(word,) for word in WORDS], "word string")
    matches = (
        match_within_edits(words, "word", words.toDF("target"), "target", edits)
        .select("word", "target")
        .collect()
    )
    assert sorted(matches) == sorted(
        pair for pair in product(WORDS, WORDS) if is_within_edit_distance(*pair, edits)
    )


def test_words_share_a_pattern_iff_within_one_edit(spark):
    words = spark.createDataFrame([(word,) for word in WORDS], "word string")
    grouped = one_edit_patterns(
        words.withColumn("id", F.col("word")), "id", "word"
    ).groupBy("id")
    patterns = {
        word: set(word_patterns)
        for word, word_patterns in grouped.agg(F.collect_list("pattern")).collect()
    }
    assert all(
        bool(patterns[left] & patterns[right])
        == is_within_edit_distance(left, right, 1)
        for left, right in combinations(WORDS, 2)
    )


def test_very_long_words_match_on_single_edit_at_any_position(spark):
    word = "é-" * 25_000
    variants = [word, word[:-1], word[:30_000] + "x" + word[30_000:], "xx" + word]
    words = spark.createDataFrame(list(enumerate(variants)), "node int, word string")
    groups = group_by_shared_links(
        one_edit_patterns(words, "node", "word").toDF("node", "link")
    )
    assert sorted(groups.collect()) == [(0, 0), (1, 0), (2, 0)]


def test_overlapping_sets_below_similarity_threshold_are_not_paired(spark):
    members = spark.range(30_000).select(
        F.col("id").alias("set_id"), F.explode(F.expr("sequence(1, 12)")).alias("at")
    )
    item = F.when(F.col("at") <= 8, -F.col("at")).otherwise(
        F.col("set_id") * 20 + F.col("at")
    )
    assert (
        find_similar_sets(members.withColumn("item", item), Fraction(3, 5), 5).collect()
        == []
    )


def test_similar_sets_finds_every_pair_among_small_and_large_sets(spark, either_path):
    rng, sets = random.Random(4), {}
    for group, size in enumerate([4, 5, 6, 9, 20, 58, 64, 100, 130]):
        for variant in range(7):
            sampled_items = rng.sample(
                range(size), size if variant < 2 else rng.randint(size // 2, size)
            )
            sets[f"{group}-{variant}"] = {
                -1,
                *(group // 2 * 1000 + item for item in sampled_items),
            }
    sets |= {"part": set(range(9000, 9060)), "whole": set(range(9000, 9100))}
    members = spark.createDataFrame(
        [(name, item) for name, items in sets.items() for item in items] * 2,
        "set_id string, item long",
    )

    pairs = combinations(
        sorted(name for name, items in sets.items() if len(items) >= 5), 2
    )
    jaccard_scores = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert sorted(find_similar_sets(members, Fraction(3, 5), 5).collect()) == [
        pair for pair in jaccard_scores if pair[2] >= 0.6
    ]


def test_call_model_retries_isolates_failures_and_avoids_recomputation(spark, tmp_path):
    def handle_request(request):
        with open(tmp_path / str(request["id"]), "a") as call_log:
            call_log.write("x")
            if request["id"] == 1 or (request["id"] == 2 and call_log.tell() == 1):
                raise TimeoutError("busy")
        return None if request["id"] == 3 else f"reply {request['id']}"

    replies = call_model(
        spark.range(4), Model(handle_request, attempts=2, pause_seconds=0), ["id"]
    )
    for _ in range(2):
        assert sorted(replies.collect()) == [
            (0, "reply 0", None),
            (1, None, "TimeoutError: busy"),
            (2, "reply 2", None),
            (3, None, "TypeError: expected text, got NoneType"),
        ]
    assert {file.name: file.stat().st_size for file in tmp_path.iterdir()} == {
        "0": 1,
        "1": 2,
        "2": 2,
        "3": 2,
    }
