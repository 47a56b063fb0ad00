import random
import re

import pytest

from haulbook.llm import queries
from haulbook.llm.decontamination import (
    MAX_INDEX_SHINGLES,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import make_documents_df, sort_rows, generate_text
from tests.support.sessions import configured, get_final_plan


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingles(text, width):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def reference_contamination(texts, items):
    for item_id, item in enumerate(items):
        width = min(len(item.split()), 5)
        item_shingles = shingles(item, width)
        for doc_id, text in enumerate(texts):
            if 5 * (
                num_shared := len(item_shingles & shingles(text, width))
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, num_shared, len(item_shingles), num_shared / len(
                    item_shingles
                )


@pytest.mark.parametrize("block_shingles", [10**6, 300])
def test_matches_brute_force_near_threshold_with_single_or_multiple_blocks(
    spark, block_shingles
):
    rng = random.Random(3)
    items = [
        generate_text(size, size) for size in (2, 5, 6, 9, 14, 20, 21, 36, 37, 54, 300)
    ] + ["ho " * 12]
    texts = []
    for words in map(str.split, items * 12):
        start = rng.randint(0, len(words) // 4)
        split_index = rng.randint(0, len(words))
        fragments = [
            *words[start : split_index + 4],
            generate_text(rng.random(), 30),
            *words[max(split_index, start) :],
        ]
        texts.append(
            f"{generate_text(rng.random(), 200)} {rng.choice([' ', ', ', ' — ']).join(fragments).upper()}"
        )
    expected = list(reference_contamination(texts, items))
    assert any(containment == 0.8 for *_, containment in expected) and len(
        expected
    ) < len(texts)

    inputs = make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    with configured(spark, {MAX_INDEX_SHINGLES.key: block_shingles}):
        assert sort_rows(find_leaks(*inputs).collect()) == sort_rows(expected)
        clean_ids = {row.doc_id for row in drop_contaminated(*inputs).collect()}
    assert clean_ids == set(range(len(texts))) - {leak[0] for leak in expected}


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir, stated):
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert (
        sort_rows(leaks.collect())
        == sort_rows(stated(queries.BENCHMARK_LEAKS_SQL))
        != []
    )
    assert "Exchange" not in get_final_plan(leaks)


def test_handles_edge_cases_in_documents_and_benchmark(spark, awkward):
    long_text_suffix = " ".join(generate_text(8, 200_000).split()[-12:])
    duplicate_items = [(5, long_text_suffix)] * 2
    items = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, "?!"),
            (None, generate_text(7, 20)),
            (4, generate_text(4, 20)),
            *duplicate_items,
        ],
    )
    pairs = find_leaks(awkward, items).select("doc_id", "item_id").collect()
    assert sort_rows(pairs) == sort_rows([(None, None), (4, 4), (4, 4), (8, 5), (8, 5)])

    clean = drop_contaminated(awkward, items)
    assert clean.columns == awkward.columns
    assert sorted(clean.select("doc_id", "leaks").collect()) == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 5, 5, 9, 10)
    ]


def test_empty_documents_or_benchmark_returns_no_leaks(spark, awkward, nothing):
    assert find_leaks(nothing, make_benchmark_df(spark, [(1, "a b")])).collect() == []
    assert find_leaks(awkward, make_benchmark_df(spark, [])).collect() == []
