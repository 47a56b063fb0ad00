import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.substrings import remove_repeated_spans
from haulbook.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SKEW_JOIN_CONF,
    make_documents_df,
    sort_rows,
    generate_text,
    make_skewed_documents_df,
)
from tests.support.sessions import configured, get_final_plan


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_deduplicate_substrings(texts, width):
    texts = list(map(words_of, texts))
    ngrams = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(texts, ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield [word for i, word in enumerate(words) if i not in removed]


def generate_overlapping_texts(width):
    """Generate overlapping excerpts, edited copies and periodic texts that produce a highly branched graph."""
    rng = random.Random(width)
    source = generate_text(0, 40 * width).split()

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([width - 1, width, width + 1, 3 * width])
        ] + [f"u{rng.random()}"]

    spliced_texts = [
        " ".join(sample_excerpt() + sample_excerpt() + sample_excerpt())
        for _ in range(15)
    ]
    return [
        *spliced_texts,
        "a " * width,
        "b " * (width + 1),
        "c d " * 2 * width,
        generate_text(1, 30 * width, vocabulary=2),
    ]


@pytest.mark.parametrize("width", [1, 8, 35])
def test_span_removal_matches_brute_force(spark, width):
    texts = generate_overlapping_texts(width)
    rows = sorted(
        remove_repeated_spans(make_documents_df(spark, texts), width).collect()
    )
    assert [words_of(row.text) for row in rows] == list(
        reference_deduplicate_substrings(texts, width)
    )
    assert [row.n_words - row.n_removed for row in rows] == [
        len(words_of(row.text)) for row in rows
    ]
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in rows
    )


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    original_run_hashes = Words.run_hashes
    monkeypatch.setattr(
        Words,
        "run_hashes",
        lambda words, width: original_run_hashes(words, width) >> 58,
    )
    deduplicated_df = remove_repeated_spans(
        make_documents_df(spark, [generate_text(seed, 300) for seed in range(20)])
    )
    assert {row.n_removed for row in deduplicated_df.collect()} == {0}


def test_preserves_whitespace_and_shuffles_texts_once(spark):
    texts = ["Title\n\nup  front x y\nz after\tit\n", "x y z", " untouched  x y "]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = remove_repeated_spans(make_documents_df(spark, texts), 3)
        assert re.search(
            r"ReusedExchange \[doc_id#\d+L, text#", get_final_plan(deduplicated_df)
        )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        "Title\n\nup  front after\tit",
        "",
        texts[2],
    ]


def test_skewed_key_is_split_across_tasks(spark):
    with configured(spark, SKEW_JOIN_CONF):
        deduplicated_df = remove_repeated_spans(make_skewed_documents_df(spark, 8000))
        rows = deduplicated_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.doc_id == 0, row.n_removed) for row in rows) == {
        (True, 60): 8000,
        (False, 0): 19,
    }
    assert max(Counter(row.task for row in rows).values()) < 4000


def test_query_matches_reference_sql(spark, sample_dir, stated):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(
        stated(queries.REPEATED_PASSAGES_SQL)
    )


def test_keeps_all_edge_case_rows_and_removes_only_duplicate_text(awkward):
    rows = (
        remove_repeated_spans(awkward)
        .select("doc_id", "text", "n_words", "paths")
        .collect()
    )
    word_counts = map(len, map(words_of, EDGE_CASE_TEXTS))
    expected = [
        (row[0], "" if row[0] == 4 else row[1], count, "mine")
        for row, count in zip(EDGE_CASE_ROWS, word_counts)
    ]
    assert sort_rows(rows) == sort_rows(expected)


def test_empty_input_returns_empty_result(nothing):
    assert remove_repeated_spans(nothing).collect() == []
