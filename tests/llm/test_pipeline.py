"""Corpus pipeline tests. The injected documents are synthetic."""

import pytest

import corpus_pipeline
from haulbook.storage import materialize
from tests.llm.corpus import make_documents_df, generate_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
PASSAGE = generate_text("passage", 55)
ITEM = generate_text("item", 20)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_its_target_case_and_preserves_clean_documents(
    spark, tables_dir
):
    clean_texts = [generate_text(seed, 100) + "\n" for seed in range(4)]
    dirty_texts = [
        "1234 !!",
        clean_texts[0].upper(),
        f"{generate_text(6, 90)}\n{PASSAGE}",
        f"{PASSAGE} {generate_text(7, 90)}",
        PASSAGE,
    ]
    dirty_texts += [f"{generate_text(9, 500)} {ITEM}"]
    texts = clean_texts + dirty_texts
    columns = {
        "lang": ["xx"] * 10,
        "source": ["only"] * 10,
        "n_chars": list(map(len, texts)),
    }
    make_documents_df(spark, texts, **columns).write.parquet(
        f"{tables_dir}/documents.parquet"
    )

    mix = corpus_pipeline.run(spark, tables_dir).collect()
    assert sorted((row.doc_id, row.text) for row in mix) == [
        *enumerate(clean_texts),
        (6, generate_text(6, 90)),
        (7, generate_text(7, 90)),
    ]
    assert all(row.n_chars == len(row.text) for row in mix)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_inputs(
    spark, awkward, nothing, tables_dir, name, apply
):
    expected_count = {
        "language_id": 7,
        "near_dedup": 8,
        "substring_dedup": 9,
        "decontamination": 11,
    }.get(name)
    result = materialize(apply(spark, awkward, tables_dir), name)
    assert apply(spark, nothing, tables_dir).collect() == []
    if expected_count:
        assert result.dtypes == nothing.dtypes and result.count() == expected_count
    else:
        assert (
            result.columns[:5] == COLUMNS
            and result.filter("n_tokens > 0").count() == result.count() > 0
        )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tables_dir
):
    filtered = corpus_pipeline.keep_identified_languages(
        spark, make_documents_df(spark, [None, "12", "été"]), tables_dir
    )
    assert [row.text for row in filtered.collect()] == ["été"]
