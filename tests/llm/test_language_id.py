"""Language identification tests, using two synthetic languages generated from syllables."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import queries
from haulbook.llm.crf import compute_gradients, compute_marginals
from haulbook.llm.language_id import (
    TrainingConfig,
    _sample_by_language,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import make_documents_df
from tests.support.plain_tables import table

SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu", "ra"],
    "zü": ["zü", "sch", "ber", "ung", "ol"],
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words))
    return " ".join("ha" if rng.random() < 0.1 else word for word in words)


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 20
    texts = [
        generate_language_text(language, seed, 80)
        for seed, language in enumerate(languages)
    ]
    return fit_language_model(
        make_documents_df(spark, texts, lang=languages), TrainingConfig(steps=30)
    )


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(np.arange(8), [0, 3, 4])
    labels = rng.integers(3, size=8)

    def count_features(path):
        transition_counts = np.zeros((3, 3))
        np.add.at(
            transition_counts, (path[:-1][~is_start[1:]], path[1:][~is_start[1:]]), 1
        )
        return np.eye(3)[:, path], transition_counts

    state_counts, transition_counts = map(
        np.array,
        zip(*(count_features(np.array(path)) for path in product(range(3), repeat=8))),
    )
    weights = np.exp(
        (state_counts * scores).sum((1, 2))
        + (transition_counts * transitions).sum((1, 2))
    )
    expected = [
        np.average(counts, axis=0, weights=weights)
        for counts in (state_counts, transition_counts)
    ]
    assert compute_marginals(scores, transitions, is_start) == pytest.approx(
        expected[0]
    )
    for gradient, observed, mean in zip(
        compute_gradients(scores, transitions, is_start, labels),
        count_features(labels),
        expected,
    ):
        assert gradient == pytest.approx(observed - mean)


def test_marginals_are_stable_in_float32_for_long_sequence_with_extreme_scores():
    scores = (
        np.random.default_rng(1).normal(scale=200, size=(4, 100_000)).astype(np.float32)
    )
    marginals = compute_marginals(scores, 6 * np.eye(4) - 3, np.arange(100_000) == 0)
    assert np.allclose(marginals.sum(axis=0), 1, atol=1e-4)


def test_splits_code_switched_text_into_spans_and_labels_shared_word_by_context(model):
    parts = [
        "Kakito ha muraki rakamu",
        "züschol ha berungzü",
        "tomuka kiraki ha kamuto raraki",
    ]
    predictions, scores, spans = model.label(pa.array([" — ".join(parts)]))
    text = " — ".join(parts)
    actual = [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans[0].as_py()
    ]
    assert actual == list(zip(["ka", "zü", "ka"], parts))
    assert predictions.to_pylist() == ["ka"] and scores[0] == pytest.approx(
        9 / 12, abs=0.03
    )


def test_weights_start_and_end_of_long_text_equally(model):
    predictions, scores, _ = model.label(
        pa.array(
            [
                f"{generate_language_text('ka', 1, 20_000)} {generate_language_text('zü', 2, 30_000)}"
            ]
        )
    )
    assert predictions.to_pylist() == ["zü"] and scores[0] == pytest.approx(
        0.6, abs=0.01
    )


@pytest.mark.parametrize("quota", [2, 20])
def test_duplicate_and_null_texts_do_not_count_toward_language_quota(spark, quota):
    def sample(rows):
        texts, languages = zip(*rows)
        return _sample_by_language(
            make_documents_df(spark, texts, lang=languages),
            TrainingConfig(max_documents=3 * quota),
        )

    rows = [
        (generate_language_text(language, seed, 10), language)
        for seed, language in enumerate(list(SYLLABLES) * 100)
    ]
    rows += [("a rare tongue", "rr")]
    skewed_sample = sample(
        rows + [rows[0], rows[-1], (None, "zü"), (None, "textless")] * 1000
    )
    assert Counter(row.lang for row in skewed_sample) == {
        "ka": quota,
        "zü": quota,
        "rr": 1,
    }
    assert skewed_sample == sample(rows)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and 30 < len(is_correct) < 70
        and np.mean(is_correct) >= 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_fits_and_predicts_on_edge_case_rows(awkward):
    model = fit_language_model(awkward, TrainingConfig(steps=5))
    rows = (
        identify_languages(awkward, model)
        .select("doc_id", "lang_pred", "score", "lang_spans", "hits")
        .collect()
    )
    assert model.languages == ("xx", "yy")
    assert [tuple(row) for row in rows if row.lang_pred == "und"] == [
        (doc_id, "und", 0, [], "mine") for doc_id in (1, 2, 3, 10)
    ]
    assert rows[3] == rows[4] and len(rows) == awkward.count()


def test_model_fitted_on_empty_input_predicts_undetermined(awkward, nothing):
    untrained = fit_language_model(nothing)
    assert identify_languages(nothing, untrained).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(awkward, untrained).select("lang_pred").collect()
    } == {"und"}
