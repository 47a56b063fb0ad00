"""Tests for toxicity scoring and training. All abusive sentences are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm import queries
from haulbook.llm.levenshtein import LexiconTrie, Term
from haulbook.llm.toxicity import ToxicityModel, fuzzy_term, score_toxicity
from haulbook.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.plain_tables import table

SPELLINGS = st.text("abé", min_size=1, max_size=6) | st.text("ab", max_size=6).map(
    lambda suffix: "a" * 26 + suffix
)
TERMS = st.builds(
    Term, SPELLINGS.map(lambda text: text[:28]), st.integers(0, 2), st.booleans()
)
SEEDED_MODEL = ToxicityModel(
    {fuzzy_term(word): 1.0 for word in ("nitwit", "nincompoop", "oaf")}
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(st.lists(TERMS, max_size=5), st.lists(SPELLINGS, max_size=8))
def test_trie_lookup_matches_brute_force(terms, words):
    for word, term_index, edits in zip(
        words, *LexiconTrie(terms).closest(pa.array(words, pa.string())), strict=True
    ):
        distances = [
            (
                (0 if word.startswith(t.text) else 9)
                if t.is_stem
                else edit_distance(word, t.text)
            )
            for t in terms
        ]
        candidates = [
            (distance, i)
            for i, distance in enumerate(distances)
            if distance <= terms[i].max_edits
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You NITWIT!", True),
        ("you are a n1twit", True),
        ("you nincompup", True),
        ('"Fine", you nitwit, "go"', True),
        ("The sign read “you nitwit” in red", False),
        ("She called him a nitwit", False),
        ("you want an oak or a loaf", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quoted_abuse(text, is_toxic):
    scores, _ = SEEDED_MODEL.score(
        pa.array(['an open " and you said', text, 'a word " more'])
    )
    assert (scores >= 0.5).tolist() == [False, is_toxic, False]


def test_training_learns_toxic_terms_and_excludes_duplicated_rare_words_and_benign_near_matches(
    spark,
):
    toxic_texts = [f"{generate_text(seed, 60, 200)} nitwit" for seed in range(25)]
    near_duplicates = [
        f"{generate_text(99, 200, 200)} gazebo nitwit {i}" for i in range(25)
    ]
    clean_texts = [f"{generate_text(seed, 60, 200)} nitwig" for seed in range(100, 300)]
    labels_df = labels(spark, [(doc_id, int(doc_id < 50)) for doc_id in range(250)])
    model = fit_toxicity_model(
        make_documents_df(spark, toxic_texts + near_duplicates + clean_texts), labels_df
    )
    assert [term.text for term in model.lexicon] == [
        "nitwit"
    ] and model.ordinary_words == {"nitwig"}
    scores, hits = model.score(pa.array(["nitwig gazebo", "", "such a nittwit"]))
    assert (scores >= 0.5).tolist() == [False, False, True]
    assert [list(hit.values())[:4] for hit in hits[2].as_py()] == [
        [2, "nittwit", "nitwit", 1]
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table(str(data_root / "sf0.1"), "labels")
    }
    rows = queries.document_toxicity(spark, str(data_root / "sf0.1")).collect()
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    predicted, actual = np.array(
        [(row.predicted, true_labels[row.doc_id]) for row in eval_rows]
    ).T
    assert (
        predicted[actual == 1].mean() >= 0.9 and actual[predicted == 1].mean() >= 0.95
    )


def test_handles_edge_case_rows_and_labels(spark, awkward):
    labels_df = labels(
        spark, [(1, 1), (2, 0), (4, 1), (4, 0), (5, None), (None, 1), (8, 0), (77, 1)]
    )
    model = fit_toxicity_model(awkward, labels_df, seed_words=["CÖDÉS"])
    rows = (
        score_toxicity(awkward, model)
        .select("doc_id", "score", "hits", "group")
        .collect()
    )
    assert [(row.doc_id, row.hits[0].word, row.group) for row in rows if row.hits] == [
        (9, "cödé", "mine")
    ]
    assert (
        len({row.score for row in rows if not row.hits}) == 1
        and len(rows) == awkward.count()
    )


def test_empty_input_returns_prior_model_and_empty_result(spark, nothing):
    model = fit_toxicity_model(nothing, labels(spark, []))
    assert (
        model == ToxicityModel({})
        and model.score(pa.array([None, "text"]))[0].max() < 0.5
    )
    assert score_toxicity(nothing, model).collect() == []
