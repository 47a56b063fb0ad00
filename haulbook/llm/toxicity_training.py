"""Train the toxicity model's lexicon and logistic regression coefficients on labelled documents."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import distinct, mix64
from haulbook.llm.batches import map_chunks, broadcast_model
from haulbook.llm.levenshtein import MAX_TERM_LETTERS, Term
from haulbook.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    ToxicityModel,
    fuzzy_term,
    logistic,
    split_words,
)
from haulbook.storage import materialize

_STEM_LETTERS = (4, 5, 6, 7, 8)
_MIN_STEM_FORMS = 3
_FAMILY_HASHES = 4
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class TrainingConfig:
    max_documents: int = (
        20_000  # Sample size; limits how much data is broadcast and collected
    )
    max_terms: int = 2_000
    max_ordinary_words: int = 100_000
    min_precision: float = (
        0.75  # Fraction of the documents containing a term that must be toxic
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Iterable[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A word or stem is added to the lexicon if it occurs in toxic documents significantly more often than chance, after
    correcting for vocabulary size. Words from clean documents that would match as misspelt terms are allowlisted.
    ``seed_words`` are always included. Null ids, labels and texts are skipped. Duplicate ids count once, as toxic if
    any of their labels is toxic. With no labels, the model uses only the seed words and the prior coefficients.
    """
    sample = _sample_deduplicated_docs(docs, labels, config.max_documents)
    word_counts = map_chunks(
        sample, _count_words, "text string, toxic long, clean long"
    )
    word_counts = materialize(
        word_counts.groupBy("text").agg(*_label_count_aggregates()), "word-counts"
    )

    lexicon = _select_discriminative_terms(word_counts, config) | {
        fuzzy_term(word): 1.0 for word in seed_words
    }
    model = ToxicityModel(
        dict(
            sorted(
                lexicon.items(),
                key=lambda entry: (-entry[1], entry[0].text, entry[0].is_stem),
            )
        )
    )
    model = replace(
        model,
        ordinary_words=_find_false_positive_words(
            word_counts, model, config.max_ordinary_words
        ),
    )

    model_broadcast = broadcast_model(docs.sparkSession, model)
    features = map_chunks(
        sample,
        lambda chunk: [
            chunk["toxic"],
            *ToxicityModel.signals(model_broadcast.value.find(chunk["text"])).T,
        ],
        "toxic double, one double, total double, density double, heaviest double",
    )
    training_data = np.array(sorted(features.collect()), float).reshape(
        -1, len(features.columns)
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 1:], training_data[:, 0]
        ),
    )


def _sample_deduplicated_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts and drop exact and near duplicates.

    Duplicates would make every rare word in a toxic text appear predictive.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    unique_docs = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )
    texts = materialize(unique_docs, "labelled-texts")

    minhashes = map_chunks(texts, _minhash_signatures, "doc_id long, family long")
    bucket_min_ids = minhashes.groupBy("family").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == _FAMILY_HASHES)
    )
    return texts.join(
        F.broadcast(materialize(canonical_ids, "family-leaders")), "doc_id", "left_semi"
    )


def _minhash_signatures(chunk: pa.RecordBatch) -> list:
    """Compute MinHashes of each text's five-word shingles. Shorter texts fall back to the sum of their word hashes."""
    words = split_words(chunk["text"])
    shingle_starts = words.shingle_starts(5)
    hash_sums = np.zeros(len(chunk), np.uint64)
    np.add.at(hash_sums, words.owners, words.hashes)
    shingles = words.run_hashes(5)[shingle_starts]
    minhashes = []
    for salt in np.arange(_FAMILY_HASHES, dtype=np.uint64):
        minhashes.append(mix64(hash_sums + salt))
        np.minimum.at(
            minhashes[-1], words.owners[shingle_starts], mix64(shingles + salt)
        )
    return [
        np.tile(chunk["doc_id"].to_numpy(), _FAMILY_HASHES),
        np.concatenate(minhashes).view(np.int64),
    ]


def _count_words(chunk: pa.RecordBatch) -> list:
    """Return the chunk's distinct words with their toxic and clean document frequencies."""
    words = split_words(chunk["text"])
    vocab_ids, unique_indices = distinct(words.hashes)
    _, unique_pair_indices = distinct(words.owners * len(unique_indices) + vocab_ids)
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
        words.owners[unique_pair_indices]
    ]
    doc_frequencies = (
        np.bincount(vocab_ids[unique_pair_indices][mask], minlength=len(unique_indices))
        for mask in (is_toxic, ~is_toxic)
    )
    return [words.strings(unique_indices), *doc_frequencies]


def _label_count_aggregates() -> list:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _select_discriminative_terms(
    word_counts: DataFrame, config: TrainingConfig
) -> dict[Term, float]:
    total_toxic, total_clean, vocab_size = word_counts.agg(
        *_label_count_aggregates(), F.count("*")
    ).first()
    if not (total_toxic and total_clean):
        return {}
    prefixes = word_counts.withColumn(
        "letters", F.explode(F.lit(list(_STEM_LETTERS)))
    ).filter("letters <= length(text)")
    stems = prefixes.groupBy(F.left("text", "letters").alias("text"))
    form_count = F.count_if(F.col("toxic") > 0).alias("forms")
    stems = stems.agg(*_label_count_aggregates(), form_count).filter(
        F.col("forms") >= _MIN_STEM_FORMS
    )
    whole_words = word_counts.filter(F.length("text") <= MAX_TERM_LETTERS).withColumn(
        "is_stem", F.lit(False)
    )
    candidates = whole_words.unionByName(
        stems.drop("forms").withColumn("is_stem", F.lit(True))
    )

    # Log-likelihood ratio against the base rate. Among n words, about one exceeds log(n) by chance.
    doc_frequency = F.col("toxic") + F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.coalesce(
            F.col(label) * F.log(F.col(label) / doc_frequency / expected_rate),
            F.lit(0.0),
        )
        for label, expected_rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    meets_precision = (
        F.col("toxic") >= max(config.min_precision, base_rate) * doc_frequency
    )
    significant_terms = candidates.filter(
        meets_precision & (log_likelihood_ratio >= math.log(vocab_size))
    )
    rows = (
        significant_terms.orderBy(log_likelihood_ratio.desc(), "text", "is_stem")
        .limit(config.max_terms)
        .collect()
    )
    # A stem is redundant if a stem one letter longer has the same toxic count.
    redundant_stems = {(row.text[:-1], row.toxic, True) for row in rows if row.is_stem}
    return {
        Term(row.text, is_stem=True) if row.is_stem else fuzzy_term(row.text): row.toxic
        / (row.toxic + row.clean + 1)
        for row in rows
        if (row.text, row.toxic, row.is_stem) not in redundant_stems
    }


def _find_false_positive_words(
    word_counts: DataFrame, model: ToxicityModel, limit: int
) -> frozenset[str]:
    """Find words that match the lexicon but occur mostly in clean documents, excluding exact whole-word terms."""
    model_broadcast = broadcast_model(word_counts.sparkSession, model)
    matches = map_chunks(
        word_counts.filter(F.col("clean") > F.col("toxic")).select("text", "clean"),
        lambda chunk: chunk.filter(
            model_broadcast.value.trie.closest(chunk["text"])[0] >= 0
        ).columns,
        "text string, clean long",
    )
    matched_words = {
        row.text
        for row in matches.orderBy(F.desc("clean"), "text").limit(limit).collect()
    }
    return frozenset(
        matched_words - {term.text for term in model.lexicon if not term.is_stem}
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with non-negative slopes using damped Newton steps, L2-regularized towards the prior."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    is_slope = np.arange(len(prior)) > 0
    for _ in range(_NEWTON_STEPS):
        predictions = logistic(features @ coefficients)
        gradient = features.T @ (labels - predictions) + _PRIOR_STRENGTH * (
            prior - coefficients
        )
        hessian = features.T * (
            predictions * (1 - predictions)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        is_free = ~is_slope | (coefficients > 0) | (gradient > 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] += step / max(1.0, np.abs(step).max())
        coefficients[is_slope] = np.maximum(coefficients[is_slope], 0)
    return tuple(coefficients.tolist())
