"""Word-level language identification with a linear-chain conditional random field.

A word's features are its prefixes and suffixes, its byte n-grams and the whole word, whose weights form the lexicon.
Learned transitions disambiguate words from their context, and forward-backward gives every word a marginal probability
for each language, so code-switched text is segmented into spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import (
    ODD_MULTIPLIER,
    distinct,
    explode_indices,
    run_start_mask,
    find_run_bounds,
    build_struct_lists,
)
from haulbook.llm.batches import annotate, broadcast_model
from haulbook.llm.crf import compute_gradients, compute_marginals
from haulbook.llm.words import LETTERS, Words, normalize_texts

UNDETERMINED = "und"

# A model takes 1 MB per language, so this caps the broadcast size.
MAX_LANGUAGES = 256

# Budget for a chunk's text bytes times the number of languages. Task memory is proportional to this product.
_CHUNK_CELLS = 4 * 2**20

# Each word has about 25 features, so featurizing a chunk's whole vocabulary would take far more memory than its text.
_WORD_BATCH_SIZE = 2**12

_SAMPLE_HASH_RANGE = 2**62
_OVERSAMPLING_FACTOR = (
    1.25  # fetch this multiple of a language's quota so that one pass usually fills it
)

_FEATURE_HASH_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
_ANNOTATION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample holds at most ``max_documents`` times ``excerpt_chars`` characters."""

    max_documents: int = 4000  # split evenly across languages
    excerpt_chars: int = 1500  # taken from a random offset in each sampled document
    steps: int = 120
    runs_per_step: int = 400
    mean_run_words: int = (
        10  # mean number of words before the training text switches documents
    )
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # indexed by [language, hashed feature id]
    transitions: (
        np.ndarray
    )  # indexed by [language of a word, language of the next word]

    def label(self, texts: pa.Array) -> list:
        """Compute the columns that :func:`identify_languages` adds for a chunk of texts."""
        words = Words.split(
            normalize_texts(pc.replace_substring_regex(texts, r"^\PL+$", "")), LETTERS
        )
        if not (self.languages and len(words)):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        inverse_indices, unique_indices = distinct(words.hashes)
        batches = np.array_split(
            unique_indices, len(unique_indices) // _WORD_BATCH_SIZE + 1
        )
        scores = np.hstack(
            [
                _word_scores(self.weights, *_extract_features(words, batch))
                for batch in batches
            ],
            dtype=np.float32,
        )
        marginals = compute_marginals(
            scores.take(inverse_indices, axis=1),
            self.transitions,
            run_start_mask(words.owners),
        )

        lang_shares = np.stack(
            [np.bincount(words.owners, row, len(texts)) for row in marginals]
        ) / np.maximum(words.counts, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        predictions = lang_codes.take(
            np.where(words.counts > 0, lang_shares.argmax(axis=0), len(self.languages))
        )

        labels = marginals.argmax(axis=0)
        run_starts, run_ends = find_run_bounds(labels, words.owners)
        text_indices = words.owners[run_starts]
        start, end = words.character_places(
            text_indices, np.stack([words.starts[run_starts], words.ends[run_ends - 1]])
        )
        spans = build_struct_lists(
            text_indices,
            len(texts),
            lang=lang_codes.take(labels[run_starts]),
            start=start,
            end=end,
        )
        return [predictions, lang_shares.max(axis=0).round(4), spans]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row, using only its full text and without a shuffle.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken alphabetically, and
    ``score`` is that share. ``lang_spans`` are the monolingual spans, as half-open ranges of code points.

    Text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is all text if the model has
    no languages. Duplicate rows get identical results, and empty input yields an empty result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: model_broadcast.value.label(texts),
        _ANNOTATION_SCHEMA,
        _CHUNK_CELLS // max(len(model.languages), 4),
    )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of the rows with non-null ``text`` and ``lang``.

    Documents have one label each, so code-switched training text is synthesized by splicing runs of words from different
    documents. The likelihood is maximized with AdaGrad. Training is deterministic and independent of row order.
    """
    sample = _sample_by_language(labelled_docs, config)
    words = Words.split(
        normalize_texts(pa.array([row.excerpt for row in sample], pa.string())), LETTERS
    )
    languages = sorted({row.lang for row, count in zip(sample, words.counts) if count})
    weights = np.zeros((len(languages), 2**_FEATURE_HASH_BITS), np.float32)
    model = LanguageModel(
        tuple(languages), weights, np.zeros((len(languages), len(languages)))
    )
    if len(languages) > 1:
        lang_to_index = {language: index for index, language in enumerate(languages)}
        _train(
            model,
            words,
            np.array([lang_to_index.get(row.lang, 0) for row in sample]),
            config,
        )
    return model


def _sample_by_language(labelled_docs: DataFrame, config: TrainingConfig) -> list:
    """Return stratified ``lang`` and ``excerpt`` rows: an equal quota of lowest-hash distinct texts per language."""
    sample_hash = F.pmod(
        F.xxhash64("text", F.lit(config.seed)), F.lit(_SAMPLE_HASH_RANGE)
    )
    labelled_docs = (
        labelled_docs.select("lang", "text").dropna().withColumn("draw", sample_hash)
    )
    lang_counts = (
        labelled_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    quota = max(config.max_documents // len(lang_counts), 1)
    sample = []
    # Ranking would sort each language in one task. Approximate counts only affect how much is fetched, not the sample.
    fractions = {
        lang: _OVERSAMPLING_FACTOR * quota / max(count, 1)
        for lang, count in lang_counts
    }
    while fractions:
        candidates = _collect_excerpts(labelled_docs, fractions, config.excerpt_chars)
        rows_by_lang = {
            lang: [row for row in candidates if row.lang == lang][:quota]
            for lang in fractions
        }
        fractions = {
            lang: 2 * fraction
            for lang, fraction in fractions.items()
            if len(rows_by_lang[lang]) < quota and fraction < 1
        }
        sample += (
            row
            for lang, rows in rows_by_lang.items()
            if lang not in fractions
            for row in rows
        )
    return sorted(sample)[: config.max_documents]


def _collect_excerpts(
    labelled_docs: DataFrame, fractions: dict[str, float], excerpt_chars: int
) -> list:
    """Collect an excerpt of each distinct text whose ``draw`` is within its language's fraction, sorted by ``draw``."""
    fraction = F.create_map(
        *(F.lit(item) for entry in fractions.items() for item in entry)
    )[F.col("lang")]
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
        )
        + 1
    )
    sampled_docs = labelled_docs.filter(F.col("draw") / _SAMPLE_HASH_RANGE <= fraction)
    excerpts = sampled_docs.select(
        "draw", "lang", F.substring("text", start, excerpt_chars).alias("excerpt")
    )
    return sorted(excerpts.distinct().collect())


def _train(
    model: LanguageModel, words: Words, text_labels: np.ndarray, config: TrainingConfig
) -> None:
    rng = np.random.default_rng(config.seed)
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(config.steps):
        run_starts = rng.integers(len(words), size=config.runs_per_step)
        max_run_lengths = words.bounds[words.owners[run_starts] + 1] - run_starts
        run_indices, offsets = explode_indices(
            np.minimum(
                rng.geometric(1 / config.mean_run_words, len(run_starts)),
                max_run_lengths,
            )
        )
        word_indices = run_starts[run_indices] + offsets

        word_positions, feature_ids = _extract_features(words, word_indices)
        scores = _word_scores(model.weights, word_positions, feature_ids)
        is_sequence_start = np.arange(len(word_indices)) == 0
        emission_grads, transition_grads = compute_gradients(
            scores,
            model.transitions,
            is_sequence_start,
            text_labels[words.owners[word_indices]],
        )
        inverse_indices, unique_indices = distinct(feature_ids)
        weight_grads = np.stack(
            [
                np.bincount(inverse_indices, row[word_positions])
                for row in emission_grads
            ]
        )
        active_features = feature_ids[unique_indices]

        weight_grad_sq_sum[:, active_features] += weight_grads**2
        model.weights[:, active_features] += (
            config.learning_rate
            * weight_grads
            / np.sqrt(weight_grad_sq_sum[:, active_features])
        )
        transition_grad_sq_sum += transition_grads**2
        model.transitions[:] += (
            4
            * config.learning_rate
            * transition_grads
            / np.sqrt(transition_grad_sq_sum)
        )


def _extract_features(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given words' features as parallel arrays: position in ``word_indices`` and hashed feature id."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    lengths = ends - starts
    all_positions = np.arange(len(word_indices))
    feature_groups = [(all_positions, words.hashes[word_indices])]
    for width in _AFFIX_BYTES:
        affix_lengths = np.minimum(lengths, width)
        feature_groups += [
            (all_positions, words.packed_bytes(starts, affix_lengths)),
            (all_positions, words.packed_bytes(ends - affix_lengths, affix_lengths)),
        ]
    for width in _NGRAM_BYTES:
        word_positions, offsets = explode_indices(np.maximum(lengths - width + 1, 0))
        feature_groups.append(
            (
                word_positions,
                words.packed_bytes(starts[word_positions] + offsets, width),
            )
        )
    feature_keys = np.concatenate(
        [
            values + np.uint64(group_id << 32)
            for group_id, (_, values) in enumerate(feature_groups)
        ]
    )
    feature_ids = (
        feature_keys * ODD_MULTIPLIER >> np.uint64(64 - _FEATURE_HASH_BITS)
    ).view(np.int64)
    return (
        np.concatenate([word_positions for word_positions, _ in feature_groups]),
        feature_ids,
    )


def _word_scores(
    weights: np.ndarray, word_positions: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    return np.stack([np.bincount(word_positions, row[feature_ids]) for row in weights])
