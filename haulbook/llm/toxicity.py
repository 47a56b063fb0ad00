"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

A hit is down-weighted by edit distance, inside quotation marks and near reported-speech cues, and up-weighted near
words that address the reader. Logistic regression converts a text's hits into a score. ``toxicity_training`` learns
the lexicon and the coefficients from labelled documents.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulbook.llm.arrays import distinct, build_struct_lists
from haulbook.llm.batches import annotate, broadcast_model
from haulbook.llm.levenshtein import LexiconTrie, Term
from haulbook.llm.words import ALPHANUMERIC, Words, normalize_texts

# Coefficients before training: the intercept, followed by the slopes of the features from ``ToxicityModel.signals``.
PRIOR_COEFFICIENTS = (-3.5, 2.0, 3.0, 1.0)

_CHUNK_BYTES = 4 * 2**20
_ANNOTATION_SCHEMA = "score double, hits array<struct<word_no: int, word: string, term: string, edits: int, weight: double>>"


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting a hit by its context. Cue words cover English, German, French and Spanish."""

    cue_window: int = 4  # Number of words on each side of the hit
    quote_window: int = 12  # Maximum distance in words to each quotation mark
    edit_factor: float = 0.75
    quoted_factor: float = 0.3
    reported_factor: float = 0.4
    addressed_factor: float = 1.5  # Not applied to quoted or reported hits
    reporting_words: str = (
        "said says called calls calling quoted quotes quoting wrote writes word words term slur insult "
        "sagte sagt nannte zitiert wort dit disait traité cité mot dijo dice llamó citó palabra"
    )
    addressing_words: str = (
        "you your yours yourself dich dir dein deine tu toi vous tú eres usted"
    )


@dataclass(frozen=True)
class Hits:
    """The lexicon hits in a chunk of texts, ordered by position."""

    words: Words
    at: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[Term, float]  # Maps each term to a weight from 0 to 1
    ordinary_words: frozenset[str] = (
        frozenset()
    )  # Allowlist of harmless words that would otherwise match a term
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    context: ContextConfig = ContextConfig()

    def score(self, texts: pa.Array) -> list:
        """Compute the columns added by :func:`score_toxicity` for a chunk of texts."""
        hits = self.find(texts)
        text_indices = hits.words.owners[hits.at]
        hit_lists = build_struct_lists(
            text_indices,
            len(texts),
            word_no=hits.at - hits.words.bounds[text_indices],
            word=hits.words.strings(hits.at),
            term=pa.array([term.text for term in self.lexicon], pa.string()).take(
                hits.terms
            ),
            edits=hits.edits,
            weight=hits.weights,
        )
        return [logistic(self.signals(hits) @ self.coefficients).round(6), hit_lists]

    def find(self, texts: pa.Array) -> Hits:
        words = split_words(texts)
        vocab_ids, unique_indices = distinct(words.hashes)
        vocabulary = words.strings(unique_indices)
        term_ids, edits = self.trie.closest(vocabulary)
        hit_indices = np.flatnonzero(
            ((term_ids >= 0) & ~_is_in(vocabulary, self.ordinary_words))[vocab_ids]
        )
        term_ids = term_ids[vocab_ids[hit_indices]]
        edits = edits[vocab_ids[hit_indices]]

        def has_nearby_cue(cues: str) -> np.ndarray:
            cue_indices = np.flatnonzero(_is_in(vocabulary, cues.split())[vocab_ids])
            start, end = np.searchsorted(
                cue_indices,
                _context_window(words, hit_indices, self.context.cue_window),
            )
            return end > start

        is_quoted = _is_quoted(words, hit_indices, self.context.quote_window)
        is_reported = has_nearby_cue(self.context.reporting_words)
        is_addressed = (
            has_nearby_cue(self.context.addressing_words) & ~is_quoted & ~is_reported
        )
        weights = (
            np.array(list(self.lexicon.values()))[term_ids]
            * self.context.edit_factor**edits
        )
        weights *= (
            self.context.quoted_factor**is_quoted
            * self.context.reported_factor**is_reported
        )
        return Hits(
            words,
            hit_indices,
            term_ids,
            edits,
            weights * self.context.addressed_factor**is_addressed,
        )

    @staticmethod
    def signals(hits: Hits) -> np.ndarray:
        """Build the feature matrix, with one row per text.

        The columns are a constant 1, the total hit weight and the hit weight per 100 words (both log-scaled), and the
        maximum hit weight.
        """
        word_counts = hits.words.counts
        text_indices = hits.words.owners[hits.at]
        total_weight = np.bincount(text_indices, hits.weights, len(word_counts))
        max_weight = np.zeros(len(word_counts))
        np.maximum.at(max_weight, text_indices, hits.weights)
        density = 100 * total_weight / (word_counts + 100)
        return np.column_stack(
            [
                np.ones(len(word_counts)),
                np.log1p(total_weight),
                np.log1p(density),
                max_weight,
            ]
        )

    @cached_property
    def trie(self) -> LexiconTrie:
        return LexiconTrie(self.lexicon)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` for each row's full text, without a shuffle.

    Each hit contains the zero-based word index, the word, the matched term, the edit distance and the final weight.
    Texts without hits, including null and empty texts, all get the base rate of such texts in the training data.
    Duplicate rows get the same score, and empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: model_broadcast.value.score(texts),
        _ANNOTATION_SCHEMA,
        _CHUNK_BYTES,
    )


def fuzzy_term(word: str) -> Term:
    """Build a whole-word term that allows one edit for words of five or more letters, and two for nine or more."""
    return Term(word.lower(), max_edits=(len(word) >= 5) + (len(word) >= 9))


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, normalizing double quotation marks to straight quotes."""
    return Words.split(
        normalize_texts(pc.replace_substring_regex(texts, "[“”„«»]", '"')), ALPHANUMERIC
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _is_in(vocabulary: pa.Array, values) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(list(values), pa.string())).to_numpy(
        zero_copy_only=False
    )


def _context_window(
    words: Words, word_indices: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of words within ``radius`` of each given word, clipped to its text."""
    text_indices = words.owners[word_indices]
    return np.maximum(word_indices - radius, words.bounds[text_indices]), np.minimum(
        word_indices + radius + 1, words.bounds[text_indices + 1]
    )


def _is_quoted(words: Words, word_indices: np.ndarray, radius: int) -> np.ndarray:
    """Check whether each word is enclosed by opening and closing quotes that are both within ``radius`` words."""
    quote_offsets = np.append(
        np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord('"')), len(words.data)
    )
    text_indices = words.owners[word_indices]
    next_quote = np.searchsorted(quote_offsets, words.starts[word_indices])
    is_open = (
        next_quote - np.searchsorted(quote_offsets, words.text_bounds[text_indices])
    ) % 2 == 1
    start, end = np.searchsorted(
        words.starts, (quote_offsets[next_quote - 1], quote_offsets[next_quote])
    )
    return (
        is_open
        & (quote_offsets[next_quote] < words.text_bounds[text_indices + 1])
        & (word_indices - start <= radius)
        & (end - word_indices <= radius + 1)
    )
