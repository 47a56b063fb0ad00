"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.decontamination import find_leaks
from haulbook.llm.html_extraction import extract_main_text
from haulbook.llm.language_id import fit_language_model, identify_languages
from haulbook.llm.licenses import scan_licenses
from haulbook.llm.mixing import mix_sources
from haulbook.llm.neighbours import nearest_neighbours
from haulbook.llm.simhash import find_near_duplicate_groups
from haulbook.llm.substrings import remove_repeated_spans
from haulbook.llm.tables import is_language_holdout, is_toxicity_holdout, read
from haulbook.llm.token_counts import count_tokens
from haulbook.llm.toxicity import score_toxicity
from haulbook.llm.toxicity_training import fit_toxicity_model

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

BENCHMARK_LEAKS_SQL = r"""
WITH item_words AS (
    SELECT row_number() OVER () AS item_row, item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words
    FROM benchmark
), items AS (
    SELECT item_row, item_id, least(len(words), 5) AS width,
           list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM item_words WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM documents
), doc_runs AS (
    SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc_words)
), doc_shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run[1 : width], ' ') AS shingle
    FROM doc_runs JOIN (SELECT DISTINCT width FROM items) ON len(run) >= width
)
SELECT doc_id, item_id, count(*)::INTEGER AS shared_shingles, size::INTEGER AS item_shingles,
       count(*) / size AS containment
FROM (SELECT item_row, item_id, len(own) AS size, unnest(own) AS shingle FROM items) JOIN doc_shingles USING (shingle)
GROUP BY doc_id, item_row, item_id, size
HAVING 5 * count(*) >= 4 * size
"""

REPEATED_PASSAGES_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc_words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_leaks(
        read(spark, sf_dir, "documents", "doc_id", "text"),
        read(spark, sf_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read(spark, sf_dir, "documents", "doc_id", "text"),
        shingle_words=3,
        max_distance=2,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text", "lang")
    is_holdout = is_language_holdout()
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text")
    is_holdout = is_toxicity_holdout()
    scored = score_toxicity(
        docs,
        fit_toxicity_model(docs, read(spark, sf_dir, "labels").filter(~is_holdout)),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted,
        F.size("hits").alias("n_hits"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of its pinned base-phrase matches."""
    base_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read(spark, sf_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows. Return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_repeated_spans(
        read(spark, sf_dir, "documents", "doc_id", "text"), window_words=35
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest of a corpus-sized training set, with sources rebalanced by temperature sampling."""
    return mix_sources(
        read(spark, sf_dir, "documents", "doc_id", "source", "text")
    ).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    return extract_main_text(read(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        read(spark, sf_dir, "documents", "doc_id", "text"), tokenizer_path
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    return nearest_neighbours(
        read(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )
