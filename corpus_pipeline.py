"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All but the last
return the columns of ``documents`` and drop any extra columns. Every stage handles nulls in any column, duplicate rows
and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.decontamination import drop_contaminated
from haulbook.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from haulbook.llm.mixing import mix_sources
from haulbook.llm.simhash import drop_near_duplicates
from haulbook.llm.substrings import remove_repeated_spans
from haulbook.llm.tables import COLUMNS, is_language_holdout, read
from haulbook.storage import materialize

DOCUMENT_COLUMNS = COLUMNS["documents"]
MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or have no language covering at least half of the words.

    The model is trained on the documents' ``lang`` labels. Without any labels, only the null and letter checks apply.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs.filter(~is_language_holdout()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return (
        identify_languages(docs, model).filter(is_identified).select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word windows and update ``n_chars``. Drop documents whose words were all removed."""
    deduped_df = remove_repeated_spans(docs.select(*DOCUMENT_COLUMNS), window_words=35)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 80% of a ``benchmark`` item's five-word shingles. Texts with no words are kept."""
    benchmark_df = read(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS),
        benchmark_df,
        shingle_words=5,
        min_containment=0.8,
    )


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a source-balanced mix with the input's word count, one row per sample. Texts with no words are skipped."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", draw_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
