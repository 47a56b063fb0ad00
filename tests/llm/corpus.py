"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score hits fingerprint group copy key_id key_tag n_words n_removed n_tokens paths refuted leaks block epoch "
    "position lang_pred detections item_id _0 _3 a.b count count"
).split()


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark, texts, **columns):
    """Build a documents DataFrame with ids starting at 0. Each extra column takes one value per document."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: values[doc_id] for name, values in columns.items()},
        }
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


# Disable automatic broadcast joins and let AQE treat shuffle partitions of a few kilobytes as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def make_skewed_documents_df(spark, num_copies):
    """Build twenty distinct documents across eight partitions, with ``num_copies`` copies of document 0."""
    rows = [
        (doc_id, generate_text(doc_id, 60))
        for doc_id in [*range(1, 20), *[0] * num_copies]
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 8), "doc_id long, text string"
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "a", 0),
    (3, " \t\r\n\x0b\x0c", "xx", "a", 6),
    (4, generate_text(4, 60), "xx", "a", None),
    (4, generate_text(4, 60), "xx", "a", None),
    (5, generate_text(5, 60), None, "b", 1),
    (5, generate_text(6, 60), "yy", None, 1),
    (None, generate_text(7, 60), "xx", "b", 1),
    (8, generate_text(8, 200_000), "xx", "b", 1),
    (9, "x" * 100_000 + " Ünï cödé 漢字 🚚 \x00", "yy", "b", 1),
    (10, "12 34 — 56", "xx", "a", 10),
]
EDGE_CASE_TEXTS = [row[1] for row in EDGE_CASE_ROWS]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
