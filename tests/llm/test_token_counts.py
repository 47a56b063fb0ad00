import base64
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from haulbook.llm import queries
from haulbook.llm.token_counts import _load_sentencepiece, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.plain_tables import table

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85 　▁é́漢🚚.,1",
    "the",
    "ing",
    "A",
    "'s",
    "<s>",
    "<|endoftext|>",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(tokenizer_path(name)).encode(
                    texts
                ),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunking_preserves_token_counts(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    rows = sorted(
        count_tokens(make_documents_df(spark, texts), tokenizer_path(name)).collect()
    )
    assert [(row.text, row.n_tokens) for row in rows] == list(
        zip(texts, reference_token_counts(name, texts))
    )


def generate_unspaced_texts():
    """Generate long texts without spaces between words: Japanese, base64, tab-separated values and mixed fragments."""
    rng = random.Random(0)
    return [
        "".join(rng.choices("漢字仮名交じり文。、", k=50_000)),
        base64.b64encode(rng.randbytes(50_000)).decode(),
        "\n".join(f"{i}\tvalue" for i in range(10_000)),
        "".join(rng.choices([*TEXT_FRAGMENTS[6:], "\n ", "\n    "], k=100_000)),
    ]


def test_token_counts_are_exact_for_long_unspaced_texts(spark):
    texts = [
        *generate_unspaced_texts(),
        "x" * 20_000,
        " " * 20_000,
        "short words " + "=" * 9000 + " and more",
    ]
    rows = sorted(
        count_tokens(
            make_documents_df(spark, texts), tokenizer_path(queries.TOKENIZER_FILE)
        ).collect()
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(
        queries.TOKENIZER_FILE, texts
    )


def test_long_unspaced_texts_are_tokenized_in_small_chunks():
    encoder = _load_sentencepiece(
        Path(tokenizer_path(queries.TOKENIZER_FILE)).read_bytes()
    )
    chunk_sizes = []

    def encode_spy(texts):
        chunk_sizes.extend(map(len, texts))
        return encoder.encode(texts)

    replace(encoder, encode=encode_spy).count(pa.array(generate_unspaced_texts()))
    assert max(chunk_sizes) < 5000


def test_query_matches_unchunked_tokenization(spark, sample_dir):
    docs = table(sample_dir, "documents")
    counts = reference_token_counts(
        queries.TOKENIZER_FILE, [row["text"] for row in docs]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(docs, counts)
    ]
    assert sorted(queries.document_tokens(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_counts_tokens_for_all_edge_case_rows(awkward):
    rows = (
        count_tokens(awkward, tokenizer_path(queries.TOKENIZER_FILE))
        .select("n_tokens", "score")
        .collect()
    )
    assert rows == [
        (count, "mine")
        for count in reference_token_counts(queries.TOKENIZER_FILE, EDGE_CASE_TEXTS)
    ]


def test_empty_input_returns_empty_result_and_unknown_format_raises(nothing):
    assert count_tokens(nothing, tokenizer_path(queries.TOKENIZER_FILE)).collect() == []
    with pytest.raises(ValueError, match="vocabulary.txt"):
        count_tokens(nothing, "vocabulary.txt")
