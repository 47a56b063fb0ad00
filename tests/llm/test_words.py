import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.batches import byte_ranges
from haulbook.llm.words import Words, normalize_texts

TEXTS = st.lists(
    st.none() | st.text("aab \t\n\x0b\x00\x1c é🚚", max_size=40), min_size=2, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_hashes_phrases_and_offsets_match_regex_reference(texts):
    words = Words.split(pa.array(texts, pa.string())[1:])
    matches_by_text = [
        list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")) for text in texts[1:]
    ]
    expected_words = [match[0] for matches in matches_by_text for match in matches]
    assert words.strings(np.arange(len(words))).to_pylist() == expected_words
    assert words.counts.tolist() == list(map(len, matches_by_text))
    assert (
        len(set(words.hashes))
        == len(set(expected_words))
        == len(set(zip(expected_words, words.hashes)))
    )
    assert words.character_places(words.owners, words.starts).tolist() == [
        m.start() for ms in matches_by_text for m in ms
    ]

    bigram_starts = words.shingle_starts(2)
    expected_bigrams = [
        f"{a[0]} {b[0]}".encode()
        for matches in matches_by_text
        for a, b in zip(matches, matches[1:])
    ]
    assert list(words.phrases(bigram_starts, bigram_starts + 2)) == expected_bigrams
    assert len(set(words.run_hashes(2)[bigram_starts])) == len(set(expected_bigrams))


def test_normalization_preserves_character_offsets():
    assert normalize_texts(pa.array(["«ÉTÉ»—İx, ß"])).to_pylist() == [" été  ix, ß"]


def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_text():
    texts = pa.array(
        ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 300)] + [None] * 40
    )
    chunks = list(byte_ranges(texts, 1000))
    assert [
        text for chunk in chunks for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in texts[chunk].to_pylist()[:-1]) < 1000
        for chunk in chunks
    )
