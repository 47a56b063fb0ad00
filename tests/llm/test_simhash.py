import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from haulbook.llm import queries
from haulbook.llm.golay import flip_masks, fuzzy_keys, nearby_codewords
from haulbook.llm.simhash import (
    MAX_PAIRED_BUCKET,
    drop_near_duplicates,
    link_fingerprints,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from haulbook.llm.xxh64 import xxh64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SKEW_JOIN_CONF,
    sort_rows,
    make_skewed_documents_df,
)
from tests.support.plain_tables import table
from tests.support.sessions import configured, get_final_plan


def reference_fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def test_vectorised_xxh64_matches_reference_across_lengths():
    data = random.Random(0).randbytes(400)
    starts = np.arange(100) * 3
    ends = starts + np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends, 42).tolist() == expected


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_and_tied_bits_are_zero(width):
    texts = [*EDGE_CASE_TEXTS, "One", "a  B", "a b c d", "É É É É É"]
    actual = compute_fingerprints(pa.array(texts), width).view(np.uint64).tolist()
    assert actual == [reference_fingerprint(text, width) for text in texts]


def test_words_within_hamming_distance_two_share_codeword_for_every_syndrome():
    words = np.arange(2**11) | 0b101101110001 << 11
    codewords = nearby_codewords(words)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for mask in flip_masks(23, 2):
        assert (
            (
                (codewords[:, :, None] == nearby_codewords(words ^ mask)[:, None])
                & (codewords[:, :, None] >= 0)
            )
            .any((1, 2))
            .all()
        )


@pytest.mark.parametrize("distance", [2, 5])
def test_fingerprints_within_hamming_distance_share_bucket_key(distance):
    rng = random.Random(distance)
    for _ in range(500):
        fingerprint = rng.getrandbits(64)
        pair = np.array(
            [
                fingerprint,
                fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
            ],
            np.uint64,
        )
        keys, row_indices = fuzzy_keys(pair.view(np.int64), distance)
        assert set(keys[row_indices == 0]) & set(keys[row_indices == 1])


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 1000), (2, 3), (3, 3)])
def test_connected_components_match_brute_force_including_oversized_buckets(
    spark, distance, bucket_limit
):
    rng = random.Random(1)
    noisy_bits = range(0, 63, 5)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(4)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
        for centre in centres * 40
    }
    with configured(spark, {MAX_PAIRED_BUCKET.key: bucket_limit}):
        edges = link_fingerprints(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), distance
        ).collect()
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, reference_edges
    )
    assert (
        4
        < len(set(connected_components(fingerprints, reference_edges).values()))
        < len(fingerprints)
    )


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in table(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sort_rows(queries.simhash_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_assigns_every_edge_case_row_to_a_group(awkward):
    groups = (
        find_near_duplicate_groups(awkward).select("doc_id", "component_id").collect()
    )
    self_labelled = [(doc_id, doc_id) for doc_id in (4, 4, 5, 5, None, 8, 9, 10)]
    assert sort_rows(groups) == sort_rows([(1, 1), (2, 1), (3, 1), *self_labelled])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(awkward):
    deduplicated = drop_near_duplicates(awkward)
    assert deduplicated.columns == awkward.columns
    expected = [(doc_id, "mine") for doc_id in (1, 4, 5, 5, None, 8, 9, 10)]
    assert sort_rows(deduplicated.select("doc_id", "group").collect()) == sort_rows(
        expected
    )


def test_hot_key_is_deduplicated_across_multiple_tasks(spark):
    with configured(spark, SKEW_JOIN_CONF):
        deduplicated = drop_near_duplicates(make_skewed_documents_df(spark, 8000))
        assert re.search(
            r"WindowGroupLimit .* Partial\n(.*\n){,3}.*Join\(skew=true\)",
            get_final_plan(deduplicated),
        )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(20))


def test_empty_input_returns_empty_result(nothing):
    assert (
        find_near_duplicate_groups(nothing).collect()
        == drop_near_duplicates(nothing).collect()
        == []
    )
