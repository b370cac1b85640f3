from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spinlog.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sorted_rows,
    connected_components,
    apply_random_edits,
    generate_text,
    table_rows,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    binary_hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(column)] for column in zip(*binary_hashes))
    return int("".join(bits) or "0", 2)


def brute_force(docs):
    """Yield (doc_id, fingerprint, component_id) for each row by comparing all pairs."""
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    for (doc_id, _), fingerprint, component in zip(
        docs, fingerprints, connected_components(len(docs), edges)
    ):
        yield doc_id, fingerprint, min(
            (docs[n][0] for n in component if docs[n][0] is not None), default=None
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(monkeypatch, radius):
    monkeypatch.setattr(simhash, "COMPARISONS_AT_ONCE", 100)
    bucket_sizes = np.array([1, 63, 64, 2, 200, 1, 70])
    bit_flips = np.random.default_rng(radius).random((bucket_sizes.sum(), 64)) < 0.03
    fingerprints = ~np.packbits(bit_flips, axis=1).view(np.uint64).ravel()
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    expected = [
        (j, i)
        for i, j in combinations(range(len(fingerprints)), 2)
        if bucket_ids[i] == bucket_ids[j]
        and int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    actual = [
        pair
        for batch in simhash.close_pairs(fingerprints, bucket_sizes, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(expected) != []


def test_handles_edge_cases_and_oversized_buckets(frame_of, as_if_large):
    docs = [
        (n, apply_random_edits(generate_text("original", 300), n, n % 4))
        for n in range(150)
    ]
    docs += [
        (200, generate_text("long", 50_000)),
        (201, "Two Words"),
        (202, "two  words"),
        *EDGE_CASE_ROWS,
    ]
    input_df = with_conflicting_columns(frame_of(docs))
    actual = simhash.near_duplicate_groups(input_df, bucket_limit=16).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sorted_rows(unsigned_rows) == sorted_rows(brute_force(docs))
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 16


def test_keeps_one_row_per_duplicate_group(frame_of):
    input_df = with_conflicting_columns(frame_of(EDGE_CASE_ROWS))
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    ids = sorted(row.doc_id for row in deduplicated_df.collect())
    assert ids == [-(2**63), 9_001, 9_004, 9_005, 9_006, 9_006]


def test_query_matches_brute_force(spark, small_dir):
    docs = table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force(docs)
    ]
    assert sorted_rows(
        queries.simhash_groups(spark, small_dir).collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.simhash_groups(spark, empty_corpus).collect() == []
