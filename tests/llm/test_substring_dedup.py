import hashlib
import random

import pyarrow as pa
import pytest

from spinlog.llm import queries, substring_dedup
from spinlog.llm.substring_dedup import (
    greedy_factors,
    remove_repeated_passages,
    shared_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
    split_words,
)


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force(docs, width):
    """Yield (doc_id, original word count, words left after deduplication) for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(split_words(text), width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words, width)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed.update(range(start, start + width))
        yield doc_id, len(words), [
            word for n, word in enumerate(words) if n not in removed
        ]


def test_greedy_factors_are_leftmost_longest_matches():
    assert list(greedy_factors("abcabxbc", "abcd")) == [(0, 3), (3, 5), (5, 6), (6, 8)]


def test_finds_match_across_factor_boundary():
    assert shared_spans(list("abcde"), list("abc-bcde"), min_words=4) == [(1, 5)]


def test_spans_cover_exactly_the_shared_windows():
    rng = random.Random(1)
    for _ in range(500):
        target, reference = (rng.choices(letters, k=40) for letters in ("aabbc", "ab"))
        width = rng.randint(1, 7)
        reference_windows = set(windows(reference, width))
        starts = [
            n
            for n, window in enumerate(windows(target, width))
            if window in reference_windows
        ]
        actual = {
            n for span in shared_spans(target, reference, width) for n in range(*span)
        }
        assert actual == {start + offset for start in starts for offset in range(width)}


def test_handles_edge_cases_frequent_passage_and_long_text(
    frame_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "ENTRIES_PER_MERGE", 100)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    docs = [
        (n, f"{generate_text(n, n % 20)}\n{passage}  {generate_text(-n, 9, 3)}")
        for n in range(150)
    ]
    docs += [
        (200, long_text),
        (201, long_text[100_000:]),
        (202, "again " * 500),
        *EDGE_CASE_ROWS,
    ]
    docs += [
        (9_007, "another text under that id " * 2),
        (9_008, "a row without an id " * 5),
    ]
    input_df = with_conflicting_columns(frame_of(docs))
    result_df = remove_repeated_passages(input_df, min_words=5, block_words=16)
    assert result_df.columns == [*input_df.columns, "spans"]

    results = result_df.collect()
    word_counts = [
        len(split_words(r.text)) + sum(end - start for start, end in r.spans)
        for r in results
    ]
    actual = [
        (row.doc_id, n_words, split_words(row.text))
        for row, n_words in zip(results, word_counts)
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force(docs, 5))
    assert all(row[:2] in docs for row in results if not row.spans)
    assert {row[2:-1] for row in results} == {input_df.first()[2:]}


def test_removes_cross_partition_duplicate_from_every_block(frame_of):
    passage = generate_text("passage", 13, stem="p")
    text_with_repeats = " ".join(f"{generate_text(n, 287)} {passage}" for n in range(4))
    docs_df = frame_of([(1, passage)]).union(frame_of([(2, text_with_repeats)]))
    actual = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == [
        [],
        [(end - 13, end) for end in (300, 600, 900, 1_200)],
    ]


def test_merge_keeps_all_blocks_when_lower_doc_id_arrives_later(monkeypatch):
    monkeypatch.setattr(substring_dedup, "ENTRIES_PER_MERGE", 0)
    docs = [(3, "a " * 8), (2, "a " * 12), (1, "a a")]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]}) for doc_id, text in docs
    ]
    index_batches = list(
        substring_dedup._build_index_buckets(
            batches, min_words=2, block_words=4, buckets=1
        )
    )
    links = pa.concat_batches(
        list(substring_dedup._bucket_links(iter(index_batches)))
    ).to_pylist()
    actual = sorted(
        (link["doc_id"], link["block"], link["reference_id"]) for link in links
    )
    assert actual == [(2, 0, 1), (2, 1, 1), (2, 2, 1), (3, 0, 2), (3, 1, 2)]
    assert [len(batch["block"].flatten()) for batch in index_batches] == [2, 3, 1]


def test_preserves_whitespace_in_remaining_text(frame_of):
    docs_df = frame_of([(1, "b c d"), (2, " a\nb\tc d\ne  f\n")]).selectExpr(
        "*", "0 AS spans"
    )
    actual = remove_repeated_passages(docs_df, min_words=3).orderBy("doc_id").collect()
    assert actual == [(1, "b c d", []), (2, " a\ne  f\n", [(1, 4)])]


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_query_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force(docs, 13)
    ]
    assert any(row[2] for row in expected)
    assert sorted_rows(
        queries.dedup_substrings(spark, data_dir).drop("spans").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.dedup_substrings(spark, empty_corpus).collect() == []


def test_rejects_zero_min_words(frame_of):
    with pytest.raises(ValueError):
        remove_repeated_passages(frame_of([]), min_words=0)
