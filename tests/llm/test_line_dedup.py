import random
from fractions import Fraction

import pytest

from spinlog.llm import line_dedup, queries
from spinlog.llm.frames import text_version_hash
from spinlog.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(docs_df, threshold):
    """Yield (doc_id, deduplicated text, removed lines), comparing each line to all earlier ones."""
    rows = docs_df.select("doc_id", text_version_hash("text"), "text").collect()
    word_sets = {
        (doc_id, text_hash, line_no): frozenset(split_words(line))
        for doc_id, text_hash, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and split_words(line)
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    duplicate_keys, seen = set(), set()
    for line_key, words in sorted(word_sets.items()):
        overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
        if any(
            denominator * overlap >= numerator * (total - overlap)
            for overlap, total in overlaps
        ):
            duplicate_keys.add(line_key)
        seen.add(words)
    for doc_id, text_hash, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        removed = [
            line_no
            for line_no in lines
            if (doc_id, text_hash, line_no) in duplicate_keys
        ]
        yield doc_id, text and "\n".join(
            lines[n] for n in sorted(lines.keys() - removed)
        ), removed


def generate_similar_lines(seed, count):
    """Generate lines from a small vocabulary so many pairs fall at any similarity threshold."""
    rng = random.Random(seed)
    return [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14)))
        for _ in range(count)
    ]


def test_handles_edge_cases_skewed_group_and_long_texts(
    frame_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "RARITY_COUNTERS", 64)
    common_line = generate_text("common", 50)
    long_line = generate_text("long", 30_000, 10**6)
    docs = [
        (
            n,
            f"{apply_random_edits(common_line, n, n % 12)}\n\n{generate_text(n, 20)}\nthe footer",
        )
        for n in range(200)
    ]
    docs += [(300 + n, "\n".join(generate_similar_lines(n, 20))) for n in range(20)]
    docs += [
        (400, long_line),
        (401, apply_random_edits(long_line, 1, 300)),
        (402, "again\n" * 20_000),
    ]
    docs += [
        *EDGE_CASE_ROWS,
        (9_006, "twice came that row a"),
        (9_007, "a row without an id"),
    ]
    input_df = with_conflicting_columns(frame_of(docs))
    result_df = remove_similar_lines(input_df)
    assert result_df.columns == [*input_df.columns, "n_lines", "removed_lines"]

    actual = result_df.collect()
    assert sorted_rows(
        (r.doc_id, r.text, r.removed_lines) for r in actual
    ) == sorted_rows(brute_force(input_df, 0.8))
    assert {row[2:-2] for row in actual} == {input_df.first()[2:]}


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_custom_thresholds_match_brute_force(frame_of, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "RARITY_COUNTERS", 64)
    monkeypatch.setattr(line_dedup, "FIRST_TRIES", 1)
    edited_lines = [
        apply_random_edits(generate_text(n // 4, 30), n, 10) for n in range(200)
    ]
    docs_df = frame_of(enumerate(generate_similar_lines(0, 150) + edited_lines))
    actual = remove_similar_lines(docs_df, threshold).drop("n_lines").collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(docs_df, threshold))


def test_query_matches_brute_force(spark, small_dir):
    result_df = queries.dedup_lines(spark, small_dir)
    actual = result_df.select("doc_id", "text", "removed_lines").collect()
    assert any(row.removed_lines for row in actual)
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert sorted_rows(actual) == sorted_rows(brute_force(docs_df, 0.8))


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.dedup_lines(spark, empty_corpus).collect() == []


def test_rejects_unsupported_threshold(frame_of):
    with pytest.raises(ValueError):
        remove_similar_lines(frame_of([]), threshold=0.5)
