import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from spinlog.llm import quality_rules, queries
from spinlog.llm.quality_rules import BASE_COLUMNS, fit_references, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMA,
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
    split_words,
)

SCHEMA_WITH_LANGUAGE = f"{SCHEMA}, lang string"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


@pytest.fixture(scope="module")
def references(frame_of):
    docs = [
        (n, generate_text(n, 400, stem=stem), stem) for stem in "wz" for n in range(20)
    ]
    docs += [
        (50, generate_text(50, 400, stem="q"), "rare"),
        (51, "#" * 9 + " !!" * 400, "w"),
    ]
    return fit_references(frame_of(docs, SCHEMA_WITH_LANGUAGE))


def test_references_cover_languages_with_enough_text(references):
    assert [reference.language for reference in references] == ["w", "z"]
    counts = Counter(
        word for n in range(20) for word in split_words(generate_text(n, 400, stem="z"))
    )
    frequencies = [counts[word] / 8_000 for word in references[1].words]
    assert sorted(frequencies) == sorted(
        count / 8_000 for _, count in counts.most_common(20)
    )
    assert references[1].word_shares == pytest.approx(
        [*frequencies, 1 - sum(frequencies)]
    )
    assert references[0].character_shares == [1, 0, 0, 0, 0]


def test_each_of_many_languages_uses_its_own_reference(frame_of):
    stems = [
        first + second
        for first in "abcdefghijklmno"
        for second in "abcdefghijklmnopqrst"
    ]
    rows = [
        (n, generate_text(n, 100, stem=f"{stem}x"), stem)
        for stem in stems
        for n in range(5)
    ]
    docs_df = frame_of(rows, SCHEMA_WITH_LANGUAGE)
    fitted_references = fit_references(docs_df)
    results = evaluate_quality(docs_df, fitted_references).collect()
    assert (len(fitted_references), sum(row.kept for row in results)) == (300, 1_500)
    assert all(
        row.reference == row.lang and row.word_distance is not None for row in results
    )


def test_language_without_reference_falls_back_to_character_distribution(
    frame_of, references
):
    text = generate_text("fresh", 300, stem="q")
    # The uppercase text is synthetic test data.
    docs_df = frame_of(
        [(1, text, "rare"), (2, text, "w"), (3, text.upper(), "rare")],
        SCHEMA_WITH_LANGUAGE,
    )
    results = evaluate_quality(docs_df, references).orderBy("doc_id").collect()
    actual = [(row.kept, row.word_distance is None) for row in results]
    assert actual == [(True, True), (False, False), (False, True)]


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    def distance(p, q):
        return quality_rules.jensen_shannon_distance(lit(p), lit(q))

    result_df = spark.range(1).select(
        [distance([1.0, 0.0], q) for q in ([1, 0], [0, 1], [0.5, 0.5])]
    )
    assert result_df.first() == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_keeps_prose_with_any_language_label_and_rejects_low_quality_text(
    frame_of, references
):
    words = split_words(generate_text("fresh", 300))
    # Synthetic low-quality texts.
    low_quality_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word}{n}" for n, word in enumerate(words)),
        " ".join(word for word in words if len(word) > 3),
    ]
    docs = [(1, " ".join(words), lang) for lang in ("w", "z", "rare", None)]
    docs += [
        (2, generate_text("brief", 50), "w"),
        *((3, text, "w") for text in low_quality_texts),
    ]
    results = evaluate_quality(
        frame_of(docs, SCHEMA_WITH_LANGUAGE), references
    ).collect()
    assert not any(row.base_failed for row in results)
    assert all(row.kept == (row.doc_id < 3) for row in results)
    assert {row.reference for row in results if row.kept} == {"w"}


def test_only_passing_word_check_overrides_failed_word_check(frame_of, references):
    # Synthetic data: a word list, and a language whose top words are too rare for the word check.
    sparse_reference = quality_rules.LanguageReference(
        "sparse", [1.0, 0, 0, 0, 0], ["s"], [0.01, 0.99]
    )
    text = generate_text("fresh", 300)
    word_list = " ".join(word for word in split_words(text) if len(word) > 3)
    docs_df = frame_of(
        [(1, word_list, "w"), (2, text, "z"), (3, text, "sparse")], SCHEMA_WITH_LANGUAGE
    )
    results = (
        evaluate_quality(docs_df, [*references, sparse_reference])
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in results)
    actual = [(row.kept, row.reference, row.word_distance is None) for row in results]
    assert actual == [(False, "w", False), (True, "w", False), (True, "sparse", True)]


def test_metrics_match_reference_for_edge_cases_and_long_texts(frame_of, references):
    docs = [
        (1, "a b c\n \na b c\n \na b c\r\n<b> | #"),
        (2, "x " * 100_000),
        *EDGE_CASE_ROWS,
    ]
    docs += [
        (3, generate_text(3, 100_000)),
        *((n, generate_text(n, n, 4)) for n in range(60)),
    ]
    input_df = with_conflicting_columns(frame_of(docs, SCHEMA_WITH_LANGUAGE))
    result_df = evaluate_quality(input_df, references)
    actual = result_df.select("doc_id", *BASE_COLUMNS, "base_failed", "words").collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_metrics(text), "words") for doc_id, text in docs
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [3]


def test_only_base_rules_apply_without_references(frame_of):
    docs_df = with_conflicting_columns(
        frame_of(
            [(1, generate_text(1, 60).upper()), *EDGE_CASE_ROWS], SCHEMA_WITH_LANGUAGE
        )
    )
    assert (
        quality_rules.drop_rejected(docs_df).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_language_column_is_optional(frame_of):
    docs = [
        *((n, generate_text(n, 400)) for n in range(10)),
        (10, generate_text(10, 400).upper()),
    ]
    assert sorted_rows(
        quality_rules.drop_rejected(frame_of(docs)).collect()
    ) == sorted_rows(docs[:10])


def test_query_keeps_good_documents_and_rejects_bad_ones(spark, medium_dir):
    result_df = queries.judge_quality(spark, medium_dir)
    assert not re.search(
        "Exchange|Python|Arrow", result_df._jdf.queryExecution().simpleString()
    )
    results = result_df.collect()
    docs = table_rows(medium_dir, "documents", "doc_id", "text")
    assert sorted_rows(row[:7] for row in results) == sorted_rows(
        (n, *reference_metrics(text)) for n, text in docs
    )

    labels = dict(table_rows(medium_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.judge_quality(spark, empty_corpus).collect() == []
