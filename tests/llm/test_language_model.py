import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from spinlog.llm import language_model, queries, sharded_models
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_text,
    table_rows,
    with_conflicting_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def get_contexts(text, order):
    """Yield each symbol in the text with its contexts, longest first."""
    symbols = (*["start"] * order, *" ".join(tokenize(text)[:-1]).encode(), "end")
    for pos in range(order, len(symbols)):
        yield symbols[pos], [
            symbols[start:pos] for start in range(pos - order, pos + 1)
        ]


def reference_ppm_scorer(texts, order):
    """Return a reference PPM log-probability scorer that uses escapes and symbol exclusion."""
    trie = defaultdict(Counter)
    for text in texts:
        for symbol, contexts in get_contexts(text, order):
            for context in contexts:
                trie[context][symbol] += 1

    def probability(symbol, contexts):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(trie.get, contexts)):
            total = len(counts) + sum(
                count for other, count in counts.items() if other not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = (
                escape_prob * len(counts) / total,
                excluded | counts.keys(),
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in get_contexts(text, order)
    )


def reference_scores(docs, train_texts, order):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    ppm_scorer = reference_ppm_scorer(train_texts, order)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), base_score, ppm_scorer(text)


def assert_scores(result_df, expected):
    actual = result_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    actual, expected = (
        sorted(x, key=lambda r: (repr(r[:3]), r[4])) for x in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(("order", "n_trained"), [(0, 20), (6, 20), (2, 0)])
def test_edge_case_and_unseen_text_scores_match_reference(
    frame_of, monkeypatch, order, n_trained
):
    monkeypatch.setattr(sharded_models, "COUNTS_PER_MERGE", 100)
    train_docs = [
        (0, None),
        (1, "A\nb"),
        (1, "A\nb"),
        *((n, generate_text(n, 60)) for n in range(2, 20)),
    ]
    docs = [*train_docs, (30, generate_text(30, 20_000)), *EDGE_CASE_ROWS]
    train_df = with_conflicting_columns(frame_of(train_docs[:n_trained]))
    model = language_model.train_partial_match(train_df, order)
    baseline = language_model.train_unigrams(train_df)
    result_df = language_model.score(
        with_conflicting_columns(frame_of(docs)), model, baseline
    )
    assert_scores(
        result_df,
        reference_scores(docs, [text for _, text in train_docs[:n_trained]], order),
    )


def test_query_trains_on_90_percent_and_scores_holdout(spark, small_dir, as_if_large):
    docs = table_rows(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    result_df = queries.score_language(spark, small_dir)
    assert_scores(result_df, reference_scores(docs, train_texts, 4))

    held_out_rows = result_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {
        sum(len(tokenize(t)) for t in train_texts)
    }
    assert statistics.median(row.bits_per_byte for row in held_out_rows) < 3


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.score_language(spark, empty_corpus).collect() == []


def test_rejects_order_too_large_for_context_key(frame_of):
    with pytest.raises(ValueError):
        language_model.train_partial_match(frame_of([]), order=7)
