import zlib

import numpy as np
import pyarrow as pa
import pytest

from spinlog.llm import quality_classifier, queries
from spinlog.llm.quality_classifier import (
    dual_coordinate_descent,
    fit,
    extract_ngram_features,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"

# Uppercase every third text to simulate low-quality documents.
DOCS = [
    (n, generate_text(n, 40) if n % 3 else generate_text(n, 40).upper())
    for n in range(90)
]
TRUE_LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_ngram_features_are_deduplicated_and_independent_of_batch():
    texts = ["a b a b a b", None, "b", "a b a b a b a b", ""]
    batch_features = [row.tolist() for row in extract_ngram_features(pa.array(texts))]
    assert batch_features == [
        extract_ngram_features(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
    assert (
        batch_features[0] == batch_features[3]
        and batch_features[1] == batch_features[4] == []
    )


def test_log_count_ratios_favor_class_with_higher_feature_frequency():
    rows = [np.array(row) for row in ([0, 1], [0, 1], [0, 1], [0, 2])]
    ratios = quality_classifier.log_count_ratios(
        rows, np.array([True, True, True, False]), 1
    )
    assert ratios[:4] == pytest.approx([0, np.log(2), -np.log(2), 0])


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.random((60, 8)) < 0.7
    labels = rng.random(60) < 0.5
    rows = [np.flatnonzero(row) for row in features]
    ratios = rng.normal(size=8)
    weights, bias = dual_coordinate_descent(rows, labels, ratios, 1, 1e-9, 3_000)
    scaled = (
        features * ratios / np.linalg.norm(features * ratios, axis=1, keepdims=True)
    )

    def objective(params):
        margins = np.where(labels, 1, -1) * (scaled @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + step)
        for step in rng.normal(0, 0.01, (300, 9))
    )


def test_ignores_held_out_labels_and_scores_edge_case_rows(spark, corpus_of):
    docs = [*DOCS, (100, generate_text(1, 200_000)), *EDGE_CASE_ROWS]
    noisy_labels = [(n, label ^ is_held_out(n)) for n, label in TRUE_LABELS]
    noisy_labels += [
        noisy_labels[1],
        (None, 1),
        (100, None),
        (9_001, 7),
        (9_004, 0),
        (9_004, 1),
        (555, 1),
    ]
    baseline_rows, noisy_rows = (
        queries.classify_quality(
            spark, corpus_of(documents=docs, labels=labels)
        ).collect()
        for labels in (TRUE_LABELS, noisy_labels)
    )
    assert sorted_rows(baseline_rows) == sorted_rows(noisy_rows) and len(
        baseline_rows
    ) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in baseline_rows
    )
    assert set(TRUE_LABELS) <= {(row.doc_id, row.predicted) for row in baseline_rows}


@pytest.mark.parametrize(
    ("bound", "size"), [({"max_rows": 30}, 30), ({"max_indicators": 1}, 1)]
)
def test_training_sample_respects_size_limits(frame_of, monkeypatch, bound, size):
    monkeypatch.setattr(quality_classifier, "fit_sample", lambda rows, *_: len(rows))
    docs_df = with_conflicting_columns(frame_of(DOCS)).selectExpr("*", "'x' AS label")
    assert fit(docs_df, frame_of(TRUE_LABELS, LABEL_SCHEMA), **bound) == size


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    frame_of, labels, share
):
    docs_df = frame_of(DOCS)
    scores = docs_df.select(
        fit(docs_df, frame_of(labels, LABEL_SCHEMA)).score("text")
    ).collect()
    assert [score for (score,) in scores] == pytest.approx([share] * len(DOCS))


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    scored = queries.classify_quality(spark, large_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    labels = dict(table_rows(large_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        class_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.95


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.classify_quality(spark, empty_corpus).collect() == []
