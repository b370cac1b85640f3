"""A quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps
text, symbol noise and repeated words in any language. Each indicator is scaled by its log-count
ratio between the classes, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008). Training uses a bounded sample of the labelled rows. Scoring is a single pass
with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, isnotnull, xxhash64

from spinlog.llm import arrays

# The model stores a ratio and a weight for each of 2^18 hash slots, regardless of corpus size.
SLOT_BITS = 18

WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)

# One in this many sampled rows is held out from training for probability calibration.
CALIBRATE_ONE_IN = 5

Features = np.ndarray


@dataclass(frozen=True)
class Classifier:
    """The log odds of label 1 are `bias` plus `weights` times the scaled, normalized indicators."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null or blank text is scored as having no n-grams."""

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays.iter_text_chunks(batches):
                yield pa.array(_sigmoid(self.margins(extract_ngram_features(texts))))

        return probability(text)

    def margins(self, rows: Sequence[Features]) -> np.ndarray:
        return (
            np.array(
                [
                    self.weights[row] @ _scale_and_normalize(row, self.ratios)
                    for row in rows
                ]
            )
            + self.bias
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_indicators: int = 10_000_000,
    cost: float = 1.0,
) -> Classifier:
    """Fit a classifier on the `text` of documents whose `doc_id` has a `label` of 0 or 1.

    Samples the first `max_rows` labelled ids in hash order, stopping early once the sample reaches
    `max_indicators` n-gram indicators. Texts are never truncated. Null ids, other label values and
    ids with conflicting labels are ignored, duplicate rows count once, and null text is treated as
    empty. With fewer than two classes, every text gets the smoothed prior probability of label 1.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & isnotnull("doc_id"))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    rows = []
    classes = []
    indicator_budget = max_indicators
    sorted_sample = sample.orderBy(xxhash64("doc_id"), xxhash64("text"))
    for label, feature_bytes in sorted_sample.select(
        "label", _packed_features("text")
    ).toLocalIterator():
        rows.append(np.frombuffer(feature_bytes, np.int32))
        classes.append(label == 1)
        indicator_budget -= len(rows[-1])
        if indicator_budget <= 0 or len(rows) == max_rows:
            break
    return fit_sample(rows, np.array(classes, bool), cost)


def fit_sample(
    rows: Sequence[Features], classes: np.ndarray, cost: float = 1.0
) -> Classifier:
    """Fit and calibrate a classifier on feature rows, which must already be shuffled."""
    holdout_mask = np.zeros(len(rows), bool)
    for class_mask in (classes, ~classes):
        holdout_mask[
            np.flatnonzero(class_mask)[CALIBRATE_ONE_IN - 1 :: CALIBRATE_ONE_IN]
        ] = True
    train_rows = [row for row, is_holdout in zip(rows, holdout_mask) if not is_holdout]
    ratios = log_count_ratios(train_rows, classes[~holdout_mask])
    if classes.all() or not classes.any():
        odds = (classes.sum() + 1) / ((~classes).sum() + 1)
        return Classifier(ratios, np.zeros_like(ratios), np.log(odds))

    weights, bias = dual_coordinate_descent(
        train_rows, classes[~holdout_mask], ratios, cost
    )
    # Calibrate on the full sample if it is too small to hold out rows from both classes.
    calibration_indices = (
        np.flatnonzero(holdout_mask)
        if len(set(classes[holdout_mask])) == 2
        else np.arange(len(rows))
    )
    margins = Classifier(ratios, weights, bias).margins(
        [rows[i] for i in calibration_indices]
    )
    slope, intercept = _platt_scaling(margins, classes[calibration_indices])
    return Classifier(ratios, slope * weights, slope * bias + intercept)


def extract_ngram_features(texts: pa.Array) -> list[Features]:
    """Return the distinct hash slots of each text's n-grams, in ascending order."""
    words, counts = arrays.split_words(texts)
    doc_indices, positions = arrays.element_positions(counts)
    hashes = arrays.hash_words(words)
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)
    ngram_specs = [
        (hashes, WORD_GRAMS),
        (_word_shapes(words) * 2 + is_repeat, SHAPE_GRAMS),
    ]
    words_remaining = counts[doc_indices] - positions
    feature_keys = []
    for tokens, widths in ngram_specs:
        for width in widths:
            starts = np.flatnonzero(words_remaining >= width)
            slots = _hash_to_slots(arrays.hash_windows(tokens, width)[starts])
            feature_keys.append(doc_indices[starts] << SLOT_BITS | slots)
    feature_keys = np.sort(np.concatenate(feature_keys))
    feature_keys = feature_keys[arrays.run_starts(feature_keys)]
    ends = np.searchsorted(feature_keys, np.arange(1, len(texts) + 1) << SLOT_BITS)
    return np.split((feature_keys & 2**SLOT_BITS - 1).astype(np.int32), ends)[:-1]


def log_count_ratios(
    rows: Sequence[Features], classes: np.ndarray, smoothing: float = 0.02
) -> np.ndarray:
    """Return the log ratio of each indicator's frequency in class 1 to its frequency in class 0.

    `smoothing` is a fraction of each class's row count, so rare indicators stay near 0 regardless
    of class size or imbalance.
    """
    counts = np.zeros((2, 2**SLOT_BITS))
    for row, label in zip(rows, classes):
        counts[int(label), row] += 1
    frequencies = (
        counts / np.maximum(np.bincount(classes, minlength=2), 1)[:, None] + smoothing
    )
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    rows: Sequence[Features],
    classes: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias minimizing half their squared norm plus `cost` times hinge loss."""
    values = [_scale_and_normalize(row, ratios) for row in rows]
    hessian_diag = [float(value @ value) + 1 for value in values]
    signs = np.where(classes, 1.0, -1.0).tolist()
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row, value, sign = rows[i], values[i], signs[i]
            gradient = sign * (float(weights.take(row) @ value) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * sign:
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
                weights[row] += step * value
                bias += step
        if max_violation < tolerance:
            break
    return weights, bias


def _packed_features(text: str) -> Column:
    @arrow_udf("binary")
    def serialize_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(
                [row.tobytes() for row in extract_ngram_features(texts)], pa.binary()
            )

    return serialize_features(text)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's first and last byte, mapping letters and digits to character classes."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    offsets = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy())
    content = arrays.concat_string_bytes(words)
    return (
        char_classes[content[offsets[:-1]]] << 8
        | char_classes[content[offsets[1:] - 1]]
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (arrays.mix_hashes(hashes) >> 64 - SLOT_BITS).view(np.int64)


def _scale_and_normalize(row: Features, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(row)
    return values / (np.sqrt(values @ values) or 1.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _platt_scaling(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log odds (Platt, 1999) by Newton's method."""
    n_positive = classes.sum()
    n_negative = (~classes).sum()
    targets = np.where(
        classes, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return coefficients[0], coefficients[1]
