"""Language-aware document quality rules, implemented with built-in DataFrame functions only.

Prose in a given language has stable distributions of character classes and common words. Menus,
all-caps text, symbol noise and word lists don't. A document is rejected if, for every language, the
Jensen-Shannon distance of either histogram is too large. Reference distributions are fitted on the
corpus itself, and evaluating a document requires no shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spinlog.llm.frames import (
    has_word,
    let_bind,
    split_lines,
    evaluate_once,
    mask_columns,
    restore_columns,
    words,
)
from spinlog.operators.ordering import top_k_per_group

SYMBOLS = "#*$%&|<>"

# Lowercase/caseless letters, uppercase letters, digits and punctuation. The rest is a fifth class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}",
)

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
QUALITY_RESULT_COLUMNS = [
    "base_failed",
    "kept",
    "reference",
    "character_distance",
    "word_distance",
]

_REFERENCES_SCHEMA = (
    "array<struct<language string, character_shares array<double>, words array<string>, "
    "word_shares array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference histograms for a language. The last `word_shares` entry covers all other words."""

    language: str
    character_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds. Distances range from 0 (equal histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    # Threshold for very long texts. Shorter texts get extra tolerance for sampling noise.
    max_word_distance: float = 0.15
    # Minimum sample sizes (characters, expected common words) for each histogram to be checked.
    min_characters: int = 100
    min_common_words: int = 10


def fit_references(
    docs: DataFrame,
    n_common_words: int = 20,
    min_words: int = 50,
    min_documents: int = 5,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` on all of its texts with at least `min_words` words.

    A null or missing `lang` is treated as a language with an empty name. Languages with fewer than
    `min_documents` eligible texts are skipped, since a text would mostly be compared with itself.
    """
    eligible_docs = docs.select(
        _language_column(docs).alias("language"),
        "text",
        evaluate_once(words("text")).alias("words"),
    ).filter(size("words") >= max(min_words, 1))
    doc_shares = eligible_docs.withColumn(
        "shares", evaluate_once(_character_shares(array_join("words", "")))
    )
    # Medians are robust to low-quality documents in the corpus, and rounding bounds memory usage.
    median_shares = [
        median(F.round(get("shares", i), 3)) for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    language_stats = (
        doc_shares.groupBy("language")
        .agg(
            F.count("*").alias("documents"), F.sum(size("words")), array(median_shares)
        )
        .filter(col("documents") >= min_documents)
        .orderBy(desc("documents"), "language")
        .collect()
    )
    training_docs = eligible_docs.filter(
        col("language").isin([row.language for row in language_stats])
    )
    exploded_words = training_docs.select("language", explode("words").alias("word"))
    counts = exploded_words.groupBy("language", "word").count()
    # Menu and table separators can also be frequent, so require at least one letter.
    counts = counts.withColumn(
        "is_word", evaluate_once(col("word").rlike(r"\p{L}"))
    ).filter("is_word")
    top_words = top_k_per_group(
        counts, ["language"], [desc("count"), "word"], n_common_words
    ).collect()
    top_words_by_language = defaultdict(list)
    for row in top_words:
        top_words_by_language[row.language].append((row.word, row["count"]))

    references = []
    for language, _, n_words, character_shares in language_stats:
        top_word_counts = dict(sorted(top_words_by_language[language]))
        word_counts = [
            *top_word_counts.values(),
            n_words - sum(top_word_counts.values()),
        ]
        references.append(
            LanguageReference(
                language,
                [share / (sum(character_shares) or 1) for share in character_shares],
                list(top_word_counts),
                [count / n_words for count in word_counts],
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `BASE_COLUMNS` and `QUALITY_RESULT_COLUMNS`, computed from each row's `text`.

    The base rules reject texts that are too short or have too many repeated word trigrams. Any
    other text is `kept` if it matches the `reference` for its `lang` or, since `lang` may be wrong,
    the nearest reference. A distance is null, and passes, if the text is too short to measure it or
    there is no reference. However, a text that fails the word check for its `lang` must pass the
    word check for another language with a non-null distance.

    If a `lang` has no reference, its common words are unknown. Its texts get a null word distance,
    and their character distribution is compared with the nearest reference.

    Null text is treated as empty. Rows are evaluated independently, regardless of their IDs. Other
    columns are preserved unless their names collide with an added column.
    """
    with_metrics = _with_base_metrics(mask_columns(docs, "text", "lang"))
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    all_references = from_json(
        lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_SCHEMA
    )
    lang_references = F.filter(
        all_references, lambda reference: reference.language == _language_column(docs)
    )
    has_reference = size("own") > 0
    vocabulary = sorted({word for reference in references for word in reference.words})

    def compute_distances(candidates: Column) -> Column:
        return transform(
            candidates,
            lambda reference: _reference_distances(
                reference, thresholds, has_reference
            ),
        )

    def is_valid_fallback(candidate: Column) -> Column:
        return (zeroifnull("fit.word_strain") <= 1) | isnotnull(candidate.word_distance)

    nearest_match = array_min(
        F.filter(compute_distances(all_references), is_valid_fallback)
    )
    selected_match = when(col("fit.strain") <= 1, col("fit")).otherwise(nearest_match)
    with_distances = (
        with_metrics.withColumn(
            "shares", evaluate_once(_character_shares(col("characters")))
        )
        .withColumn(
            "common",
            evaluate_once(F.filter("words", lambda word: word.isin(vocabulary))),
        )
        .withColumn("own", evaluate_once(lang_references))
        .withColumn("fit", evaluate_once(array_min(compute_distances(col("own")))))
        .withColumn("fit", evaluate_once(selected_match))
    )
    evaluated = with_distances.select(
        "*",
        "fit.*",
        base_failed.alias("base_failed"),
        (~base_failed & (zeroifnull("fit.strain") <= 1)).alias("kept"),
    )
    return restore_columns(evaluated, docs, BASE_COLUMNS + QUALITY_RESULT_COLUMNS)


def drop_rejected(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Fit references on `docs` and return the rows that pass `evaluate_quality`, unchanged."""
    evaluated = evaluate_quality(
        mask_columns(docs, "text", "lang"), fit_references(docs), thresholds
    )
    return restore_columns(evaluated.filter("kept"), docs)


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability vectors."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        shares, other_shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return sqrt(greatest(_array_sum(terms, 0.0), lit(0.0)))


def _language_column(docs: DataFrame) -> Column:
    return coalesce("lang", lit("")) if "lang" in docs.columns else lit("")


def _array_sum(values: Column, zero: int | float) -> Column:
    return aggregate(values, lit(zero), lambda total, value: total + value)


def _character_shares(characters: Column) -> Column:
    """Return the proportion of characters in each class. Only the first class needs a full scan."""
    classes = CHARACTER_CLASSES

    def compute_shares(total: Column, remainder: Column) -> Column:
        remaining_lengths = [total, length(remainder)]
        for i in range(2, len(classes) + 1):
            remaining_lengths.append(
                length(regexp_replace(remainder, f"[{''.join(classes[1:i])}]+", ""))
            )
        counts = [
            before - after for before, after in pairwise([*remaining_lengths, lit(0)])
        ]
        return transform(array(counts), lambda count: try_divide(count, total))

    first_pass = struct(
        length(characters).alias("total"),
        # Try the ASCII range first because it matches much faster than Unicode properties.
        regexp_replace(characters, f"[a-z]+|[{classes[0]}]+", "").alias("rest"),
    )
    return let_bind(
        first_pass, lambda result: compute_shares(result.total, result.rest)
    )


def _reference_distances(
    reference: Column, thresholds: QualityThresholds, check_words: Column
) -> Column:
    """Return a struct of `strain` (max distance/threshold ratio), then distances to `reference`."""
    n_words = col("n_words")
    common_words = col("common")
    counts = transform(
        reference.words,
        lambda word: size(common_words) - size(array_remove(common_words, word)),
    )
    counts = let_bind(
        counts,
        lambda bins: array_append(bins, (n_words - _array_sum(bins, 0)).cast("int")),
    )
    word_shares = transform(counts, lambda count: try_divide(count, n_words))
    expected_common_words = n_words * (1 - element_at(reference.word_shares, -1))
    distances = struct(
        when(
            col("word_chars") >= thresholds.min_characters,
            jensen_shannon_distance(col("shares"), reference.character_shares),
        ).alias("characters"),
        when(
            check_words & (expected_common_words >= thresholds.min_common_words),
            jensen_shannon_distance(word_shares, reference.word_shares),
        ).alias("words"),
    )
    # A sample of n words diverges from its source distribution by about bins / (8 n ln 2) bits.
    sampling_noise = try_divide(size(reference.words), 8 * math.log(2) * n_words)
    word_threshold = sqrt(thresholds.max_word_distance**2 + 2 * sampling_noise)
    return let_bind(
        distances,
        lambda distance: struct(
            greatest(
                distance.characters / thresholds.max_character_distance,
                distance.words / word_threshold,
            ).alias("strain"),
            reference.language.alias("reference"),
            distance.characters.alias("character_distance"),
            distance.words.alias("word_distance"),
            (distance.words / word_threshold).alias("word_strain"),
        ),
    )


def _with_repeated_trigrams(docs: DataFrame) -> DataFrame:
    """Add `starts`, the sorted start positions of the repeated trigrams in each row's `words`.

    Sorting by hash cheaply finds a small candidate set, which is then verified by sorting by text.
    """
    all_words = col("words")
    hashes = col("hashes")
    trigrams = col("windows")

    def sliding_windows(values: Column, width: int) -> Column:
        count = greatest(size(values) - width + 1, lit(0))
        return arrays_zip(
            *(F.slice(values, offset + 1, count) for offset in range(width))
        )

    def pack_hash_and_start(trigram: Column, start: Column) -> Column:
        return shiftleft(xxhash64(trigram), 32).bitwiseOR(start.cast("long"))

    def has_same_hash(pair: Column) -> Column:
        return shiftright(pair["0"].bitwiseXOR(pair["1"]), 32) == 0

    def get_trigram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(" ", *(all_words[start + offset] for offset in range(3)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def is_repeated(trigram: Column, index: Column) -> Column:
        return trigram.phrase.isin(
            *(get(trigrams, index + offset).phrase for offset in (-1, 1))
        )

    hash_matches = F.filter(sliding_windows(hashes, 2), has_same_hash)
    candidates = let_bind(
        hash_matches, lambda pairs: array_union(pairs["0"], pairs["1"])
    )
    packed_hashes = transform(sliding_windows(all_words, 3), pack_hash_and_start)
    return (
        docs.withColumn("hashes", evaluate_once(sort_array(packed_hashes)))
        .withColumn(
            "windows", evaluate_once(sort_array(transform(candidates, get_trigram)))
        )
        .withColumn(
            "starts",
            evaluate_once(
                sort_array(F.filter(trigrams, is_repeated).getField("start"))
            ),
        )
    )


def _with_base_metrics(docs: DataFrame) -> DataFrame:
    all_words = col("words")
    starts = col("starts")
    newly_covered = transform(
        starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
    )
    metrics = [
        size(all_words),
        length("characters"),
        regexp_count("characters", lit(f"[{SYMBOLS}]")),
        size("lines") - size(array_distinct("lines")),
        _array_sum(newly_covered, 0),
    ]
    metric_columns = [
        metric.cast("long").alias(name) for name, metric in zip(BASE_COLUMNS, metrics)
    ]
    return (
        _with_repeated_trigrams(docs.withColumn("words", evaluate_once(words("text"))))
        .withColumn("characters", evaluate_once(array_join(all_words, "")))
        .withColumn("lines", evaluate_once(F.filter(split_lines("text"), has_word)))
        .select("*", inline(array(struct(metric_columns))))
    )
