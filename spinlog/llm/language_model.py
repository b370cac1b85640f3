"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, counted over all training texts and stored as a table. Each
byte is coded in the longest context in which it was observed. Every longer context adds an escape
cost, estimated by method C from its number of distinct bytes, and excludes those bytes from the
shorter contexts. A word unigram model serves as a baseline.

Both models split a text into words, lowercase ASCII letters and append an end-of-text marker.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    log10,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from spinlog.llm import arrays
from spinlog.llm.frames import job_steps
from spinlog.llm.sharded_models import ModelLookup, count_keys, sum_values
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import Save, materialize

ALPHABET = 256

# Sentinels for the escape symbol, end-of-text marker and start padding. UTF-8 never uses them.
ESCAPE, END, START = 0xFD, 0xFE, 0xFF

# A key packs a leading 1 bit, the context bytes and the next byte. Higher orders overflow a long.
MAX_ORDER = 6


@dataclass(frozen=True)
class PartialMatchModel:
    """PPM model. In `trie`, `value` is the log10 probability of a byte or escape in a context."""

    order: int
    trie: DataFrame

    def lookup(self) -> ModelLookup:
        return ModelLookup(
            partial(byte_keys, order=self.order), self._with_log_probabilities
        )

    def _with_log_probabilities(self, requests: DataFrame, save: Save) -> DataFrame:
        requested_keys = save(
            requests.select("key").distinct().join(self.trie, "key", "left")
        )
        unseen_keys = requested_keys.filter(isnull("value")).select("key")
        log_probs = requested_keys.dropna().unionByName(
            save(self._after_escapes(unseen_keys))
        )
        return requests.join(log_probs, "key")

    def _after_escapes(self, unseen_keys: DataFrame) -> DataFrame:
        """Back off to the longest context containing each byte, adding the escape costs."""
        depth = col("depth")
        is_escape = _last_byte(col("key")) == ESCAPE
        suffix = _suffix_key(col("asked"), depth)
        backoff_keys = unseen_keys.select(
            col("key").alias("asked"), _explode_depths(self.order)
        ).select(
            "*", explode(array(suffix, _escape_key(_context_key(suffix)))).alias("key")
        )
        matches = lookup_join(backoff_keys, self.trie, "key", spread_by="asked")
        match_depth = F.max(when(~is_escape, depth).otherwise(-1)).over(
            Window.partitionBy("asked")
        )
        contributes = when(is_escape, depth > match_depth).otherwise(
            depth == match_depth
        )
        terms = matches.withColumn("is_paid", contributes).filter("is_paid")
        uniform_fallback = when(bool_and(is_escape), -math.log10(ALPHABET)).otherwise(
            0.0
        )
        by_key = terms.groupBy(col("asked").alias("key"))
        return by_key.agg((F.sum("value") + uniform_fallback).alias("value"))


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with a `count` per 64-bit token hash (`key`) and additive smoothing totals."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    def lookup(self) -> ModelLookup:
        """Return a lookup of each known token's log10 probability relative to an unknown token."""
        log_ratio = log10(col("count") / self.smoothing + 1)
        log_ratios = self.counts.select("key", log_ratio.alias("value"))
        return ModelLookup(
            word_keys, lambda requests, _: requests.join(log_ratios, "key")
        )

    def unknown_log10(self) -> float:
        return math.log10(
            self.smoothing / (self.n_tokens + self.smoothing * (self.n_distinct + 1))
        )


def train_partial_match(docs: DataFrame, order: int = 4) -> PartialMatchModel:
    """Train a PPM model on `text` with contexts of up to `order` bytes, treating nulls as empty."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    full_order_counts = count_keys(docs, partial(byte_keys, order=order)).select(
        "*", _explode_depths(order)
    )
    counts = full_order_counts.groupBy(
        _suffix_key(col("key"), col("depth")).alias("key"), "depth"
    )
    counts = counts.agg(F.sum("count").alias("count"))
    # A context has at most 256 rows. Its mass is the sum of their counts plus one escape per row.
    mass = F.sum(col("count") + 1).over(Window.partitionBy(_context_key(col("key"))))
    with job_steps(docs.sparkSession) as save:
        nodes = save(counts.withColumn("mass", mass))
        log_probs = nodes.select(
            "key", log10(col("count") / col("mass")).alias("value")
        )
        return PartialMatchModel(
            order, materialize(log_probs.unionByName(_compute_escapes(nodes)))
        )


def train_unigrams(docs: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Train a unigram model on `text`. A null text contributes only the end-of-text marker."""
    with job_steps(docs.sparkSession):
        counts = materialize(count_keys(docs, word_keys))
    n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct, smoothing)


def score(
    docs: DataFrame, model: PartialMatchModel, baseline: UnigramModel
) -> DataFrame:
    """Return each row's `doc_id` and the log10 probabilities of its `text`.

    `score` and `bits_per_byte` come from the PPM model, which counts the end-of-text marker as a
    byte. `base_score`, `n_tokens` and `n_known` come from the baseline. Null text is treated as
    empty. Rows are scored independently, regardless of id, and other columns are ignored. A model
    trained on no rows assigns equal probability to all bytes.
    """
    sums = sum_values(docs, {"tokens": baseline.lookup(), "bytes": model.lookup()})
    token_stats = col("tokens")
    byte_stats = col("bytes")
    log_prob = byte_stats.total - (byte_stats.n_keys - byte_stats.n_found) * math.log10(
        ALPHABET
    )
    return sums.select(
        "doc_id",
        token_stats.n_keys.alias("n_tokens"),
        token_stats.n_found.alias("n_known"),
        (token_stats.total + token_stats.n_keys * baseline.unknown_log10()).alias(
            "base_score"
        ),
        log_prob.alias("score"),
        (-log_prob * math.log2(10) / byte_stats.n_keys).alias("bits_per_byte"),
    )


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with a 0 terminating each text, and the key count per text."""
    words, counts = arrays.split_words(pc.ascii_lower(texts))
    return (
        np.insert(arrays.hash_words(words).view(np.int64), np.cumsum(counts), 0),
        counts + 1,
    )


def byte_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-order key of each byte and end-of-text marker, and the key count per text.

    Words are joined with a single space.
    """
    words, counts = arrays.split_words(pc.ascii_lower(texts))
    words_by_text = arrays.to_list_array(
        words.cast(pa.binary()), arrays.lengths_to_offsets(counts)
    )
    normalized = pc.binary_join(words_by_text, b" ")
    delimited = pc.binary_join_element_wise(
        bytes([START] * order), normalized, bytes([END]), b""
    )
    content = arrays.concat_string_bytes(delimited)
    padded = np.concatenate([np.zeros(7, np.uint8), content])
    last_eight_bytes = np.ndarray(len(content), ">i8", padded, strides=1)
    leading_one = 1 << 8 * (order + 1)
    keys = (
        last_eight_bytes.astype(np.int64)[content != START] & leading_one - 1
        | leading_one
    )
    return keys, pc.binary_length(normalized).to_numpy().astype(np.int64) + 1


def _compute_escapes(nodes: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, adjusted for exclusion.

    A context's bytes all occur in the next shorter context too, so excluding them rescales its
    remaining probabilities by a single factor. The empty context backs off to a uniform
    distribution over the unseen bytes.
    """
    higher_order = nodes.withColumn(
        "shorter", _suffix_key(col("key"), col("depth") - 1)
    )
    lower_order = nodes.select("key", "count", "mass").toDF(
        "shorter", "excluded", "shorter_mass"
    )
    uniform_defaults = {"excluded": 1, "shorter_mass": ALPHABET}
    contexts = higher_order.join(lower_order, "shorter", "left").fillna(
        uniform_defaults
    )
    escape_prob = count("*") / F.max("mass")
    exclusion_factor = F.max("shorter_mass") / (
        F.max("shorter_mass") - F.sum("excluded")
    )
    by_context = contexts.groupBy(_escape_key(_context_key(col("key"))).alias("key"))
    return by_context.agg(log10(escape_prob * exclusion_factor).alias("value"))


def _explode_depths(order: int) -> Column:
    return explode(sequence(lit(0), lit(order))).alias("depth")


def _suffix_key(key: Column, depth: Column) -> Column:
    """Return the key for the same byte with its context truncated to the last `depth` bytes."""
    leading_one = call_function("shiftleft", lit(1).cast("long"), 8 * (depth + 1))
    return key % leading_one + leading_one


def _context_key(key: Column) -> Column:
    return shiftright(key, 8)


def _last_byte(key: Column) -> Column:
    return key % 256


def _escape_key(context: Column) -> Column:
    return shiftleft(context, 8) + ESCAPE
