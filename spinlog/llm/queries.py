"""Queries that run the corpus operators with standard settings, given a session and data directory.

Each query processes a full table and reports on every row, replacing large outputs with digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from spinlog.llm import (
    embedding_dedup,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    warc,
)
from spinlog.llm.bpe import TokenAutomaton
from spinlog.llm.frames import evaluate_once, words
from spinlog.sources.inputs import table_path
from spinlog.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and report the removals."""
    deduped = substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir), min_words=13
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped.withColumn("kept", evaluate_once(words("text"))).select(
        "doc_id",
        (size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "spans",
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    labels = _read(spark, data_dir, "labels", "doc_id", "quality").toDF(
        "doc_id", "label"
    )
    score = quality_classifier.fit(docs, labels.filter(~held_out)).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.7).cast("int"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and pass/fail result."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_references(docs)
    ).drop("text", "lang")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line."""
    deduped = line_dedup.remove_similar_lines(
        _read_texts(spark, data_dir), threshold=0.8
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and decoded text."""
    automaton = TokenAutomaton.from_file(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    tokenized = _read_texts(spark, data_dir).withColumn(
        "trip", automaton.round_trip("text")
    )
    joined_ids = array_join(col("trip.ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance up to 2)."""
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, radius=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for large duplicate payloads, and read them back."""
    archive_dir = scratch_folder(spark, "archives")
    pages = _read(spark, data_dir, "pages", "page_id", "url", "html")
    warc.write_archives(pages, archive_dir, min_revisit_bytes=1000)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained with a 10% holdout."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, folds=10)
    model = language_model.train_partial_match(docs.filter(~held_out), order=4)
    baseline = language_model.train_unigrams(docs.filter(~held_out), smoothing=0.1)
    return language_model.score(docs, model, baseline).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93) and duplicate group."""
    vectors = _read(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    return embedding_dedup.near_duplicate_vectors(vectors, min_cosine=0.93)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        _read_texts(spark, data_dir), tokenizer_path, capacity=2048, end_id=0
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )
