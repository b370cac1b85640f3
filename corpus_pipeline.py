"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Every stage except
the last preserves its input columns. Empty input produces empty output.

    python corpus_pipeline.py --data corpus --out prepared
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from spinlog.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from spinlog.llm.frames import has_word, evaluate_once, mask_columns, restore_columns
from spinlog.llm.queries import WORD_TOKENIZER, tokenizer_file
from spinlog.session import build_session
from spinlog.sources.inputs import table_path
from spinlog.sources.scratch import materialize
from spinlog.sources.sinks import Publication

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or not natural language."""
    return quality_rules.drop_rejected(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents this leaves with no words.

    Rows with a null text or id pass through unchanged. Duplicate rows get identical results.
    """
    deduped = line_dedup.remove_similar_lines(
        _mask_passthrough_columns(docs), threshold=0.8
    )
    return _drop_emptied_documents(deduped, "removed_lines", docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster.

    Texts with no words form one cluster. Duplicate rows are kept once, and null ids are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents this leaves with no words.

    Rows with a null text or id pass through unchanged. Duplicate rows get identical results.
    """
    deduped = substring_dedup.remove_repeated_passages(
        _mask_passthrough_columns(docs), min_words=13
    )
    return _drop_emptied_documents(deduped, "spans", docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token `ids`, checksum and packed position.

    A null text yields only the end token. Use `packing.assemble_sequences` to build the sequences.
    """
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_file(WORD_TOKENIZER), capacity=2048
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")), capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", dedup_substrings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_and_save_stages(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but save each stage's output to `out_dir/<stage>` and return all outputs.

    Writes are atomic and completed stages are skipped, so an interrupted job resumes where it
    stopped. Use a new `out_dir` for different input documents.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    results = {}
    for name, stage in STAGES:
        publication = Publication(spark, f"{out_dir}/{name}")
        try:
            tables = publication.read()
            log.info("%s was done by an earlier run", name)
        except FileNotFoundError:
            tables = None
        tables = tables or publication.replace({"rows": stage(spark, docs, data_dir)})
        docs = results[name] = tables["rows"]
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    with build_session("spinlog-corpus") as spark:
        for name, df in run_and_save_stages(spark, args.data, args.out).items():
            print(f"{name}: {df.count()} rows")


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    return mask_columns(docs, "doc_id", "text", "n_chars")


def _drop_emptied_documents(
    deduped: DataFrame, removals_col: str, docs: DataFrame
) -> DataFrame:
    """Drop documents that deduplication left with no words, and update `n_chars`."""
    deduped = deduped.withColumn("text", evaluate_once(col("text")))
    is_unchanged = size(removals_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return restore_columns(deduped.filter(is_unchanged | has_word(col("text"))), docs)


if __name__ == "__main__":
    main()
