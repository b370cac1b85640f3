"""Corpus-wide key counting and document scoring for models too large for a single machine.

A model is a table mapping 64-bit keys, such as words or n-grams, to numeric values. Joining every
occurrence to it would shuffle many times the corpus size. Instead, documents are hash-partitioned
into shards. Each shard looks up its distinct keys once and scores its documents against the
results. Even a hot key has only one row per shard, and a task holds one shard's results at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from spinlog.llm import arrays
from spinlog.llm.frames import partition_round_robin, job_steps, total_text_bytes
from spinlog.sources.scratch import Save, materialize

SHARD_BYTES = 32 * 2**20

# A task merges its partial counts after this many new entries, and flushes them if as many remain.
COUNTS_PER_MERGE = 2**20

# Maps texts to a flattened array of keys and the number of keys per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SUMS = "n_keys long, n_found long, total double"


@dataclass(frozen=True)
class ModelLookup:
    """A model's key extractor and lookup function, which adds `value` to rows with a known `key`."""

    keys_of: KeyExtractor
    values_of: Callable[[DataFrame, Save], DataFrame]


def count_keys(docs: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return the `count` of each `key` extracted from the `text` column."""
    count_partition = partial(_count_batch_keys, keys_of=keys_of)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_values(docs: DataFrame, lookups: Mapping[str, ModelLookup]) -> DataFrame:
    """Return each row's `doc_id` and a struct of aggregates over `text` under each lookup's name.

    The fields are `n_keys` (keys extracted), `n_found` (keys with a value) and `total` (value sum).
    """
    spark = docs.sparkSession
    n_shards = max(
        math.ceil(total_text_bytes(docs) / SHARD_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    sharded_docs = docs.select(shard.alias("shard"), "doc_id", "text")
    key_extractors = {name: lookup.keys_of for name, lookup in lookups.items()}
    with job_steps(spark) as save:
        requests = save(
            partition_round_robin(sharded_docs.drop("doc_id"), "shard", n_shards)
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_build_lookup_requests, readers=key_extractors),
                "shard int, kind int, key long",
            )
        )
        # Give documents the highest `kind` so they sort after their shard's lookup results.
        combined = sharded_docs.withColumn("kind", lit(len(lookups)))
        for kind, lookup in enumerate(lookups.values()):
            lookup_results = lookup.values_of(requests.where(col("kind") == kind), save)
            combined = combined.unionByName(lookup_results, allowMissingColumns=True)
        sum_fields = [StructField(name, StructType.fromDDL(_SUMS)) for name in lookups]
        schema = StructType([combined.schema["doc_id"], *sum_fields])
        sorted_rows = partition_round_robin(
            combined, "shard", n_shards
        ).sortWithinPartitions(
            col("shard").cast("long") * (len(lookups) + 1) + col("kind")
        )
        return materialize(
            sorted_rows.mapInArrow(
                partial(_score_batches, readers=key_extractors), schema
            )
        )


def _count_batch_keys(
    batches: Iterable[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    buffer, n_unmerged = [], 0
    for texts in arrays.iter_text_chunks(batch["text"] for batch in batches):
        buffer.append(_aggregate_key_counts(keys_of(texts)[0]))
        n_unmerged += len(buffer[-1])
        if n_unmerged > COUNTS_PER_MERGE:
            buffer = [_merge_key_counts(buffer)]
            n_unmerged = 0
            if len(buffer[0]) > COUNTS_PER_MERGE:
                yield buffer.pop()
    if buffer:
        yield _merge_key_counts(buffer)


def _aggregate_key_counts(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> pa.RecordBatch:
    codes, unique_keys = pd.factorize(keys)
    return pa.record_batch(
        {"key": unique_keys, "count": np.bincount(codes, weights).astype(np.int64)}
    )


def _merge_key_counts(partial_counts: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    return _aggregate_key_counts(
        *(column.to_numpy() for column in pa.concat_batches(partial_counts).columns)
    )


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator]]:
    """Group consecutive rows by `keys`, yielding (key values, batch iterator) pairs."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = arrays.run_starts(*(batch[key].to_numpy() for key in keys))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(
        split_batches(), lambda batch: tuple(batch[key][0].as_py() for key in keys)
    )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], readers: Mapping[str, KeyExtractor]
) -> Iterator[pa.RecordBatch]:
    for (shard,), shard_batches in _iter_key_groups(batches, "shard"):
        keys_by_kind = [[] for _ in readers]
        for texts in arrays.iter_text_chunks(batch["text"] for batch in shard_batches):
            for kind, keys_of in enumerate(readers.values()):
                keys_by_kind[kind].append(pd.unique(keys_of(texts)[0]))
        for kind, key_chunks in enumerate(keys_by_kind):
            keys = np.sort(pd.unique(np.concatenate(key_chunks)))
            shards, kinds = (
                np.full(len(keys), value, np.int32) for value in (shard, kind)
            )
            yield pa.record_batch({"shard": shards, "kind": kinds, "key": keys})


def _score_batches(
    batches: Iterable[pa.RecordBatch], readers: Mapping[str, KeyExtractor]
) -> Iterator[pa.RecordBatch]:
    empty_lookup = pd.Series([], pd.Index([], np.int64), float)
    lookup_tables = {}
    for (_, kind), group_batches in _iter_key_groups(batches, "shard", "kind"):
        if kind < len(readers):
            entries = pa.concat_batches(
                [batch.select(["key", "value"]) for batch in group_batches]
            )
            lookup_tables[kind] = pd.Series(
                entries["value"].to_numpy(), entries["key"].to_numpy()
            )
            continue
        for docs in (
            batch[chunk]
            for batch in group_batches
            for chunk in arrays.text_slices(batch["text"])
        ):
            sums = {
                name: _sum_per_document(
                    lookup_tables.get(i, empty_lookup), *keys_of(docs["text"])
                )
                for i, (name, keys_of) in enumerate(readers.items())
            }
            yield pa.record_batch({"doc_id": docs["doc_id"], **sums})
        lookup_tables = {}


def _sum_per_document(
    lookup_table: pd.Series, keys: np.ndarray, counts: np.ndarray
) -> pa.StructArray:
    value_indices = lookup_table.index.get_indexer(keys)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    n_missing = np.bincount(doc_indices[value_indices < 0], minlength=len(counts))
    totals = np.bincount(
        doc_indices, np.append(lookup_table.to_numpy(), 0.0)[value_indices], len(counts)
    )
    field_names = ["n_keys", "n_found", "total"]
    return pa.StructArray.from_arrays([counts, counts - n_missing, totals], field_names)
