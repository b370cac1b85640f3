"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Every document is split into overlapping blocks of words, and its reference is the blocks of all
documents with a smaller `doc_id`. The job has three steps:

1. Index every block by the 64-bit fingerprints of its windows of `min_words` words. For each
   window that a block shares with its reference, link the block to one reference block containing
   that window. No other reference block could add a long factor.
2. Greedily factorize each block against its linked reference blocks, comparing the actual words.
   Long factors become spans, as do matches that cross a boundary between factors.
3. Merge each document's spans and remove them from its text.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spinlog.llm import arrays
from spinlog.llm.frames import (
    job_steps,
    evaluate_once,
    mask_columns,
    total_text_bytes,
    restore_columns,
    text_version_hash,
    words,
)
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import materialize

# Bytes of input text per index bucket. This bounds the number of fingerprints in a bucket.
BUCKET_BYTES = 4 * 2**20

# Compact a bucket to each fingerprint's first document after buffering this many new entries.
ENTRIES_PER_MERGE = 2**20

# All windows of a copied block give the same link, so links need far fewer buckets than entries.
BUCKETS_PER_LINK_BUCKET = 8

_DOCUMENT = ["doc_id", "version"]
_ENTRY = pa.schema(
    {"doc_id": pa.int64(), "block": pa.int32(), "fingerprint": pa.int64()}
)
_LINK_COLUMNS = ["doc_id", "block", "reference_id", "reference_block"]
_LINK = "doc_id long, block int, reference_id long, reference_block int"

# Entries and links are too numerous to shuffle as rows, so they are packed into arrays ("parcels").
_PARCEL = "bucket int, doc_id array<long>, block array<int>"
_ENTRY_PARCEL = f"{_PARCEL}, fingerprint array<long>, links array<struct<{_LINK}>>"
_LINK_PARCEL = f"{_PARCEL}, reference_id array<long>, reference_block array<int>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 256
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Returns every row with its updated `text` and the removed `spans`, as zero-based word ranges
    [`start`, `end`). Words are delimited by ASCII whitespace and are removed with their trailing
    whitespace. Passages are matched against the original input, and repeats within a document are
    kept. Null and short texts are unchanged. A row with a null `doc_id` is neither changed nor used
    as a reference, and rows with equal ids don't affect each other. Other columns pass through,
    unless they are named `spans`. `block_words` only affects performance.
    """
    if min_words < 1 or block_words < 1:
        raise ValueError("Passages and blocks must have at least one word.")
    rows = mask_columns(docs, "doc_id", "text").withColumn(
        "version", text_version_hash("text")
    )
    texts = rows.select(col("doc_id").cast("long"), "version", "text").dropna()
    with job_steps(docs.sparkSession) as save:
        links = save(_reference_links(texts, min_words, block_words))
        blocks = save(_linked_blocks(texts, links, min_words, block_words))
        spans = materialize(
            _merge_spans(_duplicate_spans(links, blocks, min_words, block_words))
        )
    return restore_columns(
        _remove_spans(rows.join(spans, _DOCUMENT, "left")), docs, ["spans"]
    )


def greedy_factors(target: str, reference: str) -> Iterator[tuple[int, int]]:
    """Yield factor ranges from left to right, each a longest reference match or a literal."""
    start = 0
    while start < len(target):
        end, step = start + 1, 1
        while step:
            if end + step <= len(target) and target[start : end + step] in reference:
                end, step = end + step, step * 2
            else:
                step //= 2
        yield start, end
        start = end


def shared_spans(
    target: list[str], reference: list[str], min_words: int
) -> list[tuple[int, int]]:
    """Return spans covering exactly the target's `min_words`-grams that occur in the reference."""
    # Encode each word as one character so that matching can use substring search.
    word_to_char = dict(zip(reference, map(chr, range(1, len(reference) + 1))))
    encoded_reference = "".join(map(word_to_char.get, reference))
    spans = []
    # Words missing from the reference are literals, so only parse long segments without any.
    encoded_target = "".join(map(word_to_char.get, target, repeat("\0")))
    for segment in re.finditer(f"[^\0]{{{min_words},}}", encoded_target):
        text, offset = segment[0], segment.start()
        for start, end in greedy_factors(text, encoded_reference):
            if end - start >= min_words:
                spans.append((offset + start, offset + end))
            crossing_starts = range(
                max(start, end - min_words + 1), min(end, len(text) - min_words + 1)
            )
            spans += [
                (offset + pos, offset + pos + min_words)
                for pos in crossing_starts
                if text[pos : pos + min_words] in encoded_reference
            ]
    return spans


def _reference_links(texts: DataFrame, min_words: int, block_words: int) -> DataFrame:
    """Link each block to the reference blocks it must be parsed against.

    Any earlier block containing a window is sufficient, so each input slice first links its blocks
    locally and shuffles, per window, only the blocks of the first document containing it. Even a
    passage found in a third of all documents thus adds only one document's entries per slice.
    """
    buckets = max(math.ceil(total_text_bytes(texts) / BUCKET_BYTES), 1)
    build_index = partial(
        _build_index_buckets,
        min_words=min_words,
        block_words=block_words,
        buckets=buckets,
    )

    def build_link_buckets(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for links in filter(len, _bucket_links(parcels)):
            yield _pack_buckets(
                links, "doc_id", math.ceil(buckets / BUCKETS_PER_LINK_BUCKET)
            )

    entries = texts.select("doc_id", "text").mapInArrow(build_index, _ENTRY_PARCEL)
    links = entries.groupBy("bucket").applyInArrow(build_link_buckets, _LINK_PARCEL)
    return links.groupBy("bucket").applyInArrow(_distinct_links, _LINK)


def _build_index_buckets(
    batches: Iterable[pa.RecordBatch], min_words: int, block_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text slice and bucket, with its entries and a chunk of the slice's links."""
    for batch in batches:
        for text_slice in arrays.text_slices(batch["text"]):
            first_entries, links = _resolve_first_occurrences(
                _window_entries(batch[text_slice], min_words, block_words)
            )
            if len(first_entries):
                packed = _pack_buckets(first_entries, "fingerprint", buckets)
                link_offsets = np.linspace(0, len(links), len(packed) + 1).astype(
                    np.int64
                )
                link_lists = arrays.to_list_array(links.to_struct_array(), link_offsets)
                yield packed.append_column("links", link_lists)


def _pack_buckets(rows: pa.RecordBatch, key: str, buckets: int) -> pa.RecordBatch:
    """Hash-partition rows by `key` and pack each non-empty `bucket` into one row of arrays."""
    bucket_ids = (arrays.mix_hashes(rows[key].to_numpy()) >> 24) % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts = arrays.run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: arrays.to_list_array(rows[name].take(order), offsets)
        for name in rows.schema.names
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_columns}
    )


def _unpack_buckets(parcels: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch({name: parcels[name].flatten() for name in names})


def _window_entries(
    docs: pa.RecordBatch, min_words: int, block_words: int
) -> pa.RecordBatch:
    all_words, word_counts = arrays.split_words(docs["text"])
    fingerprints = arrays.hash_windows(arrays.hash_words(all_words), min_words).view(
        np.int64
    )
    doc_indices, starts = arrays.element_positions(
        np.maximum(word_counts - min_words + 1, 0)
    )
    columns = [
        docs["doc_id"].take(doc_indices),
        (starts // block_words).astype(np.int32),
        fingerprints[arrays.lengths_to_offsets(word_counts)[doc_indices] + starts],
    ]
    return pa.record_batch(columns, schema=_ENTRY)


def _bucket_links(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, unmerged_count = [], 0
    for batch in parcels:
        yield pa.RecordBatch.from_struct_array(batch["links"].flatten())
        buffer.append(_unpack_buckets(batch, _ENTRY.names))
        unmerged_count += len(buffer[-1])
        if unmerged_count > ENTRIES_PER_MERGE:
            first_entries, links = _resolve_first_occurrences(pa.concat_batches(buffer))
            buffer, unmerged_count = [first_entries], 0
            yield links
    yield _resolve_first_occurrences(pa.concat_batches(buffer))[1]


def _resolve_first_occurrences(
    entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each fingerprint's distinct lowest-id entries, and links from higher ids to one.

    All lowest-id entries are kept because each needs its own link if a lower id arrives later.
    """
    order = np.argsort(entries["fingerprint"].to_numpy())
    doc_ids, blocks, fingerprints = (
        entries[name].to_numpy()[order] for name in _ENTRY.names
    )
    starts = arrays.run_starts(fingerprints)
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    is_later_doc = doc_ids > np.minimum.reduceat(doc_ids, starts)[group_ids]
    first_doc_idx = np.flatnonzero(~is_later_doc)
    canonical_idx = first_doc_idx[arrays.run_starts(group_ids[first_doc_idx])]
    # Few windows recur in another block, so only those are sorted for deduplication.
    recurring_idx = first_doc_idx[
        blocks[first_doc_idx] != blocks[canonical_idx][group_ids[first_doc_idx]]
    ]
    first_entries = [
        entries.take(np.sort(order[canonical_idx])),
        _deduplicate_batch(entries.take(order[recurring_idx])),
    ]

    reference_idx = canonical_idx[group_ids[is_later_doc]]
    link_arrays = [
        doc_ids[is_later_doc],
        blocks[is_later_doc],
        doc_ids[reference_idx],
        blocks[reference_idx],
    ]
    return pa.concat_batches(first_entries), _deduplicate_batch(
        pa.record_batch(link_arrays, _LINK_COLUMNS)
    )


def _distinct_links(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in parcels:
        buffer = [
            _deduplicate_batch(
                pa.concat_batches([*buffer, _unpack_buckets(batch, _LINK_COLUMNS)])
            )
        ]
    yield from buffer


def _deduplicate_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [column.to_numpy() for column in rows.columns]
    order = np.lexsort(columns)
    return rows.take(order[arrays.run_starts(*(column[order] for column in columns))])


def _linked_blocks(
    texts: DataFrame, links: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return the space-separated `words` of every target and reference block in `links`."""
    endpoints = links.select("doc_id", "block").union(
        links.select("reference_id", "reference_block")
    )
    blocks_by_doc = endpoints.groupBy("doc_id").agg(
        collect_set("block").alias("wanted")
    )
    linked_docs = texts.join(blocks_by_doc, "doc_id").withColumn(
        "all_words", evaluate_once(words("text"))
    )

    def extract_block(block):
        tokens = F.slice(
            "all_words", block * block_words + 1, block_words + min_words - 1
        )
        return struct(block.alias("block"), array_join(tokens, " ").alias("words"))

    return linked_docs.select(
        *_DOCUMENT, inline(transform("wanted", extract_block))
    ).distinct()


def _duplicate_spans(
    links: DataFrame, blocks: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    @arrow_udf("array<struct<start int, end int>>")
    def find_spans(targets: pa.Array, references: pa.Array) -> pa.Array:
        pairs = zip(targets.to_pylist(), references.to_pylist())
        spans = [
            shared_spans(target.split(" "), ref.split(" "), min_words)
            for target, ref in pairs
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    join_keys = ["reference_id", "reference_block"]
    references = blocks.select("doc_id", "block", "words").toDF(*join_keys, "reference")
    pairs = lookup_join(links, references, join_keys, spread_by="doc_id")
    spans = pairs.join(blocks, ["doc_id", "block"]).select(
        *_DOCUMENT, "block", inline(find_spans("words", "reference"))
    )
    offset = col("block") * block_words
    return spans.withColumns(
        {"start": col("start") + offset, "end": col("end") + offset}
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    doc_window = Window.partitionBy(_DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start") > prev_max_end)
    islands = flagged.withColumn("island", count_if("after_gap").over(doc_window))
    merged = islands.groupBy(*_DOCUMENT, "island").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(_DOCUMENT).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(rows: DataFrame) -> DataFrame:
    has_spans = isnotnull("spans")
    spaced_words = when(has_spans, regexp_extract_all("text", lit(r"\s*+\S+\s*"), 0))
    retained_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", size("spaced_words")),
        lambda start, end: array_join(
            F.slice("spaced_words", start + 1, end - start), ""
        ),
    )
    return rows.withColumn("spaced_words", evaluate_once(spaced_words)).withColumns(
        {
            "text": when(has_spans, array_join(retained_segments, "")).otherwise(
                col("text")
            ),
            "spans": coalesce("spans", array()),
        }
    )
