"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance `r` match on at least
one of any `r + 1` disjoint bit sets, so they are bucketed by each set. Oversized buckets are split
recursively on their remaining bits, which bounds bucket size without missing any match. Within a
bucket, fingerprints are stored as bit planes, so one machine word updates 64 distances at a time.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, explode, lit, struct

from spinlog.llm import arrays
from spinlog.llm.frames import (
    job_steps,
    mask_columns,
    restore_columns,
    text_version_hash,
    with_components,
)
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import Save, materialize

BITS = 64
LANES = 64

# Number of bit planes to process before pruning blocks whose distances all exceed the radius.
PLANES_PER_SWEEP = 8

COMPARISONS_AT_ONCE = 2**16

_ALL_LANES = np.uint64(2**LANES - 1)
_MASK_TABLE = "map<long, array<long>>"


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, and a shingle is consecutive words joined by spaces. Duplicate
    shingles are counted. A text shorter than `shingle_words` forms a single shingle, and null or
    blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_limit: int = 4096
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    Returns one row per input row with `doc_id`, `version` (the text hash), `fingerprint`,
    `component` (the group's minimum fingerprint) and `component_id` (its minimum ID). Rows with
    null or blank text, or a null ID, are matched like any other. `component_id` is null only if all
    IDs in the group are null. Other columns are ignored. `bucket_limit` only affects performance.
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError("Shingles need a word, and the radius must be from 0 to 63.")
    fingerprint_column = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(
            "doc_id", text_version_hash("text").alias("version"), fingerprint_column
        )
    )
    with job_steps(docs.sparkSession) as save:
        nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = save(nodes.agg(F.min("doc_id").alias("first_id")))
        edges = (
            _assign_buckets(nodes.select("node"), radius, bucket_limit, save)
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(partial(_spanning_links, radius=radius), "node long, root long")
        )
        groups = with_components(nodes, edges, save).drop("first_id")
        groups = materialize(groups.withColumnRenamed("node", "fingerprint"))
    doc_groups = lookup_join(fingerprints, groups, "fingerprint", spread_by="doc_id")
    return doc_groups.select(*fingerprints.columns, "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, preserving all columns.

    Ties are broken by lowest text hash. Duplicate rows are kept once, and null IDs are dropped.
    """
    groups = near_duplicate_groups(docs.dropna(subset="doc_id"), shingle_words, radius)
    min_key = F.min(struct("doc_id", "version")).alias("first")
    canonical_keys = groups.groupBy("component").agg(min_key).select("first.*")
    versioned = mask_columns(docs, "doc_id", "text").withColumn(
        "version", text_version_hash("text")
    )
    deduped = versioned.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).dropDuplicates(canonical_keys.columns)
    return restore_columns(deduped, docs)


def close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (later, earlier) index arrays of same-bucket pairs within Hamming distance `radius`."""
    planes = _bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_starts = np.repeat(
        arrays.lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes
    )
    n_blocks = np.where(
        indices > bucket_starts, (indices - 1) // LANES - bucket_starts // LANES + 1, 0
    )
    for chunk in arrays.bounded_slices(n_blocks, COMPARISONS_AT_ONCE):
        query, block_offset = arrays.element_positions(n_blocks[chunk])
        query += chunk.start
        block = bucket_starts[query] // LANES + block_offset
        start_mask = _ALL_LANES << np.maximum(
            bucket_starts[query] - block * LANES, 0
        ).astype(np.uint64)
        end_mask = _ALL_LANES >> np.maximum((block + 1) * LANES - query, 0).astype(
            np.uint64
        )
        active, lane_masks = _lanes_within_radius(
            planes, fingerprints[query], block, start_mask & end_mask, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lane_masks))
        yield query[active[hit]], block[active[hit]] * LANES + lane


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = arrays.split_words(pc.ascii_lower(texts))
    n_shingles = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    doc_indices, starts = arrays.element_positions(n_shingles)
    flat_starts = arrays.lengths_to_offsets(word_counts)[doc_indices] + starts
    columns = [
        words.take(
            pa.array(flat_starts + i, mask=starts + i >= word_counts[doc_indices])
        )
        for i in range(shingle_words)
    ]
    space = pa.scalar(" ", words.type)
    hashes = arrays.hash_strings(
        pc.binary_join_element_wise(*columns, space, null_handling="skip")
    )

    has_words = word_counts > 0
    offsets = arrays.lengths_to_offsets(n_shingles)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _assign_buckets(
    nodes: DataFrame, radius: int, bucket_limit: int, save: Save
) -> DataFrame:
    """Assign each `node` to size-bounded (`mask`, `key`) buckets, dropping singleton buckets."""
    # A bucket with at most `radius` free bits can't be split, but has at most 2**radius nodes.
    max_size = max(bucket_limit, 2**radius)
    pending, masks, assigned = nodes.withColumn("mask", lit(0).cast("long")), [0], None
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        masks = set(chain(*refined_masks.values()))
        mask_map = create_map(*(lit(item) for item in chain(*refined_masks.items())))
        members = pending.withColumn(
            "mask", explode(mask_map.cast(_MASK_TABLE)[col("mask")])
        )
        members = members.withColumn("key", col("node").bitwiseAND(col("mask")))
        bucket_sizes = members.groupBy("mask", "key").count().filter(col("count") > 1)
        with_sizes = save(
            lookup_join(members, bucket_sizes, ["mask", "key"], spread_by="node")
        )

        within_limit = with_sizes.filter(col("count") <= max_size).drop("count")
        assigned = (
            within_limit if assigned is None else assigned.unionByName(within_limit)
        )
        pending = with_sizes.filter(col("count") > max_size).select("node", "mask")
        if pending.isEmpty():
            return assigned


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend `mask` with each of `radius + 1` disjoint sets of its free bits, as signed longs."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
    free_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(free_bits[i :: radius + 1]) for i in range(radius + 1)]


def _spanning_links(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges that connect all close pairs with fewer edges than nodes."""
    for batch, bucket_sizes in arrays.rebatch_by_group(batches, ["mask", "key"]):
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(nodes))
        for later, earlier in close_pairs(nodes.view(np.uint64), bucket_sizes, radius):
            arrays.union_sets(roots, later, earlier)
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(value_bytes, axis=1, bitorder="little")


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: row `b` holds bit `b` of every fingerprint, packed 64 per word."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and match masks of query-block pairs with a selected lane within `radius`.

    Hamming distances use vertical counters, with one word per binary digit. They are initialized so
    that the first difference beyond the radius overflows the top digit and deactivates the lane.
    """
    n_digits = radius.bit_length()
    initial_count = 2**n_digits - 1 - radius
    counters = np.zeros((n_digits, len(lane_masks)), np.uint64)
    counters[[digit for digit in range(n_digits) if initial_count >> digit & 1]] = (
        _ALL_LANES
    )
    active = np.arange(len(lane_masks))
    for start_bit in range(0, BITS, PLANES_PER_SWEEP):
        query, block = queries[active], blocks[active]
        for bit in range(start_bit, start_bit + PLANES_PER_SWEEP):
            carry = planes[bit, block] ^ (query >> bit & 1) * _ALL_LANES
            for digit in range(n_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        is_active = lane_masks != 0
        active = active[is_active]
        lane_masks = lane_masks[is_active]
        counters = counters[:, is_active]
    return active, lane_masks
