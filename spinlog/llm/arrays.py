"""NumPy and Arrow helpers for use inside Spark tasks. They work on slices to bound memory use."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 2 * 2**20

# Matches the seed of Spark's `xxhash64`.
HASH_SEED = 42


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each within `limit` in size excluding its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `limit` bytes each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    return (texts[chunk] for texts in batches for chunk in text_slices(texts, limit))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return the flattened words and per-text counts (0 for nulls)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def concat_string_bytes(strings: pa.Array) -> np.ndarray:
    """Concatenate strings into one byte array. The input must not contain nulls."""
    single_list = to_list_array(
        strings.cast(pa.large_binary()), np.array([0, len(strings)])
    )
    joined = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the same hashes as `hash_strings`, but faster when most strings are duplicates."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each complete sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + n_windows]
    return combined


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that the high bits are uniformly distributed."""
    unsigned = values.view(np.uint64)
    return (unsigned ^ unsigned >> 32) * np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def element_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parents = np.repeat(np.arange(len(lengths)), lengths)
    return parents, np.arange(len(parents)) - lengths_to_offsets(lengths)[parents]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return to_list_array(lists.flatten(), offsets[lengths_to_offsets(group_sizes)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, starting with 0."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so no group is split, yielding each batch and its group sizes.

    Each group is buffered in memory, so the caller must bound its size.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(*(rows[key].to_numpy(zero_copy_only=False) for key in keys))
        if len(starts) > 1:
            yield rows[: starts[-1]], np.diff(starts)
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, np.array([len(pending)])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each `left`/`right` pair in place. A set's root is its smallest item."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
