"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are hash-partitioned into groups of bounded
size, each representative of the length distribution, and every group is packed with best-fit
decreasing. Only the lengths are sent to the packing UDF; the token ids are joined back afterwards.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import AddedToken, Tokenizer

from spinlog.llm import arrays
from spinlog.llm.frames import mask_columns, restore_columns
from spinlog.sources.scratch import materialize

ID_BYTES = 4

# Maximum number of words in each Python worker's token id cache (about 60 MB).
REMEMBERED_WORDS = 1_500_000

TOKENIZER_SLICE_BYTES = 4 * 2**20
WORDS_PER_CALL = 100

_WORD_END = "\v"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the ids into chunks of at most `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids`
    (little-endian unsigned 32-bit integers). Null or empty text yields only `end_id`. Each row is
    a separate document, regardless of id, and other columns are ignored. The tokenizer must treat
    whitespace purely as a separator, since each distinct word is encoded only once.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _CachedWordEncoder(definition).ignores_white_space():
        raise ValueError(f"{tokenizer_file} gives white space a meaning.")

    # Workers reuse their copy of a broadcast across tasks, so the encoder's cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @arrow_udf("array<binary>")
    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachedWordEncoder(worker_state["definition"])
        for texts in arrays.iter_text_chunks(batches, TOKENIZER_SLICE_BYTES):
            yield _chunk_token_ids(
                worker_state["encoder"].encode(texts), capacity, end_id
            )

    chunks = docs.select(
        "doc_id", posexplode_outer(encode_chunks("text")).alias("piece", "ids")
    )
    return chunks.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, group_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence.

    Every row is assigned, including duplicates, and sequences are filled contiguously from 0.
    Chunks whose `length` is null, negative or above the capacity get nulls. Other columns pass
    through unless their names collide with an added column. Groups of about `group_size` chunks are
    packed independently, so larger groups waste slightly less space but use more memory.
    """
    rows = materialize(
        mask_columns(chunks, "length").withColumn("row", monotonically_increasing_id())
    )
    lengths = rows.filter(col("length").between(0, capacity)).select("row", "length")
    n_groups = max(math.ceil(lengths.count() / group_size), 1)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        bins, offsets = np.array(
            best_fit(group["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = bins * n_groups + key[0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    bucketed = lengths.withColumn("group", pmod(xxhash64("row"), lit(n_groups)))
    assignments = bucketed.groupBy("group").applyInArrow(
        pack_group, "row long, sequence_id long, offset long"
    )
    return restore_columns(
        rows.join(assignments, "row", "left"), chunks, ["sequence_id", "offset"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed chunks into one row per sequence, with `doc_ids`, `offsets` and `ids`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(sorted_chunks.alias("pieces")).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda ids, chunk: concat(ids, chunk)).alias(
            "ids"
        ),
    )


def best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin it fits, and return (bin, offset) pairs."""
    open_bins = _OpenBins(capacity)
    n_bins = 0
    assignments = []
    for length in lengths:
        free_space = open_bins.tightest_room(length)
        if free_space is None:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            bin_id = open_bins.take(free_space)
        assignments.append((bin_id, capacity - free_space))
        open_bins.put(free_space - length, bin_id)
    return assignments


class _OpenBins:
    """Bins indexed by free space, with a segment tree that tracks which ranges contain a bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._holds_bin = [False] * (2 * self._leaves)
        self._by_room = [[] for _ in range(capacity + 1)]

    def tightest_room(self, length: int) -> int | None:
        """Return the smallest free space among bins that fit `length`, or None if none do."""
        node = self._leaves + length
        while not self._holds_bin[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._holds_bin[2 * node] else 2 * node + 1
        return node - self._leaves

    def put(self, free_space: int, bin_id: int) -> None:
        self._by_room[free_space].append(bin_id)
        self._update(free_space)

    def take(self, free_space: int) -> int:
        bin_id = self._by_room[free_space].pop()
        self._update(free_space)
        return bin_id

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        has_bin = bool(self._by_room[free_space])
        while node and self._holds_bin[node] != has_bin:
            self._holds_bin[node] = has_bin
            node, has_bin = node // 2, has_bin or self._holds_bin[node ^ 1]


class _CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Words never contain this whitespace character, so it is safe to use as a delimiter token.
        self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ignores_white_space(self) -> bool:
        text = " one two,\n\tthree  4 "
        expected_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return self.encode(pa.array([text])).to_pylist() == [expected_ids]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, counts = arrays.split_words(texts)
        dict_array = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_array.dictionary.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._ask(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._ids = ids[:REMEMBERED_WORDS]
        return arrays.concat_lists(
            ids.take(cache_indices[dict_array.indices.to_numpy()]), counts
        )

    def _ask(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            text = _WORD_END.join(words[start : start + WORDS_PER_CALL]) + _WORD_END
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_END))
        return arrays.to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _chunk_token_ids(ids: pa.ListArray, capacity: int, end_id: int) -> pa.ListArray:
    """Append `end_id` to each list of token ids and split it into binary chunks."""
    counts = pc.list_value_length(ids).to_numpy()
    flat_ids = np.insert(ids.flatten().to_numpy(), np.cumsum(counts), end_id).astype(
        "<u4"
    )
    n_chunks = counts // capacity + 1
    doc_indices, chunk_indices = arrays.element_positions(n_chunks)
    starts = np.append(
        arrays.lengths_to_offsets(counts + 1)[doc_indices] + chunk_indices * capacity,
        len(flat_ids),
    )
    buffers = [
        None,
        pa.array(starts * ID_BYTES, pa.int32()).buffers()[1],
        pa.py_buffer(flat_ids),
    ]
    chunks = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return arrays.to_list_array(chunks, arrays.lengths_to_offsets(n_chunks))
