import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinlog.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))


def reference_chunks(tokenizer, docs, capacity):
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(packed_rows, capacity):
    ordered_rows = sorted(
        packed_rows, key=lambda row: (row.sequence_id, row.offset, row.length)
    )
    sequences = [
        list(rows) for _, rows in groupby(ordered_rows, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_selects_fullest_bin_that_fits(capacity):
    lengths = random.Random(capacity).choices(range(capacity + 1), k=400)
    bin_loads = {}
    for length, (bin_id, offset) in zip(lengths, packing.best_fit(lengths, capacity)):
        candidate_loads = [
            load for load in bin_loads.values() if load + length <= capacity
        ]
        assert (bin_id in bin_loads) == bool(candidate_loads)
        assert offset == bin_loads.get(bin_id, 0) == max(candidate_loads, default=0)
        bin_loads[bin_id] = offset + length


def test_encoder_matches_tokenizer_on_cache_hits_and_misses(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(packing, "WORDS_PER_CALL", 7)
    encoder = packing._CachedWordEncoder(tokenizer.to_str())
    edge_case_text = "It's <|endoftext|>x ́é ΟΔΟΣ İ   12 \x85"
    for texts in ([generate_text(n, 80), edge_case_text, ""] for n in range(4)):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_are_chunked_packed_and_assembled(frame_of, tokenizer):
    docs = [
        *((n, generate_text(n, n)) for n in range(80)),
        (99, generate_text(1, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    docs += [(100, "a " * 63), (101, "a " * 64)]
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(frame_of(docs)), path, capacity=64
    )
    packed_df = packing.pack(
        with_conflicting_columns(chunks_df), capacity=64, group_size=200
    )
    packed_rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        reference_chunks(tokenizer, docs, 64)
    )

    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(assembled) == count_valid_sequences(packed_rows, 64)
    assert all(
        assembled[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_chunks_with_invalid_length_are_left_unassigned(frame_of):
    chunks_df = frame_of([(None, 9), (-1, 9), (5, 9), (4, 9)], "length int, offset int")
    packed_rows = packing.pack(chunks_df, capacity=4).collect()
    assert sorted_rows(packed_rows) == sorted_rows(
        [(None, None, None), (-1, None, None), (5, None, None), (4, 0, 0)]
    )


def test_query_sequence_count_is_near_optimal(spark, medium_dir, tokenizer):
    packed_rows = queries.pack_sequences(spark, medium_dir).collect()
    chunks = reference_chunks(
        tokenizer, table_rows(medium_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        (*row[:4], zlib.crc32(row[4])) for row in chunks
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_valid_sequences(packed_rows, 2048) <= 1.01 * min_sequences


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.pack_sequences(spark, empty_corpus).collect() == []


def test_rejects_tokenizer_that_encodes_whitespace(frame_of):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_and_chunk(
            frame_of([]), queries.tokenizer_file(queries.BYTE_TOKENIZER)
        )
