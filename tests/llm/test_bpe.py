import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinlog.llm import queries
from spinlog.llm.bpe import TokenAutomaton, WordSplitter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def splitter():
    return WordSplitter()


def apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word.encode()]
    for pair in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@pytest.mark.parametrize("n_merges", [0, 1, 5, 20, 60])
def test_automaton_matches_sequential_merges(splitter, n_merges):
    rng = random.Random(n_merges)
    for _ in range(15):
        vocabulary, tokens, merges = dict(BYTE_VOCAB), [b"a", b"b"], []
        while len(merges) < n_merges:
            pair = tuple(
                rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
            )
            if (token := b"".join(pair)) not in vocabulary:
                vocabulary[token] = len(vocabulary)
                tokens.append(token)
                merges.append(pair)
        words = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(60)]
        expected = [
            [vocabulary[token] for token in apply_merges_in_order(w, merges)]
            for w in words
        ]
        automaton = TokenAutomaton(vocabulary, merges, {}, splitter)
        assert automaton.encode_array(pa.array(words)).tolist() == expected


def test_encoding_random_texts_matches_tokenizers_library(automaton, tokenizer):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85  \x00'=-.0²é潮",
        "  ",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|",
    ]

    def sample_fragment():
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x34000)])
        )
        random_token = tokenizer.decode([rng.randrange(50_000)])
        return rng.choice([rng.choice(fragments), random_token, random_char])

    texts = ["".join(sample_fragment() for _ in range(n % 40)) for n in range(3_000)]
    texts += ["a" * 5_001, "=" * 3_000, " " * 999 + "x"]
    ids = automaton.encode_array(pa.array(texts))
    assert ids.tolist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert automaton.decode_array(ids).tolist() == texts


def test_decoding_arbitrary_ids_matches_tokenizers_library(automaton, tokenizer):
    rng = random.Random(0)
    id_lists = [[*rng.choices(range(300), k=8), 50_256, 60_000] for _ in range(500)]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = automaton.decode_array(pa.array([*id_lists, None, [None, -1]]))
    assert decoded.tolist() == [*expected, "", ""]


def test_column_encode_decode_round_trip(frame_of, automaton):
    docs = with_conflicting_columns(frame_of(EDGE_CASE_ROWS)).withColumn(
        "ids", automaton.encode("text")
    )
    decoded = docs.repartition(2).select("doc_id", automaton.decode("ids")).collect()
    assert sorted_rows(decoded) == sorted_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_round_trip_query_matches_tokenizers_library(
    spark, small_dir, corpus_of, tokenizer
):
    docs = table_rows(small_dir, "documents", "doc_id", "text")
    docs += [(999, generate_text(1, 200_000)), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(
        queries.bpe_round_trip(spark, corpus_of(documents=docs)).collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_empty_output(spark, empty_corpus, automaton):
    assert queries.bpe_round_trip(spark, empty_corpus).collect() == []
    assert automaton.encode_array(pa.array([None, ""])).tolist() == [[], []]


def test_rejects_unsupported_tokenizers(splitter):
    with pytest.raises(ValueError, match="byte-level"):
        TokenAutomaton.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton({**BYTE_VOCAB, b"abc": 256}, [(b"ab", b"c")], {}, splitter)
