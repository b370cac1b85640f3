"""Byte-level BPE as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The automaton's arcs are labelled with tokens, and it accepts exactly the token sequences that BPE
produces, so each word has one accepting path. Construction starts from a single state with a
self-loop for every byte. Each merge of `u` and `v` then adds a gadget: an arc `uv` parallel to
every path `u`, `v`, and a copy of the state after `u` without the arc `v`. The arcs `u` are
redirected to that copy.

Encoding follows the longest available arc that matches the next bytes and backtracks at dead ends.
No position is entered twice, so it runs in time linear in the word length. Decoding emits the arc
labels.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.decoders import Replace

from spinlog.llm import arrays

# Byte-level BPE pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# End-of-word sentinel, outside the byte range.
_WORD_END = 256
_SYMBOLS = 257
_NONE = -1


class WordSplitter:
    """Splits text by `WORD_PATTERN`, with a fast path for the Basic Multilingual Plane (BMP)."""

    def __init__(self):
        classes = _character_classes()
        self._any = self._pattern(classes)
        self._basic = self._pattern(
            {name: codes[codes <= 0xFFFF] for name, codes in classes.items()}
        )

    def split(self, text: str) -> list[str]:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic if is_bmp else self._any).findall(text)

    @staticmethod
    def _pattern(classes: Mapping[str, np.ndarray]) -> re.Pattern:
        ranges = {}
        for name, code_points in classes.items():
            runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
            ranges[name] = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
        return re.compile(WORD_PATTERN.format(**ranges))


class TokenAutomaton:
    """A compiled tokenizer. Its size depends only on the vocabulary: 5 MB for 50,000 tokens."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
        splitter: WordSplitter,
    ):
        specials = sorted(special_tokens.items(), key=lambda item: -len(item[0]))
        self._special_texts = pa.array([text for text, _ in specials], pa.string())
        self._special_ids = np.array([token for _, token in specials], np.int32)
        special_regex = "|".join(re.escape(text) for text, _ in specials) or "(?!)"
        self._special_pattern = re.compile(f"({special_regex})")
        self._splitter = splitter

        labels = {token: label for label, token in vocabulary.items()}
        labels |= {token: text.encode() for text, token in specials}
        size = max(labels) + 1
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(size)], pa.binary()
        )
        self._lengths = pc.binary_length(self._labels).to_numpy()

        arcs = {bytes([byte]): vocabulary[bytes([byte])] for byte in range(256)}
        merge_ids = []
        for left, right in merges:
            if left not in arcs or right not in arcs or left + right in arcs:
                raise ValueError(
                    f"{left!r} + {right!r} isn't a new token made of earlier ones."
                )
            arcs[left + right] = vocabulary[left + right]
            merge_ids.append((arcs[left], arcs[right], arcs[left + right]))
        self._transitions = _TransitionTable(merge_ids, size)
        unused = self._transitions.tokens_without_arcs
        self._matcher = _LabelMatcher(
            {k: v for k, v in arcs.items() if v not in unused}, size
        )

    @classmethod
    def from_file(cls, tokenizer_file: str) -> "TokenAutomaton":
        """Compile a byte-level BPE `tokenizers` file, ignoring padding and truncation settings."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} isn't a plain byte-level BPE tokenizer."
            )
        byte_map = _char_to_byte_map()

        def to_bytes(token: str) -> bytes:
            return bytes(map(byte_map.get, token))

        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        model = config["model"]
        vocab = {
            to_bytes(k): v
            for k, v in model["vocab"].items()
            if set(k) <= byte_map.keys()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        return cls(vocab, merges, specials, WordSplitter())

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, recognizing special tokens. Null text gives an empty array."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.encode_array, arrays.iter_text_chunks(batches))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.decode_array, batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded` text."""

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self.encode_array, arrays.iter_text_chunks(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_array(ids)], ["ids", "decoded"]
                )

        return round_trip(text)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        words = pa.array(
            [self._split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        # Put special tokens first in the dictionary, so only the remaining words need BPE encoding.
        n_special = len(self._special_ids)
        encoded = pa.concat_arrays(
            [self._special_texts, words.flatten()]
        ).dictionary_encode()
        special_paths = arrays.to_list_array(
            self._special_ids, np.arange(n_special + 1)
        )
        paths = pa.concat_arrays(
            [special_paths, self._walk(encoded.dictionary[n_special:])]
        )
        word_counts = pc.list_value_length(words).to_numpy()
        return arrays.concat_lists(paths.take(encoded.indices[n_special:]), word_counts)

    def decode_array(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten().fill_null(_NONE).to_numpy()
        valid_ids = pa.array(tokens, mask=(tokens < 0) | (tokens >= len(self._labels)))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        labels = arrays.to_list_array(
            self._labels.take(valid_ids).fill_null(b""),
            arrays.lengths_to_offsets(counts),
        )
        byte_strings = pc.binary_join(labels, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _split(self, text: str | None) -> list[str]:
        words = []
        for i, part in enumerate(self._special_pattern.split(text or "")):
            words += [part] if i % 2 else self._splitter.split(part)
        return words

    def _walk(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids on each word's accepting path, vectorized across all words."""
        offsets = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy())
        symbols = np.insert(
            arrays.concat_string_bytes(words).astype(np.int32), offsets[1:], _WORD_END
        )
        starts = offsets + np.arange(len(offsets))
        longest_match = self._matcher.longest_at(symbols)
        incoming_arc = np.full(len(symbols), _NONE, np.int32)

        pos = starts[:-1].copy()
        arc = longest_match[pos]
        while len(pos):
            backtracking = np.flatnonzero(arc == _NONE)
            can_advance = self._transitions.has_arc(incoming_arc[pos], arc)
            can_advance[backtracking] = False
            arc[backtracking] = incoming_arc[pos[backtracking]]
            incoming_arc[pos[backtracking]] = _NONE
            pos[backtracking] -= self._lengths[arc[backtracking]]

            pos[can_advance] += self._lengths[arc[can_advance]]
            incoming_arc[pos[can_advance]] = arc[can_advance]
            arc = np.where(
                can_advance, longest_match[pos], self._matcher.next_shorter[arc]
            )
            unfinished = symbols[pos] != _WORD_END
            pos, arc = pos[unfinished], arc[unfinished]
        token_ends = np.flatnonzero(incoming_arc != _NONE)
        return arrays.to_list_array(
            incoming_arc[token_ends], np.searchsorted(token_ends, starts)
        )


class _TransitionTable:
    """A transition table that stores only gaps, since all arcs for a token share a target state.

    A state without the arc `v` also lacks arcs for later tokens that start with `v`. Columns are
    ordered so that these tokens follow `v`, which makes each merge one contiguous gap in a row.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        subtree_size = [1] * size
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]
        root_sizes = np.array(subtree_size)
        root_sizes[[merged for _, _, merged in merges]] = 0
        column = arrays.lengths_to_offsets(root_sizes)[:-1].tolist()
        subtree_end = root_sizes.cumsum().tolist()

        # The last entry represents "no previous token" and always maps to the start state.
        target_state = [0] * (size + 1)
        gadgets = [(0, 0, 0)]
        for left, right, merged in merges:
            gadgets.append((target_state[left], column[right], subtree_end[right]))
            target_state[merged], target_state[left] = (
                target_state[right],
                len(gadgets) - 1,
            )
            subtree_end[merged] = subtree_end[left]
            column[merged] = subtree_end[left] = (
                subtree_end[left] - subtree_size[merged]
            )

        index_dtype = np.min_scalar_type(len(gadgets) * size)
        self._row = (np.array(target_state) * size).astype(index_dtype)
        self._column = np.array(column, index_dtype)
        parent_state, gap_start, gap_end = np.array(gadgets, index_dtype).T

        # A merge adds no arc if earlier merges removed every path through its two tokens.
        is_blocked = np.zeros(len(merges), bool)
        for indices, gadget in _ancestors(parent_state[1:], parent_state):
            right = gap_start[1:][indices]
            is_blocked[indices] |= (gap_start[gadget] <= right) & (
                right < gap_end[gadget]
            )
        self.tokens_without_arcs = set()
        for (left, right, merged), blocked in zip(merges, is_blocked):
            if blocked or self.tokens_without_arcs & {left, right}:
                self.tokens_without_arcs.add(merged)

        rows, starts, ends = np.unique(self._row), [], []
        for indices, gadget in _ancestors(rows // size, parent_state):
            starts.append(rows[indices] + gap_start[gadget])
            ends.append(rows[indices] + gap_end[gadget])
        starts = np.sort(np.concatenate(starts))
        ends = np.sort(np.concatenate(ends))
        breaks = np.flatnonzero(starts[1:] > ends[:-1])
        inner_edges = np.column_stack([ends[breaks], starts[breaks + 1]]).ravel()
        self._gap_edges = np.concatenate([starts[:1], inner_edges, ends[-1:]])

    def has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state reached by `prev_token` has an arc for `token`."""
        cells = self._row[prev_token] + self._column[token]
        return np.searchsorted(self._gap_edges, cells, side="right") % 2 == 0


def _ancestors(
    states: np.ndarray, parent: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Follow parent pointers towards state 0, yielding the active indices and states per step."""
    indices = np.arange(len(states))
    while len(indices):
        yield indices, states
        states = parent[states]
        indices = indices[states > 0]
        states = states[states > 0]


class _LabelMatcher:
    """A trie that finds the tokens matching the input at a position, from longest to shortest."""

    def __init__(self, tokens: Mapping[bytes, int], size: int):
        prefixes = {label[:end] for label in tokens for end in range(1, len(label) + 1)}
        # In breadth-first order, a trie node's id is the index of its incoming edge plus one.
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._edges = np.array([node_ids[p[:-1]] * _SYMBOLS + p[-1] for p in prefixes])
        self._token_within = np.full(len(node_ids), _NONE, np.int32)
        self.next_shorter = np.full(size, _NONE, np.int32)
        for node, prefix in enumerate(prefixes, start=1):
            parent_match = self._token_within[node_ids[prefix[:-1]]]
            self._token_within[node] = tokens.get(prefix, parent_match)
            if prefix in tokens:
                self.next_shorter[tokens[prefix]] = parent_match

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        nodes = np.where(symbols == _WORD_END, 0, symbols + 1).astype(np.int64)
        active, depth = np.flatnonzero(nodes), 1
        while len(active):
            edge = nodes[active] * _SYMBOLS + symbols[active + depth]
            child = np.searchsorted(self._edges, edge, side="right")
            has_child = self._edges[child - 1] == edge
            active, depth = active[has_child], depth + 1
            nodes[active] = child[has_child]
        return self._token_within[nodes]


def _character_classes() -> dict[str, np.ndarray]:
    """Return each character class's code points, using the Unicode version of `tokenizers`."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
    classes = {}
    for name, pattern in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items():
        members = Replace(Regex(f"[^{pattern}]+"), "").decode([characters])
        classes[name] = np.frombuffer(members.encode("utf-32-le"), "<u4")
    return classes


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and unprintable bytes use U+0100 onwards."""
    substitutes = map(chr, count(256))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(substitutes): byte
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    model_keys = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        config.get("normalizer"),
        splitter.get("add_prefix_space") or not splitter.get("use_regex", True),
        *map(model.get, model_keys),
        *(
            t[key]
            for t in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), splitter.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(options)
