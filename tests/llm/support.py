"""Synthetic corpora and pure Python reference implementations of shared operator logic."""

import random
import re

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = """
    version words lines kept line_no key size count row group shard shares fit spaced_words
    fingerprint node content payload digest _salt _stowed_0
""".split()

# Null, empty and blank texts, unusual whitespace, and null, duplicate and boundary ids.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\v\f "),
    (9_004, "one"),
    (9_005, "ÉCOLE école \U0001f600 潮 風\x1cx\x00y\n\n  Tide\tTIDE\r\n"),
    (None, "a row without an id " * 5),
    (None, "a row without an id " * 5),
    (9_006, "a row that came twice " * 5),
    (9_006, "a row that came twice " * 5),
    (9_006, "another text under that id " * 5),
    (-(2**63), "the same at both ends of the range " * 3),
    (2**63 - 1, "the same at both ends of the range " * 3),
]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, vocab_size=5_000, stem="w"):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        stem + "".join(chr(ord("a") + int(d)) for d in str(rank)) for rank in ranks
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def table_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def connected_components(n_nodes, edges):
    """Return the connected component of each node as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components
