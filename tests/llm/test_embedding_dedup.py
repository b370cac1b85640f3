import math

import numpy as np
import pytest

from spinlog.llm import embedding_dedup, lattice, queries
from spinlog.llm.embedding_dedup import near_duplicate_vectors
from spinlog.llm.lattice import LatticeHash, unit_vectors, probes_home_cell
from tests.llm.support import (
    sorted_rows,
    connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label string"


def random_unit_vectors(seed, n_vectors):
    return unit_vectors(np.random.default_rng(seed).normal(size=(n_vectors, 64)))


def random_vectors_at_cosine(vectors, cosine, seed=1):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = random_unit_vectors(seed, len(vectors))
    orthogonal = unit_vectors(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_rounds_to_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(5_000, 8))
    nearest = lattice.nearest_lattice_points(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and np.isin(nearest % 1, [0, 0.5]).all()
    assert (nearest % 1 == nearest[:, :1] % 1).all()
    assert (
        len(lattice.E8_ROOTS) == 240
        and ((points - nearest) @ lattice.E8_ROOTS.T <= 1).all()
    )


@pytest.mark.parametrize("n_vectors", [0, 10**5, 10**8, 10**10])
def test_tuned_hash_has_high_recall_and_small_cells_at_any_scale(n_vectors):
    hasher = LatticeHash.tuned(n_vectors, 0.93, recall=0.98)
    vectors = random_unit_vectors(0, 1_000)
    neighbors = random_vectors_at_cosine(vectors, 0.93)
    matched = np.zeros(1_000, bool)
    collisions = []
    for table in range(hasher.tables):
        cells = hasher.cells(vectors, table)
        neighbor_cells = hasher.cells(neighbors, table)
        matched |= probes_home_cell(cells, neighbor_cells) | probes_home_cell(
            neighbor_cells, cells
        )
        collisions.append(
            ((cells[:, :1] == cells[:, 0]).sum() - 1_000) / 1_000**2 * n_vectors
        )
    assert matched.mean() > 0.95
    assert np.mean(collisions) < 10 * lattice.NON_MATCHES_PER_CELL


def test_query_has_90_percent_recall_and_no_false_positives(spark, corpus_of):
    originals = random_unit_vectors(0, 600)
    vectors = np.vstack(
        [
            originals,
            random_vectors_at_cosine(originals[:400], 0.9301),
            random_vectors_at_cosine(originals[400:], 0.9299),
        ]
    )
    rows = [
        (n, vector, n % 600 % 3) for n, vector in enumerate(vectors.astype(np.float32))
    ]
    actual = (
        queries.dedup_embeddings(spark, corpus_of(embeddings=rows))
        .orderBy("vec_id")
        .collect()
    )
    true_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= true_links).all() and n_links.sum() >= 0.9 * true_links.sum() > 0
    assert all(
        cluster_id == (n % 600 if links else n) for n, links, cluster_id, _ in actual
    )


def test_skewed_cell_counts_each_detected_link_once(frame_of, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", 32)
    centroid = np.repeat(random_unit_vectors(0, 1), 100, axis=0)
    vectors = np.vstack(
        [
            random_vectors_at_cosine(centroid, 0.999),
            random_vectors_at_cosine(centroid, 0.95, 2),
            random_unit_vectors(3, 50),
        ]
    )
    vectors = np.vstack([vectors, vectors[::5]])
    hasher = LatticeHash.tuned(250, 0.93, 0.98)
    is_candidate = np.zeros((300, 300), bool)
    for cells in (hasher.cells(vectors, table) for table in range(hasher.tables)):
        is_candidate |= (cells[:, None, :] == cells[None, :, :1]).any(axis=2)
    adjacency = (is_candidate | is_candidate.T) & (vectors @ vectors.T >= 0.93)
    cluster_ids = map(min, connected_components(300, np.argwhere(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    embeddings = frame_of(
        ((n, vector, "a") for n, vector in enumerate(vectors)), SCHEMA
    )
    assert near_duplicate_vectors(embeddings).orderBy("vec_id").collect() == expected


def test_handles_edge_case_rows(frame_of, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], "b")]
    rows += [(23, [1.0, 2.0, 0.0], "a")]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], "a")] * 2 + [
        (31, [1e300, 2e300], "a"),
        (None, [1e-300, 2e-300], "a"),
    ]
    duplicates = [(30, 3, 30, True)] * 2 + [(31, 3, 30, False), (None, 3, 30, False)]
    actual = near_duplicate_vectors(
        with_conflicting_columns(frame_of(rows, SCHEMA))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(singletons + duplicates)


def test_empty_input_returns_empty_output(spark, empty_corpus):
    assert queries.dedup_embeddings(spark, empty_corpus).collect() == []
