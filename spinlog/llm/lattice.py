"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jégou et al., 2008).

Each table randomly projects a unit vector into several eight-dimensional blocks and rounds each
block to its nearest lattice point. Those points identify the vector's home cell. Multi-probe
lookup also checks the neighbouring cells across the nearest cell boundaries.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The standard deviation of a projected coordinate, in a lattice whose cells have volume 1.
SPREAD = 0.45

# Two unrelated vectors collide in a block with a probability of about 1 / CELLS_PER_BLOCK.
CELLS_PER_BLOCK = (4 * math.pi * SPREAD**2) ** 4

# This many comparisons cost about as much as replicating a vector to one more cell.
NON_MATCHES_PER_CELL = 256

CALIBRATION_PAIRS = 4_000

# The 240 shortest lattice vectors: the offsets from a cell to the cells that share a facet with it.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Round each 8-dimensional row to E8: all integers or all half-integers, with an even sum."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """A data-independent family of hash tables generated from a seed."""

    tables: int
    blocks: int
    probes: int = 2
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, min_cosine: float, recall: float) -> "LatticeHash":
        """Choose enough blocks to keep cells small and enough tables to reach the target recall.

        The per-table collision probability is estimated from random pairs whose cosine similarity
        is exactly `min_cosine`. Recall is higher for more similar pairs.
        """
        target_cells = max(n_vectors / NON_MATCHES_PER_CELL, 1)
        single_table = cls(
            tables=1, blocks=max(math.ceil(math.log(target_cells, CELLS_PER_BLOCK)), 2)
        )
        left, right = (
            single_table.cells(side, 0) for side in _random_pairs(min_cosine)
        )
        collisions = probes_home_cell(left, right) | probes_home_cell(right, left)
        collision_prob = (collisions.sum() + 1) / (len(collisions) + 2)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one row per unit vector: its home cell key, followed by its probed cell keys."""
        rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
        projection = _quantize(
            rng.normal(scale=SPREAD, size=(vectors.shape[1], 8 * self.blocks))
        )
        shift = _quantize(rng.uniform(0, 2, 8 * self.blocks))
        weights = rng.integers(-(2**63), 2**63, (self.blocks, 8))

        points = (_quantize(vectors) @ projection + shift).reshape(-1, 8)
        centres = nearest_lattice_points(points)
        keys = [
            (2 * centres).astype(np.int64).reshape(len(vectors), -1) @ weights.ravel()
        ]
        # Keys are linear in the coordinates, so crossing a facet changes the key by a fixed delta.
        key_deltas = (weights @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        facet_proximity = ((points - centres) @ E8_ROOTS.T).reshape(len(vectors), -1)
        for _ in range(self.probes):
            nearest_facet = facet_proximity.argmax(axis=1)
            keys.append(keys[0] + key_deltas[nearest_facet])
            facet_proximity[np.arange(len(vectors)), nearest_facet] = -np.inf
        return np.column_stack(keys)


def probes_home_cell(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Check, row by row, whether a query's home or probed cells include the candidate's home cell."""
    return (query_cells == candidate_cells[:, :1]).any(axis=1)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors, dtype=np.float64).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.where(
        points[odd_rows, max_error_dim] > rounded[odd_rows, max_error_dim], 1, -1
    )
    return rounded


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-16 so dot products are exact and cells match across machines."""
    return np.rint(values * 2**16) / 2**16


def _random_pairs(cosine: float) -> tuple[np.ndarray, np.ndarray]:
    samples = np.random.default_rng(0).normal(size=(2, CALIBRATION_PAIRS, 256))
    base, other = map(unit_vectors, samples)
    orthogonal = unit_vectors(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
