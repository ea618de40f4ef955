"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jégou et al., 2008).

Each hash table projects a unit vector onto random directions, eight per block, and decodes each
block to the nearest E8 point. E8 is the best known lattice quantizer in eight dimensions, so nearby
vectors collide more often than in a grid of the same density. Multi-probe search also checks the
adjacent Voronoi cells whose boundaries are closest to the vector.
"""

import itertools
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Fixed-point scale for unit vectors and projections. Quantizing makes their products exact,
# so a vector hashes to the same cells regardless of batch or machine.
_STEPS = 1 << 16


def _shortest_vectors() -> np.ndarray:
    """Return the 240 lattice points adjacent to the origin, one per facet of its Voronoi cell."""
    integers = [p for p in itertools.product((-1, 0, 1), repeat=8) if p.count(0) == 6]
    half_integers = [
        p for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0
    ]
    return np.array(integers + half_integers)


NEIGHBOURS = _shortest_vectors()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, using the Conway and Sloane (1982) decoder."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=1)
        for candidate in (integers, half_integers)
    ]
    return np.where((errors[0] <= errors[1])[:, None], integers, half_integers)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 LSH with ``tables`` hash tables of ``blocks`` blocks each.

    ``cell_width`` is in projection units. More blocks or narrower cells reduce collisions between
    dissimilar vectors, but require more tables or ``probes`` for the same recall.
    """

    tables: int = 18
    blocks: int = 3
    cell_width: float = 2.6
    probes: int = 4
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of keys per unit vector: its own cell in ``table``, then its probe cells."""
        projection, shift, coefficients = _random_table(
            self, table, unit_vectors.shape[1]
        )
        projected = np.rint(unit_vectors * _STEPS) @ projection
        points = (projected / (self.cell_width * _STEPS**2) + shift).reshape(-1, 8)
        centres = nearest_point(points)
        # Keys are linear in the lattice point, so an adjacent cell's key is a constant offset away.
        base_keys = (2 * centres).astype(np.int64).reshape(
            len(unit_vectors), -1
        ) @ coefficients.ravel()
        key_offsets = (coefficients @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
        scores = (np.rint((points - centres) * _STEPS) @ NEIGHBOURS.T).reshape(
            len(base_keys), -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            nearest_facets = scores.argmax(axis=1)
            scores[np.arange(len(base_keys)), nearest_facets] = -np.inf
            keys.append(base_keys + key_offsets[nearest_facets])
        return np.column_stack(keys)


@lru_cache(maxsize=256)
def _random_table(
    hashing: LatticeHash, table: int, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Generate a hash table's projection matrix, lattice shift and key coefficients."""
    rng = np.random.default_rng([hashing.seed, table])
    size = 8 * hashing.blocks
    # Orthogonal directions distort distances less than independent ones do.
    rotation = np.linalg.qr(rng.normal(size=(max(dimensions, size), size)))[0]
    projection = np.rint(rotation[:dimensions] * np.sqrt(len(rotation)) * _STEPS)
    return (
        projection,
        rng.uniform(0, 2, size),
        rng.integers(1 << 63, size=(size // 8, 8)),
    )
