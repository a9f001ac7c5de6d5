"""Multiprobe p-stable LSH for maximum inner product search over one shard of vectors.

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, and
queries are normalized to unit length. Minimizing Euclidean distance is then equivalent to
maximizing the inner product, so the vectors can be hashed with Gaussian projections.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from skysift.llm.arrays import concat_ranges, run_start_mask

_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class HashFamily:
    """Hash functions ``floor(direction . x / width + shift)``, combined into one key per table."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    largest_norm: float
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        largest_norm: float,
        tables: int,
        hashes: int,
        probes: int,
        seed: int,
    ) -> "HashFamily":
        """Sample a random hash family for vectors of the given dimension."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(dimension + 1, tables * hashes)),
            rng.random((tables, hashes)),
            rng.integers(2**63, size=(tables, hashes + 1)),
            perturbation_sets(hashes, probes),
            largest_norm,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.largest_norm
        extra_coord = np.sqrt(
            np.maximum(0, 1 - np.square(scaled).sum(axis=1, keepdims=True))
        )
        return self._fold(np.floor(self._project(np.hstack([scaled, extra_coord]))))

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return each table's probe keys: the query's bucket, then nearby buckets, best first."""
        scaled = query / np.abs(query).max()
        position = self._project(np.append(scaled / np.linalg.norm(scaled), 0)[None])[0]
        slots = np.floor(position)
        boundary_order = np.argsort(
            np.hstack([position - slots, slots + 1 - position]), axis=1
        )
        steps = np.hstack([-self.multipliers[:, 1:], self.multipliers[:, 1:]])
        key_deltas = (
            np.take_along_axis(steps, boundary_order, axis=1) @ self.perturbations.T
        )
        return self._fold(slots)[:, None] + key_deltas

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).reshape(
            -1, *self.shifts.shape
        ) / self.width + self.shifts

    def _fold(self, slots: np.ndarray) -> np.ndarray:
        return self.multipliers[:, 0] + (
            slots.astype(np.int64) * self.multipliers[:, 1:]
        ).sum(-1)


def perturbation_sets(hashes: int, probes: int) -> np.ndarray:
    """Return a mask of the bucket boundaries each probe crosses, nearest boundary first.

    Sets are ordered by expected squared distance from the query, as in Lv et al., "Multi-Probe
    LSH" (VLDB 2007). The first set is empty, and no set crosses both boundaries of one function.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate([near_costs, (1 - ranks / (hashes + 1) + near_costs)[::-1]])
    selected, heap = [[]], [(costs[0], [0])]
    while heap and len(selected) < probes:
        _, indices = heapq.heappop(heap)
        if not any(len(costs) - 1 - index in indices for index in indices):
            selected.append(indices)
        if (next_index := indices[-1] + 1) < len(costs):
            for successor in ([*indices[:-1], next_index], [*indices, next_index]):
                heapq.heappush(heap, (costs[successor].sum(), successor))
    return np.array(
        [np.isin(np.arange(len(costs)), indices) for indices in selected], np.int64
    )


class HashTables:
    """An LSH index holding the buckets of all tables for one shard of vectors."""

    def __init__(self, vectors: np.ndarray, family: HashFamily) -> None:
        batch_starts = range(0, len(vectors), _ROW_BATCH_SIZE)
        keys = np.concatenate(
            [family.keys(vectors[i : i + _ROW_BATCH_SIZE]) for i in batch_starts]
        )
        order = np.argsort(keys, axis=None)
        sorted_keys = keys.ravel()[order]
        self.family, self.n_rows = family, len(vectors)
        self.rows = (order // keys.shape[1]).astype(np.int32)
        self.starts = np.flatnonzero(run_start_mask(sorted_keys))
        self.buckets, self.sizes = sorted_keys[self.starts], np.diff(
            self.starts, append=len(order)
        )

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets of all tables."""
        keys = np.sort(self.family.probe_keys(query), axis=None)
        positions = np.minimum(
            np.searchsorted(self.buckets, keys), len(self.buckets) - 1
        )
        hits = positions[self.buckets[positions] == keys]
        seen = np.zeros(self.n_rows, bool)
        seen[self.rows[concat_ranges(self.starts[hits], self.sizes[hits])]] = True
        return np.flatnonzero(seen)
