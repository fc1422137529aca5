"""Route vectors and queries to cells using the top levels shared by all trees in a forest."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Only cells with more sampled vectors than this can be split further.
_MIN_SAMPLE_SIZE = 16
_REFINEMENT_ITERATIONS = 5
# Number of sampled vectors, and of in-sample nearest neighbours per vector, used to calibrate ``reach``.
_PROBES, _PROBE_NEIGHBOURS = 512, 10
_LEAF = -1


@dataclass(frozen=True, eq=False)
class Router:
    """A hyperplane tree. Node n has children ``children[n]`` and ``children[n] + 1``; a cell id is a leaf's index.

    As in the per-shard priority queue, a branch's cost is the sum of the squared margins of the hyperplanes crossed to
    enter it. A query searches all cells whose cost is at most ``reach``.
    """

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, cell_size: float, coverage: float, seed: int
    ) -> Router:
        """Partition sampled unit vectors into cells of ``cell_size``, targeting a neighbour recall of ``coverage``."""
        rng = np.random.default_rng(seed)
        nodes = [np.arange(len(sample))]
        planes = []
        children = []
        for members in nodes:
            should_split = len(members) > max(cell_size, _MIN_SAMPLE_SIZE)
            normal, offset = (
                _fit_hyperplane(sample[members], rng)
                if should_split
                else (np.zeros(sample.shape[1]), 0.0)
            )
            is_above = _compute_margins(sample[members], normal, offset) > 0
            planes.append((normal, offset))
            children.append(len(nodes) if 0 < is_above.sum() < len(members) else _LEAF)
            nodes += [members[~is_above], members[is_above]] * (children[-1] != _LEAF)
        router = cls(*map(np.array, zip(*planes)), np.array(children))
        return (
            replace(router, reach=router._reach(sample, coverage))
            if len(nodes) > 1
            else router
        )

    def visits(
        self, unit_vectors: np.ndarray, max_cost: float = -1.0
    ) -> tuple[np.ndarray, ...]:
        """Return row indices, cell ids and costs for each vector's own cell and all others within ``max_cost``."""
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        costs = np.zeros(len(unit_vectors))
        leaf_visits = []
        while len(rows):
            is_leaf = self.children[nodes] == _LEAF
            leaf_visits.append((rows[is_leaf], nodes[is_leaf], costs[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            costs = costs[~is_leaf]
            margins = _compute_margins(
                unit_vectors[rows], self.normals[nodes], self.offsets[nodes]
            )
            near = self.children[nodes] + (margins > 0)
            far = self.children[nodes] + (margins <= 0)
            far_costs = costs + margins**2
            visit_far = far_costs <= max_cost
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(near, far[visit_far])
            costs = np.append(costs, far_costs[visit_far])
        return tuple(map(np.concatenate, zip(*leaf_visits)))

    def _reach(self, sample: np.ndarray, coverage: float) -> float:
        """Estimate the cost limit for ``coverage``. This is conservative: the sample is sparser than the full table."""
        rows, cells, _ = self.visits(sample)
        assigned_cells = cells[np.argsort(rows)]
        probes = sample[:_PROBES]
        neighbour_costs = []
        for probe_index, cosines in enumerate(probes @ sample.T):
            cosines[probe_index], cost_by_cell = -np.inf, np.zeros(len(self.children))
            _, cells, costs = self.visits(probes[probe_index : probe_index + 1], np.inf)
            cost_by_cell[cells] = costs
            neighbour_costs.append(
                cost_by_cell[
                    assigned_cells[
                        np.argpartition(cosines, -_PROBE_NEIGHBOURS)[
                            -_PROBE_NEIGHBOURS:
                        ]
                    ]
                ]
            )
        return float(np.quantile(neighbour_costs, coverage))


def _fit_hyperplane(
    unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Refine a random hyperplane with a few 2-means iterations so that it passes between clusters."""
    normal = rng.normal(size=unit_vectors.shape[1])
    offset = float(unit_vectors.mean(0) @ normal)
    for _ in range(_REFINEMENT_ITERATIONS):
        is_above = _compute_margins(unit_vectors, normal, offset) > 0
        if 0 < is_above.sum() < len(unit_vectors):
            upper_mean = unit_vectors[is_above].mean(0)
            lower_mean = unit_vectors[~is_above].mean(0)
            normal = upper_mean - lower_mean
            offset = float((upper_mean - lower_mean) @ (upper_mean + lower_mean) / 2)
    norm = np.linalg.norm(normal) or 1.0
    return normal / norm, offset / norm


def _compute_margins(
    unit_vectors: np.ndarray, normals: np.ndarray, offsets: np.ndarray | float
) -> np.ndarray:
    """Return signed margins. Unlike matmul, this sums each row in the same order, so equal vectors get equal routes."""
    return (unit_vectors * normals).sum(1) - offsets
