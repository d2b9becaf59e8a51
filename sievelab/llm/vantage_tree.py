"""A vantage-point tree (Yianilos 1993) for exact nearest-neighbour search over integer centroids."""

import numpy as np

_LEAF = -1
_MAX_CELLS_PER_BATCH = 2**19
# Square roots have rounding error, so each lower bound is reduced by this fraction of the distances it is based on.
_TOLERANCE = 1e-12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.einsum("...i,...i->...", diffs, diffs)


class VantagePointTree:
    """A tree whose internal nodes each use one centroid as a vantage point and split the rest at the median distance.

    Each internal node stores the minimum and maximum distance (the shell) of each half. A leaf holds up to `leaf_size`
    centroids.
    """

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4):
        if leaf_size < 2:
            raise ValueError("A leaf must have room for two centroids.")
        self.centroids = centroids.astype(np.int64)
        queue, nodes = [np.arange(len(centroids))], []
        for indices in queue:
            if len(indices) <= leaf_size:
                nodes.append(
                    (np.resize(np.sort(indices), leaf_size), _LEAF, np.zeros((2, 2)))
                )
                continue
            points = self.centroids[indices]
            # Choose a vantage point on the boundary of the set, where the spread of distances is greatest.
            vantage = indices[squared_distances(points, points[0]).argmax()]
            others = indices[indices != vantage]
            radii = np.sqrt(
                squared_distances(self.centroids[others], self.centroids[vantage])
            )
            halves = np.array_split(radii.argsort(kind="stable"), 2)
            nodes.append(
                (
                    np.full(leaf_size, vantage),
                    len(queue),
                    [radii[half[[0, -1]]] for half in halves],
                )
            )
            queue += [others[half] for half in halves]
        self._members, self._first_child, self._shells = map(
            np.array, zip(*nodes, strict=True)
        )

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centroid's index, its squared distance and the number of nodes visited for each vector.

        Ties are broken by the lowest centroid index.
        """
        batch_size = max(
            _MAX_CELLS_PER_BATCH
            // max(len(self._members), self._members.shape[1] * vectors.shape[1]),
            1,
        )
        results = [
            self._searched(batch.astype(np.int64))
            for batch in np.split(vectors, range(batch_size, len(vectors), batch_size))
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _searched(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a best-first branch-and-bound search on all vectors in lockstep, with one frontier row per vector."""
        rows = np.arange(len(vectors))
        best_ids = np.zeros_like(rows)
        best_sq_dists = np.full(len(rows), np.iinfo(np.int64).max)
        visits = np.zeros_like(rows)
        bounds = np.zeros((len(rows), 1))
        frontier = np.zeros((len(rows), 1), np.int64)

        def update_best(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            sq_dists = squared_distances(
                vectors[queries, None], self.centroids[candidates]
            )
            ids = candidates[np.arange(len(queries)), sq_dists.argmin(axis=1)]
            min_sq_dists = sq_dists.min(axis=1)
            improved = (min_sq_dists < best_sq_dists[queries]) | (
                (min_sq_dists == best_sq_dists[queries]) & (ids < best_ids[queries])
            )
            best_ids[queries[improved]], best_sq_dists[queries[improved]] = (
                ids[improved],
                min_sq_dists[improved],
            )
            return min_sq_dists

        while True:
            # A node whose bound equals the best distance may hold a tied centroid with a lower index.
            active = bounds.min(axis=1) <= np.sqrt(best_sq_dists[rows])
            rows = rows[active]
            bounds = bounds[active]
            frontier = frontier[active]
            if not len(rows):
                return best_ids, best_sq_dists, visits
            frontier_rows = np.arange(len(rows))
            slots = bounds.argmin(axis=1)
            nodes = frontier[frontier_rows, slots]
            is_internal = self._first_child[nodes] != _LEAF
            visits[rows] += 1
            update_best(rows[~is_internal], self._members[nodes[~is_internal]])
            radii = np.sqrt(
                update_best(rows[is_internal], self._members[nodes[is_internal], :1])
            )[:, None]
            shell_min, shell_max = self._shells[nodes[is_internal]].transpose(2, 0, 1)
            child_bounds = np.full((len(rows), 2), np.inf)
            child_bounds[is_internal] = np.maximum(
                shell_min - radii, radii - shell_max
            ) - _TOLERANCE * (radii + shell_max)
            child_bounds = np.maximum(child_bounds, bounds[frontier_rows, slots, None])
            bounds[frontier_rows, slots], frontier[frontier_rows, slots] = (
                child_bounds[:, 0],
                self._first_child[nodes],
            )
            bounds = np.column_stack([bounds, child_bounds[:, 1]])
            frontier = np.column_stack([frontier, self._first_child[nodes] + 1])
