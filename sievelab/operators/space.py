"""Spatial partitioning with k-d trees: coarse to assign points to tasks, and fine to index points within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF = -1
_POINTS_PER_LEAF = 192
_PAIRS_PER_BATCH = 2**17
_DISTANCE_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
MAX_UNROTATED_DIMENSIONS = 3

# Parallel arrays of query row index, point id and distance.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Spans(NamedTuple):
    """The minimum and maximum label in each leaf. An empty leaf has `low` > `high`."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, leaf_ids: np.ndarray, labels: np.ndarray, num_leaves: int) -> "Spans":
        spans = cls(
            np.full(num_leaves, _INT64_INFO.max), np.full(num_leaves, _INT64_INFO.min)
        )
        np.minimum.at(spans.low, leaf_ids, labels)
        np.maximum.at(spans.high, leaf_ids, labels)
        return spans

    def merged(self, other: "Spans") -> "Spans":
        return Spans(np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def downward(self) -> "Spans":
        """Return spans that match a point only to leaves containing a label smaller than its own."""
        return Spans(self.low, np.full_like(self.high, _INT64_INFO.min))


class KDTree:
    """A k-d tree that splits points at the median until no leaf holds more than `capacity` of them.

    Above three dimensions, splits follow the principal axes, which separate correlated features much better.
    """

    def __init__(self, points: np.ndarray, capacity: int):
        self._origin = np.median(points, axis=0)
        self._rotation = None
        if points.shape[1] > MAX_UNROTATED_DIMENSIONS:
            centred = points - self._origin
            centred /= np.abs(centred).max() or 1.0
            self._rotation = np.linalg.eigh(centred.T @ centred)[1]
        coordinates = self._coordinates(points)
        unbounded = np.full(points.shape[1], np.inf)
        queue = [(np.arange(len(points)), -unbounded, unbounded)]
        nodes = []
        self.members: list[np.ndarray] = []
        for members, low, high in queue:
            extent = (
                np.ptp(coordinates[members], axis=0)
                if len(members) > capacity
                else np.zeros(1)
            )
            if not extent.any():
                nodes.append((_LEAF, len(self.members), 0.0, 0.0, 0.0))
                self.members.append(members)
                continue
            axis = int(extent.argmax())
            values = coordinates[members, axis]
            split = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, len(queue), split, low[axis], high[axis]))
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (members[values <= split], low, np.where(axis_mask, split, high))
            )
            queue.append(
                (members[values > split], np.where(axis_mask, split, low), high)
            )
        self._axis, self._link, self._cut, self._low, self._high = map(
            np.array, zip(*nodes, strict=True)
        )

    def __len__(self) -> int:
        return len(self.members)

    def _coordinates(self, points: np.ndarray) -> np.ndarray:
        centred = points - self._origin
        return centred if self._rotation is None else centred @ self._rotation

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        coordinates = self._coordinates(points)
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self._axis[nodes] != _LEAF)):
            parents = nodes[rows]
            nodes[rows] = self._link[parents] + (
                coordinates[rows, self._axis[parents]] > self._cut[parents]
            )
        return self._link[nodes]

    def _node_spans(self, spans: Spans) -> Spans:
        is_internal = self._axis != _LEAF
        (low, high), left = (
            bounds[np.where(is_internal, 0, self._link)] for bounds in spans
        ), self._link[is_internal]
        while True:
            new_low = np.minimum(low[left], low[left + 1])
            new_high = np.maximum(high[left], high[left + 1])
            if np.array_equal(new_low, low[is_internal]) and np.array_equal(
                new_high, high[is_internal]
            ):
                return Spans(low, high)
            low[is_internal], high[is_internal] = new_low, new_high

    def boxes_within(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray | None = None,
        spans: Spans | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf id of every point-leaf pair within the point's radius.

        If the leaves' `spans` are given, subtrees containing only the point's own label are pruned.
        """
        coordinates = self._coordinates(points)
        spans = spans and self._node_spans(spans)
        sq_radii = (
            radii * (1 + _DISTANCE_TOLERANCE) + 1e-13 * np.abs(coordinates).max(axis=1)
        ) ** 2
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        sq_dists = np.zeros(len(points))
        matched_rows = [rows[:0]]
        matched_leaves = [rows[:0]]
        while len(rows):
            if spans:
                has_other_label = (spans.low[nodes] < labels[rows]) | (
                    spans.high[nodes] > labels[rows]
                )
                rows = rows[has_other_label]
                nodes = nodes[has_other_label]
                sq_dists = sq_dists[has_other_label]
            is_leaf = self._axis[nodes] == _LEAF
            matched_rows.append(rows[is_leaf])
            matched_leaves.append(self._link[nodes[is_leaf]])
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            sq_dists = sq_dists[~is_leaf]
            values = coordinates[rows, self._axis[nodes]]
            is_right = values > self._cut[nodes]
            # Crossing the split replaces this axis's contribution to the squared distance to the bounding box.
            axis_offsets = values - np.clip(values, self._low[nodes], self._high[nodes])
            far_sq_dists = sq_dists - axis_offsets**2 + (values - self._cut[nodes]) ** 2
            crosses_split = ~(far_sq_dists > sq_radii[rows])
            rows = np.concatenate([rows, rows[crosses_split]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[crosses_split]])
            nodes = np.concatenate(
                [
                    self._link[nodes] + is_right,
                    (self._link[nodes] + ~is_right)[crosses_split],
                ]
            )
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)


def exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, summing in column order to match Spark bit for bit."""
    return np.sqrt(sum(np.square(left - right).T))


def lexicographic_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by the first key, then the second, and so on.

    Packing each key's rank and position into one integer makes this several times faster than `np.lexsort`.
    """
    order = positions = np.arange(len(keys[0]))
    bits = len(positions).bit_length()
    for key in reversed(keys if bits else ()):
        is_packable = key.dtype == np.int64 and int(key.max()) - int(key.min()) < 2 ** (
            63 - bits
        )
        ranks = (
            key - key.min() if is_packable else np.unique(key, return_inverse=True)[1]
        )
        order = order[np.sort(ranks[order] << bits | positions) & (2**bits - 1)]
    return order


def top_k_per_row(rows: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the positions of the first `k` entries for each row index, ordered by `sort_keys`."""
    order = lexicographic_argsort(rows, *sort_keys)
    sorted_rows = rows[order]
    is_top_k = np.ones(len(order), bool)
    is_top_k[k:] = sorted_rows[k:] != sorted_rows[: len(is_top_k[k:])]
    return order[is_top_k]


def nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to `np.nonzero`, but flattens first because NumPy only skips runs of false values quickly in 1-D."""
    flat_indices = np.flatnonzero(matrix)
    rows = flat_indices // matrix.shape[1]
    return rows, flat_indices - rows * matrix.shape[1]


def squared_distances_with_error(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a rounding error bound for each query."""
    queries = queries - points[0]
    points = points - points[0]
    query_norms = np.einsum("ij,ij->i", queries, queries)
    point_norms = np.einsum("ij,ij->i", points, points)
    sq_dists = queries @ (-2 * points.T)
    sq_dists += point_norms
    sq_dists += query_norms[:, None]
    return sq_dists, 1e-13 * (query_norms + point_norms.max())


def _radius_test_factors(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray | float
) -> tuple[np.ndarray, ...]:
    """Build two float32 matrices whose product is each squared distance minus the query's squared radius.

    The product is in units of twice the maximum rounding error, so a pair above 1 is guaranteed to be outside the
    radius and a pair below -1 inside it.
    """
    queries, points, dim = queries - points[0], points - points[0], points.shape[1]
    query_norms = np.einsum("ij,ij->i", queries, queries)
    point_norms = np.einsum("ij,ij->i", points, points)
    max_norm = max(point_norms.max(), 1e-280)
    # Cap at an upper bound on the squared distance to keep infinite radii out of the product.
    sq_radii = np.minimum(np.square(radii), 4 * (query_norms + max_norm))
    scale = 2.0**22 / (dim + 8) / (query_norms + max_norm + sq_radii)
    left = np.empty((len(queries), dim + 2), np.float32)
    right = np.ones((dim + 2, len(points)), np.float32)
    left[:, :dim] = queries * (-2 * np.sqrt(max_norm) * scale)[:, None]
    left[:, dim], left[:, -1] = max_norm * scale, (query_norms - sq_radii) * scale
    right[:dim], right[dim] = points.T / np.sqrt(max_norm), point_norms / max_norm
    return left, right


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-point pairs that may be within `radii`, filtering in cache-sized batches."""
    (left, right), step = (
        _radius_test_factors(queries, points, radii),
        _PAIRS_PER_BATCH // len(points) + 1,
    )
    indices = [
        np.flatnonzero(~(left[i : i + step] @ right > 1)) + i * len(points)
        for i in range(0, len(left), step)
    ]
    return np.divmod(np.concatenate(indices), len(points))


def within_radius_mask(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of query-point pairs at most `radius` apart. Only borderline pairs use exact distances."""
    margins = np.matmul(*_radius_test_factors(queries, points, radius))
    in_radius = margins <= 0
    rows, columns = nonzero_indices(~(np.abs(margins, out=margins) > 1))
    in_radius[rows, columns] = exact_distances(queries[rows], points[columns]) <= radius
    return in_radius


def _group_by_leaf(
    rows: np.ndarray, leaf_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaf_ids, kind="stable")
    unique_leaf_ids, starts = np.unique(leaf_ids[order], return_index=True)
    return zip(unique_leaf_ids, np.split(rows[order], starts)[1:], strict=True)


class CellIndex:
    """A spatial index for radius and nearest-neighbour searches over the points in one task."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = _POINTS_PER_LEAF
    ):
        self.ids, self.points = ids, points
        self._boxes = KDTree(points, leaf_size)
        self._order = np.concatenate(self._boxes.members)
        sizes = np.array([len(members) for members in self._boxes.members])
        self._middles = sizes.cumsum() - sizes // 2

    @classmethod
    def coarse(cls, ids: np.ndarray, points: np.ndarray) -> "CellIndex":
        """Build an index with larger leaves in higher dimensions, where small leaves prune too little to pay off."""
        return cls(
            ids,
            points,
            _POINTS_PER_LEAF
            * min(max(points.shape[1] - MAX_UNROTATED_DIMENSIONS, 1), 8),
        )

    def spatial_order(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(self._boxes.box_of(queries))

    def meetings(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        labels: np.ndarray,
        point_labels: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf, yield the indices of the queries whose radius reaches it and the indices of its points.

        If `point_labels` is given, a query skips leaves in which every point shares its label.
        """
        members = self._boxes.members
        leaf_ids = np.repeat(np.arange(len(members)), list(map(len, members)))
        spans = (
            None
            if point_labels is None
            else Spans.of(leaf_ids, point_labels[self._order], len(members))
        )
        return (
            (rows, members[leaf])
            for leaf, rows in _group_by_leaf(
                *self._boxes.boxes_within(queries, radii, labels, spans)
            )
        )

    def enclosing_radii(
        self, queries: np.ndarray, k: int, num_leaves: float = 1.0
    ) -> np.ndarray:
        """Return a radius per query that is guaranteed to contain `k` points, or infinity if the index has fewer.

        The bound is computed from about `num_leaves` leaves around the query, so more leaves give a tighter bound.
        """
        radii = np.full(len(queries), np.inf)
        window = min(max(int(num_leaves * _POINTS_PER_LEAF), k), len(self.ids))
        if k <= window:
            for leaf, rows in _group_by_leaf(
                np.arange(len(queries)), self._boxes.box_of(queries)
            ):
                start = np.clip(
                    self._middles[leaf] - window // 2, 0, len(self.ids) - window
                )
                sq_dists, error = squared_distances_with_error(
                    queries[rows], self.points[self._order[start : start + window]]
                )
                radii[rows] = np.sqrt(
                    np.partition(sq_dists, k - 1, axis=1)[:, k - 1] + error
                ) * (1 + _DISTANCE_TOLERANCE)
        return np.where(np.isnan(radii), np.inf, radii)

    def within(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        prune_factor: np.ndarray | float = 1.0,
    ) -> Iterator[Matches]:
        """Yield the matches within each query's radius, leaf by leaf.

        Leaves farther away than `prune_factor` times the radius are skipped.
        """
        for leaf, rows in _group_by_leaf(
            *self._boxes.boxes_within(queries, prune_factor * radii)
        ):
            members = self._boxes.members[leaf]
            leaf_queries = queries.take(rows, 0)
            leaf_points = self.points.take(members, 0)
            query_indices, point_indices = _find_candidate_pairs(
                leaf_queries, leaf_points, radii[rows]
            )
            query_rows = rows[query_indices]
            point_rows = members[point_indices]
            distances = exact_distances(
                leaf_queries.take(query_indices, 0), leaf_points.take(point_indices, 0)
            )
            in_radius = distances <= radii[query_rows]
            yield query_rows[in_radius], self.ids[point_rows[in_radius]], distances[
                in_radius
            ]

    def nearest(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        k: int,
        prune_factor: np.ndarray | float = 1.0,
    ) -> Matches:
        """Like `within`, but return only each query's `k` nearest neighbours, breaking ties by smallest id."""
        radii = np.minimum(radii, self.enclosing_radii(queries, k))
        rows, ids, distances = map(
            np.concatenate, zip(*self.within(queries, radii, prune_factor), strict=True)
        )
        top_k = top_k_per_row(rows, k, distances, ids)
        return rows[top_k], ids[top_k], distances[top_k]

    def least_distances(
        self, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of `nearest`, sorted by row and then distance.

        Whenever the match buffer grows large, it is trimmed to the top `k` per query and the radii are tightened.
        """
        radii, buffer, buffer_size = radii.copy(), [], 0

        def get_buffered_top_k() -> tuple[np.ndarray, np.ndarray]:
            rows, distances = map(np.concatenate, zip(*buffer, strict=True))
            top_k = top_k_per_row(rows, k, distances)
            return rows[top_k], distances[top_k]

        for rows, _, distances in self.within(queries, radii):
            buffer.append((rows, distances))
            if (buffer_size := buffer_size + len(rows)) > 8 * k * len(queries):
                rows, distances = get_buffered_top_k()
                buffer, buffer_size, counts = (
                    [(rows, distances)],
                    len(rows),
                    np.bincount(rows, minlength=len(queries)),
                )
                radii[counts == k] = distances[counts.cumsum()[counts == k] - 1]
        return get_buffered_top_k()
