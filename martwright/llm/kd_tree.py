"""A kd-tree for incremental nearest-neighbour search and for routing points to cells."""

import numpy as np


class KdTree:
    """A complete binary tree of median splits. Node 1 is the root; n has children 2n and 2n + 1.

    The cells cover the whole space, so a tree built on a sample can route any point to a leaf.
    `points` is grouped by leaf, `starts` holds the leaf offsets, and `numbers` holds each point's
    index in the input.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._first_leaf = 2**depth
        self._axes = np.zeros(2**depth, int)
        self._cuts = np.zeros(2**depth)
        self._low = np.full((2 * self._first_leaf, points.shape[1]), -np.inf)
        self._high = -self._low
        node_indices = {1: np.arange(len(points))}
        for node in range(1, self._first_leaf):
            indices = node_indices.pop(node)
            children = slice(2 * node, 2 * node + 2)
            if len(indices):
                axis = points[indices].var(axis=0).argmax()
                split = np.median(points[indices, axis])
            else:
                axis = self._axes[node // 2]
                split = self._cuts[node // 2]
            self._axes[node], self._cuts[node] = axis, split
            self._low[children], self._high[children] = (
                self._low[node],
                self._high[node],
            )
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = split
            right = points[indices, axis] > split
            node_indices[2 * node], node_indices[2 * node + 1] = (
                indices[~right],
                indices[right],
            )
        self.numbers = np.concatenate(list(node_indices.values()))
        self.starts = np.cumsum([0, *map(len, node_indices.values())])
        self.points = points[self.numbers]

    def forget_points(self) -> None:
        """Drop the stored points; routing only needs the cell boundaries."""
        del self.numbers, self.starts, self.points

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int32)
        rows = np.arange(len(points))
        for _ in range(self._first_leaf.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes

    def leaves_near(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Return the leaves whose cells are within the squared distance `radius` of `point`."""
        nodes = np.ones(1, np.int32)
        while nodes[0] < self._first_leaf:
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[self._gaps(point, nodes) <= radius]
        return nodes

    def leaf_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's cell."""
        return self._gaps(points[:, None], slice(self._first_leaf, None))

    def _gaps(self, point: np.ndarray, nodes: np.ndarray | slice) -> np.ndarray:
        return _squared_norms(
            np.clip(point, self._low[nodes], self._high[nodes]) - point
        )


class ShellSearch:
    """A batched search that returns a tree's points in expanding shells around each centre.

    A leaf is scanned for a centre only once the search radius reaches its cell, using one matrix
    product for all such centres. Memory use is one float per (centre, point) pair. All distances
    are squared.
    """

    def __init__(self, tree: KdTree, centres: np.ndarray):
        self._tree, self._centres = tree, centres
        self._unopened = tree.leaf_gaps(centres)
        self._waiting = np.full((len(centres), len(tree.points)), np.inf)
        self._open(np.zeros(len(centres)))
        self._nearest = self._waiting.min(axis=1, initial=np.inf)

    def frontier(self) -> np.ndarray:
        """Return a lower bound on each centre's distance to its remaining points; inf when done."""
        return np.minimum(self._unopened.min(axis=1), self._nearest)

    def next_in_sight(self) -> np.ndarray:
        """Return each centre's distance to its next scanned point, or the frontier if none."""
        return np.where(
            np.isfinite(self._nearest), self._nearest, self.frontier()
        ).clip(0)

    def take(self, radii: np.ndarray) -> np.ndarray:
        """Consume the remaining `points` within each centre's finite radius and return a mask."""
        self._open(radii)
        in_shell = self._waiting <= radii[:, None]
        np.putmask(self._waiting, in_shell, np.inf)
        self._nearest = self._waiting.min(axis=1, initial=np.inf)
        return in_shell

    def keep(self, is_active: np.ndarray) -> None:
        """Drop the searches where `is_active` is false."""
        if not is_active.all():
            self._centres, self._nearest = (
                self._centres[is_active],
                self._nearest[is_active],
            )
            self._unopened, self._waiting = (
                self._unopened[is_active],
                self._waiting[is_active],
            )

    def _open(self, radii: np.ndarray) -> None:
        in_range = self._unopened <= radii[:, None]
        self._unopened[in_range] = np.inf
        for leaf in np.flatnonzero(in_range.any(axis=0)):
            centre_mask = in_range[:, leaf]
            leaf_slice = slice(*self._tree.starts[leaf : leaf + 2])
            centres = self._centres[centre_mask]
            points = self._tree.points[leaf_slice]
            distances = -2 * centres @ points.T
            distances += _squared_norms(centres)[:, None]
            distances += _squared_norms(points)
            self._waiting[centre_mask, leaf_slice] = distances


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)
