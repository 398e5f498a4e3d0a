"""Nearest-neighbour search within a task using a bounding-box tree. Positions are arrays with one row per axis."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 8
_PAIRS_PER_BATCH = 1 << 14


def axes_to_positions(*axes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack Arrow x, y and z columns into a position array."""
    return np.stack([axis.to_numpy() for axis in axes])


class BoundingBoxes:
    """Bounding boxes of a binary tree's nodes, built bottom-up from its leaves. Empty leaves use (inf, -inf)."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._levels = [(low, high)]
        while low.shape[1] > 1:
            low = np.minimum(low[:, ::2], low[:, 1::2])
            high = np.maximum(high[:, ::2], high[:, 1::2])
            self._levels.insert(0, (low, high))

    def candidates(
        self, xyz: np.ndarray, max_sq_dist: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point, leaf) pairs where the leaf may contain the point's nearest target.

        ``max_sq_dist`` is each point's squared distance to any one target, used as the initial pruning bound.
        """
        max_sq_dist = max_sq_dist.copy()
        stack = [(0, np.arange(len(max_sq_dist)), np.zeros(len(max_sq_dist), np.int64))]
        while stack:
            level, points, nodes = stack.pop()
            if len(points) > _PAIRS_PER_BATCH:
                stack += [
                    (level, *half)
                    for half in zip(np.array_split(points, 2), np.array_split(nodes, 2))
                ]
                continue
            (low, high), coords = self._levels[level], xyz.take(points, axis=1)
            below = low.take(nodes, axis=1) - coords
            above = coords - high.take(nodes, axis=1)
            # Tighten the bound: no target in a box is farther away than the box's farthest corner.
            np.minimum.at(max_sq_dist, points, _squared_norm(np.minimum(below, above)))
            is_candidate = (
                _squared_norm(np.maximum(np.maximum(below, above), 0))
                <= max_sq_dist[points]
            )
            points, nodes = points[is_candidate], nodes[is_candidate]
            if level == len(self._levels) - 1:
                yield points, nodes
            else:
                stack.append(
                    (level + 1, points.repeat(2), (2 * nodes[:, None] + [0, 1]).ravel())
                )


class BoxTree:
    """A k-d tree that recursively splits the targets at the median of their widest axis."""

    def __init__(self, xyz: np.ndarray):
        count, keys = xyz.shape[1], _shear(xyz)
        self.depth = required_depth(count, _LEAF_SIZE)
        self._xyz, self._cuts = xyz, []
        # Pad with duplicate targets so that all leaves are the same size.
        members = np.resize(
            np.arange(count), math.ceil(count / 2**self.depth) << self.depth
        )
        for level in range(self.depth):
            members = members.reshape(2**level, -1)
            axes = np.ptp(keys.take(members, axis=1), axis=2).argmax(axis=0)
            mid = members.shape[1] // 2
            members = np.take_along_axis(
                members, keys[axes[:, None], members].argpartition(mid, axis=1), axis=1
            )
            self._cuts.append((axes, keys[axes, members[:, mid]]))
        self._members = np.sort(members.reshape(2**self.depth, -1))
        leaf_coords = xyz.take(self._members, axis=1)
        self._boxes = BoundingBoxes(leaf_coords.min(axis=2), leaf_coords.max(axis=2))

    def node_of(self, xyz: np.ndarray, level: int) -> np.ndarray:
        """Descend the tree and return the node at ``level`` that each position falls into."""
        keys = _shear(xyz)
        points = np.arange(xyz.shape[1])
        nodes = np.zeros(xyz.shape[1], np.int64)
        for axes, split_values in self._cuts[:level]:
            nodes = 2 * nodes + (keys[axes[nodes], points] >= split_values[nodes])
        return nodes

    def nearest(self, xyz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distance and index of each position's nearest target. Ties go to the lowest index."""
        best_sq_dists, best_targets = self._nearest_in(
            xyz, self.node_of(xyz, self.depth)
        )
        for points, leaves in self._boxes.candidates(xyz, best_sq_dists):
            sq_dists, targets = self._nearest_in(xyz.take(points, axis=1), leaves)
            best_targets[points[sq_dists < best_sq_dists[points]]] = self._xyz.shape[1]
            np.minimum.at(best_sq_dists, points, sq_dists)
            is_best = sq_dists == best_sq_dists[points]
            np.minimum.at(best_targets, points[is_best], targets[is_best])
        return best_sq_dists, best_targets

    def _nearest_in(
        self, xyz: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        members = self._members[leaves]
        sq_dists = _squared_norm(self._xyz.take(members, axis=1) - xyz[:, :, None])
        nearest_index = np.arange(len(leaves)), sq_dists.argmin(axis=1)
        return sq_dists[nearest_index], members[nearest_index]


def required_depth(count: int, leaf_size: int) -> int:
    """Return how many times a positive ``count`` must be halved to be at most ``leaf_size``."""
    return ((count - 1) // leaf_size).bit_length()


def _squared_norm(offsets: np.ndarray) -> np.ndarray:
    return offsets[0] ** 2 + offsets[1] ** 2 + offsets[2] ** 2


def _shear(xyz: np.ndarray) -> np.ndarray:
    """Shear positions slightly so that a split can also separate targets that share a coordinate."""
    return (
        xyz
        + (xyz[0] * math.sqrt(2) + xyz[1] * math.sqrt(3) + xyz[2] * math.sqrt(5))
        / 10_000
    )
