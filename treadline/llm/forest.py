"""Random projection forest for approximate maximum inner product search.

Each vector is augmented with one coordinate so that all vectors lie on the same sphere (Bachrach et al., 2014). This
reduces the problem to angular nearest neighbour search, where hyperplane splits can prune the candidates.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Assumed log-odds that a neighbour is on the query's side of a hyperplane, at a margin of one standard deviation.
_SHARPNESS = 2.0


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    extra_coordinate = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node 1 is the root, and node `n` has children `2n` and `2n + 1`."""

    normals: np.ndarray
    thresholds: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build a forest, splitting each node at the median projection onto a line through two random points in it."""
        points = _project_to_sphere(sample, radius)
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, 1 << depth), np.float32)
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(points))}
            for node in range(1, 1 << depth):
                rows = rows_by_node.pop(node)
                normal = np.subtract(*points[rng.choice(rows, 2, replace=False)])
                projections = points[rows] @ normal
                order = np.argsort(projections)
                mid = len(rows) // 2
                scale = _SHARPNESS / max(float(projections.std()), 1e-20)
                normals[tree, node] = scale * normal
                thresholds[tree, node] = (
                    scale * projections[order[mid - 1 : mid + 1]].mean()
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[order[:mid]],
                    rows[order[mid:]],
                )
        return cls(normals, thresholds, radius)

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2] - 1

    @property
    def trees(self) -> int:
        return self.normals.shape[0]

    @property
    def width(self) -> int:
        """The number of leaves per tree. Leaf ids are consecutive across trees."""
        return self.normals.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _project_to_sphere(vectors, self.radius)
        leaves = np.empty((len(vectors), self.trees), np.int32)
        for tree in range(self.trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.width.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaves[:, tree] = (tree - 1) * self.width + nodes
        return leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using a single priority queue across all trees."""
        direction = np.append(query / np.abs(query).max(), 0)
        num_leaves = self.width
        direction = (direction / np.linalg.norm(direction)).astype(np.float32)
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            if node >= num_leaves:
                yield (tree - 1) * num_leaves + node
                continue
            margin = float(
                self.normals[tree, node].dot(direction) - self.thresholds[tree, node]
            )
            near_child = 2 * node + (margin > 0)
            cost = cost + math.log1p(math.exp(-abs(margin)))
            heapq.heappush(queue, (cost, tree, near_child))
            heapq.heappush(queue, (cost + abs(margin), tree, near_child ^ 1))
