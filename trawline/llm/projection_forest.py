"""A forest of random-projection trees (Dasgupta and Freund, STOC 2008) over unit vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trawline.llm.vectors import normalize_rows

_TWO_MEANS_STEPS = 4


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees stored in arrays, one row per tree.

    Node `i` has children 2i+1 and 2i+2. A vector goes to the right child if its dot product with
    the node's normal exceeds the node's offset. Leaf ids are unique across the forest.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Fit trees in which every node splits its sample points at the median projection.

        All nodes at a level have the same number of points, so they are split in one vectorized
        step. The sample is truncated to a multiple of the number of leaves per tree.
        """
        rng = np.random.default_rng(seed)
        num_internal_nodes = 2**depth - 1
        dim = sample.shape[1]
        normals = np.zeros((num_trees, num_internal_nodes, dim), np.float32)
        offsets = np.zeros((num_trees, num_internal_nodes))
        points = sample[: len(sample) >> depth << depth].astype(np.float32)
        for tree in range(num_trees):
            for level_size in 2 ** np.arange(depth):
                level = slice(level_size - 1, 2 * level_size - 1)
                node_points = points.reshape(level_size, -1, dim)
                normals[tree, level] = _fit_split_directions(node_points, rng)
                projections = _project_points(node_points, normals[tree, level])
                offsets[tree, level] = np.median(projections, axis=1)
                split_order = np.argpartition(projections, projections.shape[1] // 2)
                points = points[
                    (
                        split_order
                        + projections.shape[1] * np.arange(level_size)[:, None]
                    ).ravel()
                ]
        return cls(normals, offsets)

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree, always a power of two."""
        return self.offsets.shape[1] + 1

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return self.normals.shape[2]

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        num_trees, num_internal_nodes = self.offsets.shape
        leaves = np.empty((len(unit_vectors), num_trees), np.int32)
        for tree in range(num_trees):
            nodes = np.zeros(len(unit_vectors), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                projections = np.einsum(
                    "ij,ij->i", unit_vectors, self.normals[tree, nodes]
                )
                nodes = 2 * nodes + 1 + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = (
                tree * (num_internal_nodes + 1) + nodes - num_internal_nodes
            )
        return leaves

    def leaves_by_promise(self, unit_query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for a query.

        Unexplored branches of all trees share one priority queue. A branch's cost is the sum of
        squared distances from the query to the hyperplanes that separate it from the branch.
        """
        num_trees, num_internal_nodes = self.offsets.shape
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_internal_nodes:
                margin = float(
                    self.normals[tree, node] @ unit_query - self.offsets[tree, node]
                )
                heapq.heappush(
                    queue, (cost + margin**2, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (num_internal_nodes + 1) + node - num_internal_nodes


def _fit_split_directions(
    node_points: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit each node's split direction by refining a random direction with balanced 2-means."""
    directions = normalize_rows(
        rng.standard_normal((len(node_points), node_points.shape[2]), np.float32)
    )
    for _ in range(_TWO_MEANS_STEPS):
        projections = _project_points(node_points, directions)
        sides = np.sign(projections - np.median(projections, axis=1, keepdims=True))
        centroid_diff = (
            (sides - sides.mean(axis=1, keepdims=True))[:, None] @ node_points
        )[:, 0]
        directions = np.where(
            centroid_diff.any(axis=1, keepdims=True),
            normalize_rows(centroid_diff),
            directions,
        )
    return directions


def _project_points(node_points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return (node_points @ directions[:, :, None])[:, :, 0]
