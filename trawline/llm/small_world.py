"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and searches are vectorized over a batch, so each hop takes only a few array operations.
"""

import io
from dataclasses import dataclass

import numpy as np

from trawline.llm.batches import ranks_in_runs

BATCH_ROWS = 256
_CACHED_VALUES = 65_536
_MAX_WALK_COST = 16
_NO_NODE = -1
_WORST_SCORE = np.float32(-np.inf)

Beams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph: one unit vector per node, and adjacency lists per layer from the bottom up.

    The vectors must be in effectively random order, because each layer is a prefix of the layer
    below, holding a fixed fraction of its nodes. Node 0 is the entry point for every search.
    """

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph, connecting each vector to at most `degree` earlier vectors."""
        layers = [np.full((len(unit_vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph = cls(unit_vectors.astype(np.float32), layers)
        edge_scores = [np.full(adjacency.shape, _WORST_SCORE) for adjacency in layers]
        parents = np.zeros(len(unit_vectors), np.int32)
        for start in range(0, len(unit_vectors), BATCH_ROWS):
            batch = np.arange(
                start, min(start + BATCH_ROWS, len(unit_vectors)), dtype=np.int32
            )
            parents[batch] = graph._insert(batch, edge_scores, degree, beam)
        return cls(
            graph.units,
            [np.hstack([layers[0], _child_sibling_links(parents)]), *layers[1:]],
        )

    @classmethod
    def load(cls, unit_vectors: np.ndarray, serialized: bytes) -> "SmallWorld":
        """Restore a graph from its vectors and the output of `dump`."""
        return cls(
            unit_vectors.astype(np.float32),
            list(np.load(io.BytesIO(serialized)).values()),
        )

    def dump(self) -> bytes:
        """Serialize the graph, excluding its vectors."""
        buffer = io.BytesIO()
        np.savez(buffer, *self.layers)
        return buffer.getvalue()

    def search(self, queries: np.ndarray, beam: int) -> Beams:
        """Return `beam` approximate nearest neighbors per query, with their cosine similarities.

        Empty slots have a score of -inf. Traversal cost is roughly quadratic in the beam width.
        Once it far exceeds a brute-force scan, all nodes are returned instead, so widening the beam
        always ends in an exact search.
        """
        queries = queries.astype(np.float32)
        nodes = np.arange(len(self.units))
        if beam >= len(nodes) or beam**2 >= _MAX_WALK_COST * len(nodes):
            return np.tile(nodes, (len(queries), 1)), queries @ self.units.T
        return self._descend(queries, [beam] + [1] * (len(self.layers) - 1))[0]

    def _descend(self, queries: np.ndarray, beam_widths: list[int]) -> list[Beams]:
        """Run a beam search on each layer, entering at the best node from the layer above."""
        layer_results = []
        entry_points = np.zeros(len(queries), np.int32)
        for adjacency, beam in zip(self.layers[::-1], beam_widths[::-1], strict=True):
            nodes, scores = self._search_layer(queries, adjacency, entry_points, beam)
            entry_points = nodes[np.arange(len(queries)), scores.argmax(axis=1)]
            layer_results.append((nodes, scores))
        return layer_results[::-1]

    def _search_layer(
        self,
        queries: np.ndarray,
        adjacency: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> Beams:
        """Expand each query's best unexpanded node until none remain in its beam."""
        nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
        scores = np.full(nodes.shape, _WORST_SCORE)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "ij,ij->i", queries, self.units[entry_points]
        )
        frontier_scores = scores.copy()
        # Each query has one visited flag per node, preceded by a sentinel flag for `_NO_NODE`.
        visited = np.zeros(len(queries) * (len(adjacency) + 1), bool)
        visited_offsets = np.arange(len(queries)) * (len(adjacency) + 1) + 1
        visited[visited_offsets + _NO_NODE] = visited[
            visited_offsets + entry_points
        ] = True

        while (
            active := np.flatnonzero(frontier_scores.max(axis=1) > _WORST_SCORE)
        ).size:
            best = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, best] = _WORST_SCORE
            neighbors = adjacency.take(nodes[active, best], axis=0)
            visited_indices = visited_offsets[active, None] + neighbors
            neighbor_scores = np.where(
                visited.take(visited_indices),
                _WORST_SCORE,
                self._cosines(queries[active], neighbors),
            )
            visited[visited_indices] = True
            candidate_scores = np.hstack([scores[active], neighbor_scores])
            top_indices = np.argpartition(candidate_scores, -beam)[:, -beam:]
            top_indices += candidate_scores.shape[1] * np.arange(len(active))[:, None]
            scores[active] = candidate_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbors]).take(top_indices)
            frontier_scores[active] = np.hstack(
                [frontier_scores[active], neighbor_scores]
            ).take(top_indices)
        return nodes, scores

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to its row of nodes, in cache-sized chunks."""
        scores = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = max(1, _CACHED_VALUES // (nodes.shape[1] * queries.shape[1]))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            np.matmul(
                self.units.take(nodes[chunk], axis=0),
                queries[chunk, :, None],
                scores[chunk],
            )
        return scores[..., 0]

    def _insert(
        self, batch: np.ndarray, edge_scores: list, degree: int, beam: int
    ) -> np.ndarray:
        """Insert a batch, selecting neighbors from the graph and from earlier nodes in the batch.

        Returns each node's parent, which is its nearest candidate.
        """
        vectors = self.units[batch]
        beam_widths = [
            beam if batch[0] < len(adjacency) else 1 for adjacency in self.layers
        ]
        layer_results = self._descend(vectors, beam_widths)
        batch_scores = np.where(
            np.tri(len(batch), k=-1, dtype=bool), vectors @ vectors.T, _WORST_SCORE
        )
        for nodes, scores in layer_results:
            scores[nodes >= batch[0]] = _WORST_SCORE

        def get_candidates(layer: int, rows: np.ndarray) -> Beams:
            nodes, scores = layer_results[layer]
            batch_nodes = np.broadcast_to(batch, batch_scores.shape)
            return np.hstack([nodes[rows], batch_nodes[rows]]), np.hstack(
                [scores[rows], batch_scores[rows]]
            )

        for layer, adjacency in enumerate(self.layers):
            rows = np.flatnonzero(batch < len(adjacency))
            row, targets, scores = self._diverse(
                *get_candidates(layer, rows), beam, degree
            )
            endpoints = np.stack([batch[rows[row]], targets])
            bidirectional_scores = np.tile(scores, 2)
            _add_edges(
                adjacency,
                edge_scores[layer],
                endpoints.ravel(),
                endpoints[::-1].ravel(),
                bidirectional_scores,
            )
        nodes, scores = get_candidates(0, rows := np.arange(len(batch)))
        return nodes[rows, scores.argmax(axis=1)]

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, beam: int, degree: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the HNSW neighbor selection heuristic to each row's top candidates.

        A candidate is pruned if it is closer to an already selected neighbor than to the new node.
        """
        order = np.argsort(-scores)[:, :beam]
        nodes = np.take_along_axis(nodes, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.units.take(nodes, axis=0)
        dominates = vectors @ vectors.swapaxes(1, 2) > scores[:, None, :]
        selected = scores > _WORST_SCORE
        for rank in range(nodes.shape[1]):
            remaining = slice(rank + 1, None)
            selected[:, remaining] &= ~(
                dominates[:, rank, remaining] & selected[:, [rank]]
            )
        selected &= selected.cumsum(axis=1) <= degree
        return np.nonzero(selected)[0], nodes[selected], scores[selected]


def _child_sibling_links(parents: np.ndarray) -> np.ndarray:
    """Return each node's first-child and next-sibling links. Node 0 is the root.

    With many near-duplicates, pruning can remove all incoming edges of a node. These two links are
    never pruned, so every node stays reachable from its parent.
    """
    links = np.full((len(parents), 2), _NO_NODE, np.int32)
    children = 1 + np.argsort(parents[1:], kind="stable")
    is_first = np.diff(parents[children], prepend=-1) > 0
    links[parents[children[is_first]], 0] = children[is_first]
    links[children[:-1][~is_first[1:]], 1] = children[~is_first]
    return links


def _add_edges(
    adjacency: np.ndarray,
    edge_scores: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Add edges to a layer in place. Nodes over the degree limit keep their nearest neighbors."""
    affected_nodes = np.unique(sources)
    row, slot = np.nonzero(adjacency[affected_nodes] != _NO_NODE)
    sources = np.concatenate([affected_nodes[row], sources])
    targets = np.concatenate([adjacency[affected_nodes[row], slot], targets])
    scores = np.concatenate([edge_scores[affected_nodes[row], slot], scores])
    # Cosine similarity is in [-1, 1], so a single key sorts by source, then by descending score.
    order = np.argsort(4.0 * sources - scores)
    slots = ranks_in_runs(sources[order])
    order = order[slots < adjacency.shape[1]]
    slots = slots[slots < adjacency.shape[1]]
    adjacency[sources[order], slots], edge_scores[sources[order], slots] = (
        targets[order],
        scores[order],
    )
