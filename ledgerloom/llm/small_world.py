"""A hierarchical navigable small-world (HNSW) index for inner-product search (Malkov and Yashunin, 2018).

Inserts and queries are batched so that every step of the graph traversal is vectorized.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerloom.llm.batches import mark_run_starts

NO_NODE = -1

_SEARCH_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4
# A beam is a row of packed keys, sorted best first: score in the high 32 bits, then node id, then an "expanded" bit.
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswIndex:
    """An HNSW graph in which ``layers[0]`` holds every vector's adjacency list, padded with ``NO_NODE``.

    Each higher layer covers a shorter prefix of the vectors, which must be in random order.
    Node 0 is in every layer and is the entry point for searches.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        graph = cls(
            _scale_to_float32(vectors),
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        layer_sizes = [len(layer) for layer in graph.layers]
        start = 1
        while start < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the current graph.
            end = min(
                start + min(start // 8 + 1, _SEARCH_BATCH_SIZE),
                *(size for size in layer_sizes if size > start),
            )
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        # Pruning can disconnect low-norm vectors. Link all nodes in a ring so that each stays reachable.
        graph.layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> Self:
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(
            neighbours,
            np.cumsum([num_nodes * num_slots for num_nodes, num_slots in shapes])[:-1],
        )
        return cls(
            _scale_to_float32(vectors),
            [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)],
        )

    def flat(self) -> np.ndarray:
        """Flatten all adjacency lists into one array, starting with the base layer."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, or all nodes padded with ``NO_NODE`` if there are fewer."""
        queries = (
            queries / np.maximum(np.abs(queries).max(axis=1, keepdims=True), 1e-300)
        ).astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest = self._walk(
                self.layers[level], queries, nearest, 1 if level else beam
            )
        return nearest

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            adjacency = self.layers[level] if level else self.layers[0][:, :-1]
            in_layer = nodes[0] < len(adjacency)
            nearest = self._walk(
                adjacency,
                self.vectors[nodes],
                nearest,
                max(beam, degree) if in_layer else 1,
            )
            if in_layer:
                adjacency[nodes, :degree] = self._diverse(nodes, nearest, degree)
                self._link_back(adjacency, nodes)

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer from ``candidates`` until the top ``beam`` nodes are all expanded."""
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam), _EMPTY_KEY)
        active = np.arange(len(queries))
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            visited[query_ids, nodes] = True
            keys = np.full(candidates.shape, _EMPTY_KEY)
            keys[is_new] = _pack_keys(
                np.einsum(
                    "ij,ij->i", self.vectors.take(nodes, 0), queries.take(query_ids, 0)
                ),
                nodes,
            )
            top_keys = np.sort(np.hstack([beams[active], keys]), axis=1)[:, :beam]

            unexpanded = top_keys & 1 == 0
            expansion_rank = np.cumsum(unexpanded, axis=1)
            selected = unexpanded & (expansion_rank <= _EXPANSIONS_PER_STEP)
            beams[active] = top_keys | selected
            candidates = np.full(
                (len(active), _EXPANSIONS_PER_STEP, adjacency.shape[1]),
                NO_NODE,
                np.int32,
            )
            candidates[np.nonzero(selected)[0], expansion_rank[selected] - 1] = (
                adjacency[_unpack_nodes(top_keys[selected])]
            )
            still_active = expansion_rank[:, -1] > 0
            candidates = candidates.reshape(len(active), -1)[still_active]
            active = active[still_active]
        return _unpack_nodes(beams)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node, ranking last any closer to a selected neighbour than to the node."""
        scores = np.einsum(
            "ocd,od->oc", self.vectors.take(candidates, 0), self.vectors[nodes]
        )
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors.take(candidates, 0)
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _link_back(self, adjacency: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for newly inserted nodes, pruning any adjacency lists that overflow."""
        rows, cols = np.nonzero(adjacency[nodes] != NO_NODE)
        edges = np.sort(
            adjacency[nodes[rows], cols].astype(np.int64) << 32 | nodes[rows]
        )
        run_starts = mark_run_starts(edges >> 32)
        sources = edges[run_starts] >> 32
        source_idx = np.cumsum(run_starts) - 1
        slots = (
            (adjacency[sources] != NO_NODE).sum(axis=1)[source_idx]
            + np.arange(len(edges))
            - np.flatnonzero(run_starts)[source_idx]
        )
        max_degree = adjacency.shape[1]
        candidates = np.full(
            (len(sources), max(max_degree, slots.max()) + 1), NO_NODE, np.int32
        )
        candidates[:, :max_degree] = adjacency[sources]
        candidates[source_idx, slots] = edges & 0xFFFFFFFF
        adjacency[sources] = candidates[:, :max_degree]
        overflowing = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflowing), _SEARCH_BATCH_SIZE):
            batch = overflowing[start : start + _SEARCH_BATCH_SIZE]
            adjacency[sources[batch]] = self._diverse(
                sources[batch], candidates[batch], max_degree
            )


def _layer_shapes(nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, neighbour slots) per layer. The base layer has twice the degree, plus a slot for the ring edge."""
    shapes = [(nodes, 2 * degree + 1)]
    while (nodes := nodes // degree) > 1:
        shapes.append((nodes, degree))
    return shapes


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors so that products cannot overflow, then cast to float32, which is precise enough for traversal."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _pack_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32).astype(np.int64)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1
