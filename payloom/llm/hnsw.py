"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) for a shard of unit vectors.

Queries and insertions are batched so that they can be vectorized with NumPy. Input vectors must be in
random order, because each layer contains the first sixteenth of the layer below it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from payloom.llm.arrays import RaggedArray, run_bounds

# Neighbours selected per new node (M) and maximum degree (2M). Unused slots are padded with self-loops.
_CHOSEN, _DEGREE = 16, 32

_TOP_LAYER_NODES = 256
_BUILD_BEAM, _DESCENT_BEAM = 48, 4
_LARGEST_WAVE = 1024
_QUERIES_IN_STEP = 128
_EXPANDED_PER_STEP = 4

# Sentinel for an empty beam slot. Entries pack distance, node id and an "expanded" bit so one sort ranks them.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswIndex:
    vectors: np.ndarray
    # Adjacency lists for each layer, top layer first.
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        graph = cls(vectors.astype(np.float32), [])
        for size in _layer_sizes(len(vectors)):
            links = np.repeat(np.arange(size, dtype=np.int32)[:, None], _DEGREE, axis=1)
            n_inserted = 1
            if graph.layers:
                n_inserted = len(graph.layers[-1])
                links[:n_inserted] = graph.layers[-1]
            graph.layers.append(links)
            while n_inserted < size:
                new_nodes = np.arange(
                    n_inserted, min(size, 2 * n_inserted, n_inserted + _LARGEST_WAVE)
                )
                graph._insert(new_nodes)
                n_inserted += len(new_nodes)
        return graph

    @classmethod
    def of_node_links(cls, vectors: np.ndarray, links: RaggedArray) -> Self:
        """Reconstruct an index from its vectors and the output of `node_links`."""
        levels = enumerate(reversed(_layer_sizes(len(vectors))))
        slots = [
            links.bounds[:size, None] + level * _DEGREE + np.arange(_DEGREE)
            for level, size in levels
        ]
        return cls(
            vectors.astype(np.float32),
            [links.values[layer] for layer in reversed(slots)],
        )

    def node_links(self) -> RaggedArray:
        """Return each node's neighbours across all of its layers, bottom layer first."""
        nodes = np.concatenate(
            [np.arange(len(links)) for links in reversed(self.layers)]
        )
        links = np.concatenate(self.layers[::-1])[np.argsort(nodes, kind="stable")]
        return RaggedArray.of_lengths(links.ravel(), np.bincount(nodes) * _DEGREE)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `beam_width` hits and cosine similarities, best first; empty slots score -inf."""
        beams = []
        for start in range(0, len(queries), _QUERIES_IN_STEP):
            batch = queries[start : start + _QUERIES_IN_STEP].astype(np.float32)
            entry_points = np.zeros((len(batch), 1), np.int64)
            for links in self.layers[:-1]:
                entry_points = _unpack_node_ids(
                    self._walk(links, batch, entry_points, _DESCENT_BEAM)[:, :1]
                )
            beams.append(self._walk(self.layers[-1], batch, entry_points, beam_width))
        results = np.concatenate(beams)
        is_empty = results == _EMPTY_SLOT
        similarities = 2 - (results >> 32).astype(np.int32).view(np.float32)
        return np.where(is_empty, 0, _unpack_node_ids(results)), np.where(
            is_empty, -np.inf, similarities
        )

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the best entries until none are left unexpanded."""
        visited = np.zeros(len(queries) * len(links), bool)
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        frontier = [entry_points]
        while len(active):
            unvisited = []
            for nodes in frontier:
                flat_idx = active[:, None] * len(links) + nodes
                unvisited.append(~visited[flat_idx])
                visited[flat_idx] = True
            nodes = np.hstack(frontier)
            distances = 2 - _cosine_similarities(
                self.vectors.take(nodes, axis=0), queries[active]
            )
            packed = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            candidates = np.where(np.hstack(unvisited), packed, _EMPTY_SLOT)
            best = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam_width
            ]

            to_expand = np.sort(np.where(best & 1, _EMPTY_SLOT, best), axis=1)[
                :, :_EXPANDED_PER_STEP
            ]
            beams[active] = best | (best <= to_expand[:, -1:])
            has_unexpanded = to_expand[:, 0] != _EMPTY_SLOT
            to_expand = np.where(to_expand == _EMPTY_SLOT, to_expand[:, :1], to_expand)[
                has_unexpanded
            ]
            active = active[has_unexpanded]
            frontier = [links[nodes] for nodes in _unpack_node_ids(to_expand).T]
        return beams

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert a batch of nodes into the bottom layer, linking them to search results and to each other."""
        links = self.layers[-1]
        vectors = self.vectors[new_nodes]
        candidates, _ = self.search(vectors, _BUILD_BEAM)
        k = min(_CHOSEN, len(new_nodes))
        batch_neighbours = new_nodes[
            np.argpartition(-(vectors @ vectors.T), k - 1, axis=1)[:, :k]
        ]
        links[new_nodes, :_CHOSEN] = self._choose(
            new_nodes, np.hstack([candidates, batch_neighbours]), _CHOSEN
        )

        # Add reverse edges: each selected neighbour considers the closest new nodes that link to it.
        sources = np.repeat(new_nodes, _CHOSEN)
        targets = links[new_nodes, :_CHOSEN]
        order = np.lexsort(
            (
                -_cosine_similarities(self.vectors[targets], vectors).ravel(),
                targets.ravel(),
            )
        )
        sources = sources[order]
        targets = targets.ravel()[order]
        offsets = run_bounds(targets)
        reverse_candidates = sources[
            np.minimum(offsets[:-1, None] + np.arange(_CHOSEN), offsets[1:, None] - 1)
        ]
        targets = targets[offsets[:-1]]
        links[targets] = self._choose(
            targets, np.hstack([links[targets], reverse_candidates]), _DEGREE
        )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected neighbour."""
        if len(nodes) > _QUERIES_IN_STEP:
            halves = zip(
                np.array_split(nodes, 2), np.array_split(candidates, 2), strict=True
            )
            return np.concatenate([self._choose(*half, max_degree) for half in halves])
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:] = np.where(
            candidates[:, 1:] == candidates[:, :-1], nodes[:, None], candidates[:, 1:]
        )
        similarities = _cosine_similarities(
            self.vectors.take(candidates, axis=0), self.vectors[nodes]
        )
        similarities[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-similarities, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        similarities = np.take_along_axis(similarities, order, 1)

        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        is_dominated = np.zeros(candidates.shape, bool)
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_dominated, axis=1, kind="stable")[:, :max_degree],
            1,
        )


def _layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    return (
        [*_layer_sizes(n_nodes // _CHOSEN), n_nodes]
        if n_nodes > _TOP_LAYER_NODES
        else [n_nodes]
    )


def _cosine_similarities(neighbours: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (neighbours @ vectors[:, :, None])[:, :, 0]


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
