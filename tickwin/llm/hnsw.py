"""HNSW index over one shard of unit vectors.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (TPAMI 2020). Vectors arrive in random order and the
earliest get the highest levels, so each layer is a snapshot of the graph after inserting a prefix
of them. Inserts and searches are vectorized over batches.
"""

from collections.abc import Iterator

import numpy as np

# Neighbours selected per insert; a node stores up to twice as many. Also the layer size ratio.
MAX_NEIGHBOURS = 16

_BUILD_BEAM_WIDTH = 48
_BATCH_SIZE = 512

# Number of nodes expanded per search step.
_STRIDE = 4

# Range search also traverses nodes whose similarity is within this margin below the threshold.
_MARGIN = 0.05

_PAIR_BATCH_SIZE = 1 << 11


class SmallWorld:
    """HNSW graph. ``layers[0]`` has an adjacency row for every vector, padded with self-loops."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        adjacency = np.repeat(
            np.arange(len(vectors), dtype=np.int32)[:, None], 2 * MAX_NEIGHBOURS, axis=1
        )
        graph = cls(vectors, [adjacency])
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > MAX_NEIGHBOURS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBOURS)
        num_inserted = 1
        for size in reversed(layer_sizes):
            while num_inserted < size:
                stop = min(2 * num_inserted, num_inserted + _BATCH_SIZE, size)
                graph._insert(np.arange(num_inserted, stop))
                num_inserted = stop
            if size < len(vectors):
                graph.layers.insert(1, adjacency[:size].copy())
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of distinct (query, node) matches at or above ``min_similarity``.

        The search flood-fills from the beam's close nodes, so results are not capped by its width.
        """
        for offset in range(0, len(queries), _BATCH_SIZE):
            batch = queries[offset : offset + _BATCH_SIZE]
            if beam_width >= len(self.vectors):
                # The beam covers every node, so use brute force, which also finds unreachable ones.
                matches = [np.nonzero(batch @ self.vectors.T >= min_similarity)]
            else:
                matches = self._flood(
                    batch, *self._search(batch, beam_width), min_similarity
                )
            yield from (
                (offset + query_ids, node_ids) for query_ids, node_ids in matches
            )

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest nodes found and their similarities (-inf for empty slots)."""
        nodes = np.zeros((len(queries), 1), np.int32)
        similarities = self._cosines(queries, nodes)
        for level in reversed(range(len(self.layers))):
            width = _STRIDE if level else beam_width
            nodes, similarities = self._search_layer(
                self.layers[level], queries, nodes, similarities, width
            )
        return nodes, similarities

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        entry_similarities: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search from the entry nodes until every node in the beam has been expanded."""
        padding = ((0, 0), (0, max(beam_width, _STRIDE) - nodes.shape[1]))
        nodes = np.pad(nodes, padding, "edge")
        similarities = np.pad(entry_similarities, padding, constant_values=-np.inf)
        frontier = similarities.copy()
        beam_width = nodes.shape[1]
        visited = np.zeros(len(queries) * len(adjacency), bool)
        active = np.arange(len(queries))
        visited[active[:, None] * len(adjacency) + nodes] = True
        while len(active):
            query_ids = active[:, None]
            expanded = np.argpartition(frontier[active], -_STRIDE, axis=1)[:, -_STRIDE:]
            frontier[query_ids, expanded] = -np.inf
            neighbours = adjacency[nodes[query_ids, expanded]].reshape(len(active), -1)
            neighbours, is_first = _sort_and_mark_distinct(neighbours)
            flat_indices = query_ids * len(adjacency) + neighbours
            is_new = is_first & ~visited[flat_indices]
            visited[flat_indices] = True
            new_similarities = np.where(
                is_new, self._cosines(queries[active], neighbours), -np.inf
            )
            top_k = np.argpartition(
                np.hstack([similarities[active], new_similarities]), -beam_width, axis=1
            )[:, -beam_width:]
            for current, new in (
                (nodes, neighbours),
                (similarities, new_similarities),
                (frontier, new_similarities),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_k, axis=1
                )
            active = active[frontier[active].max(axis=1) > -np.inf]
        return nodes, similarities

    def _flood(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        similarities: np.ndarray,
        min_similarity: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_nodes = len(self.vectors)
        visited = np.zeros(len(queries) * num_nodes, bool)
        is_close = similarities >= min_similarity - _MARGIN
        pairs = (np.arange(len(queries))[:, None] * num_nodes + nodes)[is_close]
        visited[pairs] = True
        stack = [(pairs, similarities[is_close])]
        while stack:
            pairs, similarities = stack.pop()
            if len(pairs) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(pairs, 2), np.array_split(similarities, 2))
                continue
            query_ids, node_ids = np.divmod(pairs, num_nodes)
            yield query_ids[similarities >= min_similarity], node_ids[
                similarities >= min_similarity
            ]
            neighbour_pairs = (
                query_ids[:, None] * num_nodes + self.layers[0][node_ids]
            ).ravel()
            pairs = np.unique(neighbour_pairs[~visited[neighbour_pairs]])
            visited[pairs] = True
            similarities = np.vecdot(
                queries[pairs // num_nodes], self.vectors[pairs % num_nodes]
            )
            if (is_close := similarities >= min_similarity - _MARGIN).any():
                stack.append((pairs[is_close], similarities[is_close]))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matvec(self.vectors.take(nodes, axis=0), queries)

    def _insert(self, new_nodes: np.ndarray) -> None:
        adjacency = self.layers[0]
        vectors = self.vectors[new_nodes]
        graph_candidates, _ = self._search(vectors, _BUILD_BEAM_WIDTH)
        # The batch is not in the graph yet, so find neighbours within it by brute force.
        batch_candidates = new_nodes[
            np.argsort(vectors @ -vectors.T, axis=1)[:, :MAX_NEIGHBOURS]
        ]
        neighbours = self._diverse(
            new_nodes, np.hstack([graph_candidates, batch_candidates]), MAX_NEIGHBOURS
        )
        adjacency[new_nodes, :MAX_NEIGHBOURS] = neighbours

        order = np.argsort(neighbours.T.ravel(), kind="stable")
        sources = np.tile(new_nodes, MAX_NEIGHBOURS)[order]
        targets, group_starts, target_indices = np.unique(
            neighbours.T.ravel()[order], True, True
        )
        slots = np.arange(len(order)) - group_starts[target_indices]
        incoming = np.repeat(targets[:, None], MAX_NEIGHBOURS, axis=1)
        has_capacity = slots < MAX_NEIGHBOURS
        incoming[target_indices[has_capacity], slots[has_capacity]] = sources[
            has_capacity
        ]
        self._link_back(targets, np.hstack([adjacency[targets], incoming]))

    def _link_back(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        adjacency = self.layers[0]
        max_degree = 2 * MAX_NEIGHBOURS
        is_padding = candidates == nodes[:, None]
        compacted = np.take_along_axis(
            candidates, np.argsort(is_padding, axis=1, kind="stable"), axis=1
        )
        adjacency[nodes] = compacted[:, :max_degree]
        overflow_rows = np.flatnonzero(compacted[:, max_degree] != nodes)
        for rows in np.array_split(
            overflow_rows, 1 + len(overflow_rows) // _BATCH_SIZE
        ):
            adjacency[nodes[rows]] = self._diverse(
                nodes[rows], compacted[rows], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select nearest candidates, preferring those closer to the node than to a selected one."""
        candidates, is_first = _sort_and_mark_distinct(candidates)
        candidates = np.where(is_first, candidates, nodes[:, None])
        similarities = self._cosines(self.vectors[nodes], candidates)
        similarities[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, similarities)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_pruned = np.isinf(similarities)
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, is_pruned.argsort(kind="stable")[:, :num_neighbours], axis=1
        )


def _sort_and_mark_distinct(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row and return it with a mask marking the first occurrence of each value."""
    nodes = np.sort(nodes, axis=1)
    return nodes, np.diff(nodes, axis=1, prepend=-1) != 0
