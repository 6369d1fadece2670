"""Vamana graph construction and search over the unit vectors of one shard.

See Subramanya et al., "DiskANN" (2019), and for batch insertion Manohar et al., "ParlayANN" (2024).
Searches in a batch are vectorized and advance in lockstep. Neighbour lists are padded with -1.
"""

from collections.abc import Iterator

import numpy as np

from tallymap.llm.arrays import (
    label_connected_components,
    offsets,
    concat_ranges,
    run_starts,
    slice_by_weight,
)

BATCH_SIZE = 256
_MAX_GATHERED_VALUES = 1 << 22


def find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists of at most ``degree`` out-neighbours per vector. The vectors should be in random order."""
    entry = find_medoid(vectors)
    # Adjacency lists may exceed the degree limit by 50% before they are pruned again.
    graph = np.full((len(vectors), degree + degree // 2), -1)
    pending = np.delete(np.arange(len(vectors)), entry)
    batch_size = 1
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, BATCH_SIZE)
        visited = greedy_search(
            vectors, graph, vectors[batch], np.full((len(batch), 1), entry), beam
        )
        # Nodes in this batch are not reachable by search yet, so compare them directly.
        batch_neighbours = batch[
            np.argsort(-(vectors[batch] @ vectors[batch].T), axis=1)[
                :, : degree // 4 + 2
            ]
        ]
        neighbours = robust_prune(
            vectors, batch, np.hstack([visited, batch_neighbours]), degree, alpha
        )
        graph[batch, :degree] = neighbours
        _add_reverse_edges(vectors, graph, batch, neighbours, degree, alpha)
    overfull = np.flatnonzero(graph[:, degree] >= 0)
    graph[overfull, :degree] = robust_prune(
        vectors, overfull, graph[overfull], degree, alpha
    )
    return graph[:, :degree]


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its ``candidates``.

    Repeatedly pick the nearest candidate and drop those at least ``alpha`` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), -1)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        batch_candidates = candidates[start : start + BATCH_SIZE]
        selected = neighbours[start : start + BATCH_SIZE]
        points = vectors[batch_candidates]
        rows = np.arange(len(batch))
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distance = np.where(
            (batch_candidates >= 0) & (batch_candidates != batch[:, None]),
            1 - _batch_dot_products(points, vectors[batch]),
            np.inf,
        )
        for slot in range(degree):
            best = distance.argmin(axis=1)
            selected[:, slot] = np.where(
                np.isfinite(distance[rows, best]), batch_candidates[rows, best], -1
            )
            occluded = (
                alpha**2 * (1 - _batch_dot_products(points, points[rows, best]))
                <= distance
            )
            distance[
                occluded | (batch_candidates == batch_candidates[rows, best, None])
            ] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the nodes expanded by a best-first search of width ``beam``, starting from distinct ``entry_points``."""
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    visited = []
    nodes = np.empty((len(queries), 0), int)
    similarity = np.empty((len(queries), 0), np.float32)
    is_open = np.empty((len(queries), 0), bool)
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        similarity = np.hstack(
            [
                similarity,
                np.where(
                    is_new,
                    _batch_dot_products(vectors[candidates], queries[active]),
                    -np.inf,
                ),
            ]
        )
        best = (
            np.arange(len(active))[:, None],
            np.argsort(-similarity, axis=1)[:, :beam],
        )
        nodes = np.hstack([nodes, candidates])[best]
        similarity = similarity[best]
        is_open = np.hstack([is_open, is_new])[best]

        has_open = is_open.any(axis=1)
        active = active[has_open]
        nodes = nodes[has_open]
        similarity = similarity[has_open]
        is_open = is_open[has_open]
        nearest = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[nearest] = False
        visited.append(np.full(len(queries), -1))
        visited[-1][active] = nodes[nearest]
        candidates = graph[nodes[nearest]]
    return np.column_stack(visited)


class RangeSearch:
    """Approximate cosine similarity range search on a graph given as edges from ``source`` to ``target``."""

    def __init__(self, vectors: np.ndarray, source: np.ndarray, target: np.ndarray):
        self.vectors = vectors
        self.entry = find_medoid(vectors)
        self.graph = _build_padded_adjacency(source, target, len(vectors))
        # Pruning can leave a node with no incoming edges, so range expansion treats the graph as undirected.
        edges = np.unique(
            np.concatenate(
                [source * len(vectors) + target, target * len(vectors) + source]
            )
        )
        origin, self.adjacent = np.divmod(edges, len(vectors))
        self.degrees = np.bincount(origin, minlength=len(vectors))
        self.first_edge = offsets(self.degrees)

    def within(
        self, queries: np.ndarray, query_nodes: np.ndarray, floor: float, beam: int
    ) -> Iterator[tuple]:
        """Yield groups of up to ``BATCH_SIZE`` query indices, each with the nodes found in range of the group.

        A node is in range of a query if their cosine similarity is at least ``floor``. A greedy search starts at
        the medoid and at the query's own node in ``query_nodes`` (-1 if it has none). Its matches seed a
        breadth-first expansion through in-range nodes. Queries with overlapping seeds are expanded together, so
        a cluster of near-duplicates is traversed once per group rather than once per query. Each query appears
        in at most one group, and is omitted if it matches only itself.
        """
        batches = np.split(
            np.arange(len(queries)), range(BATCH_SIZE, len(queries), BATCH_SIZE)
        )
        query, node = np.hstack(
            [
                self._footholds(queries, query_nodes, batch, floor, beam)
                for batch in batches
            ]
        )
        component = label_connected_components(
            len(queries) + len(self.vectors), query, len(queries) + node
        )[query]
        order = np.argsort(component)
        for pair_indices in np.split(
            order, np.flatnonzero(run_starts(component[order]))
        )[1:]:
            members = np.unique(query[pair_indices])
            seeds = np.unique(node[pair_indices])
            for query_batch in np.split(
                members, range(BATCH_SIZE, len(members), BATCH_SIZE)
            ):
                yield query_batch, self._expand(queries[query_batch], seeds, floor)

    def _footholds(
        self,
        queries: np.ndarray,
        query_nodes: np.ndarray,
        batch: np.ndarray,
        floor: float,
        beam: int,
    ) -> np.ndarray:
        """Return in-range (query, node) seed pairs from each query's visited nodes and its own node's neighbours."""
        entry_points = np.column_stack(
            [
                np.full(len(batch), self.entry),
                np.where(query_nodes[batch] == self.entry, -1, query_nodes[batch]),
            ]
        )
        visited = greedy_search(
            self.vectors, self.graph, queries[batch], entry_points, beam
        )
        in_graph = batch[query_nodes[batch] >= 0]
        query = np.concatenate(
            [
                batch[np.nonzero(visited >= 0)[0]],
                np.repeat(in_graph, self.degrees[query_nodes[in_graph]]),
            ]
        )
        node = np.concatenate(
            [visited[visited >= 0], self._neighbours(query_nodes[in_graph])]
        )
        chunks = slice_by_weight(
            np.full(len(query), queries.shape[1]), _MAX_GATHERED_VALUES
        )
        cosines = np.concatenate(
            [
                np.einsum("ij,ij->i", queries[query[chunk]], self.vectors[node[chunk]])
                for chunk in chunks
            ]
        )
        query, node = query[cosines >= floor], node[cosines >= floor]
        return np.array([query, node])[
            :, np.isin(query, query[node != query_nodes[query]])
        ]

    def _expand(
        self, queries: np.ndarray, frontier: np.ndarray, floor: float
    ) -> np.ndarray:
        seen, reached = np.zeros((2, len(self.vectors)), bool)
        while len(frontier):
            seen[frontier] = reached[frontier] = True
            candidates = self._neighbours(frontier)
            candidates = np.unique(candidates[~seen[candidates]])
            seen[candidates] = True
            frontier = candidates[
                (self.vectors[candidates] @ queries.T).max(axis=1) >= floor
            ]
        return np.flatnonzero(reached)

    def _neighbours(self, nodes: np.ndarray) -> np.ndarray:
        return self.adjacent[concat_ranges(self.first_edge[nodes], self.degrees[nodes])]


def _batch_dot_products(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (points @ queries[:, :, None])[:, :, 0]


def _build_padded_adjacency(
    source: np.ndarray, target: np.ndarray, n_nodes: int
) -> np.ndarray:
    order = np.argsort(source, kind="stable")
    degrees = np.bincount(source, minlength=n_nodes)
    adjacency = np.full((n_nodes, degrees.max(initial=1)), -1)
    adjacency[source[order], concat_ranges(np.zeros_like(degrees), degrees)] = target[
        order
    ]
    return adjacency


def _add_reverse_edges(
    vectors: np.ndarray,
    graph: np.ndarray,
    batch: np.ndarray,
    neighbours: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    nodes, row = np.unique(neighbours[neighbours >= 0], return_inverse=True)
    in_neighbours = _build_padded_adjacency(
        row, batch[np.nonzero(neighbours >= 0)[0]], len(nodes)
    )
    adjacency = -np.sort(-np.hstack([graph[nodes], in_neighbours]), axis=1)
    adjacency[:, 1:][adjacency[:, 1:] == adjacency[:, :-1]] = -1
    adjacency = -np.sort(-adjacency, axis=1)
    overfull = adjacency[:, graph.shape[1]] >= 0
    graph[nodes] = np.where(overfull[:, None], -1, adjacency[:, : graph.shape[1]])
    graph[nodes[overfull], :degree] = robust_prune(
        vectors, nodes[overfull], adjacency[overfull], degree, alpha
    )
