"""Hierarchical navigable small-world graphs, searched for many queries at once."""

from __future__ import annotations

import numpy as np

LINKS = 16  # neighbours that a new node chooses; a node keeps at most twice as many
BUILD_BEAM = 48
SHRINK = 16  # each layer holds one in so many nodes of the layer below
CHUNK = 256  # queries searched together


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, largest first."""
    n = min(n, scores.shape[1])
    top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


class Graph:
    """A graph over unit vectors. The rows must be in random order: the first
    ones also form the upper, sparser layers."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 4 * SHRINK:
                sizes.append(sizes[-1] // SHRINK)
            for size in reversed(sizes):
                self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        """Put a layer of the first ``size`` nodes below the others."""
        links = np.full((size, 2 * LINKS), -1, np.int32)
        ready = len(self.layers[0]) if self.layers else size
        for i in range(0, ready, CHUNK):
            scores = self.vectors[i : min(i + CHUNK, ready)] @ self.vectors[:ready].T
            scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
            near = _best(scores, BUILD_BEAM)
            self._connect(links, np.arange(i, i + len(scores)), near, np.take_along_axis(scores, near, 1))
        while ready < size:
            new = np.arange(ready, min(size, ready + max(32, min(CHUNK, ready // 4))))
            near, scores = self._descend(self.vectors[new], BUILD_BEAM, links)
            self._connect(links, new, near, scores)
            ready = new[-1] + 1
        for i in range(0, size if self.layers else 0, CHUNK):  # nodes added together meet here
            own = np.arange(i, min(i + CHUNK, size))
            near, scores = self._descend(self.vectors[own], BUILD_BEAM, links)
            self._connect(links, own, near, np.where(near == own[:, None], -np.inf, scores))
        self.layers.insert(0, links)

    def _spread(self, near: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
        """Of each row's candidates, best first, take those closer to the node
        than to any taken before; free places go to the best of the others."""
        vectors = self.vectors[near]
        between = np.einsum("bid,bjd->bij", vectors, vectors)
        valid = (near >= 0) & np.isfinite(scores)
        taken = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            nearest = np.where(taken, between[:, c], -np.inf).max(axis=1)
            taken[:, c] = valid[:, c] & (scores[:, c] > nearest) & (taken.sum(axis=1) < keep)
        order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(near, order, 1), -1)

    def _connect(self, links: np.ndarray, nodes: np.ndarray, near: np.ndarray, scores: np.ndarray) -> None:
        """Link ``nodes`` with chosen candidates, in both directions."""
        chosen = self._spread(near, scores, LINKS)
        ends, starts = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        ends, starts = np.concatenate([ends, starts]), np.concatenate([starts, ends])
        real = (ends >= 0) & (starts >= 0)
        ends, starts = ends[real], starts[real]
        score = np.einsum("ij,ij->i", self.vectors[ends], self.vectors[starts])
        order = np.lexsort((-score, ends))
        ends, starts = ends[order], starts[order]
        hubs, first, times = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, times)
        more = np.full((len(hubs), 2 * LINKS), -1, np.int32)
        fits = place < 2 * LINKS
        more[np.repeat(np.arange(len(hubs)), times)[fits], place[fits]] = starts[fits]
        for i in range(0, len(hubs), CHUNK):
            own = hubs[i : i + CHUNK]
            every = np.sort(np.concatenate([links[own], more[i : i + CHUNK]], axis=1), axis=1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            value = np.where(every >= 0, np.einsum("bkd,bd->bk", self.vectors[every], self.vectors[own]), -np.inf)
            order = np.argsort(-value, axis=1, kind="stable")
            kept = self._spread(np.take_along_axis(every, order, 1), np.take_along_axis(value, order, 1), 2 * LINKS)
            links[own] = kept

    def _descend(self, queries: np.ndarray, beam: int, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest nodes in layer ``base``, entered through the layers above it."""
        top = len(self.layers[-1]) if self.layers else len(base)
        at = _best(queries @ self.vectors[:top].T, 1)
        for links in reversed(self.layers):
            at = self._beam(queries, at, links, 4)[0]
        return self._beam(queries, at, base, beam)

    def _beam(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer: each query keeps its ``beam`` best nodes
        and follows their links until none of them is left to follow."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        seen[rows, start] = True
        nodes = np.full((len(queries), beam), -1)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        width = min(beam, start.shape[1])
        nodes[:, :width] = start[:, :width]
        scores[:, :width] = np.where(start >= 0, np.einsum("bkd,bd->bk", self.vectors[start], queries), -np.inf)[:, :width]
        fresh = nodes >= 0
        live = np.arange(len(queries))
        while len(live):
            pick = _best(np.where(fresh[live], scores[live], -np.inf), 4)
            ids = np.where(np.take_along_axis(fresh[live], pick, 1), np.take_along_axis(nodes[live], pick, 1), -1)
            fresh[live[:, None], pick] = False
            near = np.sort(np.where(ids[:, :, None] >= 0, links[ids], -1).reshape(len(live), -1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            r, c = np.nonzero(~seen[live[:, None], near])
            node = near[r, c]
            seen[live[r], node] = True
            found = np.full(near.shape, -np.inf, np.float32)
            found[r, c] = np.einsum("ij,ij->i", self.vectors[node], queries[live[r]])
            every = np.concatenate([scores[live], found], axis=1)
            best = _best(every, beam)
            scores[live] = np.take_along_axis(every, best, 1)
            nodes[live] = np.take_along_axis(np.concatenate([nodes[live], near], axis=1), best, 1)
            open_ = np.concatenate([fresh[live], np.isfinite(found)], axis=1)
            fresh[live] = np.take_along_axis(open_, best, 1)
            live = live[fresh[live].any(axis=1)]
        return np.where(np.isfinite(scores), nodes, -1), scores

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes of each query that the search finds, -1
        where there are fewer, with their cosines."""
        if not self.layers[1:]:
            return self._beam(queries, _best(queries @ self.vectors.T, 1), self.layers[0], beam)
        upper = Graph(self.vectors, self.layers[1:])
        return upper._descend(queries, beam, self.layers[0])
