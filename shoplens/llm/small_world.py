"""A hierarchical navigable small-world graph, built and searched in batches.

Every step handles a whole batch of vectors with array operations.  Nodes are
ordered by their highest layer, so each layer holds a prefix of them.
"""

from __future__ import annotations

import numpy as np

BATCH = 1024
_EXPAND = 4


class SmallWorld:
    def __init__(self, vectors: np.ndarray, neighbours: int = 16, width: int = 48, seed: int = 5):
        """``vectors`` are unit rows; ``neighbours`` bounds links per node (twice that in the lowest layer)."""
        rng = np.random.default_rng(seed)
        levels = np.minimum(-np.log(1 - rng.random(len(vectors))) / np.log(neighbours), 12).astype(int)
        self.order = np.argsort(-levels, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[self.order], dtype=np.float32)
        self.layers: list[np.ndarray] = []
        for level in range(int(levels.max(initial=0)), -1, -1):
            size, most = int((levels >= level).sum()), neighbours * (1 if level else 2)
            self._grow(np.full((size, most), -1, dtype=np.int32), width)

    def _grow(self, links: np.ndarray, width: int) -> None:
        done, size = 0, len(links)
        while done < size:
            new = np.arange(done, min(size, done + max(64, min(BATCH, done))))
            inside = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(inside, -2)
            inside[np.triu_indices(len(new))] = -2 if done else inside[np.triu_indices(len(new))]
            take = min(width, len(new))
            near = np.argpartition(-inside, take - 1, axis=1)[:, :take]
            ids, sims = new[near], np.take_along_axis(inside, near, axis=1)
            ids = np.where(sims > -2, ids, -1)
            if done:
                start = self._enter(self.vectors[new], self.layers)
                found, scores = self._walk(self.vectors[new], links[:done], np.where(start < done, start, 0), width)
                ids, sims = np.hstack([found, ids]), np.hstack([scores, sims])
            chosen = self._spread(ids, sims, links.shape[1] // 2 if links.shape[1] > 16 else links.shape[1])
            links[new, : chosen.shape[1]] = chosen
            self._link_back(links, new, chosen)
            done = int(new[-1]) + 1
        self.layers.append(links)

    def _spread(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Choose near nodes that are not nearer to an already chosen one; fill up with the nearest left."""
        order = np.argsort(-np.where(ids >= 0, sims, -3), axis=1)[:, : 3 * most]
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        points = self.vectors[ids]
        between = np.einsum("bid,bjd->bij", points, points, optimize=True)
        blocked = np.full(ids.shape, -2.0)
        rank = np.full(ids.shape, 2.0)
        for i in range(ids.shape[1]):
            good = (ids[:, i] >= 0) & (sims[:, i] > blocked[:, i])
            rank[:, i] = np.where(ids[:, i] < 0, 3, np.where(good, 0, 1))
            blocked[good] = np.maximum(blocked[good], between[good, i])
        keep = np.argsort(rank, axis=1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(rank, keep, axis=1) < 3, np.take_along_axis(ids, keep, axis=1), -1).astype(np.int32)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        most = links.shape[1]
        for first in range(0, len(nodes), BATCH):
            part = slice(first, first + BATCH)
            places = starts[part, None] + np.arange(most)[None, :]
            extra = np.where(np.arange(most)[None, :] < counts[part, None], source[np.minimum(places, len(source) - 1)], -1)
            ids = _distinct(np.hstack([links[nodes[part]], extra]))
            scores = np.einsum("bnd,bd->bn", self.vectors[ids], self.vectors[nodes[part]])
            full = (ids >= 0).sum(axis=1) > most
            simple = np.sort(ids, axis=1)[:, ::-1][:, :most]
            if full.any():
                simple[full] = self._spread(ids[full], scores[full], most)
            links[nodes[part]] = simple

    def _enter(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """The nearest nodes that each query reaches through the given layers, from the top down."""
        at = np.zeros((len(queries), 1), dtype=np.int64)
        for links in layers:
            at = self._walk(queries, links, at, 8)[0][:, :4]
        return at

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search in one layer: the ``width`` nearest nodes found, best first (-1 where there are fewer)."""
        ids = np.full((len(queries), width), -1, dtype=np.int64)
        sims = np.full((len(queries), width), -2.0, dtype=np.float32)
        start = _distinct(start)
        ids[:, : start.shape[1]] = start
        sims[:, : start.shape[1]] = np.where(start >= 0, np.einsum("bnd,bd->bn", self.vectors[start], queries), -2)
        seen = ids < 0
        live = np.arange(len(queries))
        while len(live):
            best = np.argsort(-np.where(seen[live], -3, sims[live]), axis=1)[:, :_EXPAND]
            fresh = ~np.take_along_axis(seen[live], best, axis=1)
            seen[live[:, None], best] = True
            near = np.where(fresh[:, :, None], links[np.take_along_axis(ids[live], best, axis=1)], -1).reshape(len(live), -1)
            near = _distinct(near, ids[live])
            near = near[:, : max(1, int((near >= 0).sum(axis=1).max(initial=0)))]
            scores = np.where(near >= 0, np.einsum("bnd,bd->bn", self.vectors[near], queries[live]), -2)
            all_ids, all_sims = np.hstack([ids[live], near]), np.hstack([sims[live], scores])
            all_seen = np.hstack([seen[live], near < 0])
            top = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            ids[live], sims[live] = np.take_along_axis(all_ids, top, axis=1), np.take_along_axis(all_sims, top, axis=1)
            seen[live] = np.take_along_axis(all_seen, top, axis=1)
            live = live[~seen[live].all(axis=1)]
        order = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For unit rows: positions (in the vectors given at the start, -1 for none) and similarities, best first."""
        queries = queries.astype(np.float32)
        ids, sims = self._walk(queries, self.layers[-1], self._enter(queries, self.layers[:-1]), width)
        return np.where(ids >= 0, self.order[ids], -1), sims


def _distinct(ids: np.ndarray, but: np.ndarray | None = None) -> np.ndarray:
    """Rows without repeats and without the ids in the same row of ``but``; -1 fills the end."""
    both = ids if but is None else np.hstack([but, ids])
    keep_from = 0 if but is None else but.shape[1]
    order = np.argsort(both, axis=1, kind="stable")
    ranked = np.take_along_axis(both, order, axis=1)
    repeat = np.zeros(both.shape, dtype=bool)
    repeat[:, 1:] = ranked[:, 1:] == ranked[:, :-1]
    ranked = np.where(repeat | (order < keep_from), -1, ranked)
    return -np.sort(-ranked, axis=1)[:, : ids.shape[1]]
