"""A hierarchical navigable small-world graph in flat arrays, built and searched in batches.

Nodes are numbered so that those of every higher layer come first. A layer is then one
integer matrix whose row i lists the neighbours of node i (-1: free place), and a
node has the same number in all layers. The functions work on many nodes or queries at
once, so that each numpy call has enough to do.
"""

from __future__ import annotations

import numpy as np

THINNING = 16  # a layer has so many times the nodes of the one above
LINKS = 32  # most neighbours of a node
OWN_LINKS = 20  # neighbours that a new node chooses; the rest come from later nodes
BATCH = 1024
STEP = 4  # nodes that a search expands at once


def layer_sizes(n: int) -> list[int]:
    """Nodes per layer, smallest first."""
    sizes = [n]
    while sizes[-1] > 4 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    return sizes[::-1]


def build(vectors: np.ndarray, effort: int = 48) -> list[np.ndarray]:
    """The layers' neighbour matrices, smallest first, of equally long vectors (float32, in random order).

    ``effort`` is the number of nearest nodes that a search for neighbours keeps.
    """
    layers: list[np.ndarray] = []
    for size in layer_sizes(len(vectors)):
        links = np.full((size, LINKS), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(BATCH, max(64, done // 4))))
            among = np.tril(vectors[new] @ vectors[new].T, -1) + np.triu(np.full((len(new), len(new)), -np.inf, np.float32))
            best = np.argsort(-among, 1)[:, :effort]
            near, score = new[best], np.take_along_axis(among, best, 1)
            if done:
                found, close = search(vectors, [*layers, links[:done]], vectors[new], effort)
                near, score = np.hstack([near, found]), np.hstack([score, close])
            near = np.where(np.isfinite(score), near, -1)
            links[new, :OWN_LINKS] = diverse(vectors, new, near, OWN_LINKS)
            link_back(vectors, links, new)
            done += len(new)
        layers.append(links)
    return layers


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of new nodes a link to them, and choose anew where that makes too many."""
    ends = links[new, :OWN_LINKS]
    source, target = np.repeat(new, OWN_LINKS), ends.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    kept = place < LINKS
    incoming = np.full((len(nodes), LINKS), -1, np.int32)
    incoming[np.repeat(np.arange(len(nodes)), count)[kept], place[kept]] = source[kept]
    both = np.hstack([links[nodes], incoming])
    both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
    full = both[:, LINKS] >= 0
    links[nodes[~full]] = both[~full, :LINKS]
    for some in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
        links[nodes[some]] = diverse(vectors, nodes[some], both[some], LINKS)


def diverse(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """For each node up to ``most`` of its candidates ``near`` (-1: none), which then point in different directions.

    A candidate that is closer to one already chosen than to the node is taken only when
    places are left over; this keeps dense clumps connected to the rest.
    """
    at = vectors[near]
    score = np.where(near >= 0, np.matmul(at, vectors[nodes][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-score, 1, kind="stable")[:, : 2 * most]
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    at = np.take_along_axis(at, order[:, :, None], 1)
    hidden = np.matmul(at, at.transpose(0, 2, 1)) > score[:, :, None]
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        chosen[:, k] = (near[:, k] >= 0) & ~(hidden[:, k] & chosen).any(1)
    rank = np.argsort(np.where(near < 0, 2, ~chosen), 1, kind="stable")[:, :most]
    picked = np.take_along_axis(near, rank, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, effort: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes found nearest to each query and their inner products, best first; missing ones are -1 and -inf."""
    near = np.tile(np.arange(min(len(layers[0]), effort), dtype=np.int32), (len(queries), 1))
    for k, links in enumerate(layers):
        near, score = walk(vectors, links, queries, near, effort if k == len(layers) - 1 else STEP)
    return near, score


def distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) > 0]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, effort: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search in one layer: expand the nearest nodes found until all of the ``effort`` best are expanded."""
    n, many = len(links), len(queries)
    near = np.full((many, effort), -1, np.int32)
    score = np.full((many, effort), -np.inf, np.float32)
    expanded = np.ones((many, effort), bool)
    seen = np.zeros(many * n, bool)
    rows = np.arange(many)
    fresh = distinct((rows[:, None] * n + np.where(start < n, start, 0))[start >= 0])
    while True:
        seen[fresh] = True
        row, node = np.divmod(fresh, n)
        close = np.einsum("ij,ij->i", vectors[node], queries[row])
        better = close > score[row, -1]
        row, node, close = row[better], node[better], close[better]
        if len(row):
            touched, first, count = np.unique(row, return_index=True, return_counts=True)
            line, place = np.repeat(np.arange(len(touched)), count), np.arange(len(row)) - np.repeat(first, count)
            wide = effort + count.max()
            more, at, old = np.full((len(touched), wide), -np.inf, np.float32), np.full((len(touched), wide), -1, np.int32), np.zeros((len(touched), wide), bool)
            more[:, :effort], at[:, :effort], old[:, :effort] = score[touched], near[touched], expanded[touched]
            more[line, effort + place], at[line, effort + place] = close, node
            order = np.argsort(-more, 1)[:, :effort]
            score[touched], near[touched], expanded[touched] = (np.take_along_axis(x, order, 1) for x in (more, at, old))
        open_rows = np.flatnonzero(~expanded.all(1))
        if not len(open_rows):
            return near, score
        next_up = np.argsort(expanded[open_rows], 1, kind="stable")[:, :STEP]
        ahead = np.where(np.take_along_axis(expanded[open_rows], next_up, 1), -1, np.take_along_axis(near[open_rows], next_up, 1))
        expanded[open_rows[:, None], next_up] = True
        reached = np.where(ahead[:, :, None] >= 0, links[ahead], -1).reshape(len(open_rows), -1)
        fresh = (open_rows[:, None] * n + reached)[reached >= 0]
        fresh = distinct(fresh[~seen[fresh]])
