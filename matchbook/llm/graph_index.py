"""A robust-pruned directed graph over vectors, searched by many queries at once.

Points are inserted in batches.  A greedy search from the start proposes neighbours
for each; pruning keeps the nearest and drops those that a kept one is much nearer
to, so edges point in diverse directions; and each edge gets its reverse, pruned
again where a point has too many.  Largest inner products are found as least
distances: one more component makes all vectors equally long.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BUILD_BEAM = 64
#: A kept neighbour drops those that are this many times nearer to it than to the point.
RELAX = 1.2
BATCH = 256
#: Nearest open points of each query whose edges are followed in one step.
EXPANDED = 4


def lengthen(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes their lengths equal."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest points met, nearest first, and their distances.

    Starts at point 0.  Missing ones are -1, at an infinite distance.
    """
    count, total = len(queries), len(points)
    ids = np.full((count, beam), -1, np.int64)
    far = np.full((count, beam), np.inf, np.float32)
    done = np.zeros((count, beam), bool)
    seen = np.zeros((count, total), bool)
    ids[:, 0], seen[:, 0] = 0, True
    far[:, 0] = ((queries - points[0]) ** 2).sum(axis=1)
    while True:
        open_ = ~done & (ids >= 0)
        picked = open_ & (np.cumsum(open_, axis=1) <= EXPANDED)
        row, column = np.nonzero(picked)
        if not len(row):
            return ids, far
        done |= picked
        near = edges[ids[row, column]]
        row, near = np.repeat(row, near.shape[1]), near.ravel()
        fresh = (near >= 0) & ~seen[row, near]
        row, near = np.divmod(np.unique(row[fresh] * total + near[fresh]), total)
        seen[row, near] = True
        if not len(row):
            continue
        counts = np.bincount(row, minlength=count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        width = int(counts.max())
        new_ids = np.full((count, width), -1, np.int64)
        new_far = np.full((count, width), np.inf, np.float32)
        new_ids[row, place] = near
        new_far[row, place] = ((queries[row] - points[near]) ** 2).sum(axis=1)
        far = np.concatenate([far, new_far], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        far = np.take_along_axis(far, order, axis=1)
        ids = np.take_along_axis(np.concatenate([ids, new_ids], axis=1), order, axis=1)
        done = np.take_along_axis(
            np.concatenate([done, np.zeros((count, width), bool)], axis=1), order, axis=1)


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of the points ``own`` among ``near``; -1 pads."""
    out = np.full((len(own), degree), -1, np.int64)
    for at in range(0, len(own), BATCH):
        part, some = own[at:at + BATCH], near[at:at + BATCH]
        vectors = points[np.maximum(some, 0)]
        far = ((vectors - points[part][:, None]) ** 2).sum(axis=2)
        left = (some >= 0) & (some != part[:, None])
        squares = (vectors ** 2).sum(axis=2)
        between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(part))
        for k in range(degree):
            best = np.where(left, far, np.inf).argmin(axis=1)
            going = left[rows, best]
            if not going.any():
                break
            out[at:at + BATCH, k] = np.where(going, some[rows, best], -1)
            left &= (RELAX ** 2 * between[rows, best] > far) | ~going[:, None]
            left[rows, best] = False
            left &= some != some[rows, best][:, None]
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """The edges of each point, padded with -1; points should come in random order."""
    edges = np.full((len(points), degree), -1, np.int64)
    start = 1
    while start < len(points):
        stop = min(len(points), 2 * start, start + 2 * BATCH)
        own = np.arange(start, stop)
        near, _ = beam_search(points[:start], edges[:start], points[own], BUILD_BEAM)
        edges[own] = prune(points, own, near, degree)
        # Reverse edges, gathered by the point they start from.
        to = np.repeat(own, degree)
        frm = edges[own].ravel()
        to, frm = to[frm >= 0], frm[frm >= 0]
        order = np.argsort(frm, kind="stable")
        targets, counts = np.unique(frm, return_counts=True)
        place = np.arange(len(frm)) - np.repeat(np.cumsum(counts) - counts, counts)
        new = np.full((len(targets), counts.max()), -1, np.int64)
        new[np.repeat(np.arange(len(targets)), counts), place] = to[order]
        both = np.concatenate([edges[targets], new], axis=1)
        room = (both >= 0).sum(axis=1) <= degree
        packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
        edges[targets[room]] = packed[room, :degree]
        edges[targets[~room]] = prune(points, targets[~room], both[~room], degree)
        start = stop
    return edges
