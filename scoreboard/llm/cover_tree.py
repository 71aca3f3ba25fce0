"""A cover tree over vectors, for finding the largest inner products within windows.

Each vector gets one more component that brings all of them to the same length;
inner products with a query stay as they are, and the vectors lie on a sphere.
There, angles are distances. A node covers its vectors within an angle that
shrinks from level to level, and that angle bounds their inner products.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass, field

import numpy as np

#: Vectors in a leaf, at most, unless they are all alike.
LEAF = 64
#: Covering angles shrink by this factor from level to level.
SHRINK = 1.3
#: Vectors compared with the queries at once.
RUN = 1024
QUERIES = 512
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits the nearest value that fits."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    largest = np.sqrt((left**2).sum(1).max()) * np.sqrt((right**2).sum(1).max())
    if largest < 2**24:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if largest < 2**53:
        return left @ right.T
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(left) @ exact(right).T, LOWEST, HIGHEST).astype(np.int64)


@dataclass
class Node:
    """Vectors within ``angle`` of a centre: rows of a leaf, or further nodes."""

    centre: int
    angle: float
    rows: np.ndarray | None = None
    parts: list[Node] = field(default_factory=list)


@dataclass
class Best:
    """The best ``k`` entries of many slots: highest score first, then smallest identifier."""

    slots: int
    k: int

    def __post_init__(self):
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, identifier: np.ndarray) -> None:
        slot, score, identifier = (
            np.concatenate(pair) for pair in ((self.slot, slot), (self.score, score), (self.id, identifier))
        )
        order = np.lexsort((identifier, -score, slot))
        slot = slot[order]
        first = np.searchsorted(slot, slot)
        keep = np.arange(len(slot)) - first < self.k
        self.slot, self.score, self.id = slot[keep], score[order][keep], identifier[order][keep]

    def least(self) -> np.ndarray:
        """The score that a new entry must reach in each slot; the lowest number where there is room."""
        out = np.full(self.slots, LOWEST, np.int64)
        last = np.arange(len(self.slot)) - np.searchsorted(self.slot, self.slot) == self.k - 1
        out[self.slot[last]] = self.score[last]
        return out


class CoverTree:
    """A cover tree over whole-number vectors (as float64) with identifiers and labels."""

    def __init__(self, vectors: np.ndarray, identifiers: np.ndarray, labels: np.ndarray):
        self.vectors, self.identifiers, self.labels = vectors, identifiers, labels
        squares = (vectors**2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.points = np.column_stack([vectors, rest]) / self.length
        self.root = self._node(np.arange(len(vectors)), np.pi) if len(vectors) else None

    def _node(self, rows: np.ndarray, reach: float) -> Node:
        centre = int(rows[0])
        angle = float(np.arccos(np.clip(self.points[rows] @ self.points[centre], -1, 1)).max())
        if len(rows) <= LEAF or angle < 1e-6:
            return Node(centre, angle, rows)
        while reach >= angle:
            reach /= SHRINK
        parts = []
        while len(rows):
            near = self.points[rows] @ self.points[rows[0]] >= np.cos(reach)
            near[0] = True
            parts.append(self._node(rows[near], reach))
            rows = rows[~near]
        return Node(centre, angle, parts=parts)

    def search(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> Best:
        """The best ``k`` vectors of each query in each of its windows ``low .. high`` of scores.

        ``low`` and ``high`` have a row for each query; slot numbers count its
        windows one after the other. Only vectors with the query's label
        (``same``) or with other labels count, never one with its identifier.
        """
        width = low.shape[1]
        found = Best(len(queries) * width, k)
        for start in range(0, len(queries), QUERIES):
            part = slice(start, start + QUERIES)
            best = Best(len(queries[part]) * width, k)
            if self.root is not None:
                self._descend(queries[part], own[part], labels[part], same, low[part], high[part], best)
            found.slot = np.concatenate([found.slot, best.slot + start * width])
            found.score = np.concatenate([found.score, best.score])
            found.id = np.concatenate([found.id, best.id])
        return found

    def _bounds(self, queries: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner products of each query with what each node covers, rounding errors allowed for."""
        length = np.sqrt((queries**2).sum(1))
        scale = (length * self.length)[:, None]
        cosine = queries @ self.points[[n.centre for n in nodes], :-1].T / np.maximum(length, 1e-300)[:, None]
        angle, reach = np.arccos(np.clip(cosine, -1, 1)), np.array([n.angle for n in nodes]) + 1e-7
        slack = scale * 1e-9 + 1
        high = scale * np.cos(np.maximum(angle - reach, 0)) + slack
        return scale * np.cos(np.minimum(angle + reach, np.pi)) - slack, high

    def _descend(self, queries, own, labels, same, low, high, best: Best) -> None:
        """Visit nodes by their highest possible score; skip those that can't improve any window."""
        width, tie = low.shape[1], itertools.count()
        least = low.copy()

        def needs(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            return ((upper[:, None] >= least) & (lower[:, None] <= high) & (least <= high)).any(1)

        lower, upper = self._bounds(queries, [self.root])
        heap = [(-upper.max(), next(tie), [self.root], lower[:, 0], upper[:, 0])]
        while heap:
            _, _, nodes, lower, upper = heapq.heappop(heap)
            alive = np.flatnonzero(needs(lower, upper))
            if not len(alive):
                continue
            if nodes[0].rows is not None:
                rows = np.concatenate([n.rows for n in nodes])
                for start in range(0, len(rows), RUN):
                    self._verify(rows[start : start + RUN], alive, queries, own, labels, same, least, high, best)
                    least = np.maximum(low, best.least().reshape(-1, width))
                continue
            parts = nodes[0].parts
            lower, upper = self._bounds(queries, parts)
            order = np.argsort(-upper.max(0), kind="stable")
            leaves: list[int] = []
            size = 0
            for i in order.tolist():
                if parts[i].rows is None:
                    heapq.heappush(heap, (-upper[:, i].max(), next(tie), [parts[i]], lower[:, i], upper[:, i]))
                    continue
                leaves.append(i)
                size += len(parts[i].rows)
                if size >= RUN:
                    self._push(heap, tie, parts, leaves, lower, upper)
                    leaves, size = [], 0
            if leaves:
                self._push(heap, tie, parts, leaves, lower, upper)

    @staticmethod
    def _push(heap, tie, parts, leaves, lower, upper) -> None:
        """Queue several leaves as one."""
        highest = upper[:, leaves].max(1)
        heapq.heappush(heap, (-highest.max(), next(tie), [parts[i] for i in leaves], lower[:, leaves].min(1), highest))

    def _verify(self, rows, alive, queries, own, labels, same, least, high, best: Best) -> None:
        """Compare exact inner products of some vectors with the windows of some queries."""
        scores = inner_products(queries[alive], self.vectors[rows])
        fits = (self.labels[rows] == labels[alive, None]) == same
        fits &= self.identifiers[rows] != own[alive, None]
        width = high.shape[1]
        slots, values, found = [], [], []
        for window in range(width):
            bottom, top = least[alive, window, None].astype(scores.dtype), high[alive, window, None].astype(scores.dtype)
            query, row = np.nonzero(fits & (scores >= bottom) & (scores <= top))
            slots.append(alive[query] * width + window)
            values.append(scores[query, row].astype(np.int64))
            found.append(self.identifiers[rows[row]])
        best.add(np.concatenate(slots), np.concatenate(values), np.concatenate(found))
