"""Gradient-boosted trees in numpy: trained on a small table, scored on arrays.

Trees are flattened into node arrays, so a batch of rows walks down all of them
with a few array operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees: a row goes left where its feature is at most the threshold. Leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total


def _loss(value, g, h, l2: float):
    """What a leaf of this value costs, to second order."""
    return g * value + 0.5 * (h + l2) * value * value


def _best_split(g: np.ndarray, h: np.ndarray, sign: int, bounds: tuple[float, float], l2: float, least: float) -> tuple[float, int, float]:
    """Gain, bin and middle value of the best split of one node on one feature, given sums of gradients by bin."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    left, right = np.clip(-gl / (hl + l2), *bounds), np.clip(-gr / (hr + l2), *bounds)
    whole = np.clip(-g.sum() / (h.sum() + l2), *bounds)
    gain = _loss(whole, g.sum(), h.sum(), l2) - _loss(left, gl, hl, l2) - _loss(right, gr, hr, l2)
    gain[(hl < least) | (hr < least) | (sign * (right - left) < 0)] = 0
    k = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[k]), k, float(left[k] + right[k]) / 2) if len(gain) else (0.0, 0, 0.0)


def fit(
    rows: np.ndarray, labels: np.ndarray, monotonic: list[int], trees: int = 40, depth: int = 4, rate: float = 0.3, l2: float = 1.0, least: float = 1.0, bins: int = 64
) -> Trees:
    """Trains on ``rows`` of features and 0/1 ``labels``.

    ``monotonic`` has 1 for a feature that may only raise the score as it grows, -1
    for one that may only lower it, else 0.  A split that breaks this is passed
    over, and the values below a split stay on their side of its middle.
    With a single class, or without rows, the result is a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if 0 < labels.sum() < len(labels):
        edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
        binned = [np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)]
        score = np.full(len(rows), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            g, h = p - labels, p * (1 - p)
            roots.append(len(nodes))
            nodes.append([0, 0, len(nodes), len(nodes), 0])
            waiting = [(roots[-1], np.arange(len(rows)), (-np.inf, np.inf), 0)]
            while waiting:
                node, own, bounds, level = waiting.pop()
                best = (1e-6, -1, 0, 0.0)
                for f, e in enumerate(edges if level < depth else []):
                    sums = [np.bincount(binned[f][own], weights=w[own], minlength=len(e) + 1) for w in (g, h)]
                    gain, k, middle = _best_split(*sums, monotonic[f], bounds, l2, least)
                    best = max(best, (gain, f, k, middle))
                _, f, k, middle = best
                if f < 0:
                    value = float(np.clip(-g[own].sum() / (h[own].sum() + l2), *bounds)) * rate
                    nodes[node] = [0, 0, node, node, value]
                    score[own] += value
                    continue
                right = binned[f][own] > k
                nodes[node] = [f, float(edges[f][k]), len(nodes), len(nodes) + 1, 0]
                low, high = bounds
                sides = ((low, middle), (middle, high)) if monotonic[f] > 0 else ((middle, high), (low, middle)) if monotonic[f] < 0 else (bounds, bounds)
                for part, side in ((own[~right], sides[0]), (own[right], sides[1])):
                    waiting.append((len(nodes), part, side, level + 1))
                    nodes.append([0, 0, len(nodes), len(nodes), 0])
    table = np.array(nodes, dtype=np.float64).reshape(-1, 5)
    return Trees(table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3].astype(np.int64), table[:, 4], np.array(roots, dtype=np.int64), depth, base)
