"""Suffix trees with constant-time longest common extensions, for sequences of numbers."""

from __future__ import annotations

from array import array

import numpy as np


def ukkonen(s: list[int]) -> tuple[dict[int, int], array, array]:
    """The suffix tree of ``s``, built from left to right; the last number must occur only once.

    Returns the tree's edges as ``{node * (max(s) + 1) + first number: child}`` and, for
    each node, where its edge's label begins and ends in ``s``.  The root is node 0.
    """
    size, width = len(s), max(s) + 1
    child: dict[int, int] = {}
    begin, end, link = array("i", [0]), array("i", [0]), array("i", [0])
    # The longest suffix that isn't a leaf yet ends ``length`` numbers below ``node``, on the edge that s[edge] begins.
    node = edge = length = open_suffixes = 0
    for at, number in enumerate(s):
        open_suffixes += 1
        unlinked = 0
        while open_suffixes:
            if not length:
                edge = at
            key = node * width + s[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                top = node
            else:
                first = begin[below]
                label = end[below] - first
                if length >= label:
                    edge, length, node = edge + label, length - label, below
                    continue
                if s[first + length] == number:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                # The edge is cut where the suffix leaves it.
                child[key] = top = len(begin)
                begin.append(first)
                end.append(first + length)
                link.append(0)
                begin[below] = first + length
                child[top * width + s[first + length]] = below
                child[top * width + number] = len(begin)
            begin.append(at)
            end.append(size)
            link.append(0)
            if unlinked:
                link[unlinked] = top
            unlinked = top
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - open_suffixes + 1
    return child, begin, end


class Extensions:
    """Ranks of the suffixes of ``s``, and how far any two of them agree.

    Two suffixes agree down to their leaves' lowest common ancestor, which is the
    lowest node that an Euler tour of the tree meets between them.  The tour is kept
    as the depth of that node for each pair of neighbouring leaves, with minima over
    stretches of 1, 2, 4, ... of them, so each answer takes two look-ups.
    """

    def __init__(self, s: list[int]) -> None:
        child, begin, end = ukkonen(s)
        width = max(s) + 1
        keys, nodes = np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
        del child
        order = np.argsort(keys)
        below = nodes[order].tolist()
        edges = np.searchsorted(keys[order] // width, np.arange(len(begin) + 1)).tolist()
        size = len(s)
        suffixes, lowest = array("i"), array("i")
        # Nodes to visit, each with its parent's depth and the lowest depth since the last leaf.
        tour = [(0, 0, 0)]
        while tour:
            node, depth, low = tour.pop()
            first, last = edges[node], edges[node + 1]
            if first == last:
                suffixes.append(begin[node] - depth)
                lowest.append(low)
                continue
            depth += end[node] - begin[node]
            for i in range(last - 1, first, -1):
                tour.append((below[i], depth, depth))
            tour.append((below[first], depth, low))
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[np.frombuffer(suffixes, dtype=np.int32)] = np.arange(size)
        self.minima = [np.frombuffer(lowest, dtype=np.int32)]
        while 2 << len(self.minima) - 1 <= size:
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers from ``i`` on equal those from ``j`` on, for arrays of different positions."""
        a, b = self.rank[i], self.rank[j]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            some = level == k
            found[some] = np.minimum(self.minima[k][first[some]], self.minima[k][last[some] + 1 - (1 << k)])
        return found
