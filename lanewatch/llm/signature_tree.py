"""Signature trees: find similar sets among those of one cell.

A tree node holds the OR of its sets' token bitmaps and the range of their
sizes. Two trees are walked together; a pair of nodes is dropped when even the
largest overlap that their bitmaps and sizes allow cannot make a link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_FANOUT = 8
_PAIRS_AT_ONCE = 1 << 15


class Forest:
    """Disjoint groups of ``n`` members, each named by its smallest member."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))])


def linked(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``common`` shared tokens make sets of sizes a and b similar enough."""
    return 100 * common >= percent * (a + b - common)


def signature(tokens: np.ndarray, bits: int) -> np.ndarray:
    """The token set as a bitmap of ``bits`` bits, packed into 64-bit words."""
    row = np.zeros(bits, dtype=bool)
    row[tokens & np.uint64(bits - 1)] = True
    return np.packbits(row).view(np.uint64)


class _Level:
    """One level of the tree: bitmaps, size ranges, tokens lost to shared bits, groups."""

    def __init__(self, bitmap, low, high, lost, group) -> None:
        self.bitmap, self.low, self.high, self.lost, self.group = bitmap, low, high, lost, group

    def above(self) -> _Level:
        cut = np.arange(0, len(self.low), _FANOUT)
        first, last = np.minimum.reduceat(self.group, cut), np.maximum.reduceat(self.group, cut)
        return _Level(
            np.bitwise_or.reduceat(self.bitmap, cut, axis=0), np.minimum.reduceat(self.low, cut),
            np.maximum.reduceat(self.high, cut), np.maximum.reduceat(self.lost, cut),
            np.where(first == last, first, -1),
        )

    def may_link(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set below node i and some below node j can still make a new link."""
        keep = np.empty(len(i), dtype=bool)
        for k in range(0, len(i), _PAIRS_AT_ONCE):
            x, y = i[k : k + _PAIRS_AT_ONCE], j[k : k + _PAIRS_AT_ONCE]
            overlap = np.bitwise_count(self.bitmap[x] & self.bitmap[y]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(overlap + np.minimum(self.lost[x], self.lost[y]), np.minimum(self.high[x], self.high[y]))
            # The smallest sizes that can hold this overlap give the highest similarity.
            smallest = np.maximum(self.low[x], overlap), np.maximum(self.low[y], overlap)
            keep[k : k + _PAIRS_AT_ONCE] = linked(overlap, *smallest, percent)
        return keep & ((self.group[i] != self.group[j]) | (self.group[i] < 0))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int(np.count_nonzero(b[at] == a))


def link_sets(sets: list[np.ndarray], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets, given which are joined already.

    ``sets`` are sorted arrays of distinct tokens, none empty; members with equal
    ``groups`` are taken as joined. Every pair with similarity of ``percent`` or
    more ends up connected through the returned links and the groups; pairs
    that are connected already are not compared.
    """
    n = len(sets)
    forest, links = Forest(n), []
    first: dict[int, int] = {}
    for i, g in enumerate(groups):
        forest.join(i, first.setdefault(g, i))
    sizes = np.array([len(s) for s in sets])

    def compare(i: int, j: int) -> None:
        if forest.root(i) != forest.root(j):
            common = _shared(sets[i], sets[j])
            if linked(common, sizes[i], sizes[j], percent):
                forest.join(i, j)
                links.append((i, j))

    if n > 2:
        # A group of near copies mostly links to any one of them: join those first.
        for leader in (0, n // 2):
            for i in range(n):
                compare(leader, i)
    else:
        compare(0, n - 1)
        return links
    roots = forest.roots()
    if (roots == roots[0]).all():
        return links

    bits = 1 << min(16, max(8, int(4 * sizes.max()).bit_length()))
    _walk(np.array([signature(s, bits) for s in sets]), sizes, roots, percent, compare)
    return links


def may_link(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can, judging by their bitmaps, still link to a set of another group."""
    keep = np.zeros(len(sizes), dtype=bool)

    def mark(i: int, j: int) -> None:
        keep[i] = keep[j] = True

    _walk(bitmaps, sizes, groups, percent, mark)
    return keep


def _walk(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int, visit: Callable[[int, int], None]) -> None:
    """Call ``visit`` for each pair of sets from different groups that may be similar enough."""
    order = np.lexsort((sizes, groups))
    bitmaps, sizes = bitmaps[order], sizes[order]
    filled = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    levels = [_Level(bitmaps, sizes, sizes, sizes - filled, groups[order])]
    while len(levels[-1].low) > _FANOUT:
        levels.append(levels[-1].above())

    def descend(depth: int, i: np.ndarray, j: np.ndarray) -> None:
        keep = levels[depth].may_link(i, j, percent) & ((i != j) | (depth > 0))
        i, j = i[keep], j[keep]
        if not depth:
            for x, y in zip(order[i].tolist(), order[j].tolist(), strict=True):
                visit(x, y)
            return
        width, step = len(levels[depth - 1].low), np.arange(_FANOUT)
        for k in range(0, len(i), _PAIRS_AT_ONCE // _FANOUT**2):
            x = i[k : k + _PAIRS_AT_ONCE // _FANOUT**2, None, None] * _FANOUT + step[:, None]
            y = j[k : k + _PAIRS_AT_ONCE // _FANOUT**2, None, None] * _FANOUT + step
            x, y = (v.ravel() for v in np.broadcast_arrays(x, y))
            real = (x < width) & (y < width) & (x <= y)
            descend(depth - 1, x[real], y[real])

    top = np.arange(len(levels[-1].low))
    x, y = np.meshgrid(top, top, indexing="ij")
    descend(len(levels) - 1, x[x <= y], y[x <= y])
