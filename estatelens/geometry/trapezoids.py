"""A polygon's region as trapezoids with vertical sides.

A trapezoid is (x1, x2, low1, low2, high1, high2): its sides stand at x1 and
x2, and ``low`` and ``high`` are where its lower and upper edge meet them.
Regions follow the even-odd rule per polygon, and polygons are united.
"""

from __future__ import annotations

import numpy as np


def _edges(parts) -> tuple[np.ndarray, np.ndarray]:
    """Edges (x1, y1, x2, y2) from left to right, without vertical ones, and the polygon of each."""
    edges, owners = [np.empty((0, 4))], [np.empty(0, int)]
    for owner, rings in enumerate(parts):
        for ring in rings:
            ring = ring[np.isfinite(ring).all(axis=1)]
            own = np.hstack([ring, np.roll(ring, -1, axis=0)])
            edges.append(own[own[:, 0] != own[:, 2]])
            owners.append(np.full(len(edges[-1]), owner))
    table = np.vstack(edges)
    back = table[:, 0] > table[:, 2]
    table[back] = table[back][:, [2, 3, 0, 1]]
    return table, np.concatenate(owners)


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Where edges cross.  Edges are sorted by their left end, and each is compared with those that begin below it."""
    order = np.argsort(edges[:, 0], kind="stable")
    x1, y1, x2, y2 = edges[order].T
    slope = (y2 - y1) / (x2 - x1)
    found = [np.empty(0)]
    for i, stop in enumerate(np.searchsorted(x1, x2, side="left")):
        other = slice(i + 1, stop)
        left, right = x1[other], np.minimum(x2[other], x2[i])
        gap_left = y1[other] - (y1[i] + slope[i] * (left - x1[i]))
        gap_right = gap_left + (slope[other] - slope[i]) * (right - left)
        cross = gap_left * gap_right < 0
        left, right, gap_left, gap_right = (side[cross] for side in (left, right, gap_left, gap_right))
        found.append(left + (right - left) * gap_left / (gap_left - gap_right))
    return np.concatenate(found)


def trapezoids(parts) -> np.ndarray:
    """The region of polygons (lists of rings) as an array with six columns."""
    edges, owners = _edges(parts)
    if not len(edges):
        return np.empty((0, 6))
    cuts = np.unique(np.concatenate([edges[:, 0], edges[:, 2], _crossings(edges)]))
    slope = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0])
    begins, ends = np.searchsorted(cuts, edges[:, 0]), np.searchsorted(cuts, edges[:, 2])
    starting: list[list[int]] = [[] for _ in cuts]
    for edge, begin in enumerate(begins.tolist()):
        starting[begin].append(edge)
    active: list[int] = []
    growing: dict[tuple[int, int], int] = {}  # the lower and upper edge of trapezoids that may go on, and their first slab
    done = []
    for slab in range(len(cuts) - 1):
        active = [edge for edge in active if ends[edge] > slab] + starting[slab]
        middle = (cuts[slab] + cuts[slab + 1]) / 2
        own = np.array(active, int)
        heights = edges[own, 1] + slope[own] * (middle - edges[own, 0])
        inside: set[int] = set()
        now, low = {}, -1
        for edge in own[np.argsort(heights, kind="stable")].tolist():
            empty = not inside
            inside ^= {int(owners[edge])}
            if empty:
                low = edge
            elif not inside:
                now[low, edge] = growing.pop((low, edge), slab)
        done += [(*pair, first, slab) for pair, first in growing.items()]
        growing = now
    done += [(*pair, first, len(cuts) - 1) for pair, first in growing.items()]
    if not done:
        return np.empty((0, 6))
    low, high, first, last = np.array(done).T
    height = lambda edge, x: edges[edge, 1] + slope[edge] * (x - edges[edge, 0])
    left, right = cuts[first], cuts[last]
    return np.column_stack([left, right, height(low, left), height(low, right), height(high, left), height(high, right)])
