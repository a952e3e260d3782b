"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes in the order of their first ``depth``
    symbols, by Larsson and Sadakane's refinement: groups that still tie are
    sorted by the rank of the suffix that starts where the compared part ends,
    which doubles the compared length; groups of one are left alone."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1  # past the end sorts first
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = symbols[order[1:]] != symbols[order[:-1]]
    at = np.arange(n)  # places in ``order`` that may still change
    rank[order] = np.maximum.accumulate(np.where(fresh, at, 0))
    compared = 1
    while compared < depth:
        ends = np.append(fresh[1:], True)
        ties = ~(fresh & ends)
        at, fresh = at[ties], fresh[ties]
        if not len(at):
            break
        members = order[at]
        group, following = rank[members], rank[np.minimum(members + compared, n)]
        by = np.lexsort((following, group))
        members, group, following = members[by], group[by], following[by]
        order[at] = members
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        rank[members] = np.maximum.accumulate(np.where(fresh, at, 0))
        compared *= 2
    return order


def find(symbols: np.ndarray, order: np.ndarray, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """For each query, ``length`` symbols of ``queries`` from a start, the
    range of ``order`` whose suffixes begin with it: a binary search over the
    array narrows the range by one symbol after the other.  ``symbols`` must
    end with a symbol that no query holds."""
    last = len(symbols) - 1
    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order), dtype=np.int64)

    def edge(a, b, wanted, d, after):
        """The first place in a..b whose symbol d is not below (after: is above) the wanted one."""
        while (live := a < b).any():
            middle = (a + b) // 2
            seen = symbols[np.minimum(order[np.minimum(middle, last)] + d, last)]
            below = live & ((seen <= wanted) if after else (seen < wanted))
            a, b = np.where(below, middle + 1, a), np.where(live & ~below, middle, b)
        return a

    for d in range(int(lengths.max(initial=0))):
        live = np.flatnonzero((d < lengths) & (low < high))
        wanted = queries[starts[live] + d]
        first = edge(low[live], high[live], wanted, d, False)
        low[live], high[live] = first, edge(first, high[live], wanted, d, True)
    return low, high
