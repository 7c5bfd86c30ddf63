"""Where a stretch of a sequence occurs next: a suffix array with a wavelet tree over it.

Sequences are arrays of whole numbers. All questions are answered for many places at once.
"""

from __future__ import annotations

import numpy as np


class Suffixes:
    """The sorted suffixes of a sequence, with the names of all its stretches of 1, 2, 4, 8, ... values.

    ``order`` lists where the suffixes start, in sorted order. ``names[k][i]`` is the first place in that order whose suffix
    starts with the 2**k values from i on, so equal stretches have equal names. The last level is the first in which all names
    differ. A stretch that would run over the end equals no other.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        by_value = np.argsort(values, kind="stable")
        ordered = values[by_value]
        name = np.empty(n, np.int32)
        name[by_value] = np.searchsorted(ordered, ordered)
        self.names, self.order, width = [name], by_value.astype(np.int32), 1
        while True:
            sizes = np.bincount(name, minlength=n)
            if not n or sizes.max() <= 1:
                break
            # Only stretches that occur elsewhere too need telling apart by what follows them.
            shared = np.flatnonzero(sizes[name] > 1)
            follower = np.where(shared + width < n, name[np.minimum(shared + width, n - 1)].astype(np.int64) + 1, 0)
            key = name[shared].astype(np.int64) * (n + 1) + follower
            sort = np.argsort(key, kind="stable")
            shared, key = shared[sort], key[sort]
            group = name[shared]
            # Members of a group stand next to each other, here as in the order of all suffixes.
            index = np.arange(len(shared))
            group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], index, 0))
            part_start = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], index, 0))
            self.order[group + index - group_start] = shared
            name = name.copy()
            name[shared] = group + part_start - group_start
            self.names.append(name)
            width *= 2

    def ends(self, level: int) -> np.ndarray:
        """For each name of a level, the place in the order after the last suffix of that name."""
        return np.arange(len(self.order)) + np.bincount(self.names[level], minlength=len(self.order))

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many values from places a and b on are equal, or how many just before them."""
        n, shared = len(self.order), np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            width = 1 << level
            x, y = (a - shared - width, b - shared - width) if backwards else (a + shared, b + shared)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + width <= n)
            name = self.names[level]
            same = inside & (name[np.where(inside, x, 0)] == name[np.where(inside, y, 0)])
            shared += np.where(same, width, 0)
        return shared


class RangeSuccessor:
    """A wavelet tree over a permutation: the smallest value above a bound within any range of it."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.r_[0, np.cumsum(~one)].astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def after(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each range [low, high), its smallest value above the bound, or -1."""
        rank, found = self._at_most(low, high, bound), np.full(len(low), -1, np.int64)
        has = np.flatnonzero(rank < high - low)
        found[has] = self._ranked(low[has], high[has], rank[has])
        return found

    def _at_most(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count, limit = np.zeros(len(low), np.int64), bound + 1
        for bit, zeros in zip(self.bits, self.zeros):
            one, zl, zh = (limit >> bit & 1).astype(bool), zeros[low], zeros[high]
            count += np.where(one, zh - zl, 0)
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return count

    def _ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            zl, zh = zeros[low], zeros[high]
            one = rank >= zh - zl
            rank = np.where(one, rank - (zh - zl), rank)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return value
