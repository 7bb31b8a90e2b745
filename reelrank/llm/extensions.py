"""How far a sequence agrees with itself from two positions on, for many pairs at once.

Only suffixes at positions of a difference cover are sorted.  Any two positions reach such
suffixes together after fewer than ``PERIOD`` steps, so a query compares that many entries
at most, looks the sorted suffixes up in a sparse table, and compares the rest of one block.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: Every difference modulo ``PERIOD`` is that of two members of ``COVER``.
COVER = np.array([0, 1, 3, 8, 12, 18])
PERIOD = 31
#: For each difference, the member to which it adds up to another member.
_MEETS = np.array([next(a for a in COVER if (a + d) % PERIOD in COVER) for d in range(PERIOD)])


class Extensions:
    """Common extensions to the right in ``sequence``, whose last entry must occur once."""

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.ascontiguousarray(sequence, np.int32)

    @cached_property
    def sampled(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each sampled suffix, and minima of the blocks that neighbours by rank share."""
        n = len(self.sequence)
        at = (np.arange(0, n, PERIOD)[:, None] + COVER).ravel()
        at = at[at < n]
        padded = np.append(self.sequence, np.full(PERIOD, -1, np.int32))
        blocks = np.lib.stride_tricks.sliding_window_view(padded, PERIOD)[at]
        keys = np.ascontiguousarray(blocks).view(np.dtype((np.void, 4 * PERIOD))).ravel()
        rank = np.unique(keys, return_inverse=True)[1]
        levels = [rank.astype(np.int32)]
        while rank.max() + 1 < len(at):  # twice as many blocks each time, until all suffixes differ
            ahead = np.zeros(len(at), np.int64)
            step = len(COVER) << (len(levels) - 1)
            ahead[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(at) + 1) + ahead, return_inverse=True)[1]
            levels.append(rank.astype(np.int32))
        order = np.argsort(rank)
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int32)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][left] == levels[level][right]
            shared[same] += 1 << level
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        minima = [shared]
        while len(minima[-1]) > 1 << (len(minima) - 1):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return levels[-1], minima

    def _blocks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whole blocks that the suffixes at two sampled positions share."""
        rank, minima = self.sampled
        place = np.zeros(PERIOD, np.int64)
        place[COVER] = np.arange(len(COVER))
        ranks = [rank[p // PERIOD * len(COVER) + place[p % PERIOD]] for p in (left, right)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            on = level == k
            out[on] = np.minimum(minima[k][low[on]], minima[k][high[on] - (1 << k)])
        return out

    def _compare(self, left: np.ndarray, right: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Equal entries from both positions on, ``steps`` at most."""
        equal, on = np.zeros(len(left), np.int64), np.arange(len(left))
        for step in range(PERIOD):
            on = on[steps[on] > step]
            on = on[self.sequence[left[on] + step] == self.sequence[right[on] + step]]
            if not len(on):
                break
            equal[on] += 1
        return equal

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of equal entries from ``left`` and from ``right`` on, where ``left < right``."""
        steps = (_MEETS[(right - left) % PERIOD] - left) % PERIOD
        equal = self._compare(left, right, steps)
        on = np.flatnonzero(equal == steps)
        if len(on):
            a, b = left[on] + steps[on], right[on] + steps[on]
            further = self._blocks(a, b) * PERIOD
            equal[on] += further + self._compare(a + further, b + further, np.full(len(on), PERIOD))
        return equal
