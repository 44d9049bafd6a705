"""Order of a text's positions by the window of symbols that starts there, and backward search in it.

All positions are sorted by their next ``window`` symbols, so equal windows form
an interval.  A backward search goes from a window's interval to that of the
window one symbol further left: it drops the last symbol, by widening the interval
to all positions that agree in one symbol less, and then adds the new first one.
Streaming a text through the search gives, for each of its windows, the interval
of all places that hold the same window.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np


class Extender(Protocol):
    def ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the positions sorted before each place."""


def _sort_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by (high, low), and where in that order the pair changes."""
    n = len(high)
    own, below = max(1, (n - 1).bit_length()), max(1, int(low.max()).bit_length())
    if own + below + int(high.max()).bit_length() <= 64:
        keys = high.astype(np.uint64) << np.uint64(own + below)
        keys |= low.astype(np.uint64) << np.uint64(own)
        keys |= np.arange(n, dtype=np.uint64)
        keys.sort()
        order = (keys & np.uint64((1 << own) - 1)).astype(np.int64)
        keys >>= np.uint64(own)
        new = np.ones(n, bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        return order, new
    order = np.lexsort((low, high))
    new = np.ones(n, bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    return order, new


class WindowOrder:
    """The sorted positions of ``symbols``, a cyclic sequence of small non-negative integers."""

    def __init__(self, symbols: np.ndarray, window: int):
        self.symbols, self.window = symbols, window
        rank, depth = symbols.astype(np.int64), 1
        kinds = int(rank.max()) + 1
        if kinds < 1000 and window > 2:
            rank, depth = rank * kinds + np.roll(rank, -1), 2
        while depth * 2 < window:
            order, new = _sort_pairs(rank, np.roll(rank, -depth))
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new) - 1
            depth *= 2
        self.order, self.starts_window = _sort_pairs(rank, np.roll(rank, depth - window))
        shorter = np.roll(rank, depth - window + 1)
        starts = self.starts_window.copy()
        starts[1:] &= (np.diff(rank[self.order]) != 0) | (np.diff(shorter[self.order]) != 0)
        # Where the intervals of positions begin that agree in one symbol less than a window.
        first = np.flatnonzero(starts)
        self.short = first
        self.short_of = (np.cumsum(starts) - 1).astype(np.int32)
        self.before = np.bincount(symbols, minlength=kinds + 1).cumsum() - np.bincount(symbols, minlength=kinds + 1)

    def preceding(self) -> np.ndarray:
        """The Burrows-Wheeler transform: the symbol before each sorted position."""
        return self.symbols[self.order - 1]

    def stream(self, index: Extender, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each position of the given texts, all of them part of the sequence, where its window's interval begins.

        Positions whose window passes the text's end get -1.  The search starts
        from each text's last window, whose place in the order is looked up.
        """
        found = np.full(len(self.symbols), -1, np.int64)
        order = np.argsort(-lengths, kind="stable")
        last, windows = (starts + lengths)[order] - self.window, lengths[order] - self.window + 1
        place = np.empty(len(self.order), np.int32)
        place[self.order] = np.arange(len(place), dtype=np.int32)
        groups = np.flatnonzero(self.starts_window)
        low = groups[np.searchsorted(groups, place[last], "right") - 1]
        found[last] = low
        active = np.searchsorted(-windows, -np.arange(2, windows.max(initial=0) + 1), "right")
        for back, m in enumerate(active, 1):
            at = last[:m] - back
            symbol = self.symbols[at]
            low = self.before[symbol] + index.ranks(symbol, self.short[self.short_of[low[:m]]])
            found[at] = low
        return found
