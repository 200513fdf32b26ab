"""Sum-of-squares online bin packing.

Implements Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin
Packing" (2006). An array counts the partially filled windows (bins) at each fill level. Each item
is assigned to the level that minimizes the sum of the squared counts. This keeps windows available
at every level, so most later items find an exact fit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """The window and offset assigned to ``length`` tokens of an item, from token ``skip`` on."""

    item: int
    skip: int
    length: int
    window: int
    offset: int


class FillLevels:
    """Packs one stream of items into windows, numbered from 0 in the order they are opened."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        # Empty and full windows are not counted, so both ends of the array stay 0.
        self._counts = np.zeros(capacity + 1, np.int64)
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        self._windows: list[list[Placement]] = []

    def add(self, item: int, length: int) -> None:
        """Assign an item of 1 to ``capacity`` tokens to a window, without lookahead."""
        level = self._best_level(length)
        if level:
            window = self._at_level[level].pop()
            self._counts[level] -= 1
        else:
            window = len(self._windows)
            self._windows.append([])
        self._windows[window].append(Placement(item, 0, length, window, level))
        if level + length < self._capacity:
            self._at_level[level + length].append(window)
            self._counts[level + length] += 1

    def finish(self, min_gap: int | None) -> Iterator[Placement]:
        """End the stream and yield all placements.

        Space left in partially filled windows would become padding. To reduce it, as many of the
        emptiest windows as possible are eliminated by splitting their items across the other
        windows' gaps of at least ``min_gap`` tokens, largest gap first. If ``min_gap`` is None, no
        items are split.
        """
        if min_gap is not None:
            eligible_levels = self._at_level[: max(self._capacity - min_gap + 1, 0)]
            self._top_up([window for windows in eligible_levels for window in windows])
        return (placement for placements in self._windows for placement in placements)

    def _best_level(self, length: int) -> int:
        """Return the level that minimizes the sum of squares (0 opens a new window).

        Ties go to the highest level.
        """
        source_counts = self._counts[: self._capacity - length + 1]
        target_counts = self._counts[length:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _top_up(self, emptiest_first: list[int]) -> None:
        n_sources = sum(map(self._gap, emptiest_first)) // self._capacity
        target_windows = emptiest_first[n_sources:][::-1]
        for source_window in emptiest_first[:n_sources]:
            for item, skip, end, _, _ in self._windows[source_window]:
                while skip < end:
                    window = target_windows[-1]
                    gap = self._gap(window)
                    placement = Placement(
                        item, skip, min(end - skip, gap), window, self._capacity - gap
                    )
                    self._windows[window].append(placement)
                    skip += placement.length
                    if placement.length == gap:
                        target_windows.pop()
            self._windows[source_window] = []

    def _gap(self, window: int) -> int:
        last_placement = self._windows[window][-1]
        return self._capacity - last_placement.offset - last_placement.length
