"""Scalable best-fit decreasing bin packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Pieces of equal length are interchangeable, as are bins with equal free space. The algorithm therefore needs only
a histogram of piece lengths and places whole runs of pieces at once. Each length splits at most two bin ranges,
so the plan size depends on the bin capacity rather than the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of equal-length pieces assigned to consecutive bins, `per_bin` to each, starting at token `offset`."""

    first_piece: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of bin ids indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that fits `length`, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_runs(length_counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Compute best-fit placements from a length histogram. Pieces are numbered from 0 by decreasing length."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    open_bins = OpenBins(capacity)
    runs = []
    num_placed = 0
    num_bins = 0
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            # A bin that just received a piece remains the best fit for this length until it runs out of space.
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            runs.append(
                PlacementRun(
                    num_placed, used_bins.start, per_bin, capacity - free_space
                )
            )
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            num_bins = max(num_bins, used_bins.stop)
            num_placed = num_placed + per_bin * len(used_bins)
            remaining = remaining - per_bin * len(used_bins)
    return runs
