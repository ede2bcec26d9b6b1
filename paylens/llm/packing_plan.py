"""Plan a bin packing for any number of items from a histogram of their lengths.

Items of equal length are interchangeable, as are bins with equal remaining capacity. The planner
assigns them in bulk, so the plan size depends on the capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for ``count`` items of the same length, starting at index ``first_item``.

    The items fill consecutive bins from ``first_bin``, ``per_bin`` in each, starting at ``offset``.
    """

    length: int
    first_item: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first: int
    count: int


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.histogram = histogram
        self.left = Counter(histogram)
        self.placements: list[Placement] = []
        self.open: list[_BinRange] = []
        self.n_bins = 0

    def match_large(self) -> None:
        """Greedily pair items over a third of capacity: the largest with the largest that fits."""
        lengths = sorted(length for length in +self.left if 3 * length > self.capacity)
        while lengths:
            largest = lengths[-1]
            candidates = lengths if self.left[largest] > 1 else lengths[:-1]
            cutoff = bisect_right(candidates, self.capacity - largest)
            bin_contents = [largest, *candidates[:cutoff][-1:]]
            count = min(
                self.left[length] // bin_contents.count(length)
                for length in bin_contents
            )
            bins = self._new_bins(count)
            for length in bin_contents:
                bins = self._fill(bins, length, 1)
            self._leave_open(bins)
            lengths = [length for length in lengths if self.left[length]]

    def fit_small(self) -> None:
        """Place the remaining items using best-fit decreasing."""
        for length in sorted(+self.left, reverse=True):
            while n_remaining := self.left[length]:
                best_fit_index = bisect_left(self.open, (length,))
                if best_fit_index < len(self.open):
                    bins = self.open.pop(best_fit_index)
                else:
                    bins = self._new_bins(
                        max(n_remaining // (self.capacity // length), 1)
                    )
                per_bin = min(bins.room // length, n_remaining)
                n_used = min(bins.count, n_remaining // per_bin)
                self._leave_open(
                    _BinRange(bins.room, bins.first + n_used, bins.count - n_used)
                )
                self._leave_open(
                    self._fill(bins._replace(count=n_used), length, per_bin)
                )

    def _new_bins(self, count: int) -> _BinRange:
        self.n_bins += count
        return _BinRange(self.capacity, self.n_bins - count, count)

    def _fill(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_item = self.histogram[length] - self.left[length]
        count = bins.count * per_bin
        offset = self.capacity - bins.room
        self.placements.append(
            Placement(length, first_item, count, bins.first, per_bin, offset)
        )
        self.left[length] -= count
        return bins._replace(room=bins.room - per_bin * length)

    def _leave_open(self, bins: _BinRange) -> None:
        if bins.room and bins.count:
            insort(self.open, bins)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items to bins, given the item count for each length from 1 to ``capacity``.

    A bin holds at most two items larger than a third of its capacity, so these are paired first by
    greedy matching. Smaller items are then placed by best fit, opening new bins as needed.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be between 1 and the capacity of {capacity}.")
    planner = _PackingPlanner(histogram, capacity)
    planner.match_large()
    planner.fit_small()
    return planner.placements
