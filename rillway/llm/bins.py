"""Bin packing of lengths within a single task: best-fit decreasing, then swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import combinations

LengthCombination = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n units of free space.
    )
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Shift load from lighter to fuller bins until no swap improves the packing; drop emptied bins.

    A swap moves one or two lengths into an underfull bin and up to two back. Any net gain for the
    fuller bin increases the sum of squared loads, so the search terminates. It concentrates free
    space in fewer and fewer bins until they are empty.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _SwapPass(bins, capacity).run():
        bins = [lengths for lengths in bins if lengths]
    return bins


class _SwapPass:
    """A local search pass that fills each underfull bin, fullest first, from the pending bins.

    Candidate combinations from the pending bins are indexed by total length, so finding the best
    swap is a lookup rather than a search over all pairs of bins.
    """

    def __init__(self, bins: Sequence[list[int]], capacity: int):
        self._capacity = capacity
        self._bins = [lengths for lengths in bins if sum(lengths) < capacity]
        # A pending bin's load only decreases, so a heap entry with a different load is stale.
        self._waiting_fill: dict[int, int] = {}
        self._queue: list[tuple[int, int]] = []
        self._offers: dict[int, list[tuple[int, int, LengthCombination]]] = defaultdict(
            list
        )
        self._offered_totals = 0
        for bin_index in range(len(self._bins)):
            self._enlist(bin_index)

    def run(self) -> bool:
        """Run one pass and return whether any swap was made."""
        improved = False
        while self._queue:
            negated_load, bin_index = heappop(self._queue)
            if self._waiting_fill.get(bin_index) == -negated_load:
                del self._waiting_fill[bin_index]
                while self._top_up(self._bins[bin_index]):
                    improved = True
        return improved

    def _enlist(self, bin_index: int) -> None:
        load = self._waiting_fill[bin_index] = sum(self._bins[bin_index])
        if load:
            heappush(self._queue, (-load, bin_index))
        for combination in _length_combinations(self._bins[bin_index]):
            heappush(self._offers[sum(combination)], (load, bin_index, combination))
            self._offered_totals |= 1 << sum(combination)

    def _top_up(self, target: list[int]) -> bool:
        """Apply the swap that most increases the sum of squared loads, if there is one."""
        load, swaps = sum(target), []
        for outgoing in (
            ((), *_length_combinations(target)) if load < self._capacity else ()
        ):
            if candidate := self._largest_offer(
                sum(outgoing), sum(outgoing) + self._capacity - load
            ):
                donor_load, donor_index, incoming = candidate
                delta = sum(incoming) - sum(outgoing)
                swaps.append(
                    (
                        delta * (delta + load - donor_load),
                        donor_index,
                        outgoing,
                        incoming,
                    )
                )
        if not swaps:
            return False
        _, donor_index, outgoing, incoming = max(swaps)
        _move_lengths(outgoing, target, self._bins[donor_index])
        _move_lengths(incoming, self._bins[donor_index], target)
        self._enlist(donor_index)
        return True

    def _largest_offer(
        self, lower: int, upper: int
    ) -> tuple[int, int, LengthCombination] | None:
        """Return the candidate with the largest total in (lower, upper], preferring lighter bins."""
        upper_mask = (2 << upper) - 1
        while (total := (self._offered_totals & upper_mask).bit_length() - 1) > lower:
            candidates = self._offers[total]
            while (
                candidates
                and self._waiting_fill.get(candidates[0][1]) != candidates[0][0]
            ):
                heappop(candidates)
            if candidates:
                return candidates[0]
            self._offered_totals ^= 1 << total
        return None


def _length_combinations(lengths: list[int]) -> Iterator[LengthCombination]:
    """Yield each distinct combination of one or two lengths in a bin."""
    distinct = sorted(set(lengths))
    yield from combinations(distinct, 1)
    yield from combinations(distinct, 2)
    if len(distinct) < len(lengths):
        yield from (
            (length, length) for length in distinct if lengths.count(length) > 1
        )


def _move_lengths(
    combination: LengthCombination, source: list[int], destination: list[int]
) -> None:
    for length in combination:
        source.remove(length)
        destination.append(length)
