"""Bin packing within one task: best-fit decreasing, then local search over underfull bins.

A bin is a list of lengths, and its fill is their sum. The search increases the sum of squared
fills, which favours full and empty bins over half-full ones (Fleszar and Hindi, 2002). Every swap
strictly increases this objective, so the search terminates.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations, pairwise
from typing import NamedTuple


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos < len(open_bins):
            free_space, bin_index = open_bins.pop(pos)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _swap_combinations(lengths: list[int]) -> list[tuple[int, ...]]:
    """Return the distinct combinations of one or two items from the sorted ``lengths``."""
    distinct = sorted(set(lengths))
    equal_pairs = sorted({pair for pair in pairwise(lengths) if pair[0] == pair[1]})
    return [*zip(distinct), *combinations(distinct, 2), *equal_pairs]


class _SwapCandidate(NamedTuple):
    """Lengths that can be moved out of a donor bin. Valid only while the bin is at ``version``."""

    fill: int
    donor: int
    version: int
    lengths: tuple[int, ...]


class _SwapCandidateIndex:
    """Swap candidates of all underfull bins, in min-heaps by fill, keyed by item count and sum.

    A swap's gain depends only on the two fills and the net amount moved. Checking the emptiest
    donor for each amount is therefore enough, which avoids enumerating pairs of bins.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins = [sorted(lengths) for lengths in bins]
        self._capacity = capacity
        self._versions = [0] * len(bins)
        self._offers: dict[int, dict[int, list[_SwapCandidate]]] = {
            n: defaultdict(list) for n in (1, 2)
        }
        for bin_index in range(len(bins)):
            self._advertise(bin_index)

    def _advertise(self, bin_index: int) -> None:
        self._versions[bin_index] += 1
        fill = sum(self.bins[bin_index])
        if fill < self._capacity:
            for lengths in _swap_combinations(self.bins[bin_index]):
                candidate = _SwapCandidate(
                    fill, bin_index, self._versions[bin_index], lengths
                )
                heappush(self._offers[len(lengths)][sum(lengths)], candidate)

    def _emptiest(
        self, heap: list[_SwapCandidate], receiver: int
    ) -> _SwapCandidate | None:
        """Return the valid candidate with the lowest fill, excluding the receiver's own."""
        skipped = []
        while heap:
            top = heap[0]
            if top.version != self._versions[top.donor]:
                heappop(heap)
            elif top.donor == receiver:
                skipped.append(heappop(heap))
            else:
                break
        best = heap[0] if heap else None
        for candidate in skipped:
            heappush(heap, candidate)
        return best

    def _best_exchange(
        self, receiver: int
    ) -> tuple[tuple[int, ...], _SwapCandidate] | None:
        """Find the highest-gain swap that increases the receiver's fill.

        Returns the receiver's outgoing lengths and the incoming candidate, or None if no swap gains.
        """
        fill = sum(self.bins[receiver])
        if fill in (0, self._capacity):
            return None
        best, best_gain = None, 0
        for outgoing in [(), *_swap_combinations(self.bins[receiver])]:
            outgoing_sum = sum(outgoing)
            for num_incoming in (1,) if len(outgoing) == 2 else (1, 2):
                heaps_by_sum = self._offers[num_incoming]
                for delta in range(1, self._capacity - fill + 1):
                    heap = heaps_by_sum.get(outgoing_sum + delta)
                    # The top of the heap, even if stale, gives an upper bound on the gain.
                    if heap and delta * (fill + delta - heap[0].fill) > best_gain:
                        candidate = self._emptiest(heap, receiver)
                        if (
                            candidate
                            and (gain := delta * (fill + delta - candidate.fill))
                            > best_gain
                        ):
                            best, best_gain = (outgoing, candidate), gain
        return best

    def _replace(
        self, bin_index: int, old_lengths: tuple[int, ...], new_lengths: tuple[int, ...]
    ) -> None:
        for length in old_lengths:
            self.bins[bin_index].remove(length)
        for length in new_lengths:
            insort(self.bins[bin_index], length)
        self._advertise(bin_index)

    def sweep(self) -> bool:
        """Apply improving swaps to each bin, fullest first. Return True if any were applied."""
        improved, converged_bins = False, set()
        for receiver in sorted(range(len(self.bins)), key=lambda i: -sum(self.bins[i])):
            if tuple(self.bins[receiver]) in converged_bins:
                continue
            while swap := self._best_exchange(receiver):
                outgoing, candidate = swap
                self._replace(receiver, outgoing, candidate.lengths)
                self._replace(candidate.donor, candidate.lengths, outgoing)
                improved = True
            converged_bins.add(tuple(self.bins[receiver]))
        return improved


def improve_by_swaps(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Apply moves, one-for-one swaps and two-for-one swaps until none improves the packing.

    Returns the remaining non-empty bins.
    """
    swap_index = _SwapCandidateIndex(bins, capacity)
    while swap_index.sweep():
        pass
    return [lengths for lengths in swap_index.bins if lengths]
