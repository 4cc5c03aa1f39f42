"""Bin packing over a histogram of item lengths, using linear grouping and best-fit decreasing.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time"
(1981). Bins with identical contents are run-length encoded, so the running time and plan size
depend on the bin capacity rather than the number of items.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12
_PIVOTS_PER_SIZE = 40


class BinRun(NamedTuple):
    """A run of `count` bins with identical `contents`, given as (length, quantity) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]

    @property
    def filled(self) -> int:
        """The capacity used in each bin."""
        return sum(length * quantity for length, quantity in self.contents)


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, max_small_length: int
) -> list[BinRun]:
    """Pack `histogram[length]` items of each length, approximately minimising the bin count.

    Items longer than `max_small_length` are sorted into `n_groups` groups of equal cardinality and
    rounded up to their group's maximum length. A linear programme selects bin configurations for
    the rounded sizes, and the actual items are assigned to the resulting slots. Small items and
    leftovers from fractional bins are then packed by best fit, using the actual free space.
    """
    large = {
        length: n
        for length, n in histogram.items()
        if max_small_length < length < capacity
    }
    groups = _build_linear_groups(large, n_groups)
    runs = []
    for configuration, n_bins in _solve_configuration_lp(groups, capacity):
        runs.extend(_fill_bins(configuration, n_bins, groups))
    ungrouped = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    return _pack_best_fit(runs, sum(groups.values(), ungrouped), capacity)


def _pop_longest(items: Counter, n_items: int) -> Counter:
    """Remove and return the `n_items` longest items."""
    popped = Counter()
    for length in sorted(items, reverse=True):
        popped[length] = min(items[length], n_items)
        n_items -= popped[length]
        if not n_items:
            break
    items -= popped
    return +popped


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Return each group's items keyed by rounded size, merging groups with the same key."""
    items, groups = Counter(histogram), {}
    cardinality = -(-items.total() // n_groups)
    while members := _pop_longest(items, cardinality):
        groups.setdefault(max(members), Counter()).update(members)
    return groups


def _solve_configuration_lp(
    groups: Mapping[int, Counter], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Return bin configurations (item counts by size), each with its integer bin count.

    Solves the Gilmore-Gomory linear programme by the simplex method with column generation, where
    a knapsack subproblem selects each entering configuration. Every iteration is a valid packing.
    """
    if not groups:
        return []
    sizes = np.array(list(groups))
    # Perturb the demands so the simplex method does not stall on degenerate pivots.
    demands = (
        np.array([group.total() for group in groups.values()]) + np.sqrt(sizes) * 1e-6
    )
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    bin_counts, dual_prices = inverse @ demands, inverse.sum(axis=0)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        nonzero = np.flatnonzero(entering)
        direction = inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        multipliers = direction / direction[leaving]
        multipliers[leaving] -= 1 / direction[leaving]
        bin_counts -= multipliers * bin_counts[leaving]
        dual_prices -= multipliers.sum() * inverse[leaving]
        changed_rows = np.flatnonzero(np.abs(multipliers) > _ROUNDING_TOLERANCE)
        inverse[changed_rows] -= np.outer(multipliers[changed_rows], inverse[leaving])
        basis[leaving] = entering
    return [
        (
            {size: quantity for size, quantity in zip(groups, row) if quantity},
            int(n_bins + 1e-3),
        )
        for row, n_bins in zip(basis.tolist(), bin_counts)
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the item counts by size that maximise one bin's total price (unbounded knapsack)."""
    # Skip dominated sizes: those priced no higher than a smaller size.
    order = np.argsort(sizes)
    candidates = order[
        prices[order] > np.maximum.accumulate(np.append(0, prices[order]))[:-1]
    ]
    weights = sizes[candidates]
    values = prices[candidates]
    # `best[capacity + space]` is the maximum value that fits in `space`; negative space is -inf.
    best = np.append(np.full(capacity, -np.inf), np.zeros(capacity + weights[0]))
    windows = sliding_window_view(best, weights[0], writeable=True)
    for start in range(capacity + weights[0], 2 * capacity + 1, weights[0]):
        windows[start] = (windows[start - weights] + values[:, None]).max(axis=0)
    counts = np.zeros(len(sizes), np.int64)
    space = capacity
    while space >= weights[0]:
        selected = np.argmax(best[capacity + space - weights] + values)
        counts[candidates[selected]] += 1
        space -= weights[selected]
    return counts


def _fill_bins(
    configuration: Mapping[int, int], n_bins: int, groups: Mapping[int, Counter]
) -> Iterator[BinRun]:
    """Fill up to `n_bins` bins of a configuration, removing the assigned items from `groups`."""
    n_bins = min(
        n_bins, *(groups[size].total() // n for size, n in configuration.items())
    )
    if n_bins <= 0:
        return
    slots = [
        _pop_longest(groups[size], n_bins) for size in Counter(configuration).elements()
    ]
    while slots[0]:
        run_length = min(slot[max(slot)] for slot in slots)
        lengths = Counter(max(_pop_longest(slot, run_length)) for slot in slots)
        yield BinRun(run_length, tuple(lengths.items()))


def _pack_best_fit(runs: list[BinRun], items: Counter, capacity: int) -> list[BinRun]:
    """Pack items longest first into the fullest bin that fits, opening new bins as needed."""
    by_space = [deque() for _ in range(capacity + 1)]
    for run in [*runs, BinRun(items.total(), ())]:
        by_space[capacity - run.filled].append(run)
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if by_space[space]
            )
            run = by_space[space].popleft()
            # Once chosen, a bin remains the best fit for this length until it runs out of space.
            n = min(space // length, remaining)
            n_bins = min(run.count, remaining // n)
            by_space[space - n * length].append(
                BinRun(n_bins, (*run.contents, (length, n)))
            )
            if n_bins < run.count:
                by_space[space].appendleft(BinRun(run.count - n_bins, run.contents))
            remaining -= n_bins * n
    return [run for space in range(capacity) for run in by_space[space]]
