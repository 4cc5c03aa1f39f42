"""Executor-side correlation of two shards of hourly series, used for zone detection.

Series are processed one block of hours at a time. Only six sums per sensor pair are kept between
blocks, so memory does not grow with the length of the history.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd

LINKED_SENSOR_SCHEMA = "sensor_id bigint, root bigint, n_links bigint"

# Columns identifying the shard pair that a row belongs to.
SHARD_PAIR_KEYS = ("building_id", "low", "high")

# A series is constant if its variance is within rounding error. The first tolerance is relative
# to the mean square of the centred series, and the second to the square of its centring offset.
_SUM_TOLERANCE = 1e-12
_HOURLY_MEAN_TOLERANCE = 1e-26


def correlate_shards(
    batches: Iterator[pd.DataFrame], min_correlation: float, min_shared_hours: int
) -> Iterator[pd.DataFrame]:
    """Yield a `LINKED_SENSOR_SCHEMA` row for each linked sensor in each shard pair.

    Rows must be sorted by `SHARD_PAIR_KEYS` and then by `block`. `root` is the lowest sensor ID in
    the sensor's connected component, considering only links between the shards `low` and `high`.
    """
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for (_, low, high), pair_rows in groupby(rows, attrgetter(*SHARD_PAIR_KEYS)):
        left, right = _Shard(low), _Shard(high)
        sums = _compute_pairwise_sums(pair_rows, left, right)
        correlation = _correlate(
            sums, np.array(left.origins)[:, None], np.array(right.origins)
        )
        left_idx, right_idx = np.nonzero(
            (correlation >= min_correlation) & (sums[0] >= min_shared_hours)
        )
        if len(left_idx):
            yield _summarise_links(
                np.take(list(left.places), left_idx),
                np.take(list(right.places), right_idx),
            )


class _Shard:
    """Matrix indices (`places`) and centring offsets (`origins`) of the sensors seen in a shard."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.places: dict[int, int] = {}
        self.origins: list[float] = []

    def take(self, block: list, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and centred series of this shard's sensors in `block`.

        The series are aligned to `hours`, with NaN for missing cells.
        """
        shard_rows = [row for row in block if row.shard == self.number]
        series = np.full((len(shard_rows), len(hours)), np.nan)
        for cells, row in zip(series, shard_rows):
            if row.sensor_id not in self.places:
                self.places[row.sensor_id] = len(self.origins)
                self.origins.append(np.median(row.cells))
            offset = self.origins[self.places[row.sensor_id]]
            cells[hours.searchsorted(row.hours)] = row.cells - offset
        return (
            np.array([self.places[row.sensor_id] for row in shard_rows], dtype=int),
            series,
        )


def _compute_pairwise_sums(
    pair_rows: Iterable, left: _Shard, right: _Shard
) -> np.ndarray:
    """Accumulate the count and sums of x, y, xx, yy and xy over each sensor pair's shared hours."""
    sums = np.zeros((6, 0, 0))
    for _, rows in groupby(pair_rows, attrgetter("block")):
        block = list(rows)
        hours = np.unique(np.concatenate([row.hours for row in block]))
        (left_idx, x), (right_idx, y) = left.take(block, hours), right.take(
            block, hours
        )
        has_x = np.isfinite(x).astype(float)
        has_y = np.isfinite(y.T).astype(float)
        x, y = np.nan_to_num(x), np.nan_to_num(y.T)
        padding = np.subtract((6, len(left.places), len(right.places)), sums.shape)
        if padding.any():
            sums = np.pad(sums, [(0, count) for count in padding])
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        for total, (left_factor, right_factor) in zip(sums, factors):
            total[np.ix_(left_idx, right_idx)] += left_factor @ right_factor
    return sums


def _correlate(
    sums: np.ndarray, x_offsets: np.ndarray, y_offsets: np.ndarray
) -> np.ndarray:
    """Return the Pearson correlation over shared hours, or NaN where either series is constant."""
    n, x, y, xx, yy, xy = sums

    def scaled_variance(
        total: np.ndarray, sum_sq: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        variance = n * sum_sq - total**2
        tolerance = (
            _SUM_TOLERANCE * n * sum_sq + _HOURLY_MEAN_TOLERANCE * (n * offsets) ** 2
        )
        return np.where(variance > tolerance, variance, np.nan)

    return (n * xy - x * y) / np.sqrt(
        scaled_variance(x, xx, x_offsets) * scaled_variance(y, yy, y_offsets)
    )


def _summarise_links(left_ids: np.ndarray, right_ids: np.ndarray) -> pd.DataFrame:
    ids, endpoints = np.unique(np.append(left_ids, right_ids), return_inverse=True)
    adjacency = np.zeros((len(ids), len(ids)), dtype=bool)
    adjacency[endpoints[: len(left_ids)], endpoints[len(left_ids) :]] = True
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    summary = {
        "sensor_id": ids,
        "root": ids[_label_components(adjacency)],
        "n_links": adjacency.sum(axis=1),
    }
    return pd.DataFrame(summary)[summary["n_links"] > 0]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
