"""Ragged arrays: variable-length rows stored in one flat numpy array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[bounds[i]:bounds[i + 1]]` and `bounds[0]` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Return a zero-copy numeric view of a string or binary array, which must have no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Return an Arrow view with one binary value per row."""
        offsets = self.bounds * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def cut_at(self, starts: np.ndarray) -> "Ragged":
        """Split the same values into new rows that begin at the ascending offsets `starts`."""
        return Ragged(self.values, np.append(starts, len(self.values)).astype(np.int64))


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and each entry's position in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
