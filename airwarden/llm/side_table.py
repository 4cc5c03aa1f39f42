"""Join small results back to large rows without shuffling or sorting the large rows.

The first pass records each row's input partition id as `HOME_PARTITION`. Per-row results are
written to a side table partitioned by that id, and in the second pass each task reads its own
partition. No side table partition is larger than one input partition, so the approach works at
any data volume.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airwarden.llm.files import to_absolute_path, iter_parquet_batches

HOME_PARTITION = "home"


def get_home_partitions(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `HOME_PARTITION` of each row in `batch`: the current task's partition id."""
    return np.full(len(batch), TaskContext.get().partitionId(), np.int32)


@dataclass(frozen=True)
class SideTable:
    """A partitioned Parquet lookup table with one row per `key` value."""

    folder: str
    key: str

    @classmethod
    def write(cls, df: DataFrame, key: str, folder: str) -> "SideTable":
        """Write `df` to a new folder. It must have a `HOME_PARTITION` column and a unique `key`."""
        folder = to_absolute_path(folder)
        df.repartition(HOME_PARTITION).write.partitionBy(HOME_PARTITION).parquet(folder)
        return cls(folder, key)

    def attach(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the side table's columns onto the current task's batches.

        If a row was in a different partition in the first pass, fall back to a full table scan,
        which is slow but correct. Raise `LookupError` if the first pass never saw a key.
        """
        path = f"{self.folder}/{HOME_PARTITION}={TaskContext.get().partitionId()}"
        cached = []
        for batch in batches:
            keys = batch[self.key]
            cached = cached or list(iter_parquet_batches(path))
            found = self._rows_of(keys, cached) or self._rows_of(
                keys, iter_parquet_batches(self.folder)
            )
            if found is None:
                raise LookupError(
                    f"the input has gained a {self.key} since it was first read"
                )
            columns = zip(
                batch.column_names + found.column_names, batch.columns + found.columns
            )
            yield pa.record_batch(dict(columns))

    def _rows_of(
        self, keys: pa.Array, batches: Iterable[pa.RecordBatch]
    ) -> pa.RecordBatch | None:
        """Return the row for each of the distinct `keys`, in order, or None if any is missing."""
        hits = [
            hit
            for batch in batches
            if (hit := batch.filter(pc.is_in(batch[self.key], keys)))
        ]
        if sum(map(len, hits)) < len(keys):
            return None
        rows = pa.concat_batches(hits)
        return rows.take(pc.index_in(keys, rows[self.key]))
