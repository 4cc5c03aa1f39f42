"""Exact earliest-deadline-first (EDF) scheduling of weighted lanes, parallelised by slot range.

At any slot boundary, only each lane's last released block can still be pending. The backlog (the
number of blocks pending after a slot) depends only on the release times. Of the blocks released by
a given slot, the number pending at the boundary is at most the minimum backlog since that slot.
Within those bounds, the pending blocks are those with the latest deadlines. Each range can
therefore be scheduled without computing the schedule of earlier ranges.

Lanes with equal shares have the same release times and deadlines, and are served round-robin as
members of one tier.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airwarden.llm.tasks import Columns, as_columns, map_groups, map_partitions

# Number of slots a task schedules at a time. Does not affect the resulting schedule.
RANGE_SLOTS = 2**15

_BACKLOG_COLUMNS = ("start", "tier", "block", "backlog")
_SLOT_COLUMNS = ("tier", "member", "block", "release", "deadline", "slot")


@dataclass(frozen=True)
class Tiers:
    """Lanes grouped into tiers: each tier has `sizes[tier]` lanes of weight `shares[tier]`."""

    shares: Mapping[int, int]
    sizes: Mapping[int, int]

    @cached_property
    def period(self) -> int:
        """The number of slots after which the schedule repeats: the sum of all lane shares."""
        return sum(share * self.sizes[tier] for tier, share in self.shares.items())

    def release(self, tier: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.period // self.shares[tier]

    def deadline(self, tier: int, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-(block + 1) * self.period // self.shares[tier])

    def last_blocks(self, slot: int) -> dict[int, int]:
        """Return each tier's last block released before `slot`."""
        return {
            tier: (slot * share - 1) // self.period
            for tier, share in self.shares.items()
        }

    def least_backlogs(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Yield (tier, last block before `stop`, minimum backlog in range since its release)."""
        last_at_start = self.last_blocks(start)
        last_at_stop = self.last_blocks(stop)
        deltas = np.full(stop - start, -1)
        deltas[0] += (
            sum((block + 1) * self.sizes[tier] for tier, block in last_at_start.items())
            - start
        )
        for tier in self.shares:
            for block in range(last_at_start[tier] + 1, last_at_stop[tier] + 1):
                deltas[self.release(tier, block) - start] += self.sizes[tier]
        suffix_min = np.minimum.accumulate(deltas.cumsum()[::-1])[::-1]
        for tier, block in last_at_stop.items():
            yield tier, block, int(
                suffix_min[max(self.release(tier, block) - start, 0)]
            )

    def served_before(self, slot: int, backlogs: Mapping[int, int]) -> dict[int, int]:
        """Count each tier's slots before `slot` from the minimum backlog since its last release."""
        last_blocks = self.last_blocks(slot)
        deadline_heap = []
        n_pending = 0
        pending = dict(self.sizes)
        for tier in sorted(
            last_blocks, key=lambda tier: self.release(tier, last_blocks[tier])
        ):
            heapq.heappush(
                deadline_heap, (self.deadline(tier, last_blocks[tier]), tier)
            )
            n_pending += pending[tier]
            while n_pending > backlogs[tier]:
                _, earliest_tier = deadline_heap[0]
                n_served = min(pending[earliest_tier], n_pending - backlogs[tier])
                pending[earliest_tier] -= n_served
                n_pending -= n_served
                if not pending[earliest_tier]:
                    heapq.heappop(deadline_heap)
        return {
            tier: (last_blocks[tier] + 1) * self.sizes[tier] - pending[tier]
            for tier in last_blocks
        }

    def turns(
        self, start: int, stop: int, served: Mapping[int, int]
    ) -> Iterator[tuple[int, ...]]:
        """Schedule a slot range by earliest deadline, breaking ties by lowest tier and member."""
        served, ready = dict(served), []
        upcoming = sorted(
            (self.release(t, n // self.sizes[t]), t) for t, n in served.items()
        )
        for slot in range(start, stop):
            while upcoming and upcoming[0][0] <= slot:
                release, tier = heapq.heappop(upcoming)
                deadline = self.deadline(tier, served[tier] // self.sizes[tier])
                heapq.heappush(ready, (deadline, tier, release))
            deadline, tier, release = heapq.heappop(ready)
            block, member = divmod(served[tier], self.sizes[tier])
            yield tier, member, block, release, deadline, slot
            served[tier] += 1
            heapq.heappush(
                upcoming, (self.release(tier, served[tier] // self.sizes[tier]), tier)
            )


def schedule_fair_slots(
    spark: SparkSession, tiers: Tiers, n_slots: int, range_slots: int = RANGE_SLOTS
) -> DataFrame:
    """Return `tier`, `member`, `block`, `release` and `deadline` per `slot` below `n_slots`."""

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                backlogs = tiers.least_backlogs(start - range_slots, start)
                yield as_columns(
                    _BACKLOG_COLUMNS, ((start, *backlog) for backlog in backlogs)
                )

    def schedule_range(boundary: pa.Table) -> Columns:
        start = boundary["start"][0].as_py()
        backlogs = dict(
            zip(boundary["tier"].to_pylist(), boundary["backlog"].to_pylist())
        )
        stop = min(start + range_slots, n_slots)
        return as_columns(
            _SLOT_COLUMNS,
            tiers.turns(start, stop, tiers.served_before(start, backlogs)),
        )

    n_ranges = max(-(-n_slots // range_slots), 1)
    n_partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), n_ranges)
    since_release = Window.partitionBy("tier", "block").orderBy("start")
    boundaries = (
        map_partitions(
            spark.range(0, n_slots, range_slots, n_partitions),
            compute_backlogs,
            _build_bigint_schema(_BACKLOG_COLUMNS),
        ).withColumn("backlog", F.min("backlog").over(since_release))
        # These few rows are expensive to process, so prevent size-based partition coalescing.
        .repartition(n_partitions, "start")
    )
    return map_groups(
        boundaries, "start", schedule_range, _build_bigint_schema(_SLOT_COLUMNS)
    )


def _build_bigint_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
