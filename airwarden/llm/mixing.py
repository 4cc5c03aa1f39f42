"""Interleaving sources so that every prefix of the mix matches the target weights.

Each source's text is split into fixed-size blocks, and the mix has one slot per block. Under
proportionate-fair scheduling (Baruah et al., "Proportionate progress", 1996), block k of a source
of weight w is released at slot floor(k / w) and due before ceil((k + 1) / w). Scheduling released
blocks earliest deadline first keeps every source less than one block from its target share.

The schedule is computed by slot range, then joined to the blocks to assign their slots.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    sqrt,
)

from airwarden.llm.corpus import select_texts, with_shuffled_offset
from airwarden.llm.fair_order import Tiers, schedule_fair_slots
from airwarden.llm.tasks import create_small_dataframe
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

_OTHERS_LANE = -1


@dataclass(frozen=True)
class SourceWeights:
    """Relative weights of the `named` sources (None is allowed) and of all `others` combined."""

    named: Mapping[str | None, float]
    others: float = 0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.named.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")


def mix_sources(
    documents: DataFrame,
    targets: SourceWeights | None = None,
    block_chars: int = 4096,
    max_epochs: int = 1,
    resolution: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Schedule the documents' text, returning one row per document segment within a block.

    Each row has `doc_id`, `source`, the segment's `start` and `length` in the text, its `offset` in
    its source's `block`, and that block's `epoch`, `weight`, `release`, `deadline` and `slot`.
    Slots are contiguous from 0. Each source's documents are shuffled with `seed`, and each is
    followed by one separator position, so null and empty texts are included too. A source's last
    block may be partial.

    The mix ends when any source would exceed `max_epochs`; the remaining text of other sources is
    excluded. Weights in `targets` are exact unless `resolution` is set, which rounds them down to
    multiples of 1 / `resolution`; a weight that rounds to zero raises an error. Weights of absent
    sources are redistributed. Without `targets`, each source is weighted by its block count and
    included in full, except that a source above the mean size is damped to the geometric mean of
    its size and that mean. In this mode every source, however small, counts towards the mean and
    has its own blocks, release times and deadlines.

    A null source is treated like any other source. Rows are deduplicated by id, and rows with a
    null id are dropped.
    """
    if min(block_chars, max_epochs) < 1 or (resolution is not None and resolution < 1):
        raise ValueError("block_chars, max_epochs and resolution must be positive")
    texts = select_texts(documents, col("source").cast("string"))
    doc_sizes = snapshot(
        texts.select("doc_id", "source", (length("text") + 1).alias("size"))
    )
    if targets is None:
        # The prefix gives a null source a non-null join key that cannot collide with any name.
        doc_lanes = doc_sizes.withColumn("lane", concat_ws("=", lit(""), "source"))
        lanes, tiers = _build_damped_lanes(doc_lanes, block_chars, seed)
    else:
        doc_lanes = _with_lane(doc_sizes, targets)
        lanes, tiers = _build_weighted_lanes(
            doc_lanes, targets, block_chars, resolution
        )

    doc_offsets = with_shuffled_offset(
        doc_lanes, ["lane"], ["doc_id"], col("size"), seed
    )
    return _with_slots(
        _split_at_block_boundaries(doc_offsets, block_chars), lanes, tiers, max_epochs
    ).select(
        *("doc_id", "source", "start", "length", "offset", "block"),
        *("epoch", "weight", "release", "deadline", "slot"),
    )


def quantize_weights(
    weights: Mapping[int, float], resolution: int | None
) -> dict[int, int]:
    """Convert `weights` to proportional positive integers that sum to at most `resolution`.

    Proportions are exact if they fit or no `resolution` is given, and rounded down otherwise.
    """
    exact_weights = {
        lane: Fraction(str(weight)) for lane, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    scale = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    scale = min(scale, resolution or scale)
    shares = {lane: weight * scale // total for lane, weight in exact_weights.items()}
    if not all(shares.values()):
        min_resolution = math.ceil(total / min(exact_weights.values()))
        raise ValueError(
            f"the smallest weight needs a resolution of at least {min_resolution}"
        )
    return shares


def schedule_fair_cycle(shares: Mapping[int, int]) -> dict[int, list[int]]:
    """Return each lane's slots in one cycle, by earliest deadline with ties to the lowest lane."""
    tiers = Tiers(shares, dict.fromkeys(shares, 1))
    slots = {lane: [] for lane in shares}
    for lane, *_, slot in tiers.turns(0, tiers.period, dict.fromkeys(shares, 0)):
        slots[lane].append(slot)
    return slots


def _truncating_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _count_blocks(size: Column, block_chars: int) -> Column:
    return _truncating_div(size + block_chars - 1, block_chars)


def _build_damped_lanes(
    doc_lanes: DataFrame, block_chars: int, seed: int
) -> tuple[DataFrame, Tiers]:
    """Compute `n_blocks`, `tier` and `member` per `lane`, using its damped share as the tier.

    Only the histogram of shares is collected: n blocks yield fewer than sqrt(2n) distinct shares.
    """
    size = col("size")
    sources = snapshot(doc_lanes.groupBy("lane").agg(F.sum(size).alias("size")))
    mean_size = sources.agg(avg(size)).first()[0] or 0.0
    n_blocks = _count_blocks(size, block_chars)
    share = least(n_blocks, ceil(sqrt(size * mean_size) / block_chars))
    lane_tiers = sources.select("lane", n_blocks.alias("n_blocks"), share.alias("tier"))
    tier_sizes = dict(lane_tiers.groupBy("tier").count().collect())
    ranked = with_shuffled_offset(lane_tiers, ["tier"], ["lane"], lit(1), seed)
    lanes = snapshot(ranked.withColumnRenamed("begins", "member"))
    return lanes, Tiers({tier: tier for tier in tier_sizes}, tier_sizes)


def _with_lane(doc_sizes: DataFrame, targets: SourceWeights) -> DataFrame:
    """Add a `lane` id for each named source; all other sources share one lane."""
    lanes = create_small_dataframe(
        doc_sizes.sparkSession, enumerate(targets.named), "lane int, name string"
    )
    joined = doc_sizes.join(
        broadcast(lanes), col("source").eqNullSafe(col("name")), "left"
    )
    return joined.drop("name").fillna({"lane": _OTHERS_LANE})


def _build_weighted_lanes(
    doc_lanes: DataFrame,
    targets: SourceWeights,
    block_chars: int,
    resolution: int | None,
) -> tuple[DataFrame, Tiers]:
    """Compute `n_blocks`, `tier` and `member` for each non-empty `lane` with a non-zero weight."""
    n_blocks = dict(
        doc_lanes.groupBy("lane")
        .agg(_count_blocks(F.sum("size"), block_chars))
        .collect()
    )
    weights = dict(enumerate(targets.named.values())) | {_OTHERS_LANE: targets.others}
    shares = quantize_weights(
        {lane: weights[lane] for lane in sorted(n_blocks)}, resolution
    )
    lanes = create_small_dataframe(
        doc_lanes.sparkSession,
        [(lane, n_blocks[lane], lane, 0) for lane in shares],
        "lane int, n_blocks bigint, tier bigint, member bigint",
    )
    return lanes, Tiers(shares, dict.fromkeys(shares, 1))


def _split_at_block_boundaries(doc_offsets: DataFrame, block_chars: int) -> DataFrame:
    """Split each document into segments at its lane's block boundaries."""
    doc_start = col("begins")
    doc_end = col("begins") + col("size")
    blocks = sequence(
        _truncating_div(doc_start, block_chars),
        _truncating_div(doc_end - 1, block_chars),
    )
    block_start = col("block") * block_chars
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_chars)
    return doc_offsets.withColumn("block", explode(blocks)).withColumns(
        {
            "start": start - doc_start,
            "length": end - start,
            "offset": start - block_start,
        }
    )


def _with_slots(
    segments: DataFrame, lanes: DataFrame, tiers: Tiers, max_epochs: int
) -> DataFrame:
    """Repeat the blocks for each epoch, assign slots and drop those past the end of the mix."""
    spark = segments.sparkSession
    join_keys = ["tier", "member", "block"]
    n_blocks = col("n_blocks")
    lane_limits = lanes.select("tier", "member", (n_blocks * max_epochs).alias("block"))
    tier_limits = lane_limits.groupBy("tier").agg(F.min("block")).collect()
    n_slots = min(
        (tiers.deadline(tier, block) for tier, block in tier_limits), default=0
    )
    slots = snapshot(schedule_fair_slots(spark, tiers, n_slots))
    period = tiers.period
    end_slot = (
        lookup_join(slots, lane_limits, join_keys, "left_semi")
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    weights = create_small_dataframe(
        spark,
        [
            (tier, share / period, end_slot * share // period)
            for tier, share in tiers.shares.items()
        ],
        "tier bigint, weight double, last_block bigint",
    )
    last_epoch = _truncating_div(col("last_block"), n_blocks).cast("int")
    return (
        lookup_join(segments, lanes, ["lane"])
        .join(broadcast(weights), "tier")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block", col("epoch") * n_blocks + col("block"))
        # Sort-merge join: slots grow with the corpus, and block size bounds the segments per key.
        .join(slots.hint("merge"), join_keys)
        .filter(col("slot") < end_slot)
    )
