"""Packing documents into training sequences of bounded length, with little padding and few splits.

Spark tokenizes the documents, splits them into pieces and counts the pieces by length. Bin packing
needs only this histogram, which has at most `capacity` entries. Spark then ranks the pieces of each
length and joins them to their placements in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
)

from airwarden.llm.corpus import select_texts, with_shuffled_offset
from airwarden.llm.packing_plan import BinRun, plan_bins
from airwarden.llm.ragged import Ragged, enumerate_repeats
from airwarden.llm.subwords import Subwords
from airwarden.llm.tasks import Columns, map_batches, create_small_dataframe
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import create_run_folder, snapshot, written_table

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, "
    "first_sequence bigint, times bigint, first_offset bigint"
)


def pack_documents(
    documents: DataFrame,
    subwords: Subwords,
    capacity: int = 1024,
    n_groups: int = 512,
    small_fraction: float = 0.2,
) -> DataFrame:
    """Return one row per piece: the `split_into_pieces` columns plus `sequence_id` and `offset`.

    A sequence holds at most `capacity` contiguous tokens. Pieces longer than `small_fraction` of
    the capacity are bucketed into `n_groups` sizes; more groups pack tighter but take longer to
    plan. Equal-length pieces are assigned by the hash of their ids, so the result does not depend
    on partitioning.

    A null or empty text yields one piece containing only the end token. Rows are deduplicated by
    id, and rows with a null id are dropped.
    """
    if capacity < 1 or n_groups < 1:
        raise ValueError("capacity and n_groups must be positive")
    folder = create_run_folder(documents.sparkSession, "pieces")
    pieces = written_table(split_into_pieces(documents, subwords, capacity), folder)
    lengths = pieces.select(*_PIECE_KEY, "length")
    placements = snapshot(
        place_pieces(lengths, capacity, n_groups, int(small_fraction * capacity))
    )
    return pieces.join(placements, _PIECE_KEY)


def split_into_pieces(
    documents: DataFrame, subwords: Subwords, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length`, `ids` (little-endian uint32) and their checksum
    `ids_crc32`. Only documents over `capacity` are split, and every piece after the first is full.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        tokens = subwords.encode(batch["text"])
        rows, piece = enumerate_repeats(-(-tokens.lengths // capacity))
        start = np.maximum(piece * capacity - (-tokens.lengths % capacity)[rows], 0)
        ids = Ragged(tokens.values.astype("<u4"), tokens.bounds).cut_at(
            tokens.bounds[rows] + start
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece,
            "start": start,
            "length": ids.lengths,
            "ids": ids.to_bytes(),
        }

    return map_batches(select_texts(documents), split_batch, _PIECE_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )


def place_pieces(
    pieces: DataFrame, capacity: int, n_groups: int, max_small_length: int
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `piece`) using only its `length`."""
    histogram = dict(sorted(pieces.groupBy("length").count().collect()))
    plan = plan_bins(histogram, capacity, n_groups, max_small_length)
    placements = create_small_dataframe(
        pieces.sparkSession, _iter_placements(plan), _PLACEMENT_SCHEMA
    )
    ranked = with_shuffled_offset(pieces, ["length"], _PIECE_KEY, lit(1))
    in_range = col("begins").between(col("first_rank"), col("last_rank"))
    rank_in_run = col("begins") - col("first_rank")
    n_per_sequence = col("times")
    return lookup_join(ranked, placements, ["length"], condition=in_range).select(
        *_PIECE_KEY,
        (
            col("first_sequence") + call_function("div", rank_in_run, n_per_sequence)
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_run % n_per_sequence * col("length")).alias(
            "offset"
        ),
    )


def _iter_placements(plan: Sequence[BinRun]) -> Iterator[tuple]:
    """Yield the range of piece ranks assigned to each length in each run of sequences."""
    assigned, first_sequence = Counter(), 0
    for run in plan:
        offset = 0
        for length, n_per_sequence in run.contents:
            first_rank = assigned[length]
            assigned[length] += run.count * n_per_sequence
            yield length, first_rank, assigned[
                length
            ] - 1, first_sequence, n_per_sequence, offset
            offset += length * n_per_sequence
        first_sequence += run.count


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `doc_ids`, `lengths` and `ids` per `sequence_id`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )
