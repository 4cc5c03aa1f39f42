"""Read and write shards of token ids in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot (its position in training order), and each range of slots is stored as one file of
raw little-endian ids. A trainer reads the files sequentially and can resume at any slot with a
single seek.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airwarden.llm.corpus import select_texts, with_shuffled_offset
from airwarden.llm.feistel import Permutation
from airwarden.llm.files import (
    to_absolute_path,
    atomic_writer,
    create_output_folder,
    open_reader,
)
from airwarden.llm.ragged import Ragged, enumerate_repeats
from airwarden.llm.side_table import HOME_PARTITION, SideTable, get_home_partitions
from airwarden.llm.subwords import Subwords
from airwarden.llm.tasks import (
    BATCH_BYTES,
    Columns,
    as_columns,
    map_batches,
    map_partitions,
)
from airwarden.sources import storage

MANIFEST = "manifest.json"

_INDEX_COLUMNS = ("slot", "sequence_id", "offset", "doc_id", "start", "length")
_INDEX_SCHEMA = ", ".join(f"{name} bigint" for name in _INDEX_COLUMNS)


@dataclass(frozen=True)
class Layout:
    """Metadata needed to locate a slot, stored alongside the shards as `MANIFEST`."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Layout":
        """Read the layout from the manifest of a completed shard folder."""
        return cls(
            **json.loads(
                storage.read_text(spark, f"{to_absolute_path(folder)}/{MANIFEST}")
            )
        )

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partial."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_path(folder: str, shard: int) -> str:
    """Return the file path for a shard number."""
    return f"{folder}/shard-{shard:06d}.bin"


def write_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: Subwords,
    sequence_length: int = 1024,
    shard_sequences: int = 8192,
    key: str = "epoch-0",
) -> Layout:
    """Write the shards, a document index and finally the manifest to an empty folder.

    Each document is terminated by the end token, which also pads the final partial sequence.
    Changing `key` reorders the same sequences, and shard contents do not depend on the input
    partitioning. Shard writes are atomic and idempotent.

    Texts are tokenized twice, once to count and once to write, and are never shuffled. The only
    intermediate copy of the token ids is therefore a single shuffle. Null or empty text produces
    only the end token. Rows are deduplicated by document id, and rows with a null id are dropped.
    """
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("sequence_length and shard_sequences must be positive")
    spark = documents.sparkSession
    texts = select_texts(documents)
    folder = create_output_folder(spark, folder)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        lengths = tokenizer.encode(batch["text"]).lengths
        return {
            "doc_id": batch["doc_id"],
            "n": lengths,
            HOME_PARTITION: get_home_partitions(batch),
        }

    counts = storage.snapshot(
        map_batches(
            texts, count_tokens, f"doc_id bigint, n bigint, {HOME_PARTITION} int"
        )
    )
    n_tokens = counts.agg(F.sum("n")).first()[0] or 0
    layout = Layout(
        n_tokens,
        sequence_length,
        shard_sequences,
        tokenizer.dtype.str,
        tokenizer.end_id,
        key,
    )
    offsets_df = with_shuffled_offset(counts, [], ["doc_id"], col("n")).drop("n")
    with storage.scratch_folder(spark, "starts") as scratch:
        offset_table = SideTable.write(offsets_df, "doc_id", f"{scratch}/table")
        fragments = _split_at_sequence_boundaries(
            texts, offset_table, tokenizer, layout
        )
        # Partition by shard id: range partitioning would sample the data and tokenize a third time.
        partitioned = fragments.repartitionById(max(layout.n_shards, 1), col("shard"))
        ordered = partitioned.sortWithinPartitions("slot", "offset")
        index = map_partitions(
            ordered, lambda batches: _write(batches, folder, layout), _INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
    storage.write_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(asdict(layout), indent=2)
    )
    return layout


def _split_at_sequence_boundaries(
    texts: DataFrame, offsets: SideTable, tokenizer: Subwords, layout: Layout
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, using `begins` from `offsets`."""
    seq_len = layout.sequence_length
    permutation = Permutation(layout.n_sequences, layout.key)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer.encode(batch["text"])
        doc_starts = batch["begins"].to_numpy()
        first_seq = doc_starts // seq_len
        last_seq = (doc_starts + tokens.lengths - 1) // seq_len
        rows, fragment_indices = enumerate_repeats(last_seq - first_seq + 1)
        sequence_ids = first_seq[rows] + fragment_indices
        relative_starts = sequence_ids * seq_len - doc_starts[rows]
        ids = tokens.cut_at(tokens.bounds[rows] + np.maximum(relative_starts, 0))
        slots = permutation(sequence_ids)
        return {
            "slot": slots,
            "sequence_id": sequence_ids,
            "offset": np.maximum(-relative_starts, 0),
            "doc_id": batch["doc_id"].take(rows),
            "start": np.maximum(relative_starts, 0),
            "length": ids.lengths,
            "shard": slots // layout.shard_sequences,
            "ids": ids.to_bytes(),
        }

    schema = f"{_INDEX_SCHEMA}, shard int, ids binary"
    return map_partitions(
        texts, lambda batches: map(split_batch, offsets.attach(batches)), schema
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, layout: Layout
) -> Iterator[Columns]:
    """Stream fragments sorted by slot into shard files and yield their index entries."""
    padding = np.full(
        -layout.n_tokens % layout.sequence_length, layout.end_id, layout.dtype
    )
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(fragments, itemgetter("shard")):
        entries = []
        with atomic_writer(shard_path(folder, shard)) as file:
            for fragment in shard_fragments:
                file.write(fragment["ids"])
                token_offset = (
                    fragment["sequence_id"] * layout.sequence_length
                    + fragment["offset"]
                )
                if token_offset + fragment["length"] == layout.n_tokens:
                    file.write(padding.tobytes())
                entries.append(itemgetter(*_INDEX_COLUMNS)(fragment))
        yield as_columns(_INDEX_COLUMNS, entries)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document fragment to its `slot`, `sequence_id` and `offset`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{to_absolute_path(folder)}/index")


def read_sequences(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read each sequence's `slot` and binary `ids` in training order, starting at `from_slot`."""
    folder, layout = to_absolute_path(folder), Layout.read(spark, folder)
    chunk_bytes = max(BATCH_BYTES // layout.stride, 1) * layout.stride

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = max(from_slot, shard * layout.shard_sequences)
            with open_reader(shard_path(folder, shard)) as file:
                file.seek(slot % layout.shard_sequences * layout.stride)
                while chunk := file.read(chunk_bytes):
                    bounds = np.arange(0, len(chunk) + 1, layout.stride)
                    ids = Ragged(np.frombuffer(chunk, np.uint8), bounds).to_bytes()
                    yield {"slot": slot + np.arange(len(ids)), "ids": ids}
                    slot += len(ids)
            if slot != min((shard + 1) * layout.shard_sequences, layout.n_sequences):
                raise ValueError(
                    f"{shard_path(folder, shard)} is not of the manifest's size"
                )

    has_remaining = from_slot < layout.n_sequences
    start = from_slot // layout.shard_sequences if has_remaining else layout.n_shards
    shards = spark.range(
        start, layout.n_shards, numPartitions=max(layout.n_shards - start, 1)
    )
    return map_partitions(shards, read_shards, "slot bigint, ids binary")
