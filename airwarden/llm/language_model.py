"""Document scoring with a causal self-attention model trained on the corpus itself.

The softmax is class-factored: a subword's probability is the network's P(class | context) times
P(subword | class), estimated from the training texts. Classes are alphabetical ranges of roughly
equal frequency, which separates word-initial from word-internal subwords and one language from
another, and keeps the softmax small.

Training runs for one epoch over all training tokens. Documents are hash-partitioned into shards of
bounded size. All shards in a round start from the same weights, and Spark averages the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod, xxhash64

from airwarden.llm.attention import WINDOWS_PER_PANEL, Network, NetworkConfig
from airwarden.llm.corpus import select_texts
from airwarden.llm.ragged import Ragged, enumerate_repeats
from airwarden.llm.subwords import Subwords
from airwarden.llm.tasks import Columns, map_batches, map_groups, map_partitions
from airwarden.sources.storage import scratch_folder, snapshot, written_table

# Windows per batch, sized so that the network's working arrays fit in one core's cache.
_BATCH_WINDOWS = 10 * WINDOWS_PER_PANEL

# Additive smoothing of subword counts, so unseen subwords have a small non-zero probability.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings: shards of about `shard_tokens` tokens, in `waves` sequential rounds."""

    shard_tokens: int = 2_000_000
    waves: int = 3
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Network state, plus each subword's class and log probability within that class."""

    subwords: Subwords
    shape: NetworkConfig
    state: Broadcast
    classes: np.ndarray
    log_shares: np.ndarray


class WindowBatch(NamedTuple):
    """A batch of windows with their source `rows` and a `counted` loss mask over `targets`."""

    rows: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    subwords: Subwords,
    config: NetworkConfig = NetworkConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train on the documents matching `train_filter`, then compute a `score` for every document.

    The score is the log10 probability of the text's `n_subwords` tokens, including the end token.
    A null or empty text consists of only that token. Without training data, all subwords are about
    equally likely. Rows are deduplicated by id and null ids are dropped; duplicate texts are kept.
    """
    tokens = tokenize(select_texts(documents, train_filter.alias("learn")), subwords)
    with scratch_folder(documents.sparkSession, "subwords") as folder:
        # Skip compression: token ids are already smaller than the text and are read many times.
        tokens = written_table(tokens, folder, compression="none")
        model = train_model(tokens.filter("learn"), subwords, config, schedule)
        return snapshot(score_tokens(tokens, model))


def tokenize(texts: DataFrame, subwords: Subwords) -> DataFrame:
    """Replace the `text` column with `n_subwords` and the binary-encoded token `ids`."""
    passthrough = {name: dtype for name, dtype in texts.dtypes if name != "text"}

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = subwords.encode(batch["text"])
        return {
            "n_subwords": ids.lengths,
            "ids": ids.to_bytes(),
            **{n: batch[n] for n in passthrough},
        }

    fields = [f"{name} {dtype}" for name, dtype in passthrough.items()]
    return map_batches(
        texts, encode_batch, ", ".join([*fields, "n_subwords bigint, ids binary"])
    )


def iter_window_batches(
    tokens: Ragged, config: NetworkConfig, end_id: int, overlapping: bool
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows such that every token is counted in exactly one window.

    Rows are left-padded with `end_id` to give their first token a context. The targets are the last
    `stride` tokens of a window. Positions past the end of a row are masked out, and causal
    attention prevents the row's tokens from attending to them.
    """
    window, overlap = config.window, config.overlap
    stride = window - overlap if overlapping else window
    ends = tokens.lengths + overlap
    positions = np.arange(window - stride, window)
    rows, window_indices = enumerate_repeats(-(-(ends - window + stride) // stride))
    padded = np.insert(tokens.values, np.repeat(tokens.bounds[:-1], overlap), end_id)
    spans = sliding_window_view(
        np.pad(padded, (1, window), constant_values=end_id), window + 1
    )
    # Interleave windows across batches to mix documents, which stabilises training.
    n_batches = -(-len(rows) // _BATCH_WINDOWS)
    order = np.argsort(np.arange(len(rows)) % max(n_batches, 1), kind="stable")
    rows = rows[order]
    starts = window_indices[order] * stride
    ids = spans[tokens.bounds[rows] + rows * overlap + starts]
    loss_mask = (positions >= (overlap - starts)[:, None]) & (
        positions < (ends[rows] - starts)[:, None]
    )
    for batch_start in range(0, len(rows), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        yield WindowBatch(
            rows[batch], ids[batch, :-1], ids[batch, -stride:], loss_mask[batch]
        )


def train_model(
    tokens: DataFrame,
    subwords: Subwords,
    config: NetworkConfig = NetworkConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Train on all rows of `tokenize` output. The model does not depend on input partitioning."""
    sc = tokens.sparkSession.sparkContext
    counts = _count_subwords(tokens, subwords)
    probs = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
    classes = _assign_alphabetical_classes(
        probs, subwords.by_spelling(), config.n_classes
    )
    class_probs = np.maximum(np.bincount(classes, probs, config.n_classes), probs.min())
    in_class_log_probs = np.log(probs / class_probs[classes]).astype(np.float32)

    def build_model(state: np.ndarray) -> LanguageModel:
        return LanguageModel(
            subwords, config, sc.broadcast(state), classes, in_class_log_probs
        )

    state = Network.untrained(config, subwords.size, class_probs, schedule.seed).state
    n_shards = -(-int(counts.sum()) // schedule.shard_tokens)
    shard = pmod(xxhash64("doc_id", lit(schedule.seed)), lit(n_shards))
    for round_index in range(min(schedule.waves, n_shards)):
        sharded = tokens.select("doc_id", "ids", shard.alias("shard"))
        round_shards = sharded.filter(col("shard") % schedule.waves == round_index)
        rows, averages = _train_round(
            round_shards, build_model(state), schedule.learning_rate
        )
        state = state.copy()
        state[:, rows] = averages
    return build_model(state)


def _count_subwords(tokens: DataFrame, subwords: Subwords) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(subwords.size, np.int64)
        for batch in batches:
            ids = Ragged.from_bytes(batch["ids"], subwords.dtype)
            counts += np.bincount(ids.values, minlength=subwords.size)
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "id int, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(subwords.size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _assign_alphabetical_classes(
    probs: np.ndarray, sorted_ids: np.ndarray, n_classes: int
) -> np.ndarray:
    """Split the sorted vocabulary into ranges, each with an equal share of the remaining mass."""
    cdf = np.append(0, np.cumsum(probs[sorted_ids]))
    classes, start = np.zeros(len(probs), np.int32), 0
    for class_id in range(1, n_classes):
        target = cdf[start] + (cdf[-1] - cdf[start]) / (n_classes - class_id + 1)
        start = min(max(np.searchsorted(cdf, target) - 1, start + 1), len(probs))
        classes[sorted_ids[start:]] = class_id
    return classes


def _train_round(
    shards: DataFrame, model: LanguageModel, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Train each shard; return the changed state rows, averaged over the shards changing them."""
    width = model.shape.width

    def train_shard(shard: pa.Table) -> Columns:
        network = Network(model.shape, model.state.value.copy())
        ids = shard.sort_by("doc_id")["ids"].combine_chunks()
        tokens = Ragged.from_bytes(ids, model.subwords.dtype)
        for batch in iter_window_batches(
            tokens, model.shape, model.subwords.end_id, overlapping=False
        ):
            network.learn(
                batch.inputs,
                model.classes.take(batch.targets),
                batch.counted,
                learning_rate,
            )
        rows = np.flatnonzero((network.state != model.state.value).any(axis=(0, 2)))
        return {"row": rows, "state": list(np.hstack(network.state[:, rows]))}

    updates = map_groups(shards, "shard", train_shard, "row int, state array<float>")
    means = array(*[avg(col("state")[i]) for i in range(2 * width)])
    merged = updates.groupBy("row").agg(means.alias("state")).toArrow()
    averages = (
        merged["state"].combine_chunks().flatten().to_numpy().reshape(-1, 2, width)
    )
    return merged["row"].to_numpy(), averages.swapaxes(0, 1)


def score_tokens(tokens: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_subwords` and `score` for `tokenize` output, without a shuffle.

    Each token is scored once, with a context longer than the window overlap where available.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        network = Network(model.shape, model.state.value)
        ids = Ragged.from_bytes(batch["ids"], model.subwords.dtype)
        scores = np.zeros(len(batch))
        for windows in iter_window_batches(
            ids, model.shape, model.subwords.end_id, overlapping=True
        ):
            log_probs = network.log_probabilities(
                windows.inputs, model.classes.take(windows.targets)
            )
            log_probs += model.log_shares.take(windows.targets)
            np.add.at(scores, windows.rows, (log_probs * windows.counted).sum(axis=1))
        return {
            "doc_id": batch["doc_id"],
            "n_subwords": ids.lengths,
            "score": scores / np.log(10),
        }

    schema = "doc_id bigint, n_subwords bigint, score double"
    return map_batches(tokens.select("doc_id", "ids"), score_batch, schema)
