"""A text quality classifier: logistic regression on hashed word n-grams.

Trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Features include n-grams of both words and word shapes, so all-caps text, symbol noise and repeated
words are detected even for words not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from airwarden.llm.corpus import select_texts
from airwarden.llm.ragged import Ragged
from airwarden.llm.tasks import Columns, iter_bounded_slices, map_groups, ship_package
from airwarden.llm.words import TokenizedWords, split_words
from airwarden.sources.storage import snapshot

# Minimum score for a text to be accepted.
DEFAULT_THRESHOLD = 0.7

# Limit the batch size because n-grams take about 30 times the memory of the input text.
_TEXT_BATCH_BYTES = 2**20

# The odd number nearest to 2^64 divided by the golden ratio; multiplying by it mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word shape lookup table: letters and digits map to their character class, symbols to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_REPEATED_WORD_SHAPE = 2**24


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of up to `order` words, hashed into 2^`bits` features, plus a bias feature."""

    order: int = 2
    bits: int = 18

    @property
    def bias(self) -> int:
        """The index of the bias feature, which is present in every text."""
        return 2**self.bits

    def occurrences(
        self, words: TokenizedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and feature indices of all occurrences, for each n-gram type."""
        for tokens in (_hash_words(words), _encode_word_shapes(words)):
            hashes = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.order):
                hashes = (hashes[:-1] + tokens[offset:]) * _HASH_MULTIPLIER
                rows = words.rows[offset:]
                same_row = rows == words.rows[: len(rows)]
                yield rows[same_row], (
                    hashes[same_row] >> np.uint64(64 - self.bits)
                ).view(np.int64)

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse vector: feature indices and counts normalised by word count."""
        words = split_words(texts)
        keys = [
            (rows << self.bits) | indices for rows, indices in self.occurrences(words)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        freqs = counts / np.bincount(words.rows)[keys >> self.bits]
        offsets = np.searchsorted(keys, np.arange(1, len(texts)) << self.bits)
        for indices, values in zip(
            np.split(keys % self.bias, offsets), np.split(freqs, offsets)
        ):
            yield np.append(indices, self.bias), np.append(values, 1.0)

    def dot(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's sparse vector with `weights`."""
        words = split_words(texts)
        total = sum(
            np.bincount(rows, weights[indices], len(texts))
            for rows, indices in self.occurrences(words)
        )
        n_words = np.bincount(words.rows, minlength=len(texts))
        return total / np.maximum(n_words, 1) + weights[self.bias]


def _hash_words(words: TokenizedWords) -> np.ndarray:
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.codes]


def _encode_word_shapes(words: TokenizedWords) -> np.ndarray:
    """Encode each word by the character classes of its first byte and last two bytes.

    A word that repeats the previous word in the same row gets `_REPEATED_WORD_SHAPE` instead.
    """
    vocab_bytes = Ragged.from_bytes(words.vocabulary)
    padded_bytes = np.append(vocab_bytes.values, np.uint8(0))
    starts = vocab_bytes.bounds[:-1]
    shapes = _BYTE_CLASSES[padded_bytes[starts]]
    for offset in (2, 1):
        suffix_positions = np.maximum(vocab_bytes.bounds[1:] - offset, starts)
        shapes = shapes * 256 + _BYTE_CLASSES[padded_bytes[suffix_positions]]
    shapes = shapes[words.codes]
    shapes[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    ] = _REPEATED_WORD_SHAPE
    return shapes


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal learner. Its two state rows sum the adjusted and the squared gradients."""

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the optimal regularised weights for the gradients accumulated in `state`."""
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with one training example."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        squared_sums = active_state[1] + gradient**2
        sigma = (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.alpha
        state[0, indices] = active_state[0] + gradient - sigma * weights
        state[1, indices] = squared_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and sharding settings for training.

    At most `max_examples` labelled documents are sampled by the hash of their ids and split into
    shards of about `shard_examples`. In each of `merges` rounds, every shard trains for `passes`
    epochs, and the shard states are then averaged.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_500
    merges: int = 2
    passes: int = 3


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the number of training examples used."""

    features: HashedNgramFeatures
    weights: Broadcast
    n_examples: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null or empty texts are scored by the bias alone."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = iter_bounded_slices(texts.fill_null(""), _TEXT_BATCH_BYTES)
            margins = [
                self.features.dot(batch, self.weights.value) for batch in batches
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return quality_score(text)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    learner: Ftrl = Ftrl(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a text-only classifier on the binary `quality` in `labels`, joined on `doc_id`.

    Null labels and labels for unknown documents are ignored; conflicting labels resolve to 0.
    With no training examples, every score is 0.5. The model does not depend on how the input is
    partitioned.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = select_texts(documents)
    sampled = snapshot(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(training.max_examples)
    )
    n_examples = sampled.count()
    state = np.zeros((2, features.bias + 1))
    if n_examples:
        shard = pmod("draw", lit(-(-n_examples // training.shard_examples)))
        examples = snapshot(
            texts.join(broadcast(sampled), "doc_id").withColumn("shard", shard)
        )
        for _ in range(training.merges):
            state = _train_in_shards(
                examples, state, features, learner, training.passes
            )
    return QualityModel(
        features, spark.sparkContext.broadcast(learner.weights(state)), n_examples
    )


def _train_in_shards(
    examples: DataFrame,
    state: np.ndarray,
    features: HashedNgramFeatures,
    learner: Ftrl,
    epochs: int,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("draw")
        local = broadcast_state.value.copy()
        batches = iter_bounded_slices(shard["text"].combine_chunks(), _TEXT_BATCH_BYTES)
        vectors = [vector for batch in batches for vector in features.vectors(batch)]
        for _ in range(epochs):
            for vector, label in zip(vectors, shard["label"].to_pylist()):
                learner.learn(local, *vector, label)
        return {
            "feature": np.arange(local.shape[1]),
            "sum": local[0],
            "squares": local[1],
        }

    states = map_groups(
        examples, "shard", train_shard, "feature int, sum float, squares float"
    )
    means = [avg(name).alias(name) for name in ("sum", "squares")]
    merged = states.groupBy("feature").agg(*means).toArrow().sort_by("feature")
    return np.stack([merged["sum"].to_numpy(), merged["squares"].to_numpy()])


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are scored without truncation, and null or empty texts get the bias-only score. Rows are
    deduplicated by id, and rows with a null id are dropped.
    """
    scored = select_texts(documents).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
