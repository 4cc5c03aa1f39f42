"""Unigram baseline for language models: score text likelihood from word frequencies.

The full word counts stay in a DataFrame. A limited number of the most frequent words are broadcast,
covering most occurrences and every hot key. The remaining words are looked up with a join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from airwarden.llm.corpus import select_texts
from airwarden.llm.tasks import Columns, map_batches
from airwarden.llm.words import TokenizedWords, split_words
from airwarden.sources.storage import snapshot

_COMMON_WORD_BYTES = 32

# End-of-text sentinel in the counts. It cannot collide with a word, as words never contain spaces.
_END_TOKEN = " "


def score_unigram_baseline(
    documents: DataFrame,
    train_filter: Column,
    smoothing: float = 0.1,
    common_words: int = 500_000,
) -> DataFrame:
    """Score every text with a unigram model trained on the rows matching `train_filter`.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    `base_score` sums log10((c + smoothing) / (N + smoothing * (V + 1))) over the tokens, where c is
    the token's training count, N is the number of training tokens and V is the vocabulary size.
    The result also has `doc_id`, `n_tokens`, `n_known` (c > 0) and `train_tokens` (N).

    Null or empty text produces only the end token. Rows are deduplicated by document id, and rows
    with a null id are dropped. `common_words` caps the broadcast size without affecting the result.
    """
    texts = select_texts(documents, train_filter.alias("learn"))
    batch_counts = map_batches(
        texts.filter("learn").select("text"), _count, "word string, c bigint"
    )
    counts = snapshot(batch_counts.groupBy("word").agg(F.sum("c").alias("c")))
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("c"), lit(0)), count("*")
    ).first()
    common = documents.sparkSession.sparkContext.broadcast(
        _get_most_frequent_words(counts, common_words)
    )

    partial_scores = map_batches(
        texts.drop("learn"),
        lambda batch: _score_with_common_words(batch, common, smoothing),
        "doc_id bigint, n_tokens bigint, n_known bigint, logs double, rare array<string>",
    )
    partial_scores = snapshot(partial_scores)
    rare_words = partial_scores.select("doc_id", explode("rare").alias("word"))
    # Lead the join key with a hash: integers sort faster than strings with shared prefixes.
    rare_words, counts = (
        df.withColumn("hash", F.hash("word")) for df in (rare_words, counts)
    )
    # Partial scores treat rare words as out-of-vocabulary, so correct for those seen in training.
    corrections = rare_words.join(counts, ["hash", "word"]).select(
        "doc_id",
        lit(0).alias("n_tokens"),
        lit(1).alias("n_known"),
        log10(col("c") / smoothing + 1).alias("logs"),
    )
    log_normalizer = float(np.log10(total_tokens + smoothing * (vocab_size + 1)))
    return (
        partial_scores.drop("rare")
        .unionByName(corrections)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(total_tokens).cast("bigint").alias("train_tokens"),
            (F.sum("logs") - F.sum("n_tokens") * log_normalizer).alias("base_score"),
        )
    )


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedWords:
    words = split_words(pc.ascii_lower(batch["text"]))
    return TokenizedWords(
        pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
        np.append(words.codes, np.full(len(batch), len(words.vocabulary))),
        np.append(words.rows, np.arange(len(batch))),
    )


def _count(batch: pa.RecordBatch) -> Columns:
    tokens = _tokenize_batch(batch)
    counts = np.bincount(tokens.codes)
    return {"word": tokens.vocabulary.filter(counts > 0), "c": counts[counts > 0]}


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect short words, using the lowest power-of-two count threshold that fits `max_words`."""
    short_words = counts.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    count_bucket = floor(log2("c"))
    n_words = 0
    cutoff = -1
    for bucket, n in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + n) > max_words:
            cutoff = bucket
            break
    return short_words.filter(count_bucket > cutoff).toArrow().combine_chunks()


def _score_with_common_words(
    batch: pa.RecordBatch, common: Broadcast, smoothing: float
) -> Columns:
    """Score each text using only the broadcast counts, and list its unmatched words in `rare`."""
    tokens = _tokenize_batch(batch)
    n_texts = len(batch)
    vocab_indices = (
        pc.index_in(common.value["word"], tokens.vocabulary).fill_null(-1).to_numpy()
    )
    counts = np.zeros(len(tokens.vocabulary))
    counts[vocab_indices[vocab_indices >= 0]] = common.value["c"].to_numpy()[
        vocab_indices >= 0
    ]
    rare_indices = np.flatnonzero((counts == 0)[tokens.codes])
    rare_indices = rare_indices[np.argsort(tokens.rows[rare_indices], kind="stable")]
    n_tokens = np.bincount(tokens.rows)
    n_rare = np.bincount(tokens.rows[rare_indices], minlength=n_texts)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare,
        "logs": np.bincount(tokens.rows, np.log10(counts + smoothing)[tokens.codes]),
        "rare": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_rare)),
            tokens.vocabulary.take(tokens.codes[rare_indices]),
        ),
    }
