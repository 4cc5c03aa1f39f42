"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). The 64 bits are split
into `max_distance` + 3 blocks. Two fingerprints within that Hamming distance match on at least
three blocks, so joining on every combination of three finds all such pairs. Oversized buckets are
not joined directly. They are split the same way on the remaining bits until every bucket is small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, collect_set, forall, lit
from xxhash import xxh64_intdigest

from airwarden.llm.clusters import find_connected_components
from airwarden.llm.copies import with_component, with_canonical_id
from airwarden.llm.corpus import select_texts
from airwarden.llm.tasks import Columns, map_batches, create_small_dataframe
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

HASH_SEED = 42

# Three of five blocks give 38-bit join keys, so unrelated texts rarely collide even among billions.
_KEY_BLOCKS = 3
_BUCKET_KEY = ["choice", "key"]
_HASHES_PER_SUM = 2**16 - 1


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return each document's `fingerprint` and the smallest `doc_id` in its connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` follows these links transitively. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Rows are deduplicated by id, and null ids are dropped.
    `bucket_limit` bounds the work per join key and does not change the result.
    """
    hashed = snapshot(compute_fingerprints(documents, shingle_size))
    hashed = with_canonical_id(hashed, "fingerprint", "doc_id")
    deduplicated = hashed.filter(col("doc_id") == col("original")).drop("original")
    roots = find_connected_components(
        find_close_pairs(deduplicated, max_distance, bucket_limit)
    )
    return with_component(hashed, "original", roots).drop("original")


def compute_fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return `doc_id` and `fingerprint`, with the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_size` words is treated as a single shingle.
    """

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = b"".join(_compute_simhash(text, shingle_size) for text in texts)
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": np.frombuffer(fingerprints, np.int64),
        }

    return map_batches(
        select_texts(documents), hash_batch, "doc_id bigint, fingerprint bigint"
    )


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_size, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


class _Choice(NamedTuple):
    """A block combination: the join key's bit `mask` and the masks of skipped blocks (`passed`).

    Each pair is assigned to the first combination it matches on, which is the one where it differs
    in every skipped block. This prevents duplicate pairs.
    """

    mask: int
    passed: tuple[int, ...]

    def refinements(self, max_distance: int) -> Iterator["_Choice"]:
        free_bits = [
            bit for bit in (1 << np.arange(64)).tolist() if not bit & self.mask
        ]
        n_blocks = min(max_distance + _KEY_BLOCKS, len(free_bits))
        blocks = [sum(free_bits[start::n_blocks]) for start in range(n_blocks)]
        for chosen in combinations(blocks, n_blocks - max_distance):
            skipped = (
                block
                for block in blocks[: blocks.index(chosen[-1])]
                if block not in chosen
            )
            yield _Choice(self.mask + sum(chosen), (*self.passed, *skipped))


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 256
) -> DataFrame:
    """Return all pairs within Hamming distance `max_distance`, as ids with `node` > `root`.

    The input fingerprints must be distinct.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    # Up to 2^max_distance fingerprints can share a key that cannot be refined further.
    limit = max(bucket_limit, 2**max_distance)
    entries = snapshot(fingerprints.withColumn("choice", lit(0)))
    choices_to_refine, pairs = {0: _Choice(0, ())}, []
    while choices_to_refine:
        entries, choices = _refine_buckets(entries, choices_to_refine, max_distance)
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        hot_keys = snapshot(bucket_sizes.filter(col("count") > limit).drop("count"))
        choice_ids = hot_keys.agg(collect_set("choice")).first()[0]
        choices_to_refine = {
            choice_id: choices[choice_id] for choice_id in sorted(choice_ids)
        }
        if choices_to_refine:
            pairs.append(
                _verify_candidate_pairs(
                    lookup_join(entries, hot_keys, _BUCKET_KEY, "left_anti"),
                    max_distance,
                )
            )
            entries = snapshot(lookup_join(entries, hot_keys, _BUCKET_KEY, "left_semi"))
    return reduce(
        DataFrame.union, pairs, _verify_candidate_pairs(entries, max_distance)
    )


def _refine_buckets(
    entries: DataFrame, parents: dict[int, _Choice], max_distance: int
) -> tuple[DataFrame, list[_Choice]]:
    """Rebucket each fingerprint under every refinement of its choice, with a fixed fan-out."""
    refined = [
        (parent_id, choice)
        for parent_id, parent in parents.items()
        for choice in parent.refinements(max_distance)
    ]
    lookup = create_small_dataframe(
        entries.sparkSession,
        [
            (parent_id, choice_id, *choice)
            for choice_id, (parent_id, choice) in enumerate(refined)
        ],
        "parent int, choice int, mask bigint, passed array<bigint>",
    )
    coarse = entries.select("doc_id", "fingerprint", col("choice").alias("parent"))
    key = col("fingerprint").bitwiseAND(col("mask"))
    fine = (
        coarse.join(broadcast(lookup), "parent")
        .withColumn("key", key)
        .drop("parent", "mask")
    )
    return fine, [choice for _, choice in refined]


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    right_entries = entries.select(
        *_BUCKET_KEY, col("doc_id").alias("root"), col("fingerprint").alias("other")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    return (
        entries.join(right_entries, _BUCKET_KEY)
        .filter((col("doc_id") > col("root")) & (bit_count(diff_bits) <= max_distance))
        .filter(forall("passed", lambda block: diff_bits.bitwiseAND(block) != 0))
        .select(col("doc_id").alias("node"), "root")
    )
