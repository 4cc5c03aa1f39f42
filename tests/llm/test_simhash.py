"""Tests for SimHash fingerprints and pigeonhole joins, checked against brute-force comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from airwarden.llm.simhash import find_close_pairs, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (high_id, low_id)
        for low_id, high_id in combinations(sorted(fingerprints), 2)
        if (fingerprints[low_id] ^ fingerprints[high_id]).bit_count() <= max_distance
    ]


def assert_groups_are_exact(documents_df, texts):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = components(fingerprints, brute_force_close_pairs(fingerprints, 2))
    rows = find_near_duplicates(documents_df).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in sorted(texts)]
    return roots


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(2, 1000), (2, 8), (3, 60), (1, 4)]
)
def test_each_close_pair_is_found_once_even_in_skewed_buckets(
    spark, max_distance, bucket_rows
):
    rng, values = random.Random(0), set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        flippable_bits = [63, *rng.sample(range(63), 11)]
        for _ in range(250):
            values.add(
                base_fingerprint
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
            )
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = table(spark, signed_rows, "doc_id bigint, fingerprint bigint")
    actual_pairs = sorted(
        map(
            tuple,
            find_close_pairs(fingerprints_df, max_distance, bucket_rows).collect(),
        )
    )
    assert actual_pairs == sorted(brute_force_close_pairs(fingerprints, max_distance))


def test_groups_near_duplicates_and_keeps_distinct_texts_separate(spark, either_join):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    texts |= {
        100 + i: replace_random_words(generate_text(99, 1500), i, i % 4)
        for i in range(40)
    }
    roots = assert_groups_are_exact(create_documents_df(spark, texts), texts)
    assert all(roots[doc_id] == doc_id for doc_id in range(40))
    assert list(roots.values()).count(100) > 30


def test_edge_case_document_groups_match_reference(odd_documents):
    roots = assert_groups_are_exact(odd_documents, EDGE_CASE_TEXTS)
    assert (roots[0], roots[1], roots[6]) == (-5, -5, 5)


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicates(no_documents).collect() == []
