"""Test SpotSigs against a reference implementation and brute-force pairwise clustering."""

from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, expr

from airwarden.llm.spot_matching import cluster_similar_documents
from airwarden.llm.spot_signatures import (
    SpotSignatureExtractor,
    fingerprint,
    length_class,
    pruned_jaccard,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
)


def compute_reference_signatures(text, extractor=SpotSignatureExtractor()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in extractor.anchors
    ]
    has_anchored_word = any(
        pos and words[pos - 1] in extractor.anchors for pos in content_positions
    )
    signatures, gap = set(), 0
    for i, pos in enumerate(content_positions):
        gap = gap + 1 if i and content_positions[i - 1] == pos - 1 else 0
        if gap == 0 or gap >= extractor.max_gap or not has_anchored_word:
            span = extractor.chain_length * extractor.distance
            chain_positions = content_positions[i : i + span : extractor.distance]
            signatures.add(
                tuple(words[j] for j in (pos - 1, *chain_positions) if j >= 0)
            )
    return signatures or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def compare_text_pairs(spark, pairs, extractor=SpotSignatureExtractor(), threshold=0.0):
    pairs_df = table(spark, pairs, "left string, right string")
    signatures_df = pairs_df.select(
        *(extractor.signatures(col(side)).alias(side) for side in pairs_df.columns)
    )
    left, right = col("left"), col("right")
    same_fingerprint = fingerprint(left) == fingerprint(right)
    return signatures_df.select(
        pruned_jaccard(left, right, threshold), same_fingerprint
    ).collect()


def compute_expected_groups(texts, threshold):
    signatures = {
        doc_id: compute_reference_signatures(text) for doc_id, text in texts.items()
    }
    pairs = combinations(signatures, 2)
    return components(
        signatures,
        [
            (a, b)
            for a, b in pairs
            if jaccard(signatures[a], signatures[b]) >= threshold
        ],
    )


def test_similarities_match_hand_computed_values(spark):
    text = "The rally kicked off a weeklong campaign for the southern primary"
    pairs = [
        (text, text.upper().replace(" ", " ,\n")),
        # The chain anchored at "a" ends at "southern", so only one of three signatures changes.
        (text, text.replace("primary", "vote")),
        (text, "An entirely different matter"),
        (None, ""),
        ("?", "!"),
    ]
    expected = [(1.0, True), (0.5, False), (0.0, False), (1.0, True), (0.0, False)]
    assert compare_text_pairs(spark, pairs) == expected


@pytest.mark.parametrize(
    "spotting",
    [
        SpotSignatureExtractor(),
        SpotSignatureExtractor(frozenset({"the"}), 2, 2, max_gap=5),
    ],
)
def test_similarities_match_reference_implementation(spark, spotting):
    anchorless_text = " | ".join(f"item{i}" for i in range(100))
    texts = [*filter(None, EDGE_CASE_TEXTS.values()), anchorless_text]
    pairs = [(text, text[: len(text) // 2] + generate_text(8, 30)) for text in texts]
    expected = [
        jaccard(*(compute_reference_signatures(text, spotting) for text in pair))
        for pair in pairs
    ]
    assert [
        row[0] for row in compare_text_pairs(spark, pairs, spotting)
    ] == pytest.approx(expected)


def test_fingerprint_of_unanchored_text_depends_on_every_word(spark):
    pairs = []
    for length, suffix in [(4, ""), (24, ""), (40, ""), (10, " of the")]:
        words = [f"item{i:02}" for i in range(length)]
        text = " ".join(words) + suffix
        pairs += [(text, text.replace(word, "other")) for word in words]
    assert all(
        similarity < 1 and not same_fingerprint
        for similarity, same_fingerprint in compare_text_pairs(spark, pairs)
    )


def test_size_filter_prunes_only_pairs_that_cannot_reach_threshold(spark):
    pairs = [
        (generate_text(1, 400), generate_text(1, 360)),
        (generate_text(1, 400), generate_text(1, 200)),
    ]
    exact = compare_text_pairs(spark, pairs)
    pruned = compare_text_pairs(spark, pairs, threshold=0.8)
    assert exact[1][0] > 0.4
    assert [row[0] for row in pruned] == [exact[0][0], 0.0]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_compatible_sizes_are_at_most_one_length_class_apart(spark, percent):
    size = col("id")
    max_match_size = expr(f"id * 100 div {percent}")
    class_diff = length_class(max_match_size, percent / 100) - length_class(
        size, percent / 100
    )
    assert spark.range(1, 100_000).filter(class_diff > 1).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force_comparison(spark, threshold, either_join):
    boilerplate = generate_text(500, 60)
    mutated_text = generate_text(501, 200)
    texts = {
        doc_id: f"{boilerplate} {generate_text(doc_id, doc_id)}" for doc_id in range(60)
    }
    texts |= {
        100 + i: replace_random_words(generate_text(502, 200), i, i % 12)
        for i in range(120)
    }
    texts |= {300 + i: generate_text(503, 20 + 4 * i * i) for i in range(12)}
    for step in range(30):
        texts[450 - step * 7 % 30] = mutated_text = replace_random_words(
            mutated_text, 1000 + step, 3
        )
    actual = cluster_similar_documents(
        create_documents_df(spark, texts), threshold
    ).collect()
    assert sorted(actual) == sorted(compute_expected_groups(texts, threshold).items())


def test_clustering_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    expected_groups = compute_expected_groups(EDGE_CASE_TEXTS, 0.8)
    assert (expected_groups[0], expected_groups[6]) == (-5, 5)
    assert sorted(cluster_similar_documents(odd_documents).collect()) == sorted(
        expected_groups.items()
    )
    assert cluster_similar_documents(no_documents).collect() == []
