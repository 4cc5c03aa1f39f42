"""Tests for proportionate-fair (Pfair) interleaving of sources."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airwarden.llm.mixing import (
    SourceWeights,
    schedule_fair_cycle,
    mix_sources,
    quantize_weights,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
BLOCK_SIZE = 100
SOURCE_SIZES = Counter({"web": 600, "books": 200, "code": 60, None: 40})


@pytest.fixture(scope="module")
def documents(spark):
    sources = SOURCE_SIZES.elements()
    rows = [
        (doc_id, "x" * (doc_id * 37 % 250), source)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def assert_within_one_block_of_target(source_order, weights):
    block_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(source_order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - Fraction(w * n_slots, total_weight)) < 1
            for s, w in weights.items()
        )


def get_sources_by_slot(rows):
    blocks = sorted({(row.slot, row.source) for row in rows})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    return [source for _, source in blocks]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_every_cycle_prefix_is_within_one_block_of_target(weights):
    shares = dict(enumerate(weights))
    schedule = sorted(
        (slot, source)
        for source, slots in schedule_fair_cycle(shares).items()
        for slot in slots
    )
    assert_within_one_block_of_target([source for _, source in schedule] * 2, shares)


def test_quantized_weights_are_exact_or_rounded_down():
    assert quantize_weights({0: 0.7, 1: 0.2, 2: 0.1, 3: 0}, 10_000) == {
        0: 7,
        1: 2,
        2: 1,
    }
    assert quantize_weights({0: 1000, 1: 2001}, 100) == {0: 33, 1: 66}


def test_quantization_raises_if_a_weight_would_round_to_zero():
    with pytest.raises(ValueError, match="at least 1001"):
        quantize_weights({0: 1000, 1: 1}, 1000)
    assert quantize_weights({0: 1000, 1: 1}, 1001) == {0: 1000, 1: 1}


def test_mix_follows_weights_until_a_source_is_exhausted(documents):
    weights = {"web": 13, "books": 5, "code": 1, None: 1}
    rows = mix_sources(
        documents, SourceWeights(weights | {"absent": 9}), BLOCK_SIZE
    ).collect()
    assert_within_one_block_of_target(get_sources_by_slot(rows), weights)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    doc_counts = Counter(row.source for row in rows if row.start == 0)
    assert any(doc_counts[source] == size for source, size in SOURCE_SIZES.items())

    chars_by_slot = Counter()
    for row in sorted(rows, key=lambda row: (row.slot, row.offset)):
        assert row.offset == chars_by_slot[row.slot]
        chars_by_slot[row.slot] += row.length
    assert sum(size != BLOCK_SIZE for size in chars_by_slot.values()) <= len(weights)


def test_small_sources_repeat_up_to_max_epochs(documents):
    rows = mix_sources(
        documents, SourceWeights({"web": 1, "code": 1}), BLOCK_SIZE, max_epochs=3
    ).collect()
    assert_within_one_block_of_target(get_sources_by_slot(rows), {"web": 1, "code": 1})
    occurrences = Counter((row.source, row.doc_id) for row in rows if row.start == 0)
    assert {(source, n) for (source, _), n in occurrences.items()} == {
        ("web", 1),
        ("code", 3),
    }


def test_unlisted_sources_share_one_weight(documents):
    rows = mix_sources(
        documents, SourceWeights({"web": 1}, others=1), BLOCK_SIZE
    ).collect()
    assert {row.doc_id for row in rows} >= set(range(600, 900))
    blocks = sorted({(row.slot, row.source == "web") for row in rows})
    assert_within_one_block_of_target(
        [is_web for _, is_web in blocks], {True: 1, False: 1}
    )


def test_default_weights_downsample_only_the_oversized_source(documents):
    rows = mix_sources(documents, block_chars=BLOCK_SIZE).collect()
    doc_counts = Counter(row.source for row in rows if row.start == 0)
    assert doc_counts == {
        "web": pytest.approx(367, abs=25),
        "books": 200,
        "code": 60,
        None: 40,
    }
    repartitioned_rows = mix_sources(
        documents.repartition(7), block_chars=BLOCK_SIZE
    ).collect()
    assert Counter(repartitioned_rows) == Counter(rows)


def test_keeps_all_documents_when_each_has_a_unique_source(spark):
    documents_df = table(
        spark,
        [(doc_id, "text", f"s{doc_id}") for doc_id in range(3000)],
        DOCUMENT_SCHEMA,
    )
    assert mix_sources(documents_df).select("doc_id").distinct().count() == 3000


def test_keeps_source_with_share_below_one_cycle_slot(spark):
    sources = Counter({"web": 300, "books": 100}).elements()
    rows = [(doc_id, "x" * 99, source) for doc_id, source in enumerate(sources)]
    mixed_df = mix_sources(
        table(spark, [*rows, (400, "", None)], DOCUMENT_SCHEMA), block_chars=1
    )
    doc_counts = dict(mixed_df.filter("start = 0").groupBy("source").count().collect())
    # The three sources average 13,333.67 blocks, so web is downsampled from 30,000 to 20,001.
    assert doc_counts == {"web": 201, "books": 100, None: 1}


def test_large_mix_keeps_all_text_of_sources_that_are_not_downsampled(spark):
    sizes = Counter({"hot": 1500} | {f"s{i}": 40 + i % 11 for i in range(60)})
    rows = [
        (doc_id, "x" * 18, source) for doc_id, source in enumerate(sizes.elements())
    ]
    mixed_rows = mix_sources(
        table(spark, rows, DOCUMENT_SCHEMA), block_chars=1
    ).collect()
    assert len(mixed_rows) > 50_000
    assert sorted(row.slot for row in mixed_rows) == list(range(len(mixed_rows)))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    block_counts = Counter(row.source for row in mixed_rows if row.source != "hot")
    assert block_counts == {
        source: 19 * size for source, size in sizes.items() if source != "hot"
    }


def test_small_sources_get_separate_blocks_and_count_toward_mean_size(
    spark, either_join
):
    small_sources = [None, "", *(f"s{i}" for i in range(698))]
    rows = [
        (doc_id, "x" * 199, source)
        for doc_id, source in enumerate(["hot"] * 350 + small_sources)
    ]
    mixed_rows = mix_sources(
        table(spark, rows, DOCUMENT_SCHEMA), block_chars=BLOCK_SIZE
    ).collect()
    # Sources average just under 3 blocks, so the hot source is downsampled from 700 to 46.
    weights = {"hot": 46} | dict.fromkeys(small_sources, 2)
    assert {row.source: row.weight for row in mixed_rows} == {
        s: w / 1446 for s, w in weights.items()
    }
    assert Counter(row.source for row in mixed_rows) == weights | {
        "hot": pytest.approx(46, abs=1)
    }
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert_within_one_block_of_target(get_sources_by_slot(mixed_rows), weights)


def test_explicit_weights_are_not_rounded(documents):
    rows = mix_sources(
        documents, SourceWeights({"web": 2 / 3, "books": 1 / 7}), BLOCK_SIZE
    ).collect()
    weights = {row.source: row.weight for row in rows}
    assert weights == pytest.approx({"web": 14 / 17, "books": 3 / 17}, rel=1e-12)


def test_edge_case_documents_are_scheduled_in_full(odd_documents):
    scheduled_chars = Counter()
    for row in mix_sources(odd_documents, SourceWeights({}, others=1)).collect():
        scheduled_chars[row.doc_id] += row.length
    assert scheduled_chars == {
        doc_id: len(text or "") + 1 for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_sources_return_no_rows_and_negative_weights_raise(
    documents, no_documents
):
    assert mix_sources(no_documents).collect() == []
    assert mix_sources(documents, SourceWeights({"absent": 1})).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        SourceWeights({"web": -1})
