"""Tests for bin packing (linear grouping and best fit) and sequence assembly."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airwarden.llm.packing import assemble_sequences, pack_documents
from airwarden.llm.packing_plan import plan_bins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    tokenize_text,
)


def validate_plan_and_count_bins(histogram, capacity, n_groups, small_up_to):
    plan = plan_bins(histogram, capacity, n_groups, small_up_to)
    packed_counts = Counter()
    for run in plan:
        assert run.count > 0 and 0 < run.filled <= capacity
        for length, count_per_bin in run.contents:
            packed_counts[length] += run.count * count_per_bin
    assert packed_counts == Counter(histogram)
    return sum(run.count for run in plan)


@settings(max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 40),
    st.integers(0, 60),
)
def test_plan_packs_every_item_exactly_once(histogram, n_groups, small_up_to):
    validate_plan_and_count_bins(histogram, 60, n_groups, small_up_to)


def test_bin_configurations_find_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert validate_plan_and_count_bins(histogram, 100, 10, small_up_to=100) == 1100
    assert validate_plan_and_count_bins(histogram, 100, 10, small_up_to=20) == 900


def test_plan_matches_best_fit_decreasing_when_all_items_are_small():
    lengths = sorted(random.Random(0).choices(range(1, 70), k=500), reverse=True)
    free_capacities = []
    for length in lengths:
        if (
            free := min(
                (free for free in free_capacities if free >= length), default=100
            )
        ) < 100:
            free_capacities.remove(free)
        free_capacities.append(free - length)
    assert validate_plan_and_count_bins(
        Counter(lengths), 100, 10, small_up_to=100
    ) == len(free_capacities)


def test_plan_for_billions_of_pieces_is_within_half_a_percent_of_lower_bound():
    rng = random.Random(1)
    histogram = {
        length: rng.randint(1, 10**8) * (2000 - length) for length in range(1, 1025)
    }
    lower_bound = sum(length * n for length, n in histogram.items()) / 1024
    assert (
        validate_plan_and_count_bins(histogram, 1024, 512, 204) <= 1.005 * lower_bound
    )


@pytest.mark.parametrize("capacity", [64, 1024])
def test_documents_round_trip_through_packed_sequences(
    odd_documents, subwords, capacity, either_join
):
    packed_df = pack_documents(odd_documents, subwords, capacity)
    sequences = index_by_id(assemble_sequences(packed_df))
    pieces = sorted(packed_df.collect())
    restored = defaultdict(list)
    for piece in pieces:
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(token_ids) <= capacity
        assert piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == capacity
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        doc_id: tokenize_text(text, subwords.end_id)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        map(len, restored.values())
    )


def test_packing_is_near_optimal_and_does_not_depend_on_partitioning(spark, subwords):
    documents_df = create_documents_df(
        spark, {doc_id: generate_text(doc_id, doc_id % 45) for doc_id in range(900)}
    )
    pieces = sorted(pack_documents(documents_df, subwords, 128).collect())
    lower_bound = sum(row.length for row in pieces) / 128
    assert len({row.sequence_id for row in pieces}) <= 1.01 * lower_bound
    assert (
        sorted(pack_documents(documents_df.repartition(7), subwords, 128).collect())
        == pieces
    )


def test_empty_input_returns_no_pieces(no_documents, subwords):
    assert pack_documents(no_documents, subwords).collect() == []
