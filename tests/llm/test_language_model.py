"""Tests for the attention language model, context windows, and the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from airwarden.llm import attention
from airwarden.llm.attention import Network, NetworkConfig
from airwarden.llm.corpus import select_texts
from airwarden.llm.language_model import (
    TrainingSchedule,
    score_documents,
    score_tokens,
    tokenize,
    train_model,
    iter_window_batches,
)
from airwarden.llm.ragged import Ragged
from airwarden.llm.word_baseline import score_unigram_baseline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    tokenize_text,
)

TINY_SHAPE = NetworkConfig(width=6, window=5, n_classes=4, overlap=2)
MULTI_WAVE_SCHEDULE = TrainingSchedule(shard_tokens=40_000)


@pytest.fixture
def tiny_network():
    n_rows = sum(TINY_SHAPE.dense_rows) + 9
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.5, (2, n_rows, TINY_SHAPE.width)),
    )


@pytest.fixture(scope="module")
def corpus_tokens(spark, subwords):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(400)}
    return tokenize(select_texts(create_documents_df(spark, texts)), subwords)


@pytest.fixture(scope="module")
def model(corpus_tokens, subwords):
    return train_model(corpus_tokens, subwords, schedule=MULTI_WAVE_SCHEDULE)


def collect_scores(spark, model, texts):
    tokens_df = tokenize(
        select_texts(create_documents_df(spark, texts)), model.subwords
    )
    return {row.doc_id: row.score for row in score_tokens(tokens_df, model).collect()}


def test_gradients_match_finite_differences(tiny_network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(9, size=(3, 5))
    classes = rng.integers(4, size=(3, 5))
    loss_mask = rng.random((3, 5)) < 0.8
    row_indices, gradients = tiny_network.gradient(inputs, classes, loss_mask)
    weights = tiny_network.state[0]
    analytic = np.zeros_like(weights)
    numeric = np.zeros_like(weights)
    analytic[row_indices] = gradients
    for index in np.ndindex(weights.shape):
        for step in (1e-6, -1e-6):
            weights[index] += step
            loss = -tiny_network.log_probabilities(inputs, classes)[loss_mask].sum()
            numeric[index] += loss / math.log(2) / (2 * step)
            weights[index] -= step
    assert analytic == pytest.approx(numeric, abs=1e-6)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("magnified", [1, 1000])
def test_log_probabilities_match_with_and_without_avx512(
    tiny_network, monkeypatch, magnified
):
    network = Network(TINY_SHAPE, tiny_network.state.astype("f4"))
    rng = np.random.default_rng(3)
    network.embedding *= magnified
    inputs = rng.integers(9, size=(30, 5))
    classes = rng.integers(4, size=(30, 5))

    def compute_log_probs(has_avx512):
        monkeypatch.setattr(attention, "_HAS_AVX512", has_avx512)
        return network.log_probabilities(inputs, classes)

    assert compute_log_probs(False) == pytest.approx(compute_log_probs(True), abs=1e-5)


def test_attention_is_causal(tiny_network):
    inputs = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 8, 5]])
    classes = np.zeros((2, 5), int)
    first, second = tiny_network.log_probabilities(inputs, classes)
    assert first[:3] == pytest.approx(second[:3], abs=1e-12)
    assert first[4] != pytest.approx(second[4])


def test_attention_learns_to_copy_from_three_positions_back():
    config = NetworkConfig(window=8, n_classes=4, overlap=3)
    rng = np.random.default_rng(2)
    network = Network.untrained(config, 4, np.full(4, 0.25), seed=0)
    loss_mask = np.tile(np.arange(8) >= 3, (64, 1))
    for _ in range(600):
        inputs = rng.integers(4, size=(64, 8))
        network.learn(inputs, np.roll(inputs, 3, axis=1), loss_mask, rate=0.15)
    inputs = rng.integers(4, size=(64, 8))
    assert (
        network.log_probabilities(inputs, np.roll(inputs, 3, axis=1))[loss_mask].mean()
        > -0.1
    )


@pytest.mark.parametrize("overlap", [0, 3, 7])
@pytest.mark.parametrize("overlapping", [False, True])
def test_windows_count_every_token_once(overlap, overlapping):
    lengths = [*range(1, 30), 5000]
    tokens = Ragged(np.arange(1, sum(lengths) + 1), np.cumsum([0, *lengths]))
    seen = [
        (int(token), int(row))
        for batch in iter_window_batches(
            tokens, NetworkConfig(window=8, overlap=overlap), 0, overlapping
        )
        for row, targets, loss_mask in zip(batch.rows, batch.targets, batch.counted)
        for token in targets[loss_mask]
    ]
    assert sorted(seen) == list(
        zip(tokens.values, np.repeat(range(len(lengths)), lengths))
    )


def test_scores_match_token_by_token_reference(spark, model):
    network = Network(model.shape, model.state.value)
    end_id = model.subwords.end_id

    def compute_reference_score(text):
        padded_ids = [end_id] * 9 + tokenize_text(text, end_id)
        total = 0.0
        for position, token in enumerate(padded_ids[9:]):
            context = padded_ids[position // 24 * 24 : position + 9]
            inputs = np.array([context + [0] * (32 - len(context))])
            log_probs = network.log_probabilities(
                inputs, np.full((1, 32), model.classes[token])
            )
            total += float(log_probs[0, len(context) - 1] + model.log_shares[token])
        return total / math.log(10)

    texts = {
        0: "",
        1: None,
        2: "the",
        3: generate_text(900, 13),
        4: generate_text(901, 120),
    }
    expected = {doc_id: compute_reference_score(text) for doc_id, text in texts.items()}
    assert collect_scores(spark, model, texts) == pytest.approx(expected, rel=1e-4)


def test_next_subword_probabilities_sum_to_one(model):
    inputs = np.tile(tokenize_text(generate_text(5, 40), 0)[:32], (64, 1))
    classes = np.repeat(np.arange(64), 32).reshape(64, 32)
    class_log_probs = Network(model.shape, model.state.value).log_probabilities(
        inputs, classes
    )
    totals = np.exp(class_log_probs[model.classes] + model.log_shares[:, None]).sum(
        axis=0, dtype=float
    )
    assert totals == pytest.approx(np.ones(32), abs=1e-4)


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    text = generate_text(1000, 2000)
    # Shuffle the characters to produce intentionally garbled text.
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    scores = collect_scores(spark, model, {0: text, 1: shuffled_text})
    counts = Counter(
        token
        for seed in range(400)
        for token in tokenize_text(generate_text(seed, 300), 0)
    )
    unigram_score = sum(
        math.log10(counts[token] / counts.total()) for token in tokenize_text(text, 0)
    )
    assert 0.8 * unigram_score < scores[0] < 0
    assert scores[1] < 2 * scores[0]


def test_training_does_not_depend_on_partitioning(corpus_tokens, subwords, model):
    repartitioned_model = train_model(
        corpus_tokens.repartition(7), subwords, schedule=MULTI_WAVE_SCHEDULE
    )
    assert np.allclose(
        repartitioned_model.state.value, model.state.value, rtol=1e-4, atol=1e-5
    )


def test_held_out_texts_do_not_change_the_model(spark, subwords):
    def score_training_document(held_out_text):
        documents_df = create_documents_df(
            spark, {0: held_out_text, 1: generate_text(1, 500)}
        )
        return index_by_id(score_documents(documents_df, col("doc_id") > 0, subwords))[
            1
        ].score

    assert score_training_document("") == pytest.approx(
        score_training_document(generate_text(1, 500) * 9), rel=1e-6
    )


@pytest.mark.parametrize(
    "learn_from", ["doc_id % 2 = 0", "false", "CAST(NULL AS boolean)"]
)
def test_scores_all_edge_case_documents(odd_documents, subwords, learn_from):
    scores = index_by_id(score_documents(odd_documents, expr(learn_from), subwords))
    lengths = {
        doc_id: len(tokenize_text(text, 0)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: row.n_subwords for doc_id, row in scores.items()} == lengths
    assert all(-math.inf < row.score < 0 for row in scores.values())


@pytest.mark.parametrize("common_words", [0, 40, 500_000])
def test_unigram_baseline_matches_reference_counts(odd_documents, common_words):
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    counts = Counter(
        token for doc_id in tokens if doc_id % 2 == 0 for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = index_by_id(
        score_unigram_baseline(
            odd_documents, col("doc_id") % 2 == 0, common_words=common_words
        )
    )
    assert rows.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert rows[doc_id][1:] == (
            len(doc_tokens),
            n_known,
            counts.total(),
            pytest.approx(score),
        )


def test_unigram_baseline_has_no_known_tokens_without_training_data(spark):
    [row] = score_unigram_baseline(
        create_documents_df(spark, {1: "a b"}), lit(False)
    ).collect()
    assert row[1:] == (3, 0, 0, pytest.approx(0))


def test_empty_input_returns_no_scores(no_documents, subwords):
    assert score_unigram_baseline(no_documents, lit(True)).collect() == []
    assert score_documents(no_documents, lit(True), subwords).collect() == []
