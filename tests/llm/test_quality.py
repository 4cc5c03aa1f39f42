"""Tests for the quality classifier. Low-quality texts are synthetic, made by corrupting prose."""

import math

import numpy as np
import pyarrow as pa
import pytest

from airwarden.llm.quality import (
    HashedNgramFeatures,
    Ftrl,
    TrainingConfig,
    classify,
    train_classifier,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"

TEXT_CORRUPTIONS = (
    lambda words: [f"{word.upper()}?!" for word in words],
    lambda words: [word for word in words[:8] for _ in range(9)],
    lambda words: [f"{word} click here" for word in words],
)


def generate_document_text(doc_id):
    words = generate_text(doc_id, 20 + doc_id % 100).split()
    return " ".join(words if doc_id % 5 else TEXT_CORRUPTIONS[doc_id % 3](words))


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark, {doc_id: generate_document_text(doc_id) for doc_id in range(900)}
    )


@pytest.fixture(scope="module")
def labels(spark):
    return table(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(600)], LABEL_SCHEMA
    )


def test_ftrl_update_matches_published_formula():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([2.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-1, 0, -0.1], [1, 0, 0.01]]))
    weight = 0.8 / 4.1
    assert optimizer.weights(state) == pytest.approx([weight, 0, 0])

    optimizer.learn(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + math.exp(-weight))
    sigma = (math.hypot(1, gradient) - 1) / 0.5
    assert state[:, 0] == pytest.approx(
        [-1 + gradient - sigma * weight, 1 + gradient**2]
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_batch_scores_match_per_text_dot_products(order):
    features = HashedNgramFeatures(order, bits=10)
    weights = np.random.default_rng(0).normal(size=features.bias + 1)
    texts = ["same", "same", *(text or "" for text in EDGE_CASE_TEXTS.values())]
    sparse_vectors = [next(features.vectors(pa.array([text]))) for text in texts]
    expected = [weights[indices] @ values for indices, values in sparse_vectors]
    assert features.dot(pa.array(texts), weights) == pytest.approx(expected)


def test_model_merged_from_shards_classifies_held_out_texts_correctly(
    documents, labels
):
    config = TrainingConfig(max_examples=500, shard_examples=125)
    model = train_classifier(documents, labels, training=config)
    predictions = index_by_id(classify(documents, model))
    assert model.n_examples == 500
    assert all(
        predictions[doc_id].predicted == (doc_id % 5 > 0) for doc_id in range(600, 900)
    )
    repartitioned_model = train_classifier(
        documents.repartition(7), labels.repartition(2), training=config
    )
    assert np.allclose(repartitioned_model.weights.value, model.weights.value)


def test_handles_edge_case_documents_and_labels(spark, odd_documents):
    label_rows = [
        (5, 1),
        (5, 1),
        (9, 1),
        (9, 0),
        (-5, 1),
        (6, None),
        (None, 1),
        (777, 0),
        (2, 7),
    ]
    model = train_classifier(odd_documents, table(spark, label_rows, LABEL_SCHEMA))
    scores = {
        doc_id: row.score
        for doc_id, row in index_by_id(classify(odd_documents, model)).items()
    }
    assert model.n_examples == 3 and scores.keys() == EDGE_CASE_TEXTS.keys()
    assert 0 <= scores[9] < 0.5 < scores[5] == scores[6] <= 1
    assert scores[-5] == scores[0] == scores[1]


def test_scores_are_one_half_without_training_examples(
    spark, odd_documents, no_documents, labels
):
    model = train_classifier(odd_documents, table(spark, [], LABEL_SCHEMA))
    assert {row.score for row in classify(odd_documents, model).collect()} == {0.5}
    assert (
        classify(no_documents, train_classifier(no_documents, labels)).collect() == []
    )
