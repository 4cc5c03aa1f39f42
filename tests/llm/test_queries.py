"""Tests for the predefined corpus queries against the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from airwarden.llm import queries
from airwarden.llm.credentials import CONCLUSIVE_KINDS
from tests.llm.corpora import index_by_id, tokenize_text

QUERY_SCHEMAS = {
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, "
    "n_known bigint, train_tokens bigint, base_score double, score double, n_subwords bigint",
    queries.credential_report: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.sequence_packing: "doc_id bigint, piece int, start bigint, length bigint, "
    "ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint",
    queries.embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}
TABLE_BY_ID_COLUMN = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}


def read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize("query", QUERY_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_all_input_ids(spark, data_dir, query):
    result_df = query(spark, data_dir("sf0.001"))
    assert ", ".join(map(" ".join, result_df.dtypes)) == QUERY_SCHEMAS[query]
    id_column = result_df.columns[0]
    input_ids = read_column_by_id(
        data_dir("sf0.001"), TABLE_BY_ID_COLUMN[id_column], id_column
    )
    assert {row[id_column] for row in result_df.collect()} == input_ids.keys()


def test_held_out_quality_labels_are_predicted(spark, data_dir):
    labels = read_column_by_id(data_dir("sf0.1"), "labels", "quality")
    rows = queries.quality_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)


def test_credential_report_counts_and_digest_match_spans(spark, data_dir):
    rows = queries.credential_report(spark, data_dir("sf0.01")).collect()
    assert 0 < sum(bool(row.spans) for row in rows) < len(rows) / 4
    for row in rows:
        conclusive_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in CONCLUSIVE_KINDS
        ]
        assert len(conclusive_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(conclusive_spans).encode()).hexdigest()
        )


def test_packed_piece_checksums_match_tokenizer_output(spark, data_dir):
    texts = read_column_by_id(data_dir("sf0.01"), "documents", "text")
    tokens_by_doc = {
        doc_id: np.array(tokenize_text(text, 2), "<u4")
        for doc_id, text in texts.items()
    }
    rows = queries.sequence_packing(spark, data_dir("sf0.01")).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    assert (
        len({row.sequence_id for row in rows})
        <= 1.01 * sum(map(len, tokens_by_doc.values())) / 1024
    )


def test_source_mixture_has_contiguous_slots_and_keeps_most_documents(spark, data_dir):
    rows = queries.source_mixture(spark, data_dir("sf0.01")).collect()
    slots = {row.slot for row in rows}
    assert slots == set(range(len(slots)))
    input_ids = read_column_by_id(data_dir("sf0.01"), "documents", "doc_id")
    assert len({row.doc_id for row in rows}) > 0.9 * len(input_ids)


def test_training_shards_contain_all_tokens(spark, data_dir):
    texts = read_column_by_id(data_dir("sf0.001"), "documents", "text")
    rows_by_slot = index_by_id(queries.training_shards(spark, data_dir("sf0.001")))
    assert sorted(rows_by_slot) == sorted(
        row.sequence_id for row in rows_by_slot.values()
    )
    assert {
        doc_id for row in rows_by_slot.values() for doc_id in row.doc_ids
    } == texts.keys()
    n_tokens = sum(len(tokenize_text(text, 0)) for text in texts.values())
    assert sum(row.n_tokens for row in rows_by_slot.values()) == n_tokens
