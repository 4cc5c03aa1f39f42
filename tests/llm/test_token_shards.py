"""Test the keyed permutation and byte-level round trips of token shards."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from airwarden.llm.feistel import Permutation
from airwarden.llm.token_shards import Layout, read_index, read_sequences, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_text,
)


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark, {doc_id: generate_text(doc_id, doc_id) for doc_id in range(60)}
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(Permutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_uncorrelated_across_keys_and_supports_large_ranges():
    indices = np.arange(10_000)
    orderings = [indices, *(Permutation(10_000, key)(indices) for key in "ab")]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    slots = Permutation(10**15, "a")(indices)
    assert len(set(slots)) == 10_000 and slots.mean() == pytest.approx(5e14, rel=0.05)
    with pytest.raises(ValueError, match="have a place"):
        Permutation(10, "a")(np.array([10]))


def test_index_locates_every_document_in_shards(
    spark, odd_documents, subwords, tmp_path, either_join
):
    layout = write_shards(
        odd_documents, str(tmp_path), subwords, 128, shard_sequences=200
    )
    assert layout == Layout.read(spark, str(tmp_path))
    *full_shards, last_shard = shards = read_shard_bytes(tmp_path)
    assert {len(shard) for shard in full_shards} == {200 * layout.stride} and last_shard
    sequences = np.frombuffer(b"".join(shards), layout.dtype).reshape(
        layout.n_sequences, 128
    )

    index = read_index(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    tokens_by_doc = defaultdict(list)
    padding_mask = np.ones(sequences.shape, bool)
    for entry in index:
        token_span = entry.slot, slice(entry.offset, entry.offset + entry.length)
        tokens_by_doc[entry.doc_id] += sequences[token_span].tolist()
        padding_mask[token_span] = False
    assert tokens_by_doc == {
        doc_id: tokenize_text(text, layout.end_id)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sequences[padding_mask].tolist() == [layout.end_id] * (
        -layout.n_tokens % 128
    )
    slots = Permutation(layout.n_sequences, layout.key)(
        [entry.sequence_id for entry in index]
    )
    assert slots.tolist() == [entry.slot for entry in index]


def test_sequence_order_depends_on_key_but_not_partitioning(
    documents, subwords, tmp_path
):
    def write_and_read_sequences(dir_name, df, key):
        layout = write_shards(df, str(tmp_path / dir_name), subwords, 32, 50, key)
        content = b"".join(read_shard_bytes(tmp_path / dir_name))
        return np.frombuffer(content, layout.dtype).reshape(-1, 32).tolist()

    sequences_a = write_and_read_sequences("first", documents, "a")
    sequences_b = write_and_read_sequences("other", documents, "b")
    assert (
        write_and_read_sequences("again", documents.repartition(7), "a") == sequences_a
    )
    assert sequences_a != sequences_b and sorted(sequences_a) == sorted(sequences_b)


def test_reader_resumes_from_any_slot_and_detects_truncated_shard(
    spark, documents, subwords, tmp_path
):
    layout = write_shards(documents, str(tmp_path), subwords, 32, 50)
    content = b"".join(read_shard_bytes(tmp_path))
    for start_slot in (0, 50, 77, layout.n_sequences):
        rows = read_sequences(spark, str(tmp_path), start_slot).collect()
        assert [row.slot for row in rows] == list(range(start_slot, layout.n_sequences))
        assert (
            b"".join(row.ids for row in rows) == content[start_slot * layout.stride :]
        )
    (tmp_path / "shard-000000.bin").write_bytes(content[: 3 * layout.stride])
    with pytest.raises(PythonException, match="manifest's size"):
        read_sequences(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_shards(spark, no_documents, subwords, tmp_path):
    assert write_shards(no_documents, str(tmp_path), subwords).n_sequences == 0
    assert read_sequences(spark, str(tmp_path)).collect() == []
    assert read_index(spark, str(tmp_path)).collect() == []
