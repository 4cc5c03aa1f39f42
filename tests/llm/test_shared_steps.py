"""Tests for input handling, offset assignment, tokenization, clustering and file writing."""

import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airwarden.llm.clusters import find_connected_components
from airwarden.llm.corpus import deduplicate_by_id, select_texts, with_shuffled_offset
from airwarden.llm.files import atomic_writer, create_output_folder
from airwarden.llm.subwords import DEFAULT_FILE, Subwords
from airwarden.llm.tasks import BATCH_BYTES, iter_bounded_slices
from tests.llm.corpora import EDGE_CASE_TEXTS, components, table, tokenize_text

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u2029",
        "\x1c",
        "\uffff",
    ),
    *(
        "a",
        "the",
        "É",
        "é",
        "'s",
        "'",
        "7",
        "42",
        "!",
        "漢",
        "😀",
        "<|endoftext|>",
        "<|",
        "\x00",
    ),
]


def encode_texts(subwords, texts):
    token_ids = subwords.encode(pa.array(texts, pa.string()))
    return [
        token_ids.values[start:end].tolist()
        for start, end in pairwise(token_ids.bounds)
    ]


def test_deduplicates_by_id_and_replaces_null_text_with_empty_string(
    odd_documents, either_join
):
    expected = sorted((doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS.items())
    assert sorted(map(tuple, select_texts(odd_documents).collect())) == expected
    assert deduplicate_by_id(odd_documents).columns == odd_documents.columns


def test_shuffled_offsets_are_contiguous_and_do_not_depend_on_partitioning(spark):
    df = spark.range(600).select("id", (col("id") % 10 > 0).alias("key"))
    size = col("id") % 7 + 1
    rows = with_shuffled_offset(df, ["key"], ["id"], size).collect()
    for key in (False, True):
        offset_id_pairs = sorted((row.begins, row.id) for row in rows if row.key == key)
        offsets, ids = map(list, zip(*offset_id_pairs))
        assert offsets == list(accumulate((id_ % 7 + 1 for id_ in ids[:-1]), initial=0))
        assert ids != sorted(ids)
    repartitioned_rows = with_shuffled_offset(
        df.repartition(5), ["key"], ["id"], size
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_subword_ids_match_reference_tokenizer(subwords, texts):
    assert encode_texts(subwords, texts) == [
        tokenize_text(text, subwords.end_id) for text in texts
    ]


def test_encoding_of_low_code_points_matches_reference_tokenizer(subwords):
    texts = [f"a{c}b {c}{c} 1{c}2 .{c}! {c} x{c}  y" for c in map(chr, range(0x900))]
    assert encode_texts(subwords, texts) == [
        tokenize_text(text, subwords.end_id) for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_supports_custom_tokenizer_files(spark, name):
    subwords = Subwords.load(
        spark, str(Path(os.environ["TOKENIZER_DIR"], name)), end_id=70_000
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS.values()]
    assert encode_texts(subwords, texts) == [
        tokenize_text(text, 70_000, name) for text in texts
    ]


def test_batches_are_split_by_byte_size_without_dropping_rows():
    texts = pa.array(["a" * (BATCH_BYTES // 3)] * 7 + ["b" * 2 * BATCH_BYTES])
    batches = list(iter_bounded_slices(texts))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= BATCH_BYTES or len(batch) == 1 for batch in batches)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_do_not_depend_on_edge_partitioning(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*pairwise(chain), *(rng.sample(range(300), 2) for _ in range(170))]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    roots = components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        sorted(
            map(tuple, find_connected_components(edges_df, links_per_task).collect())
        )
        == expected
    )


def test_failed_atomic_write_keeps_existing_file_and_leaves_no_temp_file(tmp_path):
    with atomic_writer(f"file:{tmp_path}/out.bin") as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), atomic_writer(f"file:{tmp_path}/out.bin") as file:
        file.write(b"half")
        raise RuntimeError("executor lost")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "out.bin": b"whole"
    }


def test_rejects_non_empty_output_folder(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        create_output_folder(spark, str(tmp_path))
