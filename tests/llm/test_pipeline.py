"""Tests for the corpus pipeline. All credentials and low-quality texts are synthetic."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

import corpus_pipeline
from airwarden.llm.mixing import mix_sources
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    replace_random_words,
    generate_text,
    table,
    tokenizer,
)

STAGES = dict(corpus_pipeline.STAGES)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(200)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
}
DUPLICATE_TEXTS = {
    300: generate_text(300, 3000),
    301: generate_text(300, 3000),
    302: replace_random_words(generate_text(300, 3000), 0, 1),
}
LEAKED_CREDENTIAL_TEXTS = {
    400: f'{generate_text(400, 80)} password = "made-up-value" {generate_text(401, 80)}'
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            text,
            "en",
            "crawl" if doc_id < 170 else f"source{doc_id % 3}",
            len(text),
        )
        for doc_id, text in (
            CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | LEAKED_CREDENTIAL_TEXTS
        ).items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in range(0, 240, 2)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(str(path / "documents.parquet"))
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


@pytest.fixture(scope="module")
def pieces(spark, folder):
    return sorted(corpus_pipeline.run(spark, folder).collect())


def test_job_writes_assembled_sequences(spark, folder, pieces, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "sequences")])
    sequences = index_by_id(spark.read.parquet(str(tmp_path / "sequences")))
    assert all(
        sequences[p.sequence_id].ids.startswith(p.ids, 4 * p.offset) for p in pieces
    )


def test_packed_output_is_redacted_deduplicated_filtered_and_downsampled(pieces):
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts.pop(400) == LEAKED_CREDENTIAL_TEXTS[400].replace(
        "made-up-value", "[REDACTED]"
    )
    assert texts.pop(300) == DUPLICATE_TEXTS[300]
    assert texts.items() <= CLEAN_TEXTS.items()
    # The crawl source has 148,000 characters against a mean of 48,000, so it is downsampled to 21
    # blocks in a cycle of 34. It also gets the next cycle's first two slots, before any other source.
    expected_crawl_docs = (
        23 * 4096 / fmean(len(text) + 1 for text in CLEAN_TEXTS.values())
    )
    is_crawl_counts = Counter(doc_id < 170 for doc_id in texts)
    assert is_crawl_counts == {
        True: pytest.approx(expected_crawl_docs, abs=5),
        False: 30,
    }


def test_mixed_documents_follow_schedule_order(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    schedule_df = (
        mix_sources(documents_df).filter("start = 0").orderBy("slot", "offset")
    )
    mixed_df = corpus_pipeline.mix_to_targets(spark, documents_df, folder)
    assert mixed_df.select("doc_id").collect() == schedule_df.select("doc_id").collect()


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_documents(
    spark, odd_documents, folder, name, either_join
):
    result_df = STAGES[name](spark, odd_documents, folder)
    assert result_df.dtypes == odd_documents.dtypes
    rows_by_id = index_by_id(result_df)
    assert set(rows_by_id.values()) <= set(odd_documents.collect())
    if name == "simhash_near_dedup":
        assert EDGE_CASE_TEXTS.keys() - rows_by_id.keys() == {0, 1, 6}
    elif name == "source_mixing":
        assert {
            doc_id for doc_id in EDGE_CASE_TEXTS if doc_id % 3 != 7 % 3
        } < rows_by_id.keys()
    else:
        assert rows_by_id.keys() == EDGE_CASE_TEXTS.keys()


def test_last_stage_packs_edge_case_documents(spark, odd_documents, folder):
    packed_df = corpus_pipeline.pack_sequences(spark, odd_documents, folder)
    assert {piece.doc_id for piece in packed_df.collect()} == EDGE_CASE_TEXTS.keys()


def test_quality_filter_keeps_all_documents_when_none_are_labeled(spark, folder):
    unlabeled_df = table(
        spark, [(9000, LOW_QUALITY_TEXTS[200], "en", "crawl", 1)], DOCUMENT_SCHEMA
    )
    assert corpus_pipeline.keep_good_quality(spark, unlabeled_df, folder).count() == 1


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_documents, folder, name):
    assert STAGES[name](spark, no_documents, folder).collect() == []
