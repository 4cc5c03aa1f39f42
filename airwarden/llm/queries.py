"""Queries that run each corpus operator with default settings on a data folder's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    floor,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airwarden.llm import token_shards
from airwarden.llm.corpus import in_fold, read_corpus_table
from airwarden.llm.credentials import (
    CONCLUSIVE_KINDS,
    find_credentials,
    group_spans_by_document,
)
from airwarden.llm.embedding_dedup import find_near_duplicate_vectors
from airwarden.llm.language_model import score_documents
from airwarden.llm.mixing import mix_sources
from airwarden.llm.packing import pack_documents
from airwarden.llm.quality import QualityModel, classify, train_classifier
from airwarden.llm.simhash import find_near_duplicates
from airwarden.llm.subwords import Subwords
from airwarden.llm.warc_reading import index_pages, read_archives
from airwarden.llm.warc_writing import write_archives
from airwarden.llm.word_baseline import score_unigram_baseline
from airwarden.sources.storage import create_run_folder

# The fold held out from each model's training data, as (fold index, number of folds).
LANGUAGE_MODEL_HOLD_OUT = (0, 10)
QUALITY_HOLD_OUT = (2, 4)

# The end-of-document token id in packed sequences.
PACKING_END_ID = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    baseline = score_unigram_baseline(documents, ~held_out)
    scores = score_documents(documents, ~held_out, Subwords.load(spark))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential `spans`, with counts and a digest of the conclusive ones.

    A conclusive finding spans its full match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir, "documents")
    is_conclusive = col("kind").isin(*CONCLUSIVE_KINDS)
    start = when(is_conclusive, col("match_start")).otherwise(col("start"))
    findings = group_spans_by_document(
        find_credentials(documents).withColumn("start", start)
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(findings, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            *map(count_spans, CONCLUSIVE_KINDS),
            sha2(format_spans(filter_spans(*CONCLUSIVE_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("spans")).alias("spans"),
        )
    )


def pack_with_defaults(documents: DataFrame) -> DataFrame:
    """Run `pack_documents` with the default tokenizer and end-of-document token id."""
    tokenizer = Subwords.load(documents.sparkSession, end_id=PACKING_END_ID)
    return pack_documents(documents, tokenizer).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 1,024 tokens."""
    return pack_with_defaults(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave text blocks from all sources, downweighting oversized sources."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives to the shared folder, then read them back and index them."""
    folder = create_run_folder(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return index_pages(read_archives(spark, folder))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards to the shared folder, then read them back and return one row per slot."""
    folder = create_run_folder(spark, "shards")
    documents = read_corpus_table(spark, data_dir, "documents")
    layout = token_shards.write_shards(documents, folder, Subwords.load(spark))
    sorted_docs = sort_array(collect_list(struct("offset", "doc_id")))
    slot_contents = (
        token_shards.read_index(spark, folder)
        .groupBy("slot", "sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_docs["doc_id"].alias("doc_ids"))
    )
    slots = token_shards.read_sequences(spark, folder).select(
        "slot",
        floor(col("slot") / layout.shard_sequences).alias("shard"),
        (col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        crc32("ids").alias("ids_crc32"),
    )
    return slots.join(slot_contents, "slot")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and its near-duplicate group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on `documents` with the folder's labels, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_classifier(documents, labels.filter(~in_fold(*QUALITY_HOLD_OUT)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return classify(documents, train_quality_model(documents, data_dir)).select(
        "doc_id", in_fold(*QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )
