"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes (spark, docs, sf_dir). All but the last preserve the input columns, including any
extra ones. Each stage treats null text as empty, deduplicates by `doc_id`, drops rows with a null
`doc_id`, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from airwarden.llm.corpus import deduplicate_by_id, read_corpus_table, text_or_empty
from airwarden.llm.credentials import redact_credentials
from airwarden.llm.mixing import mix_sources
from airwarden.llm.packing import assemble_sequences
from airwarden.llm.quality import DEFAULT_THRESHOLD
from airwarden.llm.queries import pack_with_defaults, train_quality_model
from airwarden.llm.simhash import find_near_duplicates
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import create_run_folder, snapshot, written_table


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and nest all columns in a `row` struct to avoid name collisions."""
    return deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    The filter is skipped if there are no labeled documents to train on.
    """
    model = train_quality_model(docs, sf_dir)
    docs = deduplicate_by_id(docs)
    return (
        docs.filter(model.score(text_or_empty()) >= DEFAULT_THRESHOLD)
        if model.n_examples
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    duplicate_ids = (
        find_near_duplicates(docs)
        .filter(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    return lookup_join(
        _pack_rows(docs), snapshot(duplicate_ids), ["doc_id"], "left_anti"
    ).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` for modified documents."""
    return redact_credentials(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents whose start is included in the source mix, untruncated and in mix order.

    Sources larger than the mean are downsampled, and no document is repeated.
    """
    start_positions = (
        mix_sources(docs).filter(col("start") == 0).select("doc_id", "slot", "offset")
    )
    selected_docs = lookup_join(_pack_rows(docs), snapshot(start_positions), ["doc_id"])
    return selected_docs.orderBy("slot", "offset").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    return pack_with_defaults(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = create_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Turn a folder of documents into a Parquet table of packed training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
