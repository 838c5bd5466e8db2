"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
their input columns. Run the full pipeline with ``python corpus_pipeline.py DATA OUT`` or with ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.line_quality import fit_line_model, classify_documents
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii.detection import fit_span_model, redact_personal_data
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.queries import (
    read_corpus_table,
    plan_production_mix,
    tokenizer_path,
)
from tallyhouse.session import create_cluster_session
from tallyhouse.storage.scratch import keep, materialize, work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null or empty text), repetitive or mostly boilerplate."""
    model = fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    classified_df = classify_documents(
        docs.select(F.struct("*").alias("record"), "text"), model
    )
    return classified_df.where("kept").select("record.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Keeps one row per cluster, the one with the smallest id. Documents with no words are always kept.
    """
    return jaccard_join(docs, words_per_shingle=5, threshold=0.8).survivors()


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the data mix. Documents with no words are dropped."""
    return plan_production_mix(docs).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 1024 token ids. Null text is treated as empty."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_documents),
    ("mixing", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory and return the packed sequences. Each stage is materialized as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with work_folder(spark):
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return keep(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline on a data directory and write the sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(create_cluster_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
