"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import clean_text_col
from tallyhouse.llm.embedding_dedup import cluster_by_cosine
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.line_quality import fit_line_model, classify_documents
from tallyhouse.llm.mixing import MixPlan, mix_sources
from tallyhouse.llm.packing import pack_documents, unpack_sequences
from tallyhouse.llm.pii import patterns
from tallyhouse.llm.pii.detection import find_personal_data, fit_span_model
from tallyhouse.llm.pii.examples import generate_synthetic_examples
from tallyhouse.llm.secret_scan import ENTROPY_KIND, RULES, find_secrets
from tallyhouse.llm.sharding import shuffle_into_shards, write_shards
from tallyhouse.llm.source_targets import cyclic_weights
from tallyhouse.llm.spans import format_spans
from tallyhouse.llm.url_reputation import (
    ALLOW,
    BLOCK,
    Rule,
    is_junk_page,
    classify_urls,
)
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.scratch import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the production tokenizer in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = unpack_sequences(
        pack_documents(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_path()
        )
    )
    checksum = F.crc32("piece_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it has enough content to pass the filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify_documents(
        docs, fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    ).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based matches, plus a list of all spans."""
    findings = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    rule_spans = F.filter("pii_spans", lambda span: span["by_rule"])
    return _build_span_report(
        findings, F.col("pii_spans"), rule_spans, [rule.kind for rule in patterns.RULES]
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with its source's size and target."""
    usage = plan_production_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule-based matches, plus a list of all spans."""
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    rule_spans = F.filter("secret_spans", lambda span: span["kind"] != ENTROPY_KIND)
    return _build_span_report(findings, F.col("secret_spans"), rule_spans, list(RULES))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity of at least 0.95."""
    return cluster_by_cosine(read_corpus_table(spark, data_dir, "embeddings"), 0.95)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. Pages are unlabeled, so a page lowers its host's reputation if its text is junk."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        is_junk_page(F.col("html")),
        URL_RULES,
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards with equal row counts and return each document's position, size and checksum."""
    shuffled = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return write_shards(shuffled, scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(clean_text_col("text")).cast("long") + 16).alias("size"),
        F.crc32(clean_text_col("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(
        docs, words_per_shingle=3, threshold=0.9, count_links=True
    ).classes()


def _build_span_report(
    findings: DataFrame, spans: Column, rule_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )
