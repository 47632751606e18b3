"""Queries that run each operator on a full table in a data directory, using production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``. Queries for operators that
rewrite text report counts and digests of the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, length, sha2, trim

from stagelake.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    toxicity,
    warc,
)
from stagelake.llm.documents import collapse_whitespace, text_or_empty, word_count
from stagelake.sources.scratch import Workspace
from stagelake.sources.storage import literal_glob

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_NAME = "word_bpe_49k.json"
# Predict junk first because it is a useful feature for toxicity. Only toxicity causes rejection.
CATEGORIES = ("junk", "toxic")
REJECTED_CATEGORIES = ("toxic",)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(literal_glob(f"{data_dir}/{table_name}.parquet"))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on ``docs`` using the labels in the data directory."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_chain(
        docs, labels.withColumn("junk", 1 - col("quality")), CATEGORIES
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document retained from that group."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and report the number of lines removed."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on about six sevenths of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), held_out
    ).scores


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a digest of the remainder."""
    deduplicated = substring_dedup.remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        (word_count(text_or_empty()) + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(trim(collapse_whitespace(text_or_empty())), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using ``source`` as the host for boilerplate detection."""
    return quality.apply_quality_rules(
        read_corpus_table(spark, data_dir), col("source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(
        docs, train_toxicity_chain(docs, data_dir), REJECTED_CATEGORIES
    ).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return a summary of each page's capture."""

    def extract_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0).headers["page-id"].cast("bigint")

    with Workspace(spark) as workspace:
        archive_dir = workspace.path("archives")
        warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        captures = warc.assemble_captures(warc.read_records(spark, archive_dir))
    payload = coalesce("original.response.payload", "response.payload")
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        length(payload).cast("bigint").alias("payload_bytes"),
        warc.payload_digest(payload).alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        get("requests", 0).url.alias("requested_url"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.cluster_near_duplicates(read_corpus_table(spark, data_dir))
