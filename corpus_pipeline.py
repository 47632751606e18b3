"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns. See
:mod:`stagelake.llm` and the individual operators for how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, struct, when

from stagelake.llm import bpe, jaccard_join, line_dedup, mixing, queries, toxicity
from stagelake.llm.documents import has_word
from stagelake.sources.scratch import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it rejects."""
    model = queries.train_toxicity_chain(docs, sf_dir)
    scored_df = toxicity.score_toxicity(
        _wrap_rows_in_struct(docs), model, queries.REJECTED_CATEGORIES
    )
    return scored_df.filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents left with no words as a result."""
    is_modified = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    wrapped_df = _wrap_rows_in_struct(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = line_dedup.remove_repeated_lines(wrapped_df)
    return (
        deduped_df.filter(~is_modified | has_word(col("text")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, emitting one row per copy."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_SHARE, queries.MAX_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded tokens."""
    encoded_df = bpe.encode_documents(
        docs, queries.resolve_tokenizer_path(), with_decoded=True
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return workspace.keep(last_stage(spark, docs, sf_dir), last_name)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Copy all input columns into a ``row`` struct so columns added by operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
