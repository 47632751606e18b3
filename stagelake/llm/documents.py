"""Column expressions and joins shared by the document operators. Everything runs in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: bigint, tag: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the key that identifies and orders documents. As a struct, it joins even on a null id."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64(text_or_empty()).alias("tag")
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc``, and ``text`` with nulls replaced by empty strings."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def extract_words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def lines_of(text: Column) -> Column:
    """Split text into an array of lines. Joining them with line feeds restores the original."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, the common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it in a lambda that runs per array element."""
    return transform(F.array(value), body)[0]


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``annotations_df`` on the document key and set the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    annotation_col = temp_column_name()
    joined_df = docs.join(
        annotations_df.select(struct("*").alias(annotation_col)),
        document_key() == col(annotation_col).doc,
        "left",
    )
    return joined_df.withColumns(build_columns(col(annotation_col))).drop(
        annotation_col
    )


def replicate_documents(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Deduplicate, then emit ``copies`` rows for each ``doc`` in ``plan_df``, keeping the input columns."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    copy_counts_df = plan_df.filter("copies > 0").select(
        col("doc").alias(key_col), col("copies").alias(copies_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(copy_counts_df, key_col)
        .withColumn(copies_col, explode(sequence(lit(1), col(copies_col))))
        .drop(key_col, copies_col)
    )


def merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``doc, start, stop`` ranges into sorted ``spans`` per ``doc``.

    ``covered`` is their total length. A document has fewer spans than items, which bounds the array size.
    """
    window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(col("start") > prev_max_stop, lit(True)), col("start")
    )
    return (
        spans.select("doc", "start", "stop", new_span_start.alias("opens"))
        .select("doc", F.max("opens").over(window).alias("start"), "stop")
        .groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
            F.sum(col("stop") - col("start")).alias("covered"),
        )
    )


def remove_ranges(items: Column, starts: Column, stops: Column) -> Column:
    """Remove sorted, disjoint ranges from an array. Indices are zero-based and stops are exclusive."""

    def concat_gaps(array: Column) -> Column:
        gap_starts = concat(F.array(lit(0)), stops)
        gap_ends = concat(starts, F.array(size(array)))
        return flatten(
            zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(array, start + 1, end - start),
            )
        )

    return let(items, concat_gaps)
