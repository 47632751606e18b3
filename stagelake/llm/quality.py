"""Quality filtering based on per-document text metrics and per-host line frequencies.

Uses only native DataFrame operations; no Python code runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from stagelake.llm import documents
from stagelake.llm.documents import let
from stagelake.operators.execution import compute_once
from stagelake.operators.skew import salted_join_groups
from stagelake.sources.scratch import Workspace

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated n-grams. A line is boilerplate if it appears
    in more than ``max_line_documents`` documents from the same host, regardless of host size. If
    ``max_line_share`` is nonzero, the line must also appear in more than that fraction of the host's
    documents. A document is flagged as ``depleted`` if less than ``min_remaining_share`` of its characters
    remain after boilerplate removal.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_share: float = 0.0
    min_remaining_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and flags, without dropping rows.

    Adds the metrics from :func:`with_text_measures`, computed before line removal; ``base_failed``, true
    if those metrics violate the rules; ``n_removed_lines``; ``depleted``; and ``kept``, true if neither
    flag is set. Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace.

    Null hosts are grouped as one host. Text with no words fails. Text with no boilerplate, including null
    text, is unchanged. Duplicate rows of a document count once, under the host with the smallest hash, and
    get the same result. Empty input returns no rows, and other columns are passed through.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive

    def build_columns(boilerplate: Column) -> dict[str, Column]:
        stops = transform(boilerplate.numbers, lambda line_number: line_number + 1)
        cleaned = array_join(
            documents.remove_ranges(
                documents.lines_of(col("text")), boilerplate.numbers, stops
            ),
            "\n",
        )
        depleted = coalesce(
            boilerplate.remaining_share < rules.min_remaining_share, lit(False)
        )
        return {
            "text": when(boilerplate.isNull(), col("text")).otherwise(cleaned),
            "base_failed": base_failed,
            "n_removed_lines": coalesce(array_size(boilerplate.numbers), lit(0)).cast(
                "bigint"
            ),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    return documents.annotate(
        with_text_measures(docs),
        _find_boilerplate_lines(docs, host, rules),
        build_columns,
    )


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Add five text metric columns, all 0 for null text.

    The columns are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the
    number of characters from ``SYMBOLS``; ``n_dup_lines``, the number of non-blank lines that duplicate an
    earlier line; and ``n_repeat_words``, the number of words covered by repeated ``REPEAT_WINDOW``-grams.
    """
    text = documents.text_or_empty()
    metrics_col = documents.temp_column_name()
    word_metrics = let(
        documents.extract_words(text),
        lambda words: array(
            size(words), length(array_join(words, "")), _count_repeated_words(words)
        ),
    )
    lines = F.filter(documents.lines_of(text), documents.has_word)
    counts = {
        "n_words": col(metrics_col)[0],
        "word_chars": col(metrics_col)[1],
        "n_symbols": length(regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": col(metrics_col)[2],
    }
    metrics_df = compute_once(docs, **{metrics_col: word_metrics})
    return metrics_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop(metrics_col)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, i - 1).text) | (
                ngram.text == get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor, so its gap is null, which least() ignores.
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda text, start: struct(text.alias("text"), start.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    all_ngrams = transform(
        sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return when(size(words) > REPEAT_WINDOW, let(all_ngrams, count_repeats)).otherwise(
        0
    )


def _find_boilerplate_lines(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return the zero-based boilerplate line ``numbers`` and ``remaining_share`` for each affected ``doc``."""
    with Workspace(docs.sparkSession) as workspace:
        hashed = workspace.store(_hash_lines(docs, host), "lines")
        # Lines are deduplicated per document, so the row count equals the distinct document count.
        frequent_lines = (
            hashed.select("host", explode(array_distinct("lines.line")).alias("line"))
            .groupBy("host", "line")
            .agg(F.count("*").alias("documents"))
            .filter(col("documents") > rules.max_line_documents)
        )
        if rules.max_line_share:
            host_counts = workspace.store(
                hashed.groupBy("host").agg(F.count("*").alias("host_documents")),
                "hosts",
            )
            frequent_lines = salted_join_groups(
                frequent_lines, host_counts, ["host"], "host_documents", ["line"]
            ).filter(col("documents") / col("host_documents") > rules.max_line_share)
        total_chars = aggregate("lines", lit(0), lambda acc, line: acc + line.chars)
        lines = compute_once(hashed, all_chars=total_chars).select(
            "doc", "host", "all_chars", inline("lines")
        )
        boilerplate = salted_join_groups(
            lines,
            workspace.store(frequent_lines, "frequent"),
            ["host", "line"],
            "documents",
            ["doc"],
        )
        per_document = boilerplate.groupBy("doc", "all_chars").agg(
            sort_array(collect_list("number")).alias("numbers"),
            ((col("all_chars") - F.sum("chars")) / col("all_chars")).alias(
                "remaining_share"
            ),
        )
        return workspace.keep(per_document.drop("all_chars"), "boilerplate")


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return each ``doc`` with its hashed ``host`` and non-blank ``lines`` (``number``, hashed ``line``, ``chars``)."""
    normalised_text = regexp_replace(lower(documents.text_or_empty()), "[0-9]+", "0")
    normalised_lines = transform(
        documents.lines_of(normalised_text),
        lambda line: trim(documents.collapse_whitespace(line)),
    )
    line_structs = transform(
        normalised_lines,
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        ),
    )
    hashed = docs.select(
        documents.document_key().alias("doc"),
        xxhash64(host).alias("host"),
        F.filter(line_structs, lambda line: line.chars > 0).alias("lines"),
    )
    return hashed.groupBy("doc").agg(
        F.min("host").alias("host"), first("lines").alias("lines")
    )
