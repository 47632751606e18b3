"""Deduplicate runs of lines using a suffix array, keeping the first occurrence. Uses no Python UDFs.

Unique lines cannot be part of a duplicate run, so the suffix array covers only segments of repeated
lines. Suffixes that start with the same run are adjacent and form an interval in which the longest
common prefix (LCP) is at least the run's length. All but the earliest occurrence are duplicates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    md5,
    pmod,
    row_number,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stagelake.llm import documents
from stagelake.llm.suffix_array import build_suffix_array
from stagelake.operators.skew import salted_join_groups, with_exclusive_running_sum
from stagelake.sources.scratch import Workspace

MIN_LINES = 1
LONG_LINE_THRESHOLD = 40


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE_THRESHOLD
) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and add ``n_removed_lines``.

    A run is one or more consecutive lines of any length. It is a duplicate if, in the input, it also
    starts in an earlier document or earlier in the same one. Lines are trimmed and compared by a
    128-bit digest. Blank lines are ignored when matching and removed only from inside a run. Runs
    shorter than ``min_lines`` are kept, except for their lines of at least ``long_line`` characters.

    Texts without duplicates, including nulls, are unchanged; a text with all its lines removed contains
    no words. Duplicate rows of a document get the same result, empty input returns no rows, and other
    columns are passed through.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        deduped_text = documents.let(
            documents.lines_of(col("text")),
            lambda lines: _remove_line_runs(lines, annotation.spans),
        )
        return {
            "text": when(annotation.isNull(), col("text")).otherwise(deduped_text),
            "n_removed_lines": coalesce(annotation.covered, lit(0)),
        }

    runs = documents.merge_document_spans(
        _find_duplicate_spans(docs, min_lines, long_line)
    )
    return documents.annotate(docs, runs, build_columns)


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for each maximal run that :func:`remove_repeated_lines` removes.

    Positions are zero-based indices into a document's non-blank lines, and ``stop`` is exclusive.
    """
    runs = documents.merge_document_spans(
        _find_duplicate_spans(docs, min_lines, long_line)
    )
    return runs.select(col("doc.id").alias("doc_id"), inline("spans"))


def _find_duplicate_spans(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError(f"a run has at least one line, not {min_lines}")
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.store(_explode_lines(docs, long_line), "lines")
        duplicate_counts = workspace.store(
            lines.groupBy("line").agg(count("*").alias("size")).filter("size > 1"),
            "repeated",
        )
        block_size = math.isqrt(duplicate_counts.agg(F.sum("size")).first()[0] or 0) + 1
        symbols = _assign_line_ids(workspace, lines, duplicate_counts, block_size)
        ranks, entries = build_suffix_array(workspace, symbols, block_size)

        intervals = workspace.store(
            _find_lcp_intervals(workspace, entries, sorted({1, min_lines}), block_size),
            "repeats",
        )
        occurrences = salted_join_groups(
            ranks.drop("size"), intervals, ["rank"], "size", ["doc", "pos"]
        )
        duplicates = occurrences.select("doc", "pos", inline("repeats")).filter(
            struct("doc", "pos") != col("earliest")
        )
        if min_lines > 1:
            duplicates = duplicates.join(
                symbols.select("doc", "pos", "long"), ["doc", "pos"]
            )
            duplicates = duplicates.filter(col("long") | (col("shared") >= min_lines))
        return workspace.keep(
            duplicates.selectExpr("doc", "pos AS start", "pos + shared AS stop"),
            "line-copies",
        )


def _explode_lines(docs: DataFrame, long_line: int) -> DataFrame:
    """Return one row per non-blank line: ``doc``, ``pos``, its digest ``line``, and a ``long`` flag."""
    trimmed_lines = transform(
        F.filter(documents.lines_of(col("text")), documents.has_word),
        lambda line: btrim(line, lit(documents.WHITESPACE_CHARS)),
    )
    digests = transform(
        trimmed_lines,
        lambda line, pos: struct(
            pos.alias("pos"),
            unhex(md5(line)).alias("line"),
            (length(line) >= long_line).alias("long"),
        ),
    )
    doc_lines = (
        documents.select_key_and_text(docs)
        .select("doc", digests.alias("lines"))
        .dropDuplicates(["doc"])
    )
    return doc_lines.select("doc", inline("lines"))


def _assign_line_ids(
    workspace: Workspace, lines: DataFrame, duplicate_counts: DataFrame, n_blocks: int
) -> DataFrame:
    """Encode repeated lines as suffix array symbols, with each line's ID in ``rank``."""
    bucketed = duplicate_counts.withColumn(
        "block", pmod(xxhash64("line"), lit(n_blocks))
    )
    line_ids = workspace.store(
        with_exclusive_running_sum(bucketed, "rank", "size", [], ["block", "line"]),
        "line-ids",
    )
    segment_id = col("pos") - row_number().over(
        Window.partitionBy("doc").orderBy("pos")
    )
    symbols = salted_join_groups(
        lines, line_ids, ["line"], "size", ["doc", "pos"]
    ).withColumn("stretch", segment_id)
    segment_end = F.max("pos").over(Window.partitionBy("doc", "stretch")) + 1
    return workspace.store(
        symbols.select("doc", "pos", segment_end.alias("end"), "rank", "size", "long"),
        "symbols",
    )


def _find_lcp_intervals(
    workspace: Workspace, entries: DataFrame, depths: list[int], block_size: int
) -> DataFrame:
    """Return each entry's ``repeats``: its enclosing LCP interval at each depth, if it has multiple suffixes.

    Each interval records its ``earliest`` occurrence and its common prefix length in lines (``shared``).
    """
    members = entries.withColumn("depth", explode(lit(depths))).filter(
        "length >= depth"
    )
    members = members.withColumns(
        {
            "opens": (col("lcp") < col("depth")).cast("int"),
            "block": floor(col("rank") / block_size),
        }
    )
    members = with_exclusive_running_sum(
        members, "interval", "opens", ["depth"], ["block", "rank"]
    )
    members = workspace.store(
        members.withColumn("interval", col("interval") + col("opens")), "members"
    )
    intervals = members.groupBy("depth", "interval").agg(
        F.min("first").alias("earliest"),
        F.min(when(col("opens") == 1, col("length")).otherwise(col("lcp"))).alias(
            "shared"
        ),
        count("*").alias("entries"),
        F.sum("size").alias("suffixes"),
    )
    intervals = workspace.store(intervals.filter("suffixes > 1"), "intervals")
    return (
        salted_join_groups(
            members, intervals, ["depth", "interval"], "entries", ["rank"]
        )
        .groupBy("rank", "size")
        .agg(collect_set(struct("earliest", "shared")).alias("repeats"))
    )


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    """Remove ``runs`` and concatenate the remaining lines. Run positions count only non-blank lines."""

    def remove_runs(line_numbers: Column) -> Column:
        starts = transform(runs, lambda run: line_numbers[run.start])
        stops = transform(runs, lambda run: line_numbers[run.stop - 1] + 1)
        return array_join(documents.remove_ranges(lines, starts, stops), "\n")

    non_blank_indices = transform(
        lines, lambda line, index: when(documents.has_word(line), index)
    )
    return documents.let(F.filter(non_blank_indices, isnotnull), remove_runs)
