"""Build a suffix array and longest common prefix (LCP) values by prefix doubling on DataFrames.

Sequences are stored as rows of ``doc, pos, end, rank, size``, one per symbol, where ``pos`` is the symbol's
position and ``end`` is the exclusive end of its sequence. A suffix's ``rank`` is the number of smaller
suffixes, i.e. its first index in the suffix array, and ``size`` is the number of suffixes with that rank.
Input ranks compare only the first symbol. Each step doubles the compared prefix length and drops
sequences that are fully ranked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lead, lit, struct, when

from stagelake.operators.skew import salted_join_groups, with_exclusive_running_sum
from stagelake.sources.scratch import Workspace


def build_suffix_array(
    workspace: Workspace, symbols: DataFrame, block: int
) -> tuple[DataFrame, DataFrame]:
    """Sort all suffixes of the materialized ``symbols`` and return their ranks and the suffix array entries.

    The ranks have the same columns as the input. Identical suffixes share one entry, with ``rank``,
    ``size``, ``length``, their ``first`` occurrence (``doc``, ``pos``), and ``lcp``, the length of the
    prefix shared with the previous entry. Running sums are computed in blocks of ``block`` ranks; the
    optimal block size is the square root of the number of symbols.
    """
    levels = [
        symbols.select("doc", "pos", "end", "rank", "size", lit(True).alias("refined"))
    ]
    while not levels[-1].filter(_is_tied(len(levels) - 1)).isEmpty():
        levels.append(
            _prefix_doubling_step(workspace, levels[-1], len(levels) - 1, block)
        )
    resolved = (
        level_df.filter(col("refined") & ~_is_tied(level))
        for level, level_df in enumerate(levels)
    )
    ranks = workspace.store(
        reduce(DataFrame.union, resolved).drop("refined").hint("rebalance"), "suffixes"
    )
    entries = ranks.groupBy(
        "rank", "size", (col("end") - col("pos")).alias("length")
    ).agg(F.min(struct("doc", "pos")).alias("first"))
    return ranks, _with_lcp(workspace, workspace.store(entries, "entries"), levels[:-1])


def _is_tied(level: int) -> Column:
    """Return whether another suffix starts with the same ``2**level`` symbols."""
    return (col("size") > 1) & (col("end") - col("pos") >= 2**level)


def _prefix_doubling_step(
    workspace: Workspace, ranks: DataFrame, level: int, block: int
) -> DataFrame:
    """Break ties between prefixes of ``2**level`` symbols using the rank of the suffix that follows each one."""
    sequence_window = Window.partitionBy("doc", "end").orderBy("pos")
    # Retain a suffix while an earlier tied suffix in the same sequence may still need its rank.
    with_next = ranks.withColumns(
        {
            "next": lead("rank", 2**level, -1).over(sequence_window),
            "needed": F.max(_is_tied(level)).over(sequence_window),
        }
    )
    tied = with_next.filter(_is_tied(level)).drop("size")
    carried_over = with_next.filter(col("needed") & ~_is_tied(level))
    pairs = tied.groupBy("rank", "next").agg(count("*").alias("size"))
    pairs = pairs.withColumn("block", floor(col("next") / block))
    pairs = workspace.store(
        with_exclusive_running_sum(
            pairs, "smaller", "size", ["rank"], ["block", "next"]
        ),
        "pairs",
    )
    refined = salted_join_groups(
        tied, pairs, ["rank", "next"], "size", ["doc", "pos"]
    ).withColumns({"rank": col("rank") + col("smaller"), "refined": lit(True)})
    carried_over = carried_over.withColumn("refined", lit(False))
    return workspace.store(
        refined.select(ranks.columns).union(carried_over.select(ranks.columns)), "ranks"
    )


def _with_lcp(
    workspace: Workspace, entries: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Add ``lcp`` by binary lifting, highest bit first: equal ranks at a level mean ``2**level`` matching symbols."""
    previous_entries = entries.select(
        (col("rank") + col("size")).alias("rank"), col("first").alias("before")
    )
    pairs = entries.join(previous_entries, "rank", "left").withColumn("lcp", lit(0))
    for level, level_df in reversed(list(enumerate(levels))):
        prefixes = level_df.filter(_is_tied(level)).select("doc", "pos", "rank")
        for side in ("first", "before"):
            pairs = pairs.withColumns(
                {"doc": col(side).doc, "pos": col(side).pos + col("lcp")}
            ).join(
                prefixes.withColumnRenamed("rank", f"{side}_rank"),
                ["doc", "pos"],
                "left",
            )
        increment = when(col("first_rank") == col("before_rank"), 2**level).otherwise(0)
        pairs = pairs.select(
            *entries.columns, "before", (col("lcp") + increment).alias("lcp")
        )
    return workspace.store(pairs.drop("before"), "entries")
