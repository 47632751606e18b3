"""Mix sources to target weights by systematic sampling.

Each document's expected copy count is ``target / source_size``. The running sum of these counts, plus
one random offset per source, assigns each document an interval, and the document is emitted once per
integer in that interval. Its copy count is therefore the expected count rounded up or down.

Documents are sorted by size so that adjacent rounding errors cancel. A source's sampled word count
then differs from its target by at most the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stagelake.llm.documents import (
    document_key,
    replicate_documents,
    text_or_empty,
    word_count,
)
from stagelake.operators.skew import salted_join_groups, with_exclusive_running_sum
from stagelake.sources.scratch import Workspace

# Decimals keep the running sums exact regardless of summation order.
DECIMAL_TYPE = "decimal(24, 14)"
BUCKETS_PER_SIZE = 256


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Compute how many times each document is sampled into the mix.

    A budget of ``share`` times the corpus word count is split in proportion to the ``weight`` of each
    ``source`` in ``weights``. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed by weight. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``
    (sampled words), ``source`` and ``copies``. The result depends only on the input rows and ``seed``.

    Null is a valid source. Sources without a positive weight and texts without words are never sampled.
    Duplicate rows count as one document, assigned to their minimum source. Empty input returns no rows,
    and other columns are ignored.
    """
    return _sample_documents(docs, weights, share, max_repeats, seed).select(
        col("doc.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Return the mix described by :func:`plan_mix`, with one unchanged row per sampled copy of a document."""
    return replicate_documents(
        docs, _sample_documents(docs, weights, share, max_repeats, seed)
    )


def _sample_documents(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int
) -> DataFrame:
    if share < 0 or max_repeats < 0:
        raise ValueError("neither the share nor the number of repeats can be negative")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = docs.select(
            document_key().alias("doc"),
            word_count(text_or_empty()).alias("size"),
            source_key,
        )
        doc_sizes = workspace.store(
            doc_sizes.groupBy("doc", "size").agg(F.min("origin").alias("origin")),
            "sizes",
        )
        sources = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        weights = weights.groupBy(source_key).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = workspace.store(
            _with_targets(sources.join(weights, "origin", "left"), share, max_repeats),
            "targets",
        )

        expected_copies = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0)
        doc_hash = xxhash64("doc", lit(seed))
        population = salted_join_groups(
            doc_sizes, sources, ["origin"], "documents", ["doc"]
        ).withColumns(
            {
                "expected": expected_copies.cast(DECIMAL_TYPE),
                "size_class": floor(sqrt("size")),
                "lot": pmod(doc_hash, lit(BUCKETS_PER_SIZE)),
                "turn": struct(doc_hash.alias("draw"), "doc"),
            }
        )
        population = with_exclusive_running_sum(
            workspace.store(population, "line"),
            "before",
            "expected",
            ["origin"],
            ["size_class", "size", "lot", "turn"],
        )
        offset = (pmod(xxhash64("origin", lit(seed)), lit(10**12)) / 10**12).cast(
            DECIMAL_TYPE
        )
        start = col("before") + offset
        copies = (floor(start + col("expected")) - floor(start)).cast("bigint")
        return workspace.keep(
            population.select(
                "doc", "origin", "size", "source_size", "target", copies.alias("copies")
            ),
            "mix",
        )


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target`` by water-filling. The unpartitioned windows process one row per source.

    Sources reach their cap in order of cap-to-weight ratio. For each source, assuming all earlier ones are
    capped, the remaining budget gives a fill level in words per unit weight. The true level is the maximum.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    ordered_window = Window.orderBy(try_divide(cap, weight), "origin")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        F.sum("source_size").over(full_window) * float(share)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    fill_level = coalesce(F.max("level").over(full_window), lit(0.0))
    return sources.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    ).select(
        "origin",
        "documents",
        "source_size",
        least(cap, fill_level * weight).alias("target"),
    )
