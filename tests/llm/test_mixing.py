import math
import random
from collections import Counter, defaultdict

import pytest

from stagelake.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_random_text,
    words,
)


def compute_capped_targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: (budget - sum(capped_targets.values()))
            * uncapped_weights[source]
            / sum(uncapped_weights.values())
            for source in uncapped_weights
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "Zed", "web", "é", None, "books"], [12, 1, 3, 6, 2, 1], k=900
    )
    generated_rows = [
        (1000 + n, generate_random_text(rng, int(rng.lognormvariate(3, 1))), source)
        for n, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        (1, generate_random_text(rng, 20_000), "hot"),
        (2, None, "only nulls"),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = create_documents_df(spark, rows)
    return plan_mix(docs, assign_cyclic_weights(docs, [3, 1, 2]), 1.5, 2).collect()


def test_targets_match_iterative_allocation_and_are_met(rows, plan):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in set(rows):
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total(), 2
    )
    assert sorted(row.size for row in plan) == sorted(
        len(words(text)) for _, text, _ in set(rows)
    )
    for row in plan:
        by_source[row.source].append(row)
        expected_copies = row.target / row.source_size if row.size else 0
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies) <= 2
        )
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, rows, plan):
    docs = create_documents_df(spark, rows[::-1], partitions=7)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, [3, 1, 2]), 1.5, 2)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in plan}
    )
    assert_extra_columns_preserved(mixed_df.take(5))


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs = create_documents_df(
        spark, [(n, "two words", "web" if n < 100 else "unlisted") for n in range(200)]
    )
    weights = spark.createDataFrame(
        [("web", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    first_ids, second_ids = (
        {
            row.doc_id
            for row in plan_mix(docs, weights, 0.25, 2, seed).collect()
            if row.copies
        }
        for seed in (0, 1)
    )
    assert (
        len(first_ids) == len(second_ids) == 50
        and first_ids != second_ids
        and max(first_ids | second_ids) < 100
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.5, 2).collect() == []
