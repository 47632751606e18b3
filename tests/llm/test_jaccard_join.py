import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stagelake.llm import jaccard_join
from stagelake.llm.components import connected_components
from stagelake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from stagelake.llm.minhash import PairTest, similarity_tail_probability
from stagelake.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    sorted_distinct_documents,
    create_documents_df,
    numbered,
    generate_random_text,
    words,
)


def brute_force_clusters(rows, n=5, threshold=0.8):
    ids, token_lists = zip(
        *((doc_id, words(text)) for doc_id, text, _ in sorted_distinct_documents(rows))
    )
    shingle_sets = [
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }
        for tokens in token_lists
    ]
    labels, degrees = list(range(len(ids))), Counter()
    for a, b in combinations(range(len(ids)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if (
            intersection_size
            / (len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size)
            >= threshold
        ):
            degrees.update((a, b))
            low, high = sorted((labels[a], labels[b]))
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    return Counter(
        (ids[index], ids[root], degrees[index], index == root)
        for index, root in enumerate(labels)
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with near-threshold variants, an edit chain, exact duplicates, a shared passage and long texts."""
    rng = random.Random(15)
    base_text = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 40_000)
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    threshold_text = generate_random_text(rng, 19)
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(200)]
        + edit_chain
        + [base_text] * 60
    )
    texts += [
        f"{passage} {generate_random_text(rng, rng.randrange(1, 40))}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        threshold_text,
        threshold_text.rsplit(" ", 3)[0],
        "a b",
        "a  b",
        "a b c",
        "x " * 9,
        "x " * 30,
    ]
    return numbered(rng.sample(texts, len(texts))) + EDGE_CASE_ROWS


@pytest.mark.parametrize("sets_per_block", [jaccard_join.SETS_PER_BLOCK, 25])
def test_clusters_and_degrees_match_brute_force(
    spark, rows, monkeypatch, sets_per_block
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", sets_per_block)
    assert Counter(
        map(tuple, cluster_near_duplicates(create_documents_df(spark, rows)).collect())
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_with_custom_parameters(spark, rows):
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows[-150:]), n=3, threshold=0.7
    ).collect()
    expected = [
        doc_id
        for doc_id, _, _, is_representative in brute_force_clusters(rows[-150:], 3, 0.7)
        if is_representative
    ]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected)
    assert_extra_columns_preserved(deduplicated)


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    assert similarity_tail_probability(0.8, 20, 32) == pytest.approx(
        density[80_000:].sum() / density.sum(), rel=1e-4
    )


@pytest.mark.parametrize("shared, surviving", [(80, 2000), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    pair_test = PairTest.of(0.8, 1e-7)
    unions = np.random.default_rng(16).integers(0, 2**64, (2000, 100), np.uint64)
    n_exclusive = (100 - shared) // 2
    signatures = pair_test.signatures(
        [*unions[:, : shared + n_exclusive], *unions[:, n_exclusive:]]
    )
    assert (
        len(pair_test.survivors(signatures, np.arange(2000), np.arange(2000, 4000))[0])
        == surviving
    )
    minhashes = signatures.view(np.uint16)
    assert (minhashes[:2000] == minhashes[2000:]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path_nodes = random.Random(17).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(path_nodes, path_nodes[1:])] + [
        (999, leaf) for leaf in range(100, 300)
    ]
    with Workspace(spark) as workspace:
        root_by_node = dict(
            connected_components(
                workspace, spark.createDataFrame(edges, "node long, parent long")
            ).collect()
        )
    assert root_by_node == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
