import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stagelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from stagelake.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    sorted_distinct_documents,
    create_documents_df,
    numbered,
    generate_random_text,
)


@given(st.data(), st.sampled_from([0, 1, 5, 17, 56]))
def test_filter_serialization_and_merge_are_lossless(data, bits):
    partitions = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), max_size=300), min_size=1, max_size=5
        )
    )
    filters = [
        QuotientFilter.from_bytes(
            QuotientFilter.of(np.array(p, np.int64), bits).to_bytes()
        )
        for p in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(filters).entries()
    assert list(zip(fingerprints, counts)) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_collision_shifts_run_past_canonical_slot():
    quotient_filter = QuotientFilter.of(
        np.array([0b00_01, 0b00_10, 0b01_11, 0b01_11]), bits=4
    )
    assert quotient_filter.occupied.tolist() == [True, True, False, False]
    assert quotient_filter.run_ends.tolist() == [False, True, True, False]
    assert (quotient_filter.remainders.tolist(), quotient_filter.counters.tolist()) == (
        [1, 2, 3, 0],
        [1, 1, 2, 0],
    )


@pytest.mark.parametrize("fingerprint_bits", [56, 5])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 200_000)
    texts = [
        "a  b",
        "a\t\nb",
        "a b ",
        "A b",
        "a b",
        " ",
        long_text,
        long_text + " ",
        long_text,
        *["hot copy"] * 150,
    ]
    rows = (
        numbered(texts + [generate_random_text(rng, 4) for _ in range(20)])
        + EDGE_CASE_ROWS
    )
    groups = defaultdict(list)
    for doc_id, text, _ in sorted_distinct_documents(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert Counter(
        map(
            tuple,
            exact_duplicates(
                create_documents_df(spark, rows), fingerprint_bits
            ).collect(),
        )
    ) == Counter(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "x  y", "web"),
        (1, "x y", None),
        (1, "x y", None),
        (1, "same id, other text", "web"),
    ]
    deduplicated = drop_exact_duplicates(create_documents_df(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in deduplicated) == [
        (1, "same id, other text"),
        (1, "x y"),
    ]
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []
