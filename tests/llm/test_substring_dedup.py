import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stagelake.llm import substring_dedup
from stagelake.llm.documents import select_key_and_text
from stagelake.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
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


def brute_force_substring_dedup(rows, k):
    seen, results = set(), {}
    for doc_id, text, _ in sorted_distinct_documents(rows):
        tokens = words(text)
        ngrams = [
            tuple(tokens[start : start + k]) for start in range(len(tokens) - k + 1)
        ]
        duplicate_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(k)
        }
        seen.update(ngrams)
        results[doc_id] = (
            tuple(
                word
                for pos, word in enumerate(tokens)
                if pos not in duplicate_positions
            ),
            len(duplicate_positions),
        )
    return results


def passages(rng):
    """Generate duplicates, excerpts and edits of one passage, plus repetitive and very long texts."""
    passage = generate_random_text(rng, 160).split()
    long_text = generate_random_text(rng, 60_000)
    spans = [(rng.randrange(100), rng.randrange(45, 90)) for _ in range(30)]
    excerpts = [
        f"{generate_random_text(rng, 5)} {' '.join(passage[start : start + n])}\n{generate_random_text(rng, 5)}"
        for start, n in spans
    ]
    edited = [
        " ".join([*passage[:pos], "edit", *passage[pos + 1 :]])
        for pos in rng.choices(range(160), k=60)
    ]
    return [
        *excerpts,
        *edited,
        *[" ".join(passage)] * 70,
        "ha ho " * 80,
        "ho ha " * 30,
        long_text,
        long_text[5000:200_000],
    ]


def tangled(rng):
    """Generate texts from a vocabulary so small that the graph branches at nearly every node."""
    return [
        generate_random_text(rng, rng.randrange(30), vocabulary=4) for _ in range(80)
    ]


@pytest.mark.parametrize("k, make", [(50, passages), (5, tangled), (2, tangled)])
def test_substring_dedup_matches_brute_force(spark, k, make):
    rows = numbered(make(random.Random(k))) + EDGE_CASE_ROWS
    result = remove_repeated_spans(create_documents_df(spark, rows), k).collect()
    expected = brute_force_substring_dedup(rows, k)
    assert Counter(
        (row.doc_id, (tuple(words(row.text)), row.n_removed)) for row in result
    ) == Counter((doc_id, expected[doc_id]) for doc_id, _, _ in rows)
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert all(row.text == texts[row.doc_id] for row in result if not row.n_removed)
    assert_extra_columns_preserved(result)


def test_merges_paths_with_same_source_into_one_span(spark):
    texts = ["x a b c d e f", "y y a b c d e f z", "b c d"]
    spans = find_repeated_spans(
        create_documents_df(spark, numbered(texts)), k=3
    ).collect()
    assert sorted(map(tuple, spans)) == [(1, 2, 8, 0, 1), (2, 0, 3, 0, 2)]


def test_verification_rejects_candidate_span_that_differs_from_source(spark):
    texts = select_key_and_text(
        create_documents_df(spark, numbered(["a b c d", "b c d"]))
    )
    keys = texts.agg(F.max("doc").alias("doc"), F.min("doc").alias("first"))
    candidate_spans = keys.withColumn("at", explode(lit([0, 1]))).selectExpr(
        "doc",
        "0 AS start",
        "3 AS length",
        "struct(first AS doc, at AS start) AS source",
    )
    with Workspace(spark) as workspace:
        verified = substring_dedup._verify_spans(
            workspace, workspace.store(candidate_spans, "claims"), texts
        ).collect()
    assert [row.source.start for row in verified] == [1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
