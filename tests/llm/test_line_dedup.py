import os
import random
from collections import Counter

import pytest

from stagelake.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from stagelake.llm.suffix_array import build_suffix_array
from stagelake.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    sorted_distinct_documents,
    create_documents_df,
    numbered,
    words,
)


def brute_force_line_dedup(rows, min_lines, long_line):
    """Deduplicate by comparing each run of ``min_lines`` lines, or single long line, with all earlier runs."""
    seen, results = set(), {}
    for doc_id, text, _ in sorted_distinct_documents(rows):
        lines = (text or "").split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if words(line)]
        stripped_lines, duplicate_positions = [
            lines[index].strip(" \t\r\x0b\x0c") for index in nonblank_indices
        ], set()
        for start, line in enumerate(stripped_lines):
            for length in {min_lines, 1 if len(line) >= long_line else min_lines}:
                run = tuple(stripped_lines[start : start + length])
                if len(run) == length and run in seen:
                    duplicate_positions.update(range(start, start + length))
                if len(run) == length:
                    seen.add(run)
        removed_indices = {
            n
            for pos in duplicate_positions
            for n in range(
                nonblank_indices[pos],
                nonblank_indices[pos + (pos + 1 in duplicate_positions)] + 1,
            )
        }
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id] = (
            deduplicated_text if removed_indices else text,
            len(duplicate_positions),
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(2)
    sequences = [
        "banana",
        "ananas",
        "banana",
        "a" * 19,
        *("".join(rng.choices("ab", k=14)) for _ in range(8)),
    ]
    positions = [
        (doc, pos)
        for doc, sequence in enumerate(sequences)
        for pos in range(len(sequence))
    ]
    letters = sorted("".join(sequences))
    suffixes = sorted(sequences[doc][pos:] for doc, pos in positions)
    symbols = [
        (
            doc,
            pos,
            len(sequences[doc]),
            letters.index(sequences[doc][pos]),
            letters.count(sequences[doc][pos]),
        )
        for doc, pos in positions
    ]
    with Workspace(spark) as workspace:
        symbols_df = spark.createDataFrame(
            symbols, "doc long, pos int, end int, rank long, size long"
        )
        ranks, entries = (
            result.collect()
            for result in build_suffix_array(
                workspace, workspace.store(symbols_df, "symbols"), block=7
            )
        )
    assert sorted((row.doc, row.pos, row.rank) for row in ranks) == [
        (doc, pos, suffixes.index(sequences[doc][pos:])) for doc, pos in positions
    ]
    assert {row.rank: row.lcp for row in entries} == {
        rank: (
            len(os.path.commonprefix([suffixes[rank - 1], suffixes[rank]]))
            if rank
            else 0
        )
        for rank in map(suffixes.index, suffixes)
    }


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    sample_lines = [
        "a",
        "b",
        " c\r",
        "c",
        "d",
        "e",
        "",
        "  ",
        "a long line of boilerplate",
        "another long line",
    ]
    texts = [
        "\n".join(
            rng.choice(sample_lines) if rng.random() < 0.8 else str(rng.random())
            for _ in range(rng.randrange(9))
        )
        for _ in range(60)
    ]
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = (
        numbered(
            [*texts, *["hot\ncopy"] * 80, long_text, "line 7\nline 8\nline 9\nown"]
        )
        + EDGE_CASE_ROWS
    )
    result = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, long_line=15
    ).collect()
    expected = brute_force_line_dedup(rows, min_lines, long_line=15)
    assert Counter(
        (row.doc_id, (row.text, row.n_removed_lines)) for row in result
    ) == Counter((doc_id, expected[doc_id]) for doc_id, _, _ in rows)
    assert_extra_columns_preserved(result)


def test_finds_maximal_repeated_line_runs(spark):
    texts = ["a\nb\nc", "x\na\n\nb\nc\ny\nb", "z\nz\nz"]
    runs = find_repeated_line_runs(
        create_documents_df(spark, numbered(texts))
    ).collect()
    assert sorted(map(tuple, runs)) == [(1, 1, 4), (1, 5, 6), (2, 1, 3)]


def test_keeps_only_first_occurrence_of_short_line_between_unique_lines(spark):
    texts = [f"head {n}\nAll rights reserved.\ntail {n}" for n in range(5)] + [
        "Yes.\nown\nYes."
    ]
    result = remove_repeated_lines(
        create_documents_df(spark, numbered(texts))
    ).collect()
    expected = [
        (texts[0], 0),
        *((f"head {n}\ntail {n}", 1) for n in range(1, 5)),
        ("Yes.\nown", 1),
    ]
    assert {row.doc_id: (row.text, row.n_removed_lines) for row in result} == dict(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
