import random
from collections import Counter

from pyspark.sql.functions import col

from stagelake.llm.quality import QualityRules, apply_quality_rules, with_text_measures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_random_text,
    words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_random_words(rng, n_words):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "b",
        "a",
        "b",
        "é&&",
        "<😀>",
        "#*$%|^",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    texts += [
        generate_random_text(rng, length, vocabulary=2) for length in range(40)
    ] + ["x " * 6, generate_random_text(rng, 100_000, 12)]
    result = with_text_measures(
        create_documents_df(spark, numbered(texts) + EDGE_CASE_ROWS)
    ).collect()
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == brute_force_metrics(
            row.text
        )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    rng = random.Random(7)
    notice = (
        "Copyright {} by the  makers of this made-up site, who keep all their rights"
    )
    bodies = [generate_random_words(rng, 30) for _ in range(50)]
    rows = [
        (n, f"{notice.format(n)}\n{bodies[n]}\n {notice.format(n).upper()}\r", None)
        for n in range(40)
    ]
    rows += [(n, f"{notice.format(n)}\n{bodies[n]}", "rare") for n in range(40, 43)]
    rows += [
        (50, f"{notice.format(1)}\n{generate_random_words(rng, 3)}", None),
        (51, "twice\n" * 5 + bodies[45], "rare"),
    ]
    rows += [rows[40], *EDGE_CASE_ROWS]
    result = apply_quality_rules(
        create_documents_df(spark, rows), col("source")
    ).collect()
    by_id = {row.doc_id: row for row in result}

    assert len(result) == len(rows)
    assert all(
        (by_id[n].text, by_id[n].n_removed_lines, by_id[n].kept) == (bodies[n], 2, True)
        for n in range(40)
    )
    assert all(
        (by_id[n].n_removed_lines, by_id[n].kept) == (0, True) for n in (40, 41, 42, 51)
    )
    assert (by_id[50].base_failed, by_id[50].depleted, by_id[50].kept) == (
        False,
        True,
        False,
    )
    assert (by_id[900].text, by_id[900].base_failed, by_id[900].kept) == (
        None,
        True,
        False,
    )
    assert_extra_columns_preserved(result)


def test_removes_same_frequent_line_from_small_and_large_hosts(spark):
    rng = random.Random(9)
    notice = generate_random_words(rng, 20)
    rows = []
    expected = {}
    for host, n_docs in (("small", 10), ("hot", 1000)):
        for n in range(n_docs):
            body = (
                "in three documents only\n" if 4 <= n < 7 else ""
            ) + generate_random_words(rng, 30 if n else 3)
            expected[len(rows)] = (body, int(n < 4), n == 0, n > 0)
            rows.append((len(rows), f"{notice}\n{body}" if n < 4 else body, host))
    result = apply_quality_rules(
        create_documents_df(spark, rows), col("source")
    ).collect()
    assert {
        row.doc_id: (row.text, row.n_removed_lines, row.depleted, row.kept)
        for row in result
    } == expected


def test_removes_only_lines_above_per_host_document_frequency_ratio(spark):
    rng = random.Random(8)
    texts = [
        ("common\n" if n < 6 else "scarce\n" if n < 11 else "")
        + generate_random_words(rng, 12)
        for n in range(20)
    ]
    result = apply_quality_rules(
        create_documents_df(spark, numbered(texts)),
        col("source"),
        QualityRules(max_line_share=0.25),
    )
    assert sorted(
        row.doc_id for row in result.collect() if row.n_removed_lines
    ) == list(range(6))


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(create_documents_df(spark, []), col("source")).collect()
        == []
    )
