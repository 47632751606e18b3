"""Tests for the predefined corpus queries and the corpus pipeline."""

import base64
import hashlib
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from stagelake.llm import queries, queries_sql, warc
from stagelake.sources import scratch
from tests.helpers import collect_row_counts, data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_random_text,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.deduplicated_passages, queries_sql.DEDUPLICATED_PASSAGES),
    ],
    ids=["exact_duplicates", "deduplicated_passages"],
)
def test_query_matches_reference_sql(spark, query, sql):
    dataset_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{dataset_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        result = query(spark, dataset_dir)
        assert (result.columns, collect_row_counts(result)) == (
            expected.columns,
            collect_row_counts(expected.fetchall()),
        )


def test_archived_pages_are_assembled_with_payloads(spark, tmp_path, monkeypatch):
    # The pages are synthetic test data.
    htmls = ["<p>é</p>", "<p>é</p>", None, *(f"<p>{n}</p>" for n in range(40))]
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    original_assemble = warc.assemble_captures
    assembled = []

    def spy_assemble(records):
        assembled.append(original_assemble(records))
        return assembled[-1]

    monkeypatch.setattr(warc, "assemble_captures", spy_assemble)
    result = queries.archived_pages(spark, str(tmp_path)).collect()
    payloads = [(html or "").encode() for html in htmls]
    assert Counter(
        (row.original or row).response.payload for row in assembled[0].collect()
    ) == Counter(payloads)
    assert sorted(
        (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to)
        for row in result
    ) == [
        (
            n,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            0 if n == 1 else None,
        )
        for n, payload in enumerate(payloads)
    ]


def test_archived_pages_materialize_each_payload_once_outside_archives(
    spark, tmp_path, monkeypatch
):
    # The synthetic pages use random bytes so that compression cannot hide extra copies.
    rng = random.Random(3)
    n_pages = 40
    n_bytes = 100_000
    pages = [
        (n, "https://example.org/", base64.b64encode(rng.randbytes(n_bytes)).decode())
        for n in range(n_pages)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    shared_dir = tmp_path / "shared"
    original_exit = scratch.Workspace.__exit__
    ratios_before_cleanup = []

    def get_storage_ratio():
        return sum(file.stat().st_size for file in shared_dir.rglob("part-*")) / (
            n_pages * n_bytes
        )

    def spy_exit(workspace, *exc_info):
        ratios_before_cleanup.append(get_storage_ratio())
        original_exit(workspace, *exc_info)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(shared_dir))
    monkeypatch.setattr(scratch.Workspace, "__exit__", spy_exit)
    result = queries.archived_pages(spark, str(tmp_path))
    assert collect_row_counts(result, "page_id", "payload_bytes") == collect_row_counts(
        [(n, len(html)) for n, _, html in pages]
    )
    assert max(ratios_before_cleanup) < 2.5 and get_storage_ratio() < 1.5


def write_corpus(spark, dataset_dir, rows, toxic_ids):
    docs = create_documents_df(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "kept": lit("theirs")}
    )
    docs.write.parquet(f"{dataset_dir}/documents.parquet")
    toxic = col("doc_id").isin(toxic_ids).cast("int").alias("toxic")
    docs.select("doc_id", lit(1).alias("quality"), toxic).filter(
        "doc_id % 5 != 0"
    ).write.parquet(f"{dataset_dir}/labels.parquet")
    return str(dataset_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(18)
    clean = [generate_random_text(rng, 150) for _ in range(120)]
    footer = generate_random_text(rng, 12)
    # "grobnik" is an insult made up for the test.
    toxic = [
        f"{generate_random_text(rng, 40)} grobnik grobnik grobnik" for _ in range(30)
    ]
    duplicates = [
        f"{clean[0]} more",
        clean[1],
        f"own first line\n{footer}",
        f"own second line\n{footer}",
    ]
    dataset_dir = write_corpus(
        spark,
        tmp_path,
        numbered(clean + toxic + duplicates) + EDGE_CASE_ROWS,
        list(range(120, 150)),
    )
    result = corpus_pipeline.run(spark, dataset_dir).collect()

    id_counts = Counter(row.doc_id for row in result)
    by_id = {row.doc_id: row for row in result}
    assert set(id_counts) == {*range(120), 152, 153, 903, 904, None, -5}
    assert set(id_counts.values()) == {1, 2}
    assert (by_id[152].n_chars, by_id[153].n_chars, by_id[153].n_tokens) == (
        len(duplicates[2]),
        15,
        3,
    )
    assert {row.kept for row in result} == {"theirs"}
    assert_extra_columns_preserved(result)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [0])).collect()
        == []
    )
