import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from stagelake.llm import queries
from stagelake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from stagelake.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from tests.helpers import data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_random_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Build a labeled corpus with synthetic toxic words: insults start with "grob" and threats with "zerk"."""
    rng, texts, labels = random.Random(10), [], []
    for doc_id in range(900):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.15
        stems = (["Grob"] * has_insult + ["zerk"] * has_threat) * 3
        toxic_words = [
            stem + rng.choice(["nik", "ish!", "s", "ER,", "ón"]) for stem in stems
        ]
        tokens = generate_random_text(rng, rng.randrange(5, 120)).split() + toxic_words
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return numbered(texts), labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    rows, labels = corpus
    edge_case_labels = [
        (900, 0, None, 0),
        (904, None, None, None),
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        labels[0],
    ]
    labels_df = spark.createDataFrame(labels[:600] + edge_case_labels, LABELS_SCHEMA)
    return train_chain(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df, CATEGORIES
    )


def test_predicts_all_categories_accurately_on_held_out_texts(spark, corpus, chain):
    rows, labels = corpus
    scored = score_toxicity(
        create_documents_df(spark, rows[600:]), chain, reject=["toxic"]
    ).collect()
    is_correct = [
        (row.p_insult > 0.5, row.p_threat > 0.5, not row.kept) == labels[row.doc_id][1:]
        for row in scored
    ]
    assert np.mean(is_correct) >= 0.98


def test_last_classifier_uses_earlier_categories_as_features(chain):
    assert [len(weights) - len(chain.features) for weights in chain.weights] == [
        1,
        2,
        3,
    ]
    assert min(chain.weights[-1][-2:]) > 0.1
    assert ClassifierChain.from_json(chain.to_json()) == chain


def test_overfit_category_gets_low_weight(spark):
    # Labels are random per group of texts, so a model can only predict them through label leakage.
    rng, texts, labels = random.Random(11), [], []
    for group_id in range(400):
        label = int(rng.random() < 0.03)
        for _ in range(2):
            labels.append((len(texts), label, 0, label))
            texts.append(f"x{group_id:03} {generate_random_text(rng, 3, 9)}")
    model = train_chain(
        create_documents_df(spark, numbered(texts)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert model.weights[-1][-1] < 0.5


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, chain):
    long_text = generate_random_text(random.Random(12), 100_000)
    rows = [
        (1, long_text, "web"),
        (2, long_text + " grobs zerks" * 2000, "web"),
        *EDGE_CASE_ROWS,
    ]
    scored = score_toxicity(
        create_documents_df(spark, rows), chain, reject=["toxic"]
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and all(
        row.kept == (row.doc_id != 2) for row in scored
    )
    assert by_id[2].p_toxic > 5 * by_id[1].p_toxic
    assert_extra_columns_preserved(scored)


def test_detects_toxic_passage_anywhere_in_long_text(spark, chain):
    # The toxic words are synthetic test data.
    clean_words = generate_random_text(random.Random(14), 20_037).split()
    toxic_words = ["grobs", "zerks"] * 3
    texts = [
        " ".join(clean_words[:pos] + toxic_words + clean_words[pos:])
        for pos in (0, 197, 9_998, len(clean_words))
    ]
    scored = score_toxicity(
        create_documents_df(spark, numbered([*texts, " ".join(clean_words)]), 1),
        chain,
        reject=["toxic"],
    ).collect()
    assert [row.doc_id for row in scored if row.kept] == [len(texts)]


def test_rejects_nothing_without_training_examples(spark):
    untrained_model = train_chain(
        create_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert untrained_model.probabilities(pa.array(["any text"])).tolist() == [
        [0.5, 0.5, 0.5]
    ]
    assert all(
        row.kept
        for row in score_toxicity(
            create_documents_df(spark, EDGE_CASE_ROWS), untrained_model, CATEGORIES
        ).collect()
    )
    assert (
        score_toxicity(
            create_documents_df(spark, []), untrained_model, CATEGORIES
        ).collect()
        == []
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(13)
    empty = np.zeros(0, int)
    matrix = SparseMatrix(empty, empty, empty, (20_000, 0)).beside(
        rng.normal(size=(20_000, 3))
    )
    labels = rng.random(20_000) < sigmoid(matrix.times(np.array([2.0, -1.0, 0.0])))
    assert fit_logistic(matrix, labels, np.ones(20_000, bool), 0.1) == pytest.approx(
        [2, -1, 0], abs=0.1
    )


def test_held_out_accuracy_on_generated_corpus(spark):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    model = train_chain(
        docs,
        labels.filter(~held_out).withColumn("junk", 1 - col("quality")),
        queries.CATEGORIES,
    )
    scored = score_toxicity(
        docs.join(labels.filter(held_out), "doc_id"), model, ["toxic"]
    )
    rejection_rates = dict(
        scored.groupBy("toxic").agg(avg((~col("kept")).cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.85 and rejection_rates[0] <= 0.01
