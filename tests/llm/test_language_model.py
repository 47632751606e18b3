import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stagelake.llm.language_model import BUCKETS_PER_ORDER, fit_mixture, score_documents
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, numbered, words

END, START = ("end",), ("start",)


def extract_token_contexts(text):
    """Pair each token with its contexts of zero, one and two preceding tokens."""
    tokens = [START, START, *(word.encode().lower() for word in words(text)), END]
    return [
        ([tuple(tokens[pos - n : pos]) for n in range(3)], tokens[pos])
        for pos in range(2, len(tokens))
    ]


def count_ngrams(texts):
    return Counter(
        key
        for text in texts
        for contexts, token in extract_token_contexts(text)
        for c in contexts
        for key in ((c, token), (c, None))
    )


def estimate_probabilities(get_count, contexts, token, vocab_size):
    """Return a token's bucket and probability estimates, from uniform up to its longest observed context."""
    seen_contexts = [context for context in contexts if get_count((context, None))]
    frequency_bucket = (
        get_count((seen_contexts[-1], None)).bit_length()
        if len(seen_contexts) > 1
        else 0
    )
    probs = [
        get_count((context, token)) / get_count((context, None))
        for context in seen_contexts
    ]
    return len(seen_contexts) * BUCKETS_PER_ORDER + frequency_bucket, [
        1 / (vocab_size + 1),
        *probs,
    ]


def generate_markov_text(rng, n_words):
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] * 5 + word_ids[-2]) % 12
            if rng.random() < 0.8
            else rng.randrange(300)
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = (
        numbered(
            [generate_markov_text(rng, rng.randrange(2, 90)) for _ in range(300)]
            + [generate_markov_text(rng, 30_000)]
        )
        + EDGE_CASE_ROWS
    )
    train_texts = [text for doc_id, text, _ in rows if doc_id is None or doc_id % 5]
    result = score_documents(create_documents_df(spark, rows), col("doc_id") % 5 == 0)
    counts = count_ngrams(train_texts)
    vocab_size = sum(
        1 for context, token in counts if context == () and token is not None
    )
    return (
        rows,
        train_texts,
        counts,
        vocab_size,
        result.scores.collect(),
        result.weights,
    )


def test_scores_match_brute_force(corpus):
    rows, _, counts, vocab_size, scores, weights = corpus
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _, _ in rows
    )
    texts = {doc_id: text for doc_id, text, _ in rows}
    total_tokens = counts[(), None]
    for row in scores:
        tokens = extract_token_contexts(texts[row.doc_id])
        estimates = [
            estimate_probabilities(counts.__getitem__, *token, vocab_size)
            for token in tokens
        ]
        unigram_counts = [counts[(), token] for _, token in tokens]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(map(bool, unigram_counts)),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (total_tokens + vocab_size + 1))
                for c in unigram_counts
            )
        )
        assert row.score == pytest.approx(
            sum(math.log10(weights[bucket, : len(p)] @ p) for bucket, p in estimates)
        )


def test_weights_approximate_exact_deleted_estimation(corpus):
    _, train_texts, counts, vocab_size, _, weights = corpus
    by_bucket = defaultdict(list)
    for text in train_texts:
        held_out_counts = count_ngrams([text])
        for token in extract_token_contexts(text):
            bucket, probs = estimate_probabilities(
                lambda key: counts[key] - held_out_counts[key], *token, vocab_size
            )
            by_bucket[bucket].append(probs)
    assert len(by_bucket) > 10
    assert np.allclose(weights.sum(axis=1), 1)
    for bucket, probs in by_bucket.items():
        exact_weights = fit_mixture(np.array(probs), np.ones(len(probs)))
        loss = (
            np.log(np.array(probs) @ exact_weights).mean()
            - np.log(np.array(probs) @ weights[bucket, : len(exact_weights)]).mean()
        )
        assert loss < 0.01


def test_expectation_maximization_recovers_known_mixture_weights():
    component_probs = np.array([[0.9, 0.2], [0.1, 0.8]])
    assert fit_mixture(
        component_probs, 1e6 * (component_probs @ [0.3, 0.7])
    ) == pytest.approx([0.3, 0.7], abs=1e-3)


def test_model_outperforms_unigram_baseline_on_held_out_texts(corpus):
    held_out = [row for row in corpus[4] if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        create_documents_df(spark, numbered(["a b", None])), lit(True), order=2
    ).scores.collect()
    assert sorted(
        (row.n_tokens, row.n_known, row.base_score, row.score) for row in scores
    ) == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(create_documents_df(spark, []), lit(False)).scores.collect()
        == []
    )
