"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of every order. The weights depend on a *bucket*, defined by the longest context seen in
training and its count on a log2 scale. They are fitted by expectation-maximisation (EM) on
leave-one-out counts: each training document is subtracted from the counts and predicted from the rest.

All training tokens contribute to the fit. Estimates are quantised to log2 steps of 0.5 and aggregated
into a histogram, so EM iterates over a bounded table per bucket rather than the corpus.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, shiftright, struct

from stagelake.llm import arrays, counting, tasks
from stagelake.llm.counting import Chunk
from stagelake.llm.documents import text_or_empty
from stagelake.sources.scratch import Workspace

ORDER = 3
MAX_ORDER = 6
START, END = np.uint64(1), np.uint64(2)
BUCKETS_PER_ORDER = 64
STEPS_PER_OCTAVE = 2
# Each estimate is packed into one byte of a histogram cell key; this value encodes zero probability.
ZERO_PROBABILITY_CODE = 255
EM_TOLERANCE = 1e-7

SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


class ScoringResult(NamedTuple):
    """Document scores and mixture weights (one row per bucket, one column per order; order 0 is uniform)."""

    scores: DataFrame
    weights: np.ndarray


class _TrainingStats(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, held_out: Column, order: int = ORDER
) -> ScoringResult:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Texts are tokenised into ASCII-lowercased words plus one end token. Each output row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the
    log10 probability of the text), ``perplexity`` and ``base_score`` (a unigram baseline with add-one
    smoothing). All out-of-vocabulary words share one extra vocabulary entry.

    A null or empty text is just the end token. Duplicate rows are counted and scored separately. Without
    training rows every score is 0. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
    doc = struct(
        col("doc_id").cast("bigint").alias("id"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    texts = docs.select(doc.alias("doc"), text_or_empty().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        chunks = workspace.store(counting.pack_chunks(texts, pc.ascii_lower), "chunks")
        counts = [
            workspace.store(
                counting.count_keys(
                    chunks, partial(_hash_ngrams, n=n), _training_token_mask
                ),
                "counts",
            )
            for n in range(1, order + 1)
        ]
        training = _compute_training_stats(chunks, counts[0])
        histogram = counting.map_with_totals(
            chunks,
            counts,
            partial(_count_leave_one_out_estimates, training=training),
            "cell bigint, tokens bigint",
        )
        weights = _fit_interpolation_weights(workspace, histogram, order, training)
        scores = counting.map_with_totals(
            chunks,
            counts,
            partial(_score_chunk, training=training, weights=weights),
            SCORES_SCHEMA,
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return ScoringResult(
            workspace.keep(scores.withColumn("perplexity", perplexity), "scores"),
            weights,
        )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting the rows by ``counts``.

    Each component gets a pseudocount of one so that no weight is zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            return weights


def _compute_training_stats(chunks: DataFrame, unigrams: DataFrame) -> _TrainingStats:
    training_docs = chunks.select(inline(arrays_zip("docs", "lengths"))).filter(
        "NOT docs.held_out"
    )
    n_documents, n_tokens = training_docs.agg(
        count("*"), F.sum(col("lengths") + 1)
    ).first()
    return _TrainingStats(
        n_documents, n_tokens or 0, unigrams.agg(F.sum("n_distinct")).first()[0] or 0
    )


def _hash_ngrams(chunk: Chunk, n: int) -> np.ndarray:
    """Hash the n-gram that ends at each token."""
    tokens = hashes = np.insert(chunk.words, np.cumsum(chunk.lengths), END)
    for _ in range(n - 1):
        hashes = arrays.mix_hashes(_lag_within_document(hashes, chunk, START)) + tokens
    return hashes


def _training_token_mask(chunk: Chunk) -> np.ndarray:
    return np.repeat(
        ~chunk.docs.field("held_out").to_numpy(zero_copy_only=False), chunk.lengths + 1
    )


def _lag_within_document(
    values: np.ndarray, chunk: Chunk, fill_value: float
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[arrays.lengths_to_offsets(chunk.lengths + 1)] = fill_value
    return shifted


def _compute_ngram_estimates(
    chunk: Chunk,
    counts: list[np.ndarray],
    n_tokens: float | np.ndarray,
    n_documents: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's maximum-likelihood estimate for every order, and its bucket.

    The context count is the count of the (n-1)-gram that ends at the previous token.
    """
    context_counts = np.broadcast_to(n_tokens, len(counts[0]))
    estimates = [counts[0] / np.maximum(context_counts, 1)]
    buckets = (context_counts > 0) * BUCKETS_PER_ORDER
    for n in range(2, len(counts) + 1):
        context_counts = _lag_within_document(counts[n - 2], chunk, n_documents)
        estimates.append(counts[n - 1] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            n * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
    return estimates, buckets


def _count_leave_one_out_estimates(
    chunk: Chunk, totals: list[np.ndarray], training: _TrainingStats
) -> tasks.Columns:
    """Count training tokens by bucket and quantised estimates, leaving out each token's own document."""
    doc_indices = arrays.lengths_to_segment_ids(chunk.lengths + 1)
    is_training = _training_token_mask(chunk)
    counts = []
    for n, total in enumerate(totals, 1):
        ngram_ids = np.unique(_hash_ngrams(chunk, n), return_inverse=True)[1]
        _, doc_ngram_ids, in_doc_counts = np.unique(
            doc_indices * len(total) + ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        counts.append(
            (total[ngram_ids] - in_doc_counts[doc_ngram_ids] * is_training).astype(
                float
            )
        )
    n_other_tokens = training.tokens - (chunk.lengths + 1)[doc_indices]
    estimates, cell_keys = _compute_ngram_estimates(
        chunk, counts, n_other_tokens, training.documents - 1
    )
    cell_keys = cell_keys[is_training]
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            quantised = np.rint(-np.log2(estimate[is_training]) * STEPS_PER_OCTAVE)
        cell_keys = cell_keys << 8 | np.minimum(
            quantised, ZERO_PROBABILITY_CODE
        ).astype(np.int64)
    return dict(zip(("cell", "tokens"), np.unique(cell_keys, return_counts=True)))


def _fit_interpolation_weights(
    workspace: Workspace, histogram: DataFrame, order: int, training: _TrainingStats
) -> np.ndarray:
    """Fit each bucket's weights in a task. Empty buckets fall back to the nearest fitted one of the same order."""
    histogram = histogram.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    weights_df = tasks.map_groups(
        histogram.withColumn("bucket", shiftright("cell", 8 * order)),
        "bucket",
        partial(_fit_bucket, order=order, uniform=1 / (training.vocabulary + 1)),
        "bucket int, weights array<double>",
    )
    fitted_weights = dict(workspace.store(weights_df, "weights").collect())
    weights = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // BUCKETS_PER_ORDER
        neighbours = [
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // BUCKETS_PER_ORDER == bucket_order
        ]
        row[: bucket_order + 1] = (
            fitted_weights[min(neighbours)[1]] if neighbours else 1 / (bucket_order + 1)
        )
    return weights


def _fit_bucket(rows: pa.Table, order: int, uniform: float) -> tasks.Columns:
    rows = rows.sort_by("cell")
    bucket = rows["bucket"][0].as_py()
    cell_keys = rows["cell"].to_numpy()
    estimates = [np.full(len(cell_keys), uniform)]
    for n in range(1, bucket // BUCKETS_PER_ORDER + 1):
        quantised = cell_keys >> 8 * (order - n) & 0xFF
        estimates.append(
            np.where(
                quantised == ZERO_PROBABILITY_CODE,
                0,
                np.exp2(-quantised / STEPS_PER_OCTAVE),
            )
        )
    return {
        "bucket": [bucket],
        "weights": [fit_mixture(np.column_stack(estimates), rows["tokens"].to_numpy())],
    }


def _score_chunk(
    chunk: Chunk,
    totals: list[np.ndarray],
    training: _TrainingStats,
    weights: np.ndarray,
) -> tasks.Columns:
    counts = [
        counting.broadcast_totals_to_keys(_hash_ngrams(chunk, n), total).astype(float)
        for n, total in enumerate(totals, 1)
    ]
    estimates, buckets = _compute_ngram_estimates(
        chunk, counts, training.tokens, training.documents
    )
    interpolated_probs = weights[buckets, 0] / (training.vocabulary + 1)
    for n, estimate in enumerate(estimates, 1):
        interpolated_probs += weights[buckets, n] * estimate
    add_one_probs = (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
    offsets = arrays.lengths_to_offsets(chunk.lengths + 1)
    return {
        "doc_id": chunk.docs.field("id"),
        "held_out": chunk.docs.field("held_out"),
        "n_tokens": chunk.lengths + 1,
        "n_known": np.add.reduceat(counts[0] > 0, offsets, dtype=np.int64),
        "train_tokens": np.full(len(offsets), training.tokens),
        "base_score": np.add.reduceat(np.log10(add_one_probs), offsets),
        "score": np.add.reduceat(np.log10(interpolated_probs), offsets),
    }
