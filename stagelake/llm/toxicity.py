"""Score toxicity with a chain of linear classifiers.

Categories are predicted in sequence, each by a logistic regression over the text features and the
probabilities of the preceding categories. Training uses out-of-fold probabilities: an example is held
out from both feature selection and fitting, so label leakage cannot make a later model rely on them
more than it should on unseen text.

A feature is a lowercase prefix of a word or of a run of symbols, so that inflected forms of an insult
share a feature. Spark counts all features in the training examples to select the discriminative ones;
there is no built-in word list.

Counts are normalized by text length, which would dilute a toxic passage in a long text. Long texts are
therefore also scored in overlapping windows, and get the maximum over the full text and its windows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    when,
)

from stagelake.llm import arrays, tasks
from stagelake.llm.documents import select_key_and_text, text_or_empty, temp_column_name
from stagelake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from stagelake.sources.scratch import Workspace
from stagelake.sources.shipping import ship_package

MAX_EXAMPLES = 50_000
MAX_FEATURES = 5_000
FOLDS = 3
THRESHOLD = 0.5
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 9, 12)
SYMBOL_RUN_PATTERN = r"[^\pL\pM\pN]+"
# Minimum odds ratio and log-likelihood ratio for a feature to be selected for a category.
MIN_ODDS_RATIO = 4.0
MIN_EVIDENCE = 7.0
# Length normalization scales down the counts in texts much longer than this many words.
WINDOW_WORDS = 200
# Windows span WINDOW_WORDS words and overlap by half, so any passage of WINDOW_STEP words fits in one.
WINDOW_STEP = WINDOW_WORDS // 2
L2_PENALTY = 0.3


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with per-category weights for the ``features``, the intercept and preceding categories."""

    categories: list[str]
    features: list[str]
    weights: list[list[float]]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row per non-null text with each category's maximum probability over the text and its windows."""
        positions, columns, n_words = _find_features(texts, self.features)
        text_indices, starts, lengths = _split_passages(n_words)
        matrix = _build_feature_matrix(
            positions, columns, starts, lengths, len(self.features)
        )
        chain_inputs = np.ones((len(text_indices), 1))
        for weights in self.weights:
            chain_inputs = np.column_stack(
                [
                    chain_inputs,
                    sigmoid(matrix.beside(chain_inputs).times(np.array(weights))),
                ]
            )
        max_probs = np.zeros((len(texts), len(self.weights)))
        np.maximum.at(max_probs, text_indices, chain_inputs[:, 1:])
        return max_probs

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ClassifierChain:
        """Deserialize a model written by :meth:`to_json`."""
        return cls(**json.loads(text))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> ClassifierChain:
    """Train a classifier for each of ``categories``, in order, on the 0/1 columns of ``labels`` keyed by ``doc_id``.

    Training uses up to ``max_examples`` distinct labelled texts, sampled by hash. Each model uses at
    most ``MAX_FEATURES`` features, so the size of the training matrix is bounded.

    A null label excludes a text from that category, and conflicting labels resolve to positive.
    Labels with no matching document are ignored. A category with no examples gets probability 0.5.
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            _build_training_examples(docs, labels, categories, max_examples), "examples"
        )
        selected = _select_features(workspace, examples, len(categories))
        features = sorted(
            {
                feature
                for model_features in selected.values()
                for feature in model_features
            }
        )
        vectorized = tasks.map_slices(
            examples,
            partial(_vectorize_examples, features=features),
            "tag bigint, fold int, labels array<int>, columns array<int>, values array<float>",
        )
        table = vectorized.toArrow().sort_by("tag")

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    rows = arrays.lengths_to_segment_ids(
        pc.list_value_length(table["columns"]).to_numpy()
    )
    matrix = SparseMatrix(
        rows,
        flatten_column("columns"),
        flatten_column("values"),
        (len(table), len(features)),
    )
    targets = flatten_column("labels").reshape(len(table), len(categories))
    folds = table["fold"].to_numpy()
    feature_index = {feature: column for column, feature in enumerate(features)}

    chain_inputs = np.ones((len(table), 1))
    weights = []
    for category, target in enumerate(targets.T):
        out_of_fold = np.zeros(len(table))
        # The last fold is empty, so the final iteration trains on all examples.
        for fold in range(FOLDS + 1):
            inputs = matrix.within(
                [feature_index[feature] for feature in selected[category, fold]]
            ).beside(chain_inputs)
            coefficients = fit_logistic(
                inputs, target == 1, (target >= 0) & (folds != fold), L2_PENALTY
            )
            out_of_fold[folds == fold] = sigmoid(inputs.times(coefficients))[
                folds == fold
            ]
        weights.append(coefficients.tolist())
        chain_inputs = np.column_stack([chain_inputs, out_of_fold])
    return ClassifierChain(list(categories), features, weights)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``p_<category>`` column for each category in the chain, and a ``kept`` flag.

    ``kept`` is true unless a category in ``reject`` has a probability above ``threshold``. Texts are
    scored in full, without a shuffle. Null text is scored as empty, duplicate rows are each scored,
    empty input returns no rows, and other columns are passed through.
    """
    ship_package(docs.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for chunk in tasks.slice_by_bytes(texts)
            for row in chain.probabilities(texts[chunk])
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it again.
    predict_udf = arrow_udf(predict, "array<double>").asNondeterministic()
    scores_col = temp_column_name()
    columns = {
        f"p_{category}": col(scores_col)[i]
        for i, category in enumerate(chain.categories)
    }
    is_kept = reduce(
        lambda acc, category: acc & (columns[f"p_{category}"] <= threshold),
        reject,
        lit(True),
    )
    return (
        docs.withColumn(scores_col, predict_udf(text_or_empty()))
        .withColumns(columns | {"kept": is_kept})
        .drop(scores_col)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Return each example's ``text``, hash ``tag``, ``fold`` and ``labels``, with -1 for a missing label."""
    texts = select_key_and_text(docs)
    doc_labels = labels.select(
        col("doc_id").alias("id"),
        array(*(col(name).cast("int") != 0 for name in categories)).alias("given"),
    )
    merged_labels = [
        coalesce(F.max(col("given")[i].cast("int")), lit(-1))
        for i in range(len(categories))
    ]
    sample = (
        texts.select("doc.*")
        .join(doc_labels, "id")
        .groupBy("tag")
        .agg(F.min("id").alias("id"), array(*merged_labels).alias("labels"))
        .orderBy("tag")
        .limit(max_examples)
        .select(
            struct("id", "tag").alias("doc"),
            "tag",
            pmod("tag", lit(FOLDS)).alias("fold"),
            "labels",
        )
    )
    return texts.join(broadcast(sample), "doc").drop("doc").dropDuplicates(["tag"])


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct space-terminated terms, each occurrence's term id and word position, and words per text."""
    words = arrays.split_words(texts)
    terms = arrays.split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), SYMBOL_RUN_PATTERN, r" \0 "
        )
    )
    terms_per_word = terms.lengths[words.ids]
    term_ids = terms.ids[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(terms.lengths)[words.ids], terms_per_word
        )
    ]
    padded_terms = pc.binary_join_element_wise(
        terms.vocabulary.cast(pa.string()), "", " "
    )
    return (
        padded_terms,
        term_ids,
        arrays.lengths_to_segment_ids(terms_per_word),
        words.lengths,
    )


def _iter_prefix_features(terms: pa.Array) -> Iterator[pa.Array]:
    """Yield the term prefixes of each length, with null where a shorter prefix already covered the term."""
    lengths = pc.utf8_length(terms)
    for prev_length, length in zip((0, *PREFIX_LENGTHS), PREFIX_LENGTHS):
        yield pc.if_else(
            pc.greater(lengths, prev_length),
            pc.utf8_slice_codeunits(terms, 0, length),
            None,
        )


def _find_features(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's word position across all texts (ascending) and feature index, and words per text."""
    terms, term_ids, positions, n_words = _extract_terms(texts)
    vocabulary = pa.array(features, pa.string())
    width = max(len(features), 1)
    flat_indices = []
    for prefixes in _iter_prefix_features(terms):
        columns = pc.index_in(prefixes, vocabulary).fill_null(-1).to_numpy()[term_ids]
        matches = np.flatnonzero(columns >= 0)
        flat_indices.append(positions[matches] * width + columns[matches])
    return *np.divmod(np.sort(np.concatenate(flat_indices)), width), n_words


def _split_passages(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word offset and length of each full text, then of the windows over long texts."""
    offsets = arrays.lengths_to_offsets(n_words)
    n_windows = np.where(
        n_words > WINDOW_WORDS, (n_words - WINDOW_WORDS - 1) // WINDOW_STEP + 2, 0
    )
    text_indices = arrays.lengths_to_segment_ids(n_windows)
    window_indices = arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = offsets[text_indices] + np.minimum(
        window_indices * WINDOW_STEP, n_words[text_indices] - WINDOW_WORDS
    )
    return (
        np.append(np.arange(len(n_words)), text_indices),
        np.append(offsets, starts),
        np.append(n_words, np.full(len(text_indices), WINDOW_WORDS)),
    )


def _build_feature_matrix(
    positions: np.ndarray,
    columns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
) -> SparseMatrix:
    """Build one row of log-scaled, length-normalized counts per passage of ``lengths`` words from ``starts``."""
    first_matches = np.searchsorted(positions, starts)
    width = max(n_features, 1)
    n_matches = np.searchsorted(positions, starts + lengths) - first_matches
    flat_indices = (
        arrays.lengths_to_segment_ids(n_matches) * width
        + columns[arrays.concat_ranges(first_matches, n_matches)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, width)
    values = np.log2(1 + counts) / np.sqrt(1 + lengths[rows] / WINDOW_WORDS)
    return SparseMatrix(rows, columns, values, (len(starts), n_features))


def _vectorize_examples(examples: pa.RecordBatch, features: list[str]) -> tasks.Columns:
    positions, columns, n_words = _find_features(examples["text"], features)
    matrix = _build_feature_matrix(
        positions, columns, arrays.lengths_to_offsets(n_words), n_words, len(features)
    )
    offsets = np.searchsorted(matrix.rows, np.arange(len(examples) + 1)).astype(
        np.int32
    )
    return {name: examples[name] for name in ("tag", "fold", "labels")} | {
        "columns": pa.ListArray.from_arrays(offsets, matrix.columns),
        "values": pa.ListArray.from_arrays(offsets, matrix.values),
    }


def _count_column_names(n_categories: int) -> dict[tuple[int, int, int], str]:
    """Map each (category, fold, label) to the name of its example count column."""
    return {
        key: "n_{}_{}_{}".format(*key) for key in np.ndindex(n_categories, FOLDS, 2)
    }


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], n_categories: int
) -> Iterator[tasks.Columns]:
    """Count the examples that contain each feature, by category, fold and label."""
    for examples in (
        batch[chunk]
        for batch in batches
        for chunk in tasks.slice_by_bytes(batch["text"])
    ):
        terms, term_ids, positions, n_words = _extract_terms(examples["text"])
        text_indices = arrays.lengths_to_segment_ids(n_words)[positions]
        labels = examples["labels"].flatten().to_numpy().reshape(-1, n_categories)
        folds = examples["fold"].to_numpy()
        for prefixes in _iter_prefix_features(terms):
            encoded = prefixes.dictionary_encode()
            feature_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[term_ids]
            )
            flat_indices = arrays.distinct(
                (feature_ids * len(examples) + text_indices)[feature_ids >= 0]
            )
            feature_ids, example_indices = np.divmod(flat_indices, len(examples))
            columns = {"feature": encoded.dictionary}
            for (category, fold, label), name in _count_column_names(
                n_categories
            ).items():
                mask = (folds == fold) & (labels[:, category] == label)
                columns[name] = np.bincount(
                    feature_ids[mask[example_indices]],
                    minlength=len(encoded.dictionary),
                )
            yield columns


def _select_features(
    workspace: Workspace, examples: DataFrame, n_categories: int
) -> dict[tuple[int, int], list[str]]:
    """Select the top positively associated features by log-likelihood ratio, per category and held-out fold."""
    count_columns = _count_column_names(n_categories)
    label_counts = (
        examples.select(posexplode("labels"), "fold")
        .groupBy("pos", "fold", "col")
        .count()
        .collect()
    )
    label_counts = {tuple(key): count for *key, count in label_counts}
    models = list(np.ndindex(n_categories, FOLDS + 1))

    def score_feature(category: int, held_out_fold: int) -> Column:
        keys_by_label = [
            [(category, fold, label) for fold in range(FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        ]
        total_neg, total_pos = (
            sum(label_counts.get(key, 0) for key in keys) + 0.5
            for keys in keys_by_label
        )
        n_neg, n_pos = (
            sum(col(count_columns[key]) for key in keys) for keys in keys_by_label
        )
        base_rate = (n_neg + n_pos) / (total_neg + total_pos)
        log_likelihood_ratio = sum(
            when(n > 0, n * log(n / (base_rate * total))).otherwise(0)
            for n, total in ((n_neg, total_neg), (n_pos, total_pos))
        )
        return when(
            n_pos / total_pos >= MIN_ODDS_RATIO * n_neg / total_neg,
            log_likelihood_ratio,
        )

    schema = ", ".join(
        ["feature string", *(f"{name} int" for name in count_columns.values())]
    )
    partial_counts = tasks.map_stream(
        examples,
        partial(_count_document_frequencies, n_categories=n_categories),
        schema,
    )
    totals = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in count_columns.values())
    )
    scored = totals.select(
        "feature",
        *(
            score_feature(*model).alias(f"evidence_{i}")
            for i, model in enumerate(models)
        ),
    )
    scored = workspace.store(
        scored.filter(greatest(*scored.columns[1:]) >= MIN_EVIDENCE), "features"
    )
    top_features = (
        scored.filter(col(f"evidence_{i}") >= MIN_EVIDENCE)
        .orderBy(desc(f"evidence_{i}"), "feature")
        .limit(MAX_FEATURES)
        .select(lit(i), "feature")
        for i in range(len(models))
    )
    selected: dict[tuple[int, int], list[str]] = {model: [] for model in models}
    for i, feature in reduce(DataFrame.union, top_features).collect():
        selected[models[i]].append(feature)
    return selected
