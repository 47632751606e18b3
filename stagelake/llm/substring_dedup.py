"""Deduplicate long substrings across documents using a compacted De Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1`` words.

1. Count all edges. A document's maximal runs of repeated edges are its *walks* in the graph.
2. Find the *junctions*: nodes where walks start, end, merge or branch. Joining the walks to the junctions
   splits them into the graph's nonbranching paths, which a walk traverses either fully or not at all.
3. Assign each path its earliest source position. Paths that are consecutive in both a walk and the
   source are merged into a span.
4. Verify each span's words against those at its source, so that a rolling hash collision cannot cause
   a word to be removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    inline,
    lag,
    lead,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stagelake.llm import arrays, counting, documents, tasks
from stagelake.llm.counting import Chunk
from stagelake.operators.skew import salted_join_groups
from stagelake.sources.scratch import Workspace

WINDOW_WORDS = 50
SPANS_PER_LOOKUP = 4096
WORD_AND_SPACE_PATTERN = rf"{documents.WORD_PATTERN}[\x20\x09-\x0D]*"


def remove_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages seen in earlier documents from ``text`` and add the ``n_removed`` word count.

    A word and its trailing whitespace are removed if the word is in a ``k``-word window that also occurs in
    a document with a smaller ``doc_id``. Windows are matched against the original input. Repeats within a
    document, or between rows with the same ID, are retained. Text with no matches, including null text, is
    unchanged. No rows are dropped, empty input returns no rows, and other columns are passed through.
    """

    def build_columns(duplicates: Column) -> dict[str, Column]:
        words = regexp_extract_all("text", lit(WORD_AND_SPACE_PATTERN), 0)
        cleaned = array_join(
            documents.remove_ranges(
                words, duplicates.spans.start, duplicates.spans.stop
            ),
            "",
        )
        return {
            "text": when(duplicates.isNull(), col("text")).otherwise(cleaned),
            "n_removed": coalesce(duplicates.covered, lit(0)),
        }

    return documents.annotate(
        docs,
        documents.merge_document_spans(_find_verified_spans(docs, k)),
        build_columns,
    )


def find_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Return the spans that :func:`remove_repeated_spans` removes, each with its first occurrence.

    The words in the zero-based range ``[start, stop)`` of ``doc_id`` match those starting at
    ``source_start`` in ``source_id``. Spans with different sources may overlap.
    """
    return _find_verified_spans(docs, k).selectExpr(
        "doc.id AS doc_id",
        "start",
        "stop",
        "source.doc.id AS source_id",
        "source.start AS source_start",
    )


def _find_verified_spans(docs: DataFrame, k: int) -> DataFrame:
    if k < 2:
        raise ValueError(f"a window has at least two words, not {k}")
    texts = documents.select_key_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        with Workspace(docs.sparkSession) as counting_workspace:
            chunks = counting_workspace.store(counting.pack_chunks(texts), "chunks")
            edge_counts = counting_workspace.store(
                counting.count_keys(chunks, partial(_hash_edges, k=k)), "counts"
            )
            repeated_walks = counting.map_with_totals(
                chunks,
                [edge_counts],
                partial(_find_repeated_walks, k=k),
                f"doc {documents.KEY_TYPE}, start int, words binary",
            )
            occurrences = workspace.store(
                repeated_walks.withColumn("walk", xxhash64("words")), "places"
            )

        # Deduplicate walks so each is added to the graph once, however many documents contain it.
        walks = occurrences.groupBy("walk").agg(
            F.min(struct("doc", "start")).alias("first"),
            count("*").alias("places"),
            first("words").alias("words"),
        )
        walks = workspace.store(walks, "walks")
        walk_spans = workspace.store(
            _resolve_span_sources(
                workspace, _find_nonbranching_paths(workspace, walks, k), k
            ),
            "routes",
        )

        spans = salted_join_groups(
            occurrences.drop("words"), walk_spans, ["walk"], "places", ["doc", "start"]
        )
        spans = spans.select("doc", "start", inline("spans")).filter(
            "struct(source.doc.id) < struct(doc.id)"
        )
        spans = spans.select(
            "doc", (col("start") + col("offset")).alias("start"), "length", "source"
        )
        return workspace.keep(
            _verify_spans(workspace, workspace.store(spans.distinct(), "spans"), texts),
            "spans",
        )


def _hash_edges(chunk: Chunk, k: int) -> np.ndarray:
    return arrays.rolling_hashes(chunk.words, chunk.lengths, k)[0]


def _find_repeated_walks(
    chunk: Chunk, totals: list[np.ndarray], k: int
) -> tasks.Columns:
    """Return a chunk's maximal runs of repeated edges, each with its position and word hashes."""
    edges, edges_per_doc = arrays.rolling_hashes(chunk.words, chunk.lengths, k)
    doc_offsets = arrays.lengths_to_offsets(chunk.lengths)
    # No edge starts at a document's last word, so runs never cross document boundaries.
    is_repeated = np.zeros(len(chunk.words), np.int8)
    is_repeated[arrays.concat_ranges(doc_offsets, edges_per_doc)] = (
        counting.broadcast_totals_to_keys(edges, totals[0]) > 1
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    doc_indices = np.searchsorted(doc_offsets, run_starts, side="right") - 1
    return {
        "doc": chunk.docs.take(doc_indices),
        "start": run_starts - doc_offsets[doc_indices],
        "words": [
            chunk.words[start : end + k - 1].tobytes()
            for start, end in zip(run_starts, run_ends)
        ],
    }


def _explode_walk_nodes(walks: pa.RecordBatch, k: int) -> tasks.Columns:
    """Explode walks into nodes with incoming (``entered``) and outgoing (``left``) edge labels, 0 if absent."""
    words = [np.frombuffer(packed, np.uint64) for packed in walks["words"].to_pylist()]
    lengths, words = np.array(
        [len(walk_words) for walk_words in words]
    ), np.concatenate(words)
    nodes, nodes_per_walk = arrays.rolling_hashes(words, lengths, k - 1)
    positions = arrays.concat_ranges(arrays.lengths_to_offsets(lengths), nodes_per_walk)
    walk_starts = arrays.lengths_to_offsets(nodes_per_walk)
    edge_labels = words.astype(np.int32) | 1
    incoming = edge_labels[positions - 1]
    outgoing = edge_labels.take(positions + k - 1, mode="clip")
    incoming[walk_starts] = outgoing[walk_starts + nodes_per_walk - 1] = 0
    return {
        "walk": np.repeat(walks["walk"].to_numpy(), nodes_per_walk),
        "offset": arrays.concat_ranges(np.zeros_like(nodes_per_walk), nodes_per_walk),
        "node": nodes.view(np.int64),
        "entered": incoming,
        "left": outgoing,
    }


def _find_nonbranching_paths(
    workspace: Workspace, walks: DataFrame, k: int
) -> DataFrame:
    """Split each walk into nonbranching paths, keyed by their first ``node`` and its outgoing edge (``left``)."""
    visits = tasks.map_slices(
        walks.select("walk", "words"),
        partial(_explode_walk_nodes, k=k),
        "walk bigint, offset int, node bigint, entered int, left int",
        sized_by="words",
    )
    junction_checks = [
        (F.min(edge) != F.max(edge)) | (F.min(edge) == 0)
        for edge in ("entered", "left")
    ]
    nodes = visits.groupBy("node").agg(
        count("*").alias("visits"),
        (junction_checks[0] | junction_checks[1]).alias("junction"),
    )
    junctions = workspace.store(nodes.filter("junction").drop("junction"), "junctions")

    split_points = salted_join_groups(
        visits.drop("entered"), junctions, ["node"], "visits", ["walk", "offset"]
    )
    n_edges = lead("offset").over(Window.partitionBy("walk").orderBy("offset")) - col(
        "offset"
    )
    paths = (
        split_points.withColumn("edges", n_edges)
        .filter("edges IS NOT NULL")
        .join(walks.drop("words"), "walk")
    )
    position = struct("first.doc", (col("first.start") + col("offset")).alias("start"))
    return workspace.store(
        paths.select(
            "walk", "places", "offset", "edges", "node", "left", position.alias("place")
        ),
        "paths",
    )


def _resolve_span_sources(workspace: Workspace, paths: DataFrame, k: int) -> DataFrame:
    """Return each walk's ``spans``, with their ``offset`` in the walk, ``length`` in words and earliest ``source``."""
    compacted_graph = paths.groupBy("node", "left").agg(
        F.min("place").alias("source"), count("*").alias("uses")
    )
    paths_with_source = salted_join_groups(
        paths,
        workspace.store(compacted_graph, "graph"),
        ["node", "left"],
        "uses",
        ["walk", "offset"],
    )

    walk_window = Window.partitionBy("walk").orderBy("offset")
    alignment = struct(
        "source.doc", (col("source.start") - col("offset")).alias("shift")
    )
    span_start = when(
        ~alignment.eqNullSafe(lag(alignment).over(walk_window)), col("offset")
    )
    return (
        paths_with_source.withColumn("opens", span_start)
        .select(
            "walk",
            "places",
            "edges",
            "source",
            F.max("opens").over(walk_window).alias("offset"),
        )
        .groupBy("walk", "places", "offset")
        .agg(
            (F.sum("edges") + k - 1).cast("int").alias("length"),
            F.min("source").alias("source"),
        )
        .groupBy("walk", "places")
        .agg(collect_list(struct("offset", "length", "source")).alias("spans"))
    )


def _verify_spans(
    workspace: Workspace, spans: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the spans whose words have the same SHA-256 digest as the words at their source."""
    key_cols = ["doc", "start", "length"]
    spans_to_hash = spans.select(key_cols).union(spans.select("source.*", "length"))
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy("start", "length")
    )
    lookups = (
        spans_to_hash.groupBy(key_cols)
        .agg(count("*").alias("uses"))
        .withColumn("lookup", floor(row_number / SPANS_PER_LOOKUP))
        .groupBy("doc", "lookup")
        .agg(collect_list(struct("start", "length", "uses")).alias("wanted"))
    )

    def hash_spans(words: Column) -> Column:
        def with_digest(span: Column) -> Column:
            passage = array_join(F.slice(words, span.start + 1, span.length), " ")
            return span.withField("digest", unhex(sha2(passage, 256)))

        return transform("wanted", with_digest)

    lookups_with_text = texts.join(lookups, "doc").dropDuplicates(["doc", "lookup"])
    digests = workspace.store(
        lookups_with_text.select(
            "doc",
            inline(documents.let(documents.extract_words(col("text")), hash_spans)),
        ),
        "digests",
    )
    source_digests = digests.selectExpr(
        "struct(doc, start) AS source", "length", "uses", "digest AS seen"
    )
    candidate_digests = spans.join(digests.drop("uses"), key_cols)
    joined = salted_join_groups(
        candidate_digests,
        source_digests,
        ["source", "length"],
        "uses",
        ["doc", "start"],
    )
    return joined.filter("digest = seen").selectExpr(
        "doc", "start", "start + length AS stop", "source"
    )
