"""Near-duplicate detection using a Jaccard similarity join on word n-grams (shingles).

1. Count all shingles and exclude documents with too many unique ones to reach the threshold. This
   avoids comparing documents that only share boilerplate.
2. Deduplicate identical shingle sets, keeping one representative of each.
3. Generate candidate pairs with MinHash LSH banding. Large buckets are split into blocks, and each
   pair of blocks forms a bounded-size *tile* that is processed by one task.
4. Within each tile, apply Bayesian pruning and verify the remaining pairs by exact set intersection.

Pairs are never materialised as rows: each tile returns per-document edge counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from stagelake.llm import arrays, counting, tasks
from stagelake.llm.components import connected_components
from stagelake.llm.counting import Chunk
from stagelake.llm.documents import KEY_TYPE, select_key_and_text, replicate_documents
from stagelake.llm.minhash import PairTest
from stagelake.operators.skew import salted_join_groups
from stagelake.sources.scratch import Workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-7
SETS_PER_BLOCK = 768
SHINGLES_PER_BLOCK = 1_000_000
# Above this many pairs per set, matrix multiplication is cheaper than pairwise intersection.
DENSE_PAIRS = 8
SHINGLES_PER_PRODUCT = 2048
TILE_TYPE = "struct<band: int, bucket: bigint, low: bigint, high: bigint>"


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` per document.

    Two documents share an edge if their ``n``-word shingle sets have a Jaccard similarity of at least
    ``threshold``, including exact duplicates. Each cluster is a connected component, identified by its
    first document, which is marked ``kept``. Every edge is verified on the full sets. The false negative
    rate is on the order of ``tolerance`` at the threshold and falls steeply above it.

    A text with fewer than ``n`` words is a single shingle, so all null and empty texts form one cluster.
    Duplicate rows count as one document, empty input returns no rows, and other columns are ignored.
    """
    clusters = _build_clusters(docs, n, PairTest.of(threshold, tolerance))
    return clusters.selectExpr(
        "doc.id AS doc_id", "least.id AS class_id", "n_links", "doc = least AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one unchanged row for the first document of each :func:`cluster_near_duplicates` cluster."""
    canonical_docs = _build_clusters(docs, n, PairTest.of(threshold, tolerance)).filter(
        "doc = least"
    )
    return replicate_documents(
        docs, canonical_docs.select("doc", lit(1).alias("copies"))
    )


def _build_clusters(docs: DataFrame, n: int, test: PairTest) -> DataFrame:
    if n < 1:
        raise ValueError(f"a shingle has at least one word, not {n}")
    with Workspace(docs.sparkSession) as workspace:
        doc_shingles = _build_shingle_sets(
            workspace, select_key_and_text(docs), n, test.threshold
        )
        members = workspace.store(
            doc_shingles.select("doc", "digest").distinct(), "members"
        )
        candidates = members.filter("digest IS NOT NULL")
        groups = candidates.groupBy("digest").agg(
            F.min("doc").alias("node"), count("*").alias("copies")
        )
        sets = (
            doc_shingles.filter("digest IS NOT NULL")
            .drop("doc")
            .dropDuplicates(["digest"])
            .join(groups, "digest")
        )
        sets = workspace.store(sets, "sets")

        edges = workspace.store(
            _build_verified_edges(
                _find_candidate_pairs(workspace, sets, test), sets, test.threshold
            ),
            "links",
        )
        parents = connected_components(workspace, edges.filter("node != parent"))
        edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = (
            sets.join(parents, "node", "left")
            .join(edge_counts, "node", "left")
            .select(
                "digest",
                "copies",
                coalesce("parent", "node").alias("least"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        clustered = salted_join_groups(
            candidates,
            workspace.store(clusters, "classes"),
            ["digest"],
            "copies",
            ["doc"],
        )
        singletons = members.filter("digest IS NULL").selectExpr(
            "doc", "doc AS least", "0L AS n_links"
        )
        return workspace.keep(
            singletons.union(clustered.select(singletons.columns)), "classes"
        )


def _build_shingle_sets(
    workspace: Workspace, texts: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return each ``doc`` with its sorted ``shingles`` and their ``digest``, null if no match is possible."""
    with Workspace(texts.sparkSession) as counting_workspace:
        chunks = counting_workspace.store(counting.pack_chunks(texts), "chunks")
        counts = counting_workspace.store(
            counting.count_keys(chunks, lambda chunk: _hash_shingles(chunk, n)[0]),
            "counts",
        )
        sets = counting.map_with_totals(
            chunks,
            [counts],
            partial(_build_candidate_sets, n=n, threshold=threshold),
            f"doc {KEY_TYPE}, shingles binary",
        )
        return workspace.store(
            sets.withColumn("digest", unhex(sha2("shingles", 256))), "shingles"
        )


def _hash_shingles(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    pad_lengths = np.maximum(n - chunk.lengths, 0)
    padded = np.insert(chunk.words, np.repeat(np.cumsum(chunk.lengths), pad_lengths), 1)
    return arrays.rolling_hashes(padded, chunk.lengths + pad_lengths, n)


def _build_candidate_sets(
    chunk: Chunk, totals: list[np.ndarray], n: int, threshold: float
) -> tasks.Columns:
    shingles, lengths = _hash_shingles(chunk, n)
    offsets = arrays.lengths_to_offsets(lengths)
    n_repeated = np.add.reduceat(
        counting.broadcast_totals_to_keys(shingles, totals[0]) > 1,
        offsets,
        dtype=np.int64,
    )
    sets: list[bytes | None] = [None] * len(lengths)
    for row in np.flatnonzero(n_repeated / lengths >= threshold):
        sets[row] = arrays.distinct(
            shingles[offsets[row] : offsets[row] + lengths[row]]
        ).tobytes()
    return {"doc": chunk.docs, "shingles": sets}


def _find_candidate_pairs(
    workspace: Workspace, sets: DataFrame, test: PairTest
) -> DataFrame:
    """Return each ``tile`` that has candidates after pruning, with their sorted ``nodes`` and packed ``pairs``."""
    signatures = tasks.map_slices(
        sets.select("node", "shingles"),
        partial(_compute_signatures, test=test),
        f"node {KEY_TYPE}, size bigint, signature array<bigint>",
        sized_by="shingles",
        max_bytes=1 << 20,
    )
    signatures = workspace.store(signatures, "signatures")
    bands = signatures.select(
        "node", "size", posexplode("signature").alias("band", "bucket")
    )
    n_blocks = greatest(count("*") / SETS_PER_BLOCK, F.sum("size") / SHINGLES_PER_BLOCK)
    buckets = bands.groupBy("band", "bucket").agg(
        count("*").alias("sets"), ceil(n_blocks).alias("blocks")
    )
    buckets = workspace.store(buckets.filter("sets > 1"), "buckets")

    bucketed = salted_join_groups(
        bands.drop("size"), buckets, ["band", "bucket"], "sets", ["node"]
    ).join(signatures, "node")
    bucketed = bucketed.withColumn("block", pmod(xxhash64("node"), col("blocks")))
    bucketed = bucketed.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    low = least("block", "other")
    high = greatest("block", "other")
    tile = struct("band", "bucket", low.alias("low"), high.alias("high"))
    tiles = (
        bucketed.withColumn("tile", tile)
        .repartition("tile")
        .groupBy("tile")
        .agg(
            sort_array(
                collect_list(struct("node", "block", "size", "signature"))
            ).alias("members")
        )
    )
    pruned = tasks.map_stream(
        tiles,
        partial(_prune_candidates, test=test),
        f"tile {TILE_TYPE}, nodes array<{KEY_TYPE}>, pairs binary",
    )
    return workspace.store(pruned, "survivors")


def _compute_signatures(batch: pa.RecordBatch, test: PairTest) -> tasks.Columns:
    sets = [
        np.frombuffer(packed, np.uint64) for packed in batch["shingles"].to_pylist()
    ]
    return {
        "node": batch["node"],
        "size": [len(shingles) for shingles in sets],
        "signature": list(test.signatures(sets)),
    }


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], test: PairTest
) -> Iterator[tasks.Columns]:
    for batch in batches:
        members = batch["members"].flatten()
        lengths = batch["members"].value_lengths().to_numpy()
        signatures = (
            members.field("signature")
            .flatten()
            .to_numpy()
            .reshape(len(members), test.bands)
        )
        blocks = members.field("block").to_numpy()
        sizes = members.field("size").to_numpy()
        rows, nodes, pairs = [], [], []
        for row, (tile, start) in enumerate(
            zip(batch["tile"].to_pylist(), arrays.lengths_to_offsets(lengths))
        ):
            tile_slice = slice(start, start + lengths[row])
            left, right = _generate_tile_candidates(
                tile,
                signatures[tile_slice],
                blocks[tile_slice],
                sizes[tile_slice],
                test.threshold,
            )
            if len(left):
                left, right = test.survivors(signatures[tile_slice], left, right)
            if len(left):
                is_paired = np.bincount(np.concatenate([left, right])) > 0
                dense_ids = np.cumsum(is_paired) - 1
                rows.append(row)
                nodes.append(start + np.flatnonzero(is_paired))
                pairs.append(
                    arrays.pack_sorted(
                        dense_ids[left] * len(nodes[-1]) + dense_ids[right]
                    )
                )
        if rows:
            offsets = np.cumsum([0, *map(len, nodes)], dtype=np.int32)
            node_lists = pa.ListArray.from_arrays(
                offsets, members.field("node").take(np.concatenate(nodes))
            )
            yield {
                "tile": batch["tile"].take(rows),
                "nodes": node_lists,
                "pairs": pairs,
            }


def _generate_tile_candidates(
    tile: dict[str, int],
    signatures: np.ndarray,
    blocks: np.ndarray,
    sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's pairs that pass the size filter. Each pair is emitted only for its first matching band."""
    low_indices = np.flatnonzero(blocks == tile["low"])
    high_indices = np.flatnonzero(blocks == tile["high"])
    earlier_bands = signatures[:, : tile["band"]].T
    candidate_mask = (
        earlier_bands[:, low_indices, None] != earlier_bands[:, None, high_indices]
    ).all(axis=0)
    if tile["low"] == tile["high"]:
        candidate_mask &= low_indices[:, None] < high_indices
    rows, columns = np.nonzero(candidate_mask)
    left = low_indices[rows]
    right = high_indices[columns]
    size_mask = (
        np.minimum(sizes[left], sizes[right]) / np.maximum(sizes[left], sizes[right])
        >= threshold
    )
    return left[size_mask], right[size_mask]


def _build_verified_edges(
    tiles: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return, per tile and matched ``node``, its matching document count (``links``) and component's minimum node."""
    # The alias gives each side of the cogroup its own key column.
    tile_nodes = tiles.select(
        col("tile").alias("tile"), posexplode("nodes").alias("place", "node")
    )
    return tasks.map_cogroups(
        tiles.select("tile", "pairs"),
        tile_nodes.join(sets.drop("digest"), "node"),
        "tile",
        partial(_verify_tile_pairs, threshold=threshold),
        f"node {KEY_TYPE}, parent {KEY_TYPE}, links bigint",
    )


def _verify_tile_pairs(
    tile: pa.Table, members: pa.Table, threshold: float
) -> tasks.Columns:
    members = members.take(np.argsort(members["place"].to_numpy()))
    sets = [
        np.frombuffer(packed, np.uint64) for packed in members["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    copies = members["copies"].to_numpy()
    left, right = np.divmod(
        arrays.unpack_sorted(tile["pairs"][0].as_py()).astype(np.int64), len(sets)
    )
    overlaps = _intersection_sizes(sets, sizes, left, right)
    is_similar = overlaps / (sizes[left] + sizes[right] - overlaps) >= threshold
    left, right = left[is_similar], right[is_similar]
    edge_counts = np.bincount(left, copies[right], len(sets)) + np.bincount(
        right, copies[left], len(sets)
    )
    matched_indices = np.flatnonzero(edge_counts)
    return {
        "node": members["node"].take(matched_indices),
        "parent": members["node"].take(
            _local_connected_components(len(sets), left, right)[matched_indices]
        ),
        "links": edge_counts[matched_indices].astype(np.int64),
    }


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    if len(left) <= DENSE_PAIRS * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = arrays.lengths_to_segment_ids(sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros(len(left), np.int64)
    for start in range(0, np.count_nonzero(frequencies > 1), SHINGLES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
        matrix = np.zeros((len(sets), columns[in_batch].max() - start + 1), np.float32)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrix @ matrix.T)[left, right].astype(np.int64)
    return overlaps


def _local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the minimum node of its connected component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents
