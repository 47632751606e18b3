"""Compute the corpus-wide frequency of every n-gram, shuffling about six bytes per n-gram.

One row per n-gram would shuffle ten times the corpus size. Instead, the corpus is stored once as
*chunks* of hashed words. Each chunk pre-aggregates its n-grams, sorts their hashes and sends one
compressed block to each *shard*, a range of hash values. Each shard sums its blocks and responds with
only the totals, in request order. An n-gram is shuffled once per chunk regardless of its frequency.

N-grams are identified by 64-bit hashes. With ``n`` distinct n-grams, a given one collides with
another, and so shares its count, with probability ``n / 2**64``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from stagelake.llm import arrays, tasks
from stagelake.operators.execution import get_shuffle_partitions

KEYS_PER_SHARD = 2_000_000


class Chunk(NamedTuple):
    """A batch of complete documents: their ``doc`` keys, word hashes and per-document word counts."""

    docs: pa.Array
    words: np.ndarray
    lengths: np.ndarray


def pack_chunks(
    texts_df: DataFrame, normalise: Callable[[pa.Array], pa.Array] | None = None
) -> DataFrame:
    """Pack rows of ``doc`` and ``text`` into chunks. Materialize the result to keep chunk ids stable."""
    doc_type = texts_df.schema["doc"].dataType.simpleString()
    schema = f"docs array<{doc_type}>, lengths array<bigint>, max_keys bigint, vocabulary binary, ids binary"
    chunks = tasks.map_slices(
        texts_df, partial(_pack_chunk, normalise=normalise), schema
    )
    return chunks.withColumn("chunk", monotonically_increasing_id())


def count_keys(
    chunks: DataFrame,
    keys_of: Callable[[Chunk], np.ndarray],
    counted_of: Callable[[Chunk], np.ndarray] | None = None,
) -> DataFrame:
    """Count hashed keys across all chunks, for use with :func:`map_with_totals`.

    ``counted_of`` returns a mask of the occurrences to count; the rest only look up their totals. The
    ``n_distinct`` column sums to the number of distinct keys counted.
    """
    max_keys = chunks.agg(F.sum("max_keys")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(chunks.sparkSession), max_keys // KEYS_PER_SHARD + 1
    )
    build_requests = partial(
        _build_count_requests, keys_of=keys_of, counted_of=counted_of, n_shards=n_shards
    )
    blocks = tasks.map_stream(
        chunks,
        lambda batches: (
            build_requests(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ),
        "shard int, chunk bigint, keys binary, counts binary",
    )
    return tasks.map_groups(
        blocks,
        "shard",
        _aggregate_shard_counts,
        "chunk bigint, shard int, totals binary, n_distinct bigint",
    )


def map_with_totals(
    chunks: DataFrame,
    count_dfs: Sequence[DataFrame],
    func: Callable[[Chunk, list[np.ndarray]], tasks.Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk and its distinct keys' totals, one array per entry in ``count_dfs``."""
    n_counts = len(count_dfs)
    totals_df = reduce(
        DataFrame.union,
        (
            df.select("chunk", "shard", "totals", lit(i).alias("count"))
            for i, df in enumerate(count_dfs)
        ),
    )

    def process_chunk(row: pa.Table, blocks: pa.Table) -> tasks.Columns:
        blocks = blocks.sort_by("shard")
        packed_totals = [
            blocks.filter(pc.equal(blocks["count"], i))["totals"].to_pylist()
            for i in range(n_counts)
        ]
        return func(
            _unpack_chunk(row),
            [np.concatenate([*map(arrays.unpack, parts)]) for parts in packed_totals],
        )

    return tasks.map_cogroups(chunks, totals_df, "chunk", process_chunk, schema)


def broadcast_totals_to_keys(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Expand the totals of a chunk's distinct keys to one total per key occurrence."""
    return totals[np.unique(keys, return_inverse=True)[1]]


def _pack_chunk(batch: pa.RecordBatch, normalise: Callable | None) -> tasks.Columns:
    words = arrays.split_words(normalise(batch["text"]) if normalise else batch["text"])
    return {
        "docs": pa.ListArray.from_arrays([0, len(batch)], batch["doc"]),
        "lengths": [words.lengths],
        "max_keys": [len(words.ids) + len(batch)],
        "vocabulary": [arrays.hash_strings(words.vocabulary).tobytes()],
        "ids": [arrays.pack(words.ids)],
    }


def _unpack_chunk(row: pa.Table | pa.RecordBatch) -> Chunk:
    vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
    word_hashes = vocabulary[arrays.unpack(row["ids"][0].as_py())]
    return Chunk(
        row["docs"][0].values, word_hashes, row["lengths"][0].values.to_numpy()
    )


def _build_count_requests(
    row: pa.RecordBatch, keys_of: Callable, counted_of: Callable | None, n_shards: int
) -> tasks.Columns:
    chunk = _unpack_chunk(row)
    occurrences = keys_of(chunk)
    keys, counts = np.unique(occurrences, return_counts=True)
    if counted_of:
        excluded_keys, excluded_counts = np.unique(
            occurrences[~counted_of(chunk)], return_counts=True
        )
        counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
    lower_bounds = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    # A chunk with no keys still sends one empty block so that it receives a response.
    shards = np.flatnonzero(np.diff(offsets)).tolist() or [0]
    return {
        "shard": shards,
        "chunk": [row["chunk"][0].as_py()] * len(shards),
        "keys": [
            arrays.pack_sorted(keys[offsets[shard] : offsets[shard + 1]])
            for shard in shards
        ],
        "counts": [
            arrays.pack(counts[offsets[shard] : offsets[shard + 1]]) for shard in shards
        ],
    }


def _aggregate_shard_counts(blocks: pa.Table) -> tasks.Columns:
    keys = [arrays.unpack_sorted(block) for block in blocks["keys"].to_pylist()]
    counts = np.concatenate(
        [arrays.unpack(block) for block in blocks["counts"].to_pylist()]
    )
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    responses = np.split(
        totals[key_indices], np.cumsum([len(block) for block in keys])[:-1]
    )
    return {
        "chunk": blocks["chunk"],
        "shard": blocks["shard"],
        "totals": [arrays.pack(response) for response in responses],
        "n_distinct": [np.count_nonzero(totals)] + [0] * (len(blocks) - 1),
    }
