"""Exact document deduplication using counting quotient filters.

Each partition counts its fingerprints in one filter per shard of the fingerprint range. The filters
are merged by shard, and only documents whose fingerprint occurs more than once are compared byte for
byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    nullif,
    sha2,
    shiftright,
    substring,
)

from stagelake.llm import tasks
from stagelake.llm.documents import (
    select_key_and_text,
    replicate_documents,
    collapse_whitespace,
)
from stagelake.llm.quotient_filter import QuotientFilter
from stagelake.operators.execution import get_shuffle_partitions
from stagelake.operators.skew import salted_join_groups
from stagelake.sources.scratch import Workspace

FINGERPRINT_BITS = 56
FINGERPRINTS_PER_SHARD = 2_000_000
BATCHES_PER_FILTER = 256


def exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared and hashed after collapsing each whitespace run to a single space. The first
    document in each duplicate group is kept. Null and empty texts are equal, duplicate rows count as
    one document, empty input returns no rows, and other columns are ignored. Lowering
    ``fingerprint_bits`` (1 to 60) causes more comparisons but never changes the result.
    """
    return _find_duplicate_groups(docs, fingerprint_bits).select(
        col("doc.id").alias("doc_id"),
        col("first.id").alias("keep_id"),
        "group_size",
        (col("doc") == col("first")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unchanged row for each document that :func:`exact_duplicates` keeps."""
    canonical_docs = _find_duplicate_groups(docs, FINGERPRINT_BITS).filter(
        "doc = first"
    )
    return replicate_documents(
        docs, canonical_docs.select("doc", lit(1).alias("copies"))
    )


def _find_duplicate_groups(docs: DataFrame, bits: int) -> DataFrame:
    if not 1 <= bits <= 60:
        raise ValueError(f"a fingerprint has 1 to 60 bits, not {bits}")
    texts = select_key_and_text(docs)
    leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    with Workspace(docs.sparkSession) as workspace:
        digests = workspace.keep(
            texts.select(
                "doc", sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
            )
            .distinct()
            .withColumn("fingerprint", shiftright(leading_bits, 60 - bits)),
            "digests",
        )
        duplicate_counts = workspace.store(
            _find_duplicate_fingerprints(digests.select("fingerprint"), bits),
            "repeated",
        )
        candidates = salted_join_groups(
            digests, duplicate_counts, ["fingerprint"], "count", ["doc"]
        ).select("doc", "fingerprint")
        candidates = texts.join(candidates, "doc").dropDuplicates(["doc"])
        verified = _verify_candidates(
            workspace, candidates.withColumn("text", collapse_whitespace(col("text")))
        )
    return digests.join(verified, "doc", "left").withColumns(
        {
            "first": coalesce("first", "doc"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    n_shards = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() // FINGERPRINTS_PER_SHARD,
    )
    stored_bits = max(bits - n_shards.bit_length(), 0)
    filters = tasks.map_stream(
        fingerprints,
        partial(_build_partition_filters, bits=stored_bits),
        "shard bigint, filter binary",
    )
    return tasks.map_groups(
        filters,
        "shard",
        partial(_merge_shard_filters, bits=stored_bits),
        "fingerprint bigint, count bigint",
    )


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[tasks.Columns]:
    """Build a partition's quotient filters. The low ``bits`` are stored; the high bits are the shard ID."""
    for batch_group in batched(batches, BATCHES_PER_FILTER):
        fingerprints = np.sort(
            np.concatenate([batch["fingerprint"].to_numpy() for batch in batch_group])
        )
        shards, shard_offsets = np.unique(fingerprints >> bits, return_index=True)
        shard_values = np.split(fingerprints & ((1 << bits) - 1), shard_offsets[1:])
        yield {
            "shard": shards,
            "filter": [
                QuotientFilter.of(values, bits).to_bytes() for values in shard_values
            ],
        }


def _merge_shard_filters(rows: pa.Table, bits: int) -> tasks.Columns:
    merged = QuotientFilter.merged(
        [QuotientFilter.from_bytes(data) for data in rows["filter"].to_pylist()]
    )
    fingerprints, counts = merged.entries()
    return {
        "fingerprint": rows["shard"][0].as_py() << bits | fingerprints[counts > 1],
        "count": counts[counts > 1],
    }


def _verify_candidates(workspace: Workspace, candidates: DataFrame) -> DataFrame:
    """Return each candidate with the ``first`` document and ``group_size`` of its byte-identical group.

    Each candidate is compared with the first document that has its fingerprint. Mismatches are hash
    collisions, and are compared with each other in the next pass.
    """
    matches = candidates.limit(0).select("doc", col("doc").alias("first"))
    while not (candidates := workspace.store(candidates, "suspects")).isEmpty():
        canonical_docs = candidates.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), count("*").alias("count")
        )
        references = canonical_docs.join(
            candidates.drop("fingerprint"), "doc"
        ).withColumnsRenamed({"doc": "first", "text": "model"})
        pairs = salted_join_groups(
            candidates,
            workspace.store(references, "models"),
            ["fingerprint"],
            "count",
            ["doc"],
        )
        compared = workspace.store(
            pairs.select(
                "doc",
                "fingerprint",
                "first",
                nullif(col("text"), col("model")).alias("text"),
            ),
            "compared",
        )
        matches = matches.union(compared.filter("text IS NULL").select("doc", "first"))
        candidates = compared.filter("text IS NOT NULL").drop("first")
    group_sizes = workspace.store(
        matches.groupBy("first").agg(count("*").alias("group_size")), "sizes"
    )
    return workspace.keep(
        salted_join_groups(matches, group_sizes, ["first"], "group_size", ["doc"]),
        "copies",
    )
