"""Stream new trips to the feeds of entitled accounts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagelake.jobs.sharing import FEED_SCHEMA, AccountPartitions
from stagelake.plans.sharing import grants, apply_grants_and_masking
from stagelake.plans.trips import enriched
from stagelake.schemas import TRIPS_SCHEMA
from stagelake.sources.storage import Folder
from stagelake.streaming.runner import start, stream_folder


def stream_account_feeds(
    trips_folder: str,
    stations: DataFrame,
    programs: DataFrame,
    entitlements: DataFrame,
    feeds: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each account's filtered, masked trips to its own folder under ``feeds``.

    Entitlement changes take effect when the stream is restarted.
    """
    spark = stations.sparkSession
    trips_df = enriched(
        stream_folder(spark, trips_folder, TRIPS_SCHEMA), stations, programs
    )
    writer = apply_grants_and_masking(
        trips_df, grants(programs, entitlements)
    ).writeStream.foreachBatch(
        lambda rows, batch_id: deliver_batch(rows, batch_id, feeds)
    )
    return start(writer, Folder(spark, feeds).path("publisher/checkpoint"), interval)


def deliver_batch(rows: DataFrame, batch_id: int, feeds: str) -> None:
    """Write each account's partition of a batch to ``account=<id>/batch-<n>``, unless it already exists.

    Each partition is published atomically and exactly once, even if the batch is replayed, so a
    consumer can read its folder as plain Parquet without a commit log.
    """
    folder = Folder(rows.sparkSession, feeds)
    staging_dir = f"publisher/drafts/{uuid.uuid4().hex}"
    partitions = AccountPartitions(
        rows.sparkSession, folder.path(staging_dir), FEED_SCHEMA
    )
    partitions.write(rows)
    for account_dir in partitions.names():
        batch_dir = f"{account_dir}/batch-{batch_id:010d}"
        if not folder.exists(batch_dir):
            folder.make_folder(account_dir)
            folder.rename(f"{staging_dir}/{account_dir}", batch_dir)


def open_account_feeds(spark: SparkSession, feeds: str) -> AccountPartitions:
    """Return the account partitions delivered so far."""
    return AccountPartitions(spark, feeds, FEED_SCHEMA)
