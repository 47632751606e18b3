"""Update a large table by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from stagelake.operators.joins import without_keys
from stagelake.sources.storage import Folder, read_parquet
from stagelake.tables.database import Table, TableState, conform_to_schema


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a low-cardinality integer ``key``, such as a month or a bucket.

    Each folder name encodes the key's ``name`` and value, with null stored as -1. Folders written with
    another layout may contain any key, so they are never pruned. Methods write data and return new
    states without committing, so that a caller can commit several changes atomically.
    """

    table: Table
    name: str
    key: Column

    def keys_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition keys in ``df``."""
        return {key for (key,) in df.select(self._key()).distinct().collect()}

    def folders(self, state: TableState, keys: Container[int]) -> list[str]:
        """Return the folders that may contain rows from the given partitions."""
        matching_folders = []
        for partition, folders in state.folders_by_partition().items():
            name, _, value = partition.partition("=")
            if name != self.name or int(value) in keys:
                matching_folders += folders
        return matching_folders

    def read(self, state: TableState, keys: Container[int]) -> DataFrame:
        """Read the given partitions, plus all rows in folders that cannot be pruned."""
        return read_parquet(
            self.table.database.spark, state.schema, self.folders(state, keys)
        )

    def append(self, state: TableState, df: DataFrame) -> TableState:
        """Append ``df`` and return the new state."""
        return state.with_folders(self._store(conform_to_schema(df, state.schema)))

    def replace(
        self, state: TableState, keys: Container[int], df: DataFrame
    ) -> TableState:
        """Overwrite everything :meth:`read` returns for ``keys`` with ``df`` and return the new state."""
        new_folders = self._store(conform_to_schema(df, state.schema))
        return state.with_folders(new_folders, without=self.folders(state, keys))

    def upsert(
        self, state: TableState, df: DataFrame, merge_keys: Sequence[str]
    ) -> TableState:
        """Upsert ``df`` and return the new state. ``merge_keys`` must determine the partition."""
        affected_partitions = self.keys_of(df)
        unmatched_df = without_keys(
            self.read(state, affected_partitions), df.select(*merge_keys)
        )
        return self.replace(state, affected_partitions, unmatched_df.unionByName(df))

    def _key(self) -> Column:
        return coalesce(self.key.cast("bigint"), lit(-1)).alias(self.name)

    def _store(self, df: DataFrame) -> list[str]:
        folder = Folder(self.table.database.spark, self.table.new_folder())
        # Unlike a repartition, a rebalance splits a skewed partition that is too large for one task.
        rebalanced_df = df.select("*", self._key()).hint("rebalance", self.name)
        rebalanced_df.write.partitionBy(self.name).parquet(folder.location)
        return [
            folder.path(name)
            for name in folder.names()
            if name.startswith(f"{self.name}=")
        ]
