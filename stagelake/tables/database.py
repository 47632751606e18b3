"""Tables stored as lists of Parquet folders and versioned by a transaction log.

Plain Parquet tables support neither updates nor time travel. Here each statement is an ordinary Spark
job that writes new folders and then logs which folders were added to and removed from the table.
Folders are immutable and never deleted, so earlier versions stay readable and a failed job has no
effect on the table. Clones are deep copies and share no files with their source.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from stagelake.operators.execution import run_concurrently
from stagelake.operators.joins import with_keys, without_keys
from stagelake.schemas import STATEMENT_HISTORY_SCHEMA
from stagelake.sources.journal import ConcurrentWriteError, Journal
from stagelake.sources.storage import (
    Folder,
    create_empty_df,
    literal_glob,
    read_parquet,
)
from stagelake.tables.deltas import difference, apply_delta

DataFrameTransform = Callable[[DataFrame], DataFrame]

# Captures a data folder's path from its UUID onward, which is identical in plain paths and URIs.
FOLDER_SUFFIX_PATTERN = r"^.*/([0-9a-f]{32}(?:/[^/]+)*)"
# Loads and deletes route rows into subfolders by these columns. They are not table partition keys.
ROUTING_COLUMNS = ("outcome", "_deleted")
# The subfolders of a load that hold its file metadata and quarantined lines.
LOAD_METADATA_FOLDERS = ("splits", "lines/outcome=bad")
# Progress markers that are specific to the stream writing to one particular table.
STREAM_PROGRESS_KEYS = ("checkpoint", "batch_id")


class UnknownTableError(LookupError):
    """The table does not exist, or did not exist at the requested point in time."""


class UnknownStatementError(LookupError):
    """The statement was not found in the transaction log."""


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table at one point in time.

    ``folders`` lists the data folders and ``loads`` the load metadata folders. ``progress`` tracks
    the jobs that write to the table. All are committed atomically, so they stay consistent.
    """

    columns: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    loads: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def empty(cls, schema: StructType) -> TableState:
        """Create an empty state with the given schema."""
        return cls(schema.toNullable().jsonValue())

    @property
    def schema(self) -> StructType:
        """The table's schema."""
        return StructType.fromJson(self.columns)

    def folders_by_partition(self) -> dict[str, list[str]]:
        """Group folders by partition, such as ``month=201909``. Unpartitioned folders use an empty key."""
        groups = defaultdict(list)
        for folder in self.folders:
            name = folder.rpartition("/")[2]
            is_partition = "=" in name and name.partition("=")[0] not in ROUTING_COLUMNS
            groups[name if is_partition else ""].append(folder)
        return groups

    def with_folders(
        self, added: Sequence[str], without: Sequence[str] = ()
    ) -> TableState:
        """Return a copy with the ``added`` folders appended and those in ``without`` removed."""
        removed = set(without)
        return replace(
            self, folders=[*(f for f in self.folders if f not in removed), *added]
        )

    def with_progress(self, markers: Mapping[str, Any]) -> TableState:
        """Return a copy with the given progress markers added or updated."""
        return replace(self, progress={**self.progress, **markers})


class Database:
    """The tables at a storage location, and this session's views over them.

    Views are also visible to Spark SQL, as ``<name>_<view>`` if the database is given a name.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = "") -> None:
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self.user_name = spark.sparkContext.sparkUser()
        self.session_id = uuid.uuid4().hex
        self._journal = Journal(spark, self.folder.path("statements"))
        self._record = cache(self._journal.record)
        self._replayed: tuple[int, dict[str, Any]] = (0, {})
        self._views: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {}

    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self, name)

    def tables(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(self.states())

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""
        if name not in self._views:
            return self.table(name).read()
        build_view, inputs = self._views[name]
        return build_view(*map(self.read, inputs))

    def create_view(
        self, name: str, build_view: Callable[..., DataFrame], *inputs: str
    ) -> DataFrame:
        """Register a view over tables and other views. It is refreshed when this session changes them."""
        build_view(*map(self.read, inputs)).createOrReplaceTempView(self.sql_name(name))
        self._views[name] = (build_view, inputs)
        return self.spark.table(self.sql_name(name))

    def sql_name(self, view_name: str) -> str:
        """Return the name under which a view is registered in Spark SQL."""
        return f"{self.name}_{view_name}" if self.name else view_name

    def history(self) -> DataFrame:
        """Return the statement history: ID, text, UTC time, user and session."""
        if not len(self._journal):
            return create_empty_df(self.spark, STATEMENT_HISTORY_SCHEMA)
        return self.spark.read.schema(STATEMENT_HISTORY_SCHEMA).json(
            literal_glob(self._journal.location)
        )

    def clone_from(self, source: Database) -> str:
        """Replace this database's tables with deep copies of all tables in ``source``."""
        source_states = source.states()
        drops = dict.fromkeys(self.states())
        copies = run_concurrently(
            self.spark,
            *(partial(self.table(name).copied, s) for name, s in source_states.items()),
        )
        return self.commit(
            f"clone database {source.folder.location}",
            drops | dict(zip(source_states, copies)),
        )

    def drop(self) -> str:
        """Drop every table. Each can be restored with :meth:`Table.undrop`."""
        return self.commit("drop database", dict.fromkeys(self.states()))

    def states(self, before: str | None = None) -> dict[str, TableState]:
        """Return the current state of every table, or the states just before a statement."""
        return self._states_at(
            len(self._journal) if before is None else self._number(before) - 1
        )

    def last_known_state(self, name: str) -> TableState:
        """Return a table's most recent state, even if it has since been dropped."""
        for version in range(len(self._journal), 0, -1):
            delta = self._record(version)["tables"]
            if name in delta["change"]:
                return self._states_at(version)[name]
        raise UnknownTableError(f"there never was a table {name}")

    def deletions(self, name: str, since: str) -> Iterator[dict[str, Any]]:
        """Yield the ``read``, ``kept`` and ``removed`` folders of a table's deletes at or after ``since``."""
        entries = (
            self._record(n)["deletion"]
            for n in range(self._number(since), len(self._journal) + 1)
        )
        return (entry for entry in entries if entry and entry["table"] == name)

    def commit(
        self,
        query_text: str,
        changes: Mapping[str, TableState | None],
        based_on: Mapping[str, TableState | None] | None = None,
        deletion: Mapping[str, Any] | None = None,
    ) -> str:
        """Commit new table states and return the statement ID. A state of ``None`` drops the table.

        Raises :class:`ConcurrentWriteError` if a table no longer matches its state in ``based_on``.
        """
        latest_version = len(self._journal)
        states = self._states_at(latest_version)
        for name, expected in (based_on or {}).items():
            if states.get(name) != expected:
                raise ConcurrentWriteError(f"table {name} changed during: {query_text}")
        old_states = {name: asdict(states[name]) for name in changes if name in states}
        new_states = {
            name: asdict(state) for name, state in changes.items() if state is not None
        }
        record = {
            "query_id": f"{latest_version + 1:010d}-{uuid.uuid4().hex[:12]}",
            "query_text": query_text,
            "start_time": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f"),
            "user_name": self.user_name,
            "session_id": self.session_id,
            "tables": difference(old_states, new_states),
            "deletion": deletion,
        }
        self._journal.append(latest_version + 1, record)
        self._refresh_views(set(changes))
        return record["query_id"]

    def _states_at(self, version: int) -> dict[str, TableState]:
        """Replay the log up to ``version``, resuming from the cached snapshot unless that is newer."""
        cached = self._replayed
        base_version, tables = cached if cached[0] <= version else (0, {})
        for next_version in range(base_version + 1, version + 1):
            tables = apply_delta(tables, self._record(next_version)["tables"])
        self._replayed = (version, tables)
        return {name: TableState(**state) for name, state in tables.items()}

    def _number(self, statement_id: str) -> int:
        prefix = statement_id.partition("-")[0]
        version = int(prefix) if prefix.isdecimal() else 0
        is_logged = 0 < version <= len(self._journal)
        if not is_logged or self._record(version)["query_id"] != statement_id:
            raise UnknownStatementError(f"no statement has the id {statement_id!r}")
        return version

    def _refresh_views(self, changed_names: set[str]) -> None:
        for name, (_, inputs) in self._views.items():
            if changed_names.intersection(inputs):
                changed_names.add(name)
                try:
                    self.read(name).createOrReplaceTempView(self.sql_name(name))
                except UnknownTableError:
                    self.spark.catalog.dropTempView(self.sql_name(name))


@dataclass(frozen=True)
class Table:
    """A named table in a database. Methods that modify it return the committed statement's ID."""

    database: Database
    name: str

    def exists(self) -> bool:
        """Return whether the table currently exists."""
        return self.name in self.database.states()

    def state(self, before: str | None = None) -> TableState:
        """Return the table's current state, or its state just before a statement."""
        try:
            return self.database.states(before)[self.name]
        except KeyError:
            raise UnknownTableError(f"there is no table {self.name}") from None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one just before a statement. Later changes do not affect it."""
        state = self.state(before)
        return read_parquet(self.database.spark, state.schema, state.folders)

    def declare(self, schema: StructType) -> Table:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.commit(f"create table {self.name}", None, TableState.empty(schema))
        return self

    def replace(self, df: DataFrame) -> str:
        """Create or replace the table with the schema and rows of ``df``."""
        state = TableState.empty(df.schema).with_folders([self.store(df)])
        return self.database.commit(
            f"create or replace table {self.name}", {self.name: state}
        )

    def insert(self, df: DataFrame) -> str:
        """Append rows. Columns are matched by position and cast to the table's types."""
        old_state = self.state()
        folder = self.store(
            conform_to_schema(df.toDF(*old_state.schema.fieldNames()), old_state.schema)
        )
        return self.commit(
            f"insert into {self.name}", old_state, old_state.with_folders([folder])
        )

    def update(
        self, assignments: Mapping[str, Column], where: Column | None = None
    ) -> str:
        """Update columns in all rows, or only in those matching ``where``."""
        condition = lit(True) if where is None else where
        schema = self.state().schema
        update_exprs = {
            name: when(condition, value.cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
        query_text = f"update {self.name} set {', '.join(assignments)}"
        old_state = self.state()
        new_state = self.rewritten(
            old_state,
            lambda df: df.filter(condition),
            lambda df: df.withColumns(update_exprs),
        )
        return self.commit(query_text, old_state, new_state)

    def delete(self, where: Column) -> str:
        """Delete rows matching a predicate on their values. Rows where it evaluates to null are kept."""
        return self._delete(
            f"delete from {self.name}", lambda df: df.withColumn("_deleted", where)
        )

    def delete_matching(self, keys: DataFrame) -> str:
        """Delete rows whose key occurs in ``keys``. As with SQL's ``IN``, null keys never match."""
        delete_keys_df = keys.distinct().withColumn("_deleted", lit(True))
        query_text = f"delete from {self.name} by {', '.join(keys.columns)}"
        return self._delete(
            query_text, lambda df: df.join(delete_keys_df, keys.columns, "left")
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> str:
        """Upsert ``df``, replacing all existing rows that match on ``keys`` and inserting the rest."""
        old_state = self.state()
        keys_df = df.select(*keys)
        unmatched_state = self.rewritten(
            old_state,
            partial(with_keys, keys=keys_df),
            partial(without_keys, keys=keys_df),
        )
        return self.commit(
            f"merge into {self.name}",
            old_state,
            unmatched_state.with_folders(
                [self.store(conform_to_schema(df, old_state.schema))]
            ),
        )

    def compact(self) -> str:
        """Compact the small folders left by frequent appends into one folder, or one per partition."""
        old_state = new_state = self.state()
        for partition, folders in old_state.folders_by_partition().items():
            if len(folders) > 1:
                df = read_parquet(self.database.spark, old_state.schema, folders).hint(
                    "rebalance"
                )
                new_state = new_state.with_folders(
                    [self.store(df, partition)], without=folders
                )
        return self.commit(f"compact table {self.name}", old_state, new_state)

    def truncate(self) -> str:
        """Remove all rows and clear the load history, keeping the schema."""
        old_state = self.state()
        return self.commit(
            f"truncate table {self.name}", old_state, TableState(old_state.columns)
        )

    def drop(self) -> str:
        """Drop the table without deleting its data files."""
        return self.commit(f"drop table {self.name}", self.state(), None)

    def undrop(self) -> str:
        """Restore a dropped table to its last state."""
        if self.exists():
            raise ValueError(f"table {self.name} exists, so there is nothing to undrop")
        state = self.database.last_known_state(self.name)
        return self.commit(f"undrop table {self.name}", None, state)

    def clone_from(self, source: Table, before: str | None = None) -> str:
        """Create or replace this table as a deep copy of ``source``, as of now or just before a statement."""
        query_text = f"create or replace table {self.name} clone {source.name}"
        before_clause = "" if before is None else f" before {before}"
        return self.database.commit(
            query_text + before_clause, {self.name: self.copied(source.state(before))}
        )

    def swap_with(self, other_name: str) -> str:
        """Atomically swap this table with another in the same database."""
        state = self.state()
        other_state = self.database.table(other_name).state()
        return self.database.commit(
            f"swap table {self.name} with {other_name}",
            {self.name: other_state, other_name: state},
            based_on={self.name: state, other_name: other_state},
        )

    def store(self, df: DataFrame, partition: str = "") -> str:
        """Write ``df`` to a new folder, which is invisible to readers until a committed state lists it."""
        folder = f"{self.new_folder()}/{partition}".rstrip("/")
        df.write.parquet(folder)
        return folder

    def new_folder(self) -> str:
        """Generate a unique path for a new data folder."""
        return self.database.folder.path(f"data/{self.name}/{uuid.uuid4().hex}")

    def commit(
        self,
        query_text: str,
        old_state: TableState | None,
        new_state: TableState | None,
    ) -> str:
        """Commit ``new_state``, failing if the table is no longer in ``old_state``."""
        return self.database.commit(
            query_text, {self.name: new_state}, based_on={self.name: old_state}
        )

    def rewritten(
        self,
        state: TableState,
        row_filter: DataFrameTransform,
        transform: DataFrameTransform,
    ) -> TableState:
        """Return the state after applying ``transform`` to any folders with rows matching ``row_filter``."""
        folders = self._folders_with(state, row_filter)
        if not folders:
            return state
        df = transform(read_parquet(self.database.spark, state.schema, folders))
        return state.with_folders(
            [self.store(conform_to_schema(df, state.schema))], without=folders
        )

    def copied(self, state: TableState) -> TableState:
        """Copy the data and load metadata of any table's state into this table's folder."""
        folders = [
            self.store(
                read_parquet(self.database.spark, state.schema, folders), partition
            )
            for partition, folders in state.folders_by_partition().items()
        ]
        progress = {
            key: value
            for key, value in state.progress.items()
            if key not in STREAM_PROGRESS_KEYS
        }
        return TableState(
            state.columns, folders, self.copy_load_record(state.loads), progress
        )

    def copy_load_record(
        self, loads: Sequence[str], row_filter: DataFrameTransform = lambda df: df
    ) -> list[str]:
        """Merge the metadata of ``loads`` into one new folder, optionally filtered by ``row_filter``."""
        spark = self.database.spark
        merged_folder = self.new_folder()
        for subfolder in LOAD_METADATA_FOLDERS:
            if paths := [
                literal_glob(f"{load}/{subfolder}")
                for load in loads
                if Folder(spark, load).exists(subfolder)
            ]:
                row_filter(
                    spark.read.parquet(*paths, recursiveFileLookup=True)
                ).write.parquet(f"{merged_folder}/{subfolder}")
        return [merged_folder] if loads else []

    def _delete(self, query_text: str, flag_deleted: DataFrameTransform) -> str:
        """Write retained and deleted rows to separate folders, so recovery only has to read the deleted ones."""
        spark = self.database.spark
        old_state = self.state()
        affected_folders = self._folders_with(
            old_state, lambda df: flag_deleted(df).filter("_deleted")
        )
        if not affected_folders:
            return self.commit(query_text, old_state, old_state)
        folder = Folder(spark, self.new_folder())
        is_deleted = col("_deleted").eqNullSafe(True).alias("_deleted")
        flagged_df = flag_deleted(
            read_parquet(spark, old_state.schema, affected_folders)
        ).select(*old_state.schema.fieldNames(), is_deleted)
        flagged_df.write.partitionBy("_deleted").parquet(folder.location)
        kept_folders, removed_folders = (
            [folder.path(n)] if folder.exists(n) else []
            for n in ("_deleted=false", "_deleted=true")
        )
        deletion = {
            "table": self.name,
            "read": affected_folders,
            "kept": kept_folders,
            "removed": removed_folders,
        }
        return self.database.commit(
            query_text,
            {self.name: old_state.with_folders(kept_folders, without=affected_folders)},
            {self.name: old_state},
            deletion,
        )

    def _folders_with(
        self, state: TableState, row_filter: DataFrameTransform
    ) -> list[str]:
        """Find the folders with rows matching ``row_filter``, scanning only the columns it needs."""
        df = read_parquet(self.database.spark, state.schema, state.folders)
        if len(state.folders) < 2:
            return [] if row_filter(df).isEmpty() else state.folders
        suffix = regexp_extract(
            "_metadata.file_path", f"{FOLDER_SUFFIX_PATTERN}/[^/]+$", 1
        ).alias("_ending")
        matched_suffixes = {
            row[0]
            for row in row_filter(df.select("*", suffix))
            .select("_ending")
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in state.folders
            if re.match(FOLDER_SUFFIX_PATTERN, folder)[1] in matched_suffixes
        ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, casting any whose type differs."""
    source_types = {f.name: f.dataType for f in df.schema}
    casts = {
        f.name: col(f.name).cast(f.dataType)
        for f in schema
        if source_types[f.name] != f.dataType
    }
    return df.withColumns(casts).select(*schema.fieldNames())
