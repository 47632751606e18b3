"""Recover from an accidental statement: find it in the log, inspect its changes, and restore rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from stagelake.operators.differences import build_change_feed, find_missing_rows
from stagelake.operators.history import find_statements
from stagelake.sources.storage import read_parquet
from stagelake.tables.database import Database, Table, UnknownStatementError


def find_first_update(database: Database, among_last: int = 5) -> str:
    """Return the ID of the earliest update among this session's most recent statements."""
    return _find_statement_id(
        database, "session_id", database.session_id, "update", among_last, latest=False
    )


def find_last_delete(database: Database, among_last: int = 100) -> str:
    """Return the ID of the latest delete among this user's most recent statements."""
    return _find_statement_id(
        database, "user_name", database.user_name, "delete", among_last, latest=True
    )


def compare_counts(table: Table, before: str) -> DataFrame:
    """Return the table's row count just before a statement alongside its current row count."""
    previous_df = table.read(before).select(lit(True).alias("is_earlier"))
    current_df = table.read().select(lit(False).alias("is_earlier"))
    return previous_df.union(current_df).agg(
        count_if("is_earlier").alias("earlier_table_state"),
        count_if(~col("is_earlier")).alias("current_table_state"),
    )


def changes_since(table: Table, before: str) -> DataFrame:
    """Return the net row changes by diffing the snapshot just before a statement against the current one."""
    return build_change_feed(table.read(before), table.read())


def restore(table: Table, before: str) -> str:
    """Restore the table to its state just before a statement. Later changes are also rolled back."""
    return table.database.commit(
        f"restore table {table.name} before {before}", {table.name: table.state(before)}
    )


def restore_by_swap(table: Table, before: str) -> Table:
    """Clone the earlier state to a recovery table, swap the two tables, and drop the recovery table.

    Returns the dropped recovery table. Undrop it to see the data as it was before the restore.
    """
    recovery_table = table.database.table(
        f"{table.name}_recovery_{uuid.uuid4().hex[:8]}"
    )
    recovery_table.clone_from(table, before)
    table.swap_with(recovery_table.name)
    recovery_table.drop()
    return recovery_table


def recover_rows(table: Table, before: str, keep_copies: bool = False) -> str:
    """Reinsert rows that existed just before a statement and are now missing.

    Rows inserted since then are kept. Recovered rows are deduplicated unless ``keep_copies`` is set.
    The old version of an updated row counts as missing, so it is reinserted alongside the new one.
    """
    return table.insert(
        find_missing_rows(*read_changed_parts(table, before), keep_copies)
    )


def read_changed_parts(table: Table, before: str) -> tuple[DataFrame, DataFrame]:
    """Read the parts of an earlier snapshot and the current one that are needed to find missing rows.

    A delete removes all duplicates of a row or none. After only deletes and appends, the deleted and
    appended rows therefore suffice, regardless of table size. Otherwise both snapshots are read in full.
    """
    previous_state = table.state(before)
    current_state = table.state()
    retained_folders, removed_folders = set(previous_state.folders), []
    for deletion in table.database.deletions(table.name, since=before):
        if retained_folders.issuperset(deletion["read"]):
            retained_folders = retained_folders.difference(deletion["read"]).union(
                deletion["kept"]
            )
            removed_folders += deletion["removed"]
    if not retained_folders.issubset(current_state.folders):
        return table.read(before), table.read()
    spark = table.database.spark
    added_folders = [
        folder for folder in current_state.folders if folder not in retained_folders
    ]
    return read_parquet(spark, previous_state.schema, removed_folders), read_parquet(
        spark, current_state.schema, added_folders
    )


def _find_statement_id(
    database: Database,
    scope_column: str,
    scope_value: str,
    statement_type: str,
    among_last: int,
    latest: bool,
) -> str:
    history_df = database.history().filter(col(scope_column) == scope_value)
    statement = find_statements(
        history_df, scope_column, statement_type, among_last, latest
    ).first()
    if statement is None or statement.query_id is None:
        raise UnknownStatementError(
            f"no {statement_type} is among the last {among_last} statements"
        )
    return statement.query_id
