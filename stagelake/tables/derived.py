"""Tables derived from a source table and refreshed incrementally where possible."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, when

from stagelake.sources.storage import read_parquet
from stagelake.tables.database import Table, TableState


@dataclass(frozen=True)
class Backlog:
    """The source rows that a derived table has not processed yet, along with its current state."""

    target: Table
    target_state: TableState | None
    source_folders: list[str]
    new_rows: DataFrame
    is_append: bool

    def absorbed(self) -> DataFrame | None:
        """Return the target's existing rows, or ``None`` if it needs a full refresh."""
        if not self.is_append:
            return None
        state = self.target_state
        return read_parquet(self.target.database.spark, state.schema, state.folders)

    def finish(self, df: DataFrame, keep_absorbed: bool) -> str:
        """Write the derived rows and mark the backlog as processed in the same commit."""
        retained_folders = (
            self.target_state.folders if keep_absorbed and self.is_append else []
        )
        state = TableState.empty(df.schema).with_folders(
            [*retained_folders, self.target.store(df)]
        )
        new_state = state.with_progress({"source_folders": self.source_folders})
        return self.target.commit(
            f"refresh table {self.target.name}", self.target_state, new_state
        )


def get_backlog(source: Table, target: Table) -> Backlog | None:
    """Return the backlog for ``target``: ``None``, the appended rows, or all rows after any other change."""
    source_state = source.state()
    target_state = target.database.states().get(target.name)
    processed_folders = (
        target_state.progress.get("source_folders") if target_state else None
    )
    if processed_folders == source_state.folders:
        return None
    is_append = processed_folders is not None and set(processed_folders) <= set(
        source_state.folders
    )
    pending_folders = (
        sorted(set(source_state.folders) - set(processed_folders))
        if is_append
        else source_state.folders
    )
    new_df = read_parquet(source.database.spark, source_state.schema, pending_folders)
    return Backlog(target, target_state, source_state.folders, new_df, is_append)


@dataclass(frozen=True)
class Summary:
    """An explicitly refreshed materialized view whose partial aggregates can be merged.

    ``summarize`` aggregates rows by ``keys``. ``combine`` maps each non-key output column to the
    aggregate function that merges its partial results.
    """

    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]

    def merge(self, existing_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
        """Merge new rows into an aggregate. ``merge_action`` records the effect on each group."""
        increment_df = self.summarize(new_df).withColumn(
            "merge_action", lit("inserted")
        )
        if existing_df is None:
            return increment_df
        action = when(count("*") > 1, "updated").otherwise(
            when(bool_or(col("merge_action") == "inserted"), "inserted").otherwise(
                "unchanged"
            )
        )
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.combine.items()
        ]
        combined_df = existing_df.withColumn(
            "merge_action", lit("unchanged")
        ).unionByName(increment_df)
        return combined_df.groupBy(*self.keys).agg(
            *agg_exprs, action.alias("merge_action")
        )

    def refresh(self, source: Table, target: Table) -> str | None:
        """Refresh the aggregate. Appends are merged incrementally; other changes trigger a full refresh."""
        backlog = get_backlog(source, target)
        if backlog is None:
            return None
        return backlog.finish(
            self.merge(backlog.absorbed(), backlog.new_rows), keep_absorbed=False
        )
