"""Build query facts and session summaries from the log staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stagelake.jobs.loads import load_logs
from stagelake.operators.documents import parse_json_column
from stagelake.plans import logs
from stagelake.plans.log_reports import (
    SESSION_KEY,
    rank_sessions_by_query_count,
    session_totals,
    with_duration,
)
from stagelake.sources.formats import BAD, ROW
from stagelake.sources.scratch import materialize
from stagelake.sources.stage import Stage
from stagelake.sources.storage import Folder
from stagelake.tables.database import Database, Table, TableState
from stagelake.tables.derived import Summary, get_backlog

SESSION_SUMMARY = Summary(
    session_totals,
    SESSION_KEY,
    {"start_time": F.min, "end_time": F.max, "queries": F.sum},
)


def build_facts_with_ids(records: DataFrame, first_uid: int = 1) -> DataFrame:
    """Build the 25 fact columns with a gapless ``query_uid`` sequence, materializing only the job sizes."""
    return logs.numbered_facts(
        records, materialize(logs.job_sizes(records), "job-sizes"), first_uid
    )


def rebuild_query_facts(records: DataFrame, fact_table: Table) -> DataFrame:
    """Create or replace the fact table from all records in a staging table."""
    fact_table.replace(build_facts_with_ids(records))
    return fact_table.read()


def refresh_query_facts(staging_table: Table, fact_table: Table) -> None:
    """Append facts for newly loaded records, or rebuild the fact table after any other change."""
    backlog = get_backlog(staging_table, fact_table)
    if backlog is None:
        return
    existing_df = backlog.absorbed()
    last_uid = (
        0
        if existing_df is None
        else existing_df.agg(F.max("query_uid")).first()[0] or 0
    )
    backlog.finish(
        build_facts_with_ids(backlog.new_rows, last_uid + 1), keep_absorbed=True
    )


def summarize_staged_logs(stage: Stage, database: Database) -> DataFrame:
    """Load new log files, refresh the query facts and session summary, and return ranked sessions.

    Each table tracks its progress against its upstream source, so a run resumes where the last one stopped.
    """
    staging_table = load_logs(stage, database).table
    fact_table = database.table("query_facts")
    sessions = database.table("sessions")
    refresh_query_facts(staging_table, fact_table)
    SESSION_SUMMARY.refresh(fact_table, sessions)
    return rank_sessions_by_query_count(sessions.read().drop("merge_action"))


def merge_new_log_loads(records: DataFrame, sessions: Table) -> DataFrame:
    """Merge unprocessed loads into a session summary table, regardless of arrival order.

    Loads are identified by their timestamp, ``dts_json``. Processed loads are tracked in the
    ``<name>_loads`` table, which is updated in the same commit. Only records from new loads are
    parsed, and the merge is idempotent.
    """
    database = sessions.database
    loads_table = database.table(f"{sessions.name}_loads")
    old_states = {
        table.name: database.states().get(table.name)
        for table in (sessions, loads_table)
    }
    has_merged = (
        old_states[sessions.name] is not None
        and "merged" in old_states[sessions.name].progress
    )
    input_loads_df = records.select("dts_json").distinct()
    processed_loads_df = loads_table.read() if has_merged else input_loads_df.limit(0)
    new_loads_df = materialize(input_loads_df.subtract(processed_loads_df), "loads")
    min_load_ts = new_loads_df.agg(F.min("dts_json").cast("string")).first()[0]
    if min_load_ts or not has_merged:
        # Unlike the semi join, this lower-bound filter can be pushed down to the scan.
        recent_df = records.filter(
            col("dts_json") >= lit(min_load_ts).cast("timestamp_ntz")
        )
        counts_df = logs.count_queries_per_batch(
            recent_df.join(new_loads_df, "dts_json", "left_semi")
        )
        outputs = {
            sessions: SESSION_SUMMARY.merge(
                sessions.read() if has_merged else None, counts_df
            ),
            loads_table: processed_loads_df.union(new_loads_df),
        }
        new_states = {
            table.name: TableState.empty(df.schema)
            .with_folders([table.store(df)])
            .with_progress({"merged": True})
            for table, df in outputs.items()
        }
        database.commit(f"merge into {sessions.name}", new_states, based_on=old_states)
    return with_duration(sessions.read())


def store_parsed_records(records: DataFrame, parsed: Table) -> DataFrame:
    """Store staging records with ``log_json`` parsed into a variant, so reports need not parse it again.

    Rows with invalid JSON are written unchanged to ``<name>_invalid``. Both tables are written in one pass.
    """
    database = parsed.database
    validated_df, document, is_valid = parse_json_column(records, "log_json")
    other_columns = records.drop("log_json").columns
    folder = Folder(database.spark, parsed.new_folder())
    output_df = validated_df.select(
        *other_columns,
        when(is_valid, document.variant()).alias("log_json"),
        when(~is_valid, col("log_json")).alias("log_text"),
        when(is_valid, ROW).otherwise(BAD).alias("outcome"),
    )
    output_df.write.partitionBy("outcome").parquet(folder.location)

    def build_state(outcome: str, column: str) -> TableState:
        partition_paths = [
            folder.path(name) for name in folder.names() if name == f"outcome={outcome}"
        ]
        return TableState.empty(
            output_df.select(*other_columns, column).schema
        ).with_folders(partition_paths)

    states = {
        parsed.name: build_state(ROW, "log_json"),
        f"{parsed.name}_invalid": build_state(BAD, "log_text"),
    }
    database.commit(f"create or replace table {parsed.name}", states)
    return parsed.read()
