"""Detect and reload files that were redelivered under the same name with changed content."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

from stagelake.schemas import STRING, columns
from stagelake.sources.formats import FileFormat
from stagelake.sources.scratch import materialize
from stagelake.sources.stage import Stage
from stagelake.tables.database import Table, TableState
from stagelake.tables.loading import Load, loaded_files, prepare_load

FILE_VERSIONS_SCHEMA = columns(file_path=STRING, version=STRING)
EMPTY_VERSION = "empty"


def sync_into(table: Table, stage: Stage, file_format: FileFormat, **options) -> Load:
    """Load new staged files and replace all data loaded from files whose content has changed.

    The table must exist and have a ``file_path`` column. The loaded version of each file is tracked in
    ``<name>_versions``; files ingested by a regular load have no version and are reloaded. Rows,
    quarantine and versions are committed atomically. Rows from files removed from the stage are kept.
    """
    database = table.database
    versions_table = database.table(f"{table.name}_versions").declare(
        FILE_VERSIONS_SCHEMA
    )
    old_state = table.state()
    old_versions_state = versions_table.state()
    loaded_versions_df = versions_table.read()
    changed_df = materialize(
        _versions(stage, loaded_versions_df).join(
            loaded_versions_df, FILE_VERSIONS_SCHEMA.fieldNames(), "left_anti"
        ),
        "changed",
    )
    outdated_df = materialize(
        changed_df.join(loaded_files(table), "file_path", "left_semi"), "outdated"
    )

    def exclude_outdated(df: DataFrame) -> DataFrame:
        return df.join(outdated_df, "file_path", "left_anti")

    state = old_state
    if not outdated_df.isEmpty():
        state = table.rewritten(
            old_state,
            lambda df: df.join(outdated_df, "file_path", "left_semi"),
            exclude_outdated,
        )
        state = replace(
            state, loads=table.copy_load_record(old_state.loads, exclude_outdated)
        )
    load = prepare_load(table, stage, file_format, onto=state, **options)

    versions_df = loaded_versions_df.join(
        changed_df, "file_path", "left_anti"
    ).unionByName(changed_df)
    changes = {
        table.name: load.after,
        versions_table.name: TableState.empty(FILE_VERSIONS_SCHEMA).with_folders(
            [versions_table.store(versions_df)]
        ),
    }
    database.commit(
        load.text,
        changes,
        based_on={table.name: old_state, versions_table.name: old_versions_state},
    )
    return load


def _versions(stage: Stage, loaded_versions_df: DataFrame) -> DataFrame:
    """Compute each file's ``version`` as a checksum: the sum of its line hashes weighted by line number.

    The sum can be computed per split and then adjusted by the split's line offset, which avoids
    shuffling the lines. It is independent of split boundaries, compression and file timestamps.
    """
    line_hash = shiftright(xxhash64("line_text"), 16).cast("decimal(15, 0)")
    splits_df = (
        stage.lines()
        .groupBy("file_path", "split_start")
        .agg(
            count("*").alias("num_lines"),
            F.min("position").alias("first_position"),
            F.sum(line_hash).alias("plain"),
            F.sum(line_hash * col("position")).alias("weighted"),
        )
    )
    line_offset = F.sum("num_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("num_lines")
    split_checksum = col("weighted") + col("plain") * (
        line_offset + 1 - col("first_position")
    )
    checksums_by_file = splits_df.select(
        "file_path", split_checksum.alias("numbered")
    ).groupBy("file_path")
    versions_df = materialize(
        checksums_by_file.agg(F.sum("numbered").cast("string").alias("version")),
        "versions",
    )
    if loaded_versions_df.join(versions_df, "file_path", "left_anti").isEmpty():
        return versions_df
    empty_files_df = stage.all_names().join(versions_df, "file_path", "left_anti")
    return versions_df.union(empty_files_df.withColumn("version", lit(EMPTY_VERSION)))
