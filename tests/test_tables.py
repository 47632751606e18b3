"""Tests for table statements, time travel, recovery and derived tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from stagelake.sources.journal import ConcurrentWriteError
from stagelake.tables import recovery
from stagelake.tables.database import Database, UnknownStatementError, UnknownTableError
from stagelake.tables.derived import Summary
from stagelake.tables.partitions import PartitionedTable
from tests.helpers import collect_row_counts, create_df

SCHEMA = "k bigint, text string"
ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]


@pytest.fixture
def table(spark, database):
    table = database.table("t")
    table.replace(create_df(spark, SCHEMA, ROWS))
    return table


def test_time_travel_by_statement_id(spark, table):
    delete_id = table.delete_matching(
        create_df(spark, "k bigint", [(1,), (1,), (None,)])
    )
    update_id = table.update(
        {"k": lit("9"), "text": col("k")}, where=col("text") == "b"
    )
    insert_id = table.insert(create_df(spark, "x int, y int", [(4, 5)]))

    reopened_table = Database(spark, table.database.folder.location).table("t")
    assert collect_row_counts(
        reopened_table.read(before=delete_id)
    ) == collect_row_counts(ROWS)
    assert collect_row_counts(
        reopened_table.read(before=update_id)
    ) == collect_row_counts(ROWS[2:])
    assert collect_row_counts(
        reopened_table.read(before=insert_id)
    ) == collect_row_counts([(9, "2"), *ROWS[3:]])
    assert collect_row_counts(reopened_table.read()) == collect_row_counts(
        [(9, "2"), (4, "5"), *ROWS[3:]]
    )
    history = reopened_table.database.history().orderBy("start_time").collect()
    assert [entry.query_id for entry in history[1:]] == [
        delete_id,
        update_id,
        insert_id,
    ]
    assert [entry.query_text.split()[0] for entry in history] == [
        "create",
        "delete",
        "update",
        "insert",
    ]


@pytest.mark.parametrize(
    "statement_id", ["", "nonsense", "0000000001-000000000000", "0000000009-a"]
)
def test_unknown_statement_id_raises(table, statement_id):
    with pytest.raises(UnknownStatementError):
        table.read(before=statement_id)
    with pytest.raises(UnknownStatementError):
        recovery.restore(table, statement_id)


def test_delete_keeps_rows_where_predicate_is_null(table):
    table.delete(col("k") < 3)
    assert collect_row_counts(table.read()) == collect_row_counts(ROWS[3:])


def test_dml_does_not_rewrite_unaffected_folders(spark, table):
    (original_folder,) = table.state().folders
    table.insert(create_df(spark, SCHEMA, [(7, "x"), (8, "y"), (9, "z")]))
    table.delete(col("k") == 7)
    table.delete_matching(create_df(spark, "k bigint", [(8,), (None,)]))
    table.update({"text": lit("changed")}, where=col("k") == 9)
    table.upsert(create_df(spark, SCHEMA, [(10, "new")]), ["k"])
    assert collect_row_counts(table.read()) == collect_row_counts(
        [*ROWS, (9, "changed"), (10, "new")]
    )
    assert original_folder in table.state().folders


def test_upsert_replaces_all_matching_rows_including_null_keys(spark, table):
    table.upsert(create_df(spark, SCHEMA, [(1, "x"), (None, "y"), (4, "z")]), ["k"])
    assert collect_row_counts(table.read()) == collect_row_counts(
        [(1, "x"), (2, "b"), (None, "y"), (3, None), (4, "z")]
    )


def test_failed_statement_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="broken"):
        table.update({"text": raise_error("broken")}, where=col("k") == 3)
    assert collect_row_counts(table.read()) == collect_row_counts(ROWS)
    assert table.database.history().count() == 1


def test_commit_rejects_stale_state(table):
    stale_state = table.state()
    table.truncate()
    with pytest.raises(ConcurrentWriteError):
        table.commit("insert into t", stale_state, stale_state)


def test_undrop_restores_latest_state(table):
    table.delete(col("k") == 1)
    with pytest.raises(ValueError):
        table.undrop()
    table.drop()
    with pytest.raises(UnknownTableError):
        table.read()
    table.undrop()
    assert collect_row_counts(table.read()) == collect_row_counts(ROWS[2:])
    with pytest.raises(UnknownTableError):
        table.database.table("never").undrop()


def test_clones_are_independent_of_source(spark, table, tmp_path):
    cloned_table = table.database.table("clone")
    cloned_db = Database(spark, str(tmp_path / "other"))
    cloned_table.clone_from(table)
    cloned_db.clone_from(table.database)
    cloned_table.update({"text": lit("changed")})
    assert collect_row_counts(table.read()) == collect_row_counts(ROWS)

    table.drop()
    assert collect_row_counts(cloned_table.read(), "text") == {("changed",): 5}
    table.database.drop()
    assert table.database.tables() == []
    assert [
        collect_row_counts(cloned_db.read(name)) for name in cloned_db.tables()
    ] == [collect_row_counts(ROWS)] * 2


def test_views_reflect_base_table_swap_and_drop(spark, table):
    table.database.create_view("keyed", lambda df: df.dropna(subset="k"), "t")
    table.database.create_view("key_total", lambda df: df.agg(F.sum("k")), "keyed")
    table.delete(col("k") > 1)
    assert collect_row_counts(spark.sql("FROM key_total")) == {(2,): 1}

    swap_table = recovery.restore_by_swap(
        table, recovery.find_last_delete(table.database)
    )
    assert collect_row_counts(spark.sql("FROM key_total")) == {(7,): 1}
    assert not swap_table.exists()
    table.drop()
    assert not spark.catalog.tableExists("key_total")


def test_statement_lookup_searches_only_recent_history(table):
    update_ids = [table.update({"k": lit(n)}) for n in range(3)]
    assert recovery.find_first_update(table.database) == update_ids[0]
    assert recovery.find_first_update(table.database, among_last=2) == update_ids[1]
    with pytest.raises(UnknownStatementError):
        recovery.find_last_delete(table.database)


@pytest.mark.parametrize(
    ("keep_copies", "recovered"), [(False, ROWS[1:]), (True, ROWS)]
)
def test_recovery_preserves_later_inserts_and_is_idempotent(
    spark, table, keep_copies, recovered
):
    delete_id = table.delete(lit(True))
    table.insert(create_df(spark, SCHEMA, [(7, "new"), (None, "c")]))
    for _ in range(2):
        recovery.recover_rows(table, delete_id, keep_copies)
        assert collect_row_counts(table.read()) == collect_row_counts(
            [*recovered, (7, "new")]
        )


def test_compaction_preserves_rows_and_progress(spark, table):
    table.insert(create_df(spark, SCHEMA, ROWS))
    table.commit("mark", table.state(), table.state().with_progress({"batch_id": 4}))
    table.compact()
    assert collect_row_counts(table.read()) == collect_row_counts(ROWS * 2)
    assert (len(table.state().folders), table.state().progress) == (1, {"batch_id": 4})


def test_partitioned_upsert_rewrites_only_affected_partitions(spark, table):
    partitioned_table = PartitionedTable(table, "parity", col("k") % 2)
    first_state = partitioned_table.upsert(
        table.state(), create_df(spark, SCHEMA, [(1, "x")]), ["k"]
    )
    second_state = partitioned_table.upsert(
        first_state, create_df(spark, SCHEMA, [(4, "y"), (None, "z")]), ["k"]
    )
    table.commit("merge", table.state(), second_state)

    assert collect_row_counts(table.read()) == collect_row_counts(
        [(1, "x"), (2, "b"), (3, None), (4, "y"), (None, "z")]
    )
    (unchanged_folder,) = set(first_state.folders) & set(second_state.folders)
    assert unchanged_folder.endswith("parity=1")


def test_compaction_preserves_partitioning(spark, table):
    partitioned_table = PartitionedTable(table, "parity", col("k") % 2)
    df = create_df(spark, SCHEMA, ROWS)
    table.truncate()
    table.commit(
        "insert",
        table.state(),
        partitioned_table.append(partitioned_table.append(table.state(), df), df),
    )
    table.compact()
    assert len(table.state().folders) == 3
    assert collect_row_counts(partitioned_table.read(table.state(), {0})) == {
        (2, "b"): 2
    }


def test_materialized_aggregate_merges_appends_and_rebuilds_after_delete(spark, table):
    input_row_counts = []

    def aggregate_by_key(df):
        input_row_counts.append(df.count())
        return df.groupBy("k").agg(count("*").alias("n"), F.max("text").alias("last"))

    aggregate = Summary(aggregate_by_key, ["k"], {"n": F.sum, "last": F.max})
    target = table.database.table("s")
    aggregate.refresh(table, target)
    assert aggregate.refresh(table, target) is None

    table.insert(create_df(spark, SCHEMA, [(None, "d"), (4, "e")]))
    aggregate.refresh(table, target)
    assert collect_row_counts(target.read()) == collect_row_counts(
        [
            (1, 2, "a", "unchanged"),
            (2, 1, "b", "unchanged"),
            (3, 1, None, "unchanged"),
            (None, 2, "d", "updated"),
            (4, 1, "e", "inserted"),
        ]
    )
    table.delete(col("text") != "c")
    aggregate.refresh(table, target)
    assert collect_row_counts(target.read(), "k", "n", "last") == collect_row_counts(
        [(None, 1, "c"), (3, 1, None)]
    )
    assert input_row_counts == [5, 2, 2]


def test_clone_reads_only_its_own_data_files(spark, table, tmp_path):
    cloned_db = Database(spark, str(tmp_path / "other"))
    cloned_db.clone_from(table.database)
    cloned_db.table("copy").clone_from(table)
    for name in ("t", "copy"):
        files = cloned_db.read(name).inputFiles()
        assert files and all(f"/other/data/{name}/" in file for file in files)


def test_statement_log_grows_linearly_with_appends(spark, table, tmp_path):
    for _ in range(60):
        table.commit(
            "insert", table.state(), table.state().with_folders([table.new_folder()])
        )
    entry_sizes = [
        file.stat().st_size
        for file in sorted((tmp_path / "data base/statements").glob("*.json"))
    ]
    assert entry_sizes[-1] == entry_sizes[1]
    assert (
        Database(spark, table.database.folder.location).states()
        == table.database.states()
    )


def test_dml_skips_rewrite_when_no_rows_match(table):
    initial_state = table.state()
    table.delete(col("k") == 99)
    table.update({"k": lit(0)}, where=col("k") == 99)
    assert table.state() == initial_state


def test_recovery_reads_only_deleted_and_inserted_rows(spark, table):
    first_delete_id = table.delete(col("k") == 1)
    table.delete(col("k") == 3)
    table.insert(create_df(spark, SCHEMA, [(1, "a")]))
    deleted_df, inserted_df = recovery.read_changed_parts(table, first_delete_id)
    assert (collect_row_counts(deleted_df), collect_row_counts(inserted_df)) == (
        collect_row_counts([(1, "a"), (1, "a"), (3, None)]),
        collect_row_counts([(1, "a")]),
    )

    table.update({"text": lit("changed")}, where=col("k") == 2)
    recovery.recover_rows(table, first_delete_id, keep_copies=True)
    assert collect_row_counts(table.read()) == collect_row_counts(
        [*ROWS, (2, "changed")]
    )
