"""Create, modify and recover working copies of the trip tables. Input files are never modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from stagelake.functions.json_values import Json
from stagelake.jobs import upkeep
from stagelake.jobs.loads import WEATHER_FILE_FORMAT
from stagelake.jobs.migration import move_flat_trips
from stagelake.jobs.views import publish_enriched_trips
from stagelake.operators.execution import spread
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.plans.trips import count_trips_by_program
from stagelake.queries.trips import STAR_TABLES, trips_enriched
from stagelake.queries.workspace import (
    create_scratch_database,
    create_scratch_table,
    create_working_copy,
)
from stagelake.schemas import DOUBLE, STRING, columns
from stagelake.sources.datasets import read_table
from stagelake.sources.formats import parse_valid_rows
from stagelake.tables import recovery
from stagelake.tables.database import Table, UnknownTableError


def ride_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with an explicit schema and insert trips by column position."""
    schema = columns(bike=STRING, ride_date=DateType(), seconds=DOUBLE)
    table = create_scratch_database(spark).table("ride_days").declare(schema)
    table.insert(
        read_table(spark, data_dir, "trips").select(
            "bikeid", "starttime", "tripduration"
        )
    )
    return table.read()


def enriched_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the enriched view as a table so that downstream queries avoid the joins."""
    return create_scratch_table(
        trips_enriched(spark, data_dir), "trips_enriched"
    ).read()


def trips_with_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after appending ``trips_added``."""
    trips = create_working_copy(spark, data_dir, "trips").table("trips")
    trips.insert(read_table(spark, data_dir, "trips_added"))
    return trips.read()


def trips_with_plausible_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after setting birth years before 1900 to null."""
    trips = create_working_copy(spark, data_dir, "trips").table("trips")
    trips.update({"birth_year": lit(None)}, where=col("birth_year") < 1900)
    return trips.read()


def trips_after_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after deleting the trips of unnamed programs."""
    return _apply_delete(spark, data_dir)[0].read()


def trips_before_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the trips of unnamed programs, then time travel to the snapshot before the delete."""
    trips, delete_id = _apply_delete(spark, data_dir)
    return trips.read(before=delete_id)


def restored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unnamed programs' trips, insert ``trips_added``, then roll back both statements."""
    trips, _, _ = _apply_delete_and_insert(spark, data_dir)
    recovery.restore(trips, before=recovery.find_last_delete(trips.database))
    return trips.read()


def deleted_trips_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per program after deleting unnamed programs' trips and after restoring by table swap."""
    database = create_working_copy(spark, data_dir, *STAR_TABLES, name="restored")
    trips = database.table("trips")
    view = database.sql_name("trips_enriched")
    publish_enriched_trips(database)
    upkeep.delete_unnamed_trips(trips, database.read("programs"))
    counts_after_delete = prepend_literal_columns(
        count_trips_by_program(spark.table(view)), phase="deleted"
    )
    recovery.restore_by_swap(trips, before=recovery.find_last_delete(database))
    return union_by_name(
        [
            counts_after_delete,
            prepend_literal_columns(
                count_trips_by_program(spark.table(view)), phase="restored"
            ),
        ]
    )


def deleted_trips_recover(
    spark: SparkSession, data_dir: str, keep_copies: bool = False
) -> DataFrame:
    """Recover deleted trips, deduplicated by default, while preserving later inserts."""
    trips, _, _ = _apply_delete_and_insert(spark, data_dir)
    recovery.recover_rows(trips, recovery.find_last_delete(trips.database), keep_copies)
    return trips.read()


def recovered_trip_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover deleted trips, including duplicates, while preserving later inserts."""
    return deleted_trips_recover(spark, data_dir, keep_copies=True)


def snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current trip count with the snapshots just before a delete and an insert."""
    trips, delete_id, insert_id = _apply_delete_and_insert(spark, data_dir)
    statements = {"delete": delete_id, "insert": insert_id}
    return union_by_name(
        prepend_literal_columns(
            recovery.compare_counts(trips, statement_id),
            statement_no=number,
            action=action,
        )
        for number, (action, statement_id) in enumerate(statements.items(), start=1)
    )


def trips_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes to the trip table from a delete and an insert."""
    trips, delete_id, _ = _apply_delete_and_insert(spark, data_dir)
    return recovery.changes_since(trips, before=delete_id)


def program_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized monthly totals per program after a delete and after an insert."""
    database = create_working_copy(spark, data_dir, "trips")
    trips = database.table("trips")
    summary = database.table("program_months")
    upkeep.refresh_program_summary(trips, summary)
    upkeep.delete_unnamed_trips(trips, read_table(spark, data_dir, "programs"))
    upkeep.refresh_program_summary(trips, summary)
    trips.insert(read_table(spark, data_dir, "trips_added"))
    return upkeep.refresh_program_summary(trips, summary)


def flat_trips_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after migrating the flat trips into the star schema."""
    database = create_working_copy(spark, data_dir, *STAR_TABLES, name="migrated")
    move_flat_trips(read_table(spark, data_dir, "trips_flat"), database)
    return database.read("trips").fillna(False, ["from_flat"])


def stations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station lookup after upserting the latest station records from the flat trips."""
    stations = create_working_copy(spark, data_dir, "stations").table("stations")
    return upkeep.update_stations(stations, read_table(spark, data_dir, "trips_flat"))


def cleanup_in_cloned_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a delete in a database clone and compare trip counts per program with production."""
    prod = create_working_copy(spark, data_dir, *STAR_TABLES, name="prod")
    dev = create_scratch_database(spark, "dev")
    dev.clone_from(prod)
    upkeep.delete_unnamed_trips(dev.table("trips"), dev.read("programs"))
    return union_by_name(
        prepend_literal_columns(
            count_trips_by_program(publish_enriched_trips(database)),
            database_name=database.name,
        )
        for database in (prod, dev)
    )


def table_undrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, drop and undrop the trip and weather tables, reporting their state after each step."""
    database = create_working_copy(spark, data_dir, "trips")
    lines = spread(read_table(spark, data_dir, "stage_weather"))
    database.table("weather").replace(parse_valid_rows(lines, WEATHER_FILE_FORMAT))
    time_columns = {"trips": col("starttime"), "weather": Json("v").time("time")}

    summaries = []
    for phase, operation in (
        ("stored", None),
        ("dropped", Table.drop),
        ("undropped", Table.undrop),
    ):
        for name, time in time_columns.items():
            if operation:
                operation(database.table(name))
            summaries.append(
                prepend_literal_columns(
                    _summarize_table_state(database.table(name), time),
                    phase=phase,
                    table_name=name,
                )
            )
    return union_by_name(summaries)


def _summarize_table_state(table: Table, time: Column) -> DataFrame:
    try:
        df = table.read().select(time.alias("time"))
    except UnknownTableError:
        return table.database.spark.sql("SELECT false AS readable")
    return df.selectExpr(
        "true AS readable",
        "count(*) AS row_count",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


def _apply_delete(spark: SparkSession, data_dir: str) -> tuple[Table, str]:
    trips = create_working_copy(spark, data_dir, "trips").table("trips")
    return trips, upkeep.delete_unnamed_trips(
        trips, read_table(spark, data_dir, "programs")
    )


def _apply_delete_and_insert(
    spark: SparkSession, data_dir: str
) -> tuple[Table, str, str]:
    trips, delete_id = _apply_delete(spark, data_dir)
    return trips, delete_id, trips.insert(read_table(spark, data_dir, "trips_added"))
