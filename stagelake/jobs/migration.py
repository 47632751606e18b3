"""Migrate historical flat trips into the star schema so that its reports cover all trips."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stagelake.jobs.upkeep import update_stations
from stagelake.jobs.views import publish_enriched_trips
from stagelake.tables.database import Database, Table, conform_to_schema

MIGRATION_MARKER = "flat_trips_moved"


def move_flat_trips(flat_trips: DataFrame, database: Database) -> DataFrame:
    """Update ``stations`` and ``programs`` from the flat trips, then append those trips to ``trips``.

    Appended trips are flagged with ``from_flat``. Every step is idempotent. The result, also stored as
    ``migration_report``, counts the appended trips that dimension joins still drop because of a null or
    unknown station or program.
    """
    update_stations(database.table("stations"), flat_trips)
    _add_programs(database.table("programs"), flat_trips)
    _append_rides(database.table("trips"), flat_trips, database.read("programs"))
    publish_enriched_trips(database)
    report_table = database.table("migration_report")
    report_table.replace(
        _count_unresolved_rides(*map(database.read, ("trips", "stations", "programs")))
    )
    return report_table.read()


def _listed(programs_df: DataFrame) -> DataFrame:
    """Build a lookup from program name to its lowest ID, ignoring rows with nulls."""
    by_name = programs_df.dropna().groupBy(col("program_name").alias("membership_type"))
    return by_name.agg(F.min("program_id").alias("program_id"))


def _add_programs(programs_table: Table, flat_trips: DataFrame) -> None:
    """Insert new programs with sequential IDs. The unpartitioned window only processes distinct new names."""
    existing_df = programs_table.read()
    new_names_df = (
        flat_trips.select("membership_type")
        .dropna()
        .distinct()
        .join(_listed(existing_df), "membership_type", "left_anti")
    )
    last_id = existing_df.agg(F.max("program_id")).first()[0] or 0
    row_number = F.row_number().over(Window.orderBy("membership_type")).cast("bigint")
    programs_table.insert(new_names_df.select(row_number + last_id, "membership_type"))


def _append_rides(
    trips_table: Table, flat_trips: DataFrame, programs_df: DataFrame
) -> None:
    """Append the flat trips once. Existing rows are not rewritten, so their ``from_flat`` reads as null."""
    old_state = trips_table.state()
    if MIGRATION_MARKER in old_state.progress:
        return
    schema = old_state.schema.add("from_flat", "boolean")
    rides_df = flat_trips.join(
        _listed(programs_df), "membership_type", "left"
    ).withColumn("from_flat", lit(True))
    rides_df = rides_df.withColumns(
        {name: lit(None) for name in schema.names if name not in rides_df.columns}
    )
    new_state = replace(old_state, columns=schema.jsonValue()).with_folders(
        [trips_table.store(conform_to_schema(rides_df, schema))]
    )
    trips_table.commit(
        f"insert into {trips_table.name} from flat trips",
        old_state,
        new_state.with_progress({MIGRATION_MARKER: True}),
    )


def _count_unresolved_rides(
    trips_df: DataFrame, stations_df: DataFrame, programs_df: DataFrame
) -> DataFrame:
    station_ids_df = stations_df.select("station_id")
    lookups = {
        "start_station": station_ids_df,
        "end_station": station_ids_df,
        "program": programs_df.select("program_id"),
    }
    counts_df = (
        trips_df.filter("from_flat")
        .groupBy(*(f"{role}_id" for role in lookups))
        .count()
    )
    for role, ids_df in lookups.items():
        counts_df = counts_df.join(
            ids_df.distinct().toDF(f"{role}_id").withColumn(role, lit(True)),
            f"{role}_id",
            "left",
        )
    unmatched_exprs = (
        f"coalesce(sum(count) FILTER (WHERE {role} IS NULL), 0) AS unknown_{role}"
        for role in lookups
    )
    return counts_df.selectExpr(
        "coalesce(sum(count), 0) AS appended_rides", *unmatched_exprs
    )
