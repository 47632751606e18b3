"""Maintenance jobs for the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelake.plans.stations import get_latest_observations, upsert_stations
from stagelake.plans.trips import monthly_program_totals, find_unnamed_programs
from stagelake.sources.scratch import materialize
from stagelake.tables.database import Table
from stagelake.tables.derived import Summary

MONTHLY_PROGRAM_SUMMARY = Summary(
    monthly_program_totals,
    ("program_id", "start_month"),
    {
        "num_trips": F.sum,
        "total_seconds": F.sum,
        "first_start": F.min,
        "last_start": F.max,
    },
)


def delete_unnamed_trips(trips: Table, programs: DataFrame) -> str:
    """Delete trips whose program has no name. Trips with a null or unknown program id are kept."""
    return trips.delete_matching(find_unnamed_programs(programs))


def refresh_program_summary(trips: Table, summary: Table) -> DataFrame:
    """Refresh the materialized monthly totals per program from the trip table."""
    MONTHLY_PROGRAM_SUMMARY.refresh(trips, summary)
    return summary.read().drop("merge_action")


def update_stations(stations: Table, flat_trips: DataFrame) -> DataFrame:
    """Upsert the latest observation of each station in ``flat_trips`` into the lookup table."""
    latest_df = materialize(get_latest_observations(flat_trips), "sightings")
    stations.replace(upsert_stations(stations.read(), latest_df))
    return stations.read()
