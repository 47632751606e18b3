"""End-to-end jobs that build reports from staged files. Reruns load only new files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from stagelake.jobs.loads import load_flat_trips, load_trips, load_weather
from stagelake.jobs.views import publish_enriched_trips, publish_observations
from stagelake.operators.execution import run_concurrently
from stagelake.plans.trip_weather import count_trips_by_condition
from stagelake.plans.trips import build_hourly_star_report
from stagelake.sources.stage import Stage
from stagelake.tables.database import Database

log = logging.getLogger(__name__)


def report_hourly_trips(
    stage: Stage,
    database: Database,
    stations: DataFrame,
    programs: DataFrame,
    urgent_prefix: str = "",
) -> DataFrame:
    """Load staged trips, publish the enriched view, and report hourly statistics.

    Files under ``urgent_prefix`` are loaded first in a separate batch, so analysts can query them
    while the remaining history is still loading.
    """
    database.table("stations").replace(stations)
    database.table("programs").replace(programs)
    for prefix in dict.fromkeys((urgent_prefix, "")):
        table = load_trips(stage, database, prefix).table
        log.info("after loading '%s*', trips has %d rows", prefix, table.read().count())
    publish_enriched_trips(database)
    return build_hourly_star_report(database.read("trips"), database.read("stations"))


def report_conditions(
    trips_stage: Stage,
    weather_stage: Stage,
    trips_database: Database,
    weather_database: Database,
) -> DataFrame:
    """Load flat trips and weather into separate databases, and count trips per weather condition."""
    if trips_database.folder.location == weather_database.folder.location:
        raise ValueError("the two loads run at the same time and need a database each")
    run_concurrently(
        trips_database.spark,
        partial(load_flat_trips, trips_stage, trips_database),
        partial(load_weather, weather_stage, weather_database),
    )
    observations_df = publish_observations(weather_database)
    return count_trips_by_condition(trips_database.read("trips_flat"), observations_df)
