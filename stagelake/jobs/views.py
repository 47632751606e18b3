"""Analyst-facing views over database tables and staged files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stagelake.functions.sql import register_sql_functions
from stagelake.plans import logs, sharing, trip_weather, trips, weather
from stagelake.sources.stage import Stage
from stagelake.tables.database import Database
from stagelake.tables.derived import get_backlog

# The table over the log stage includes only uncompressed files with this suffix.
LOG_TABLE_SUFFIX = ".json"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view. No data is copied."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_enriched_trips(database: Database) -> DataFrame:
    """Create the ``trips_enriched`` view over the ``trips``, ``stations`` and ``programs`` tables."""
    return database.create_view(
        "trips_enriched", trips.enriched, "trips", "stations", "programs"
    )


def publish_observations(database: Database) -> DataFrame:
    """Create the ``weather_observations`` view over the ``weather`` table."""
    return database.create_view("weather_observations", weather.observations, "weather")


def publish_trips_weather(database: Database) -> DataFrame:
    """Create the ``trips_weather`` view over the ``trips_enriched`` view and the ``weather`` table.

    The view is lazy. It reads the ``hourly_weather`` table if that is up to date, and otherwise
    aggregates the raw weather documents at query time.
    """
    publish_enriched_trips(database)

    def build_view(enriched_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        hourly_table = database.table("hourly_weather")
        is_current = get_backlog(database.table("weather"), hourly_table) is None
        return trip_weather.trips_weather(
            enriched_df,
            (
                hourly_table.read()
                if is_current
                else weather.aggregate_hourly_weather(weather_df)
            ),
        )

    return database.create_view(
        "trips_weather", build_view, "trips_enriched", "weather"
    )


def refresh_hourly_weather(database: Database) -> DataFrame:
    """Rebuild the ``hourly_weather`` table if and only if the ``weather`` table has changed."""
    hourly_table = database.table("hourly_weather")
    if backlog := get_backlog(database.table("weather"), hourly_table):
        backlog.finish(
            weather.aggregate_hourly_weather(database.read("weather")),
            keep_absorbed=False,
        )
    return hourly_table.read()


def publish_secure_trips_weather(database: Database, account: str) -> DataFrame:
    """Create the ``secure_trips_weather`` view, restricted to one account's ``entitlements``."""
    publish_trips_weather(database)
    apply_entitlements = partial(sharing.secure_trips_weather, account=account)
    inputs = ("trips_weather", "programs", "entitlements")
    return database.create_view("secure_trips_weather", apply_entitlements, *inputs)


def publish_staged_logs(stage: Stage, name: str = "staged_logs") -> DataFrame:
    """Create a view of the header columns of the currently staged log files, reading them in place."""
    return publish(
        logs.extract_line_headers(stage.lines(suffix=LOG_TABLE_SUFFIX)), name
    )


def run_sql(database: Database, statement: str) -> DataFrame:
    """Run a Spark SQL query with the database's tables, standard views and SQL functions registered."""
    register_sql_functions(database.spark)
    for name in database.tables():
        publish(database.read(name), name)
    standard_views = {
        "trips_enriched": publish_enriched_trips,
        "weather_observations": publish_observations,
        "trips_weather": publish_trips_weather,
    }
    for name, publish_view in standard_views.items():
        if name in statement.lower() and name not in database.tables():
            publish(publish_view(database), name)
    return database.spark.sql(statement)
