"""Promote new weather data to production through a development clone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stagelake.jobs.loads import load_weather
from stagelake.jobs.views import publish_trips_weather
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.sources.stage import Stage
from stagelake.tables.database import Database
from stagelake.tables.loading import Load, LoadError


def promote_weather(stage: Stage, prod: Database) -> DataFrame:
    """Clone production, load and validate weather in the clone, promote it, and publish the view.

    Production is updated atomically after validation and gets its own copy of the table, so the clone's
    folder can be deleted afterwards. Returns the row count of every object after each phase.
    """
    dev = Database(prod.spark, prod.folder.path("dev"), "dev")
    dev.clone_from(prod)
    counts = _count_rows_per_table("cloned", prod=prod, dev=dev)

    load = load_weather(stage, dev)
    _check_row_count(load)
    counts += _count_rows_per_table("loaded", prod=prod, dev=dev)

    prod.table("weather").clone_from(load.table)
    dev.drop()
    view_df = publish_trips_weather(prod)
    counts += _count_rows_per_table("promoted", prod=prod, dev=dev)
    return union_by_name(
        [*counts, _count_table_rows("promoted", "prod", "trips_weather", view_df)]
    )


def _check_row_count(load: Load) -> None:
    actual_count = load.rows().count()
    expected_count = load.files().agg(F.sum("rows_loaded")).first()[0] or 0
    if actual_count != expected_count:
        raise LoadError(
            f"the load recorded {expected_count} documents but stored {actual_count}"
        )


def _count_rows_per_table(phase: str, **databases: Database) -> list[DataFrame]:
    return [
        _count_table_rows(phase, database_name, table_name, database.read(table_name))
        for database_name, database in databases.items()
        for table_name in database.tables()
    ]


def _count_table_rows(
    phase: str, database_name: str, object_name: str, df: DataFrame
) -> DataFrame:
    count_df = df.agg(count("*").alias("row_count"))
    return prepend_literal_columns(
        count_df, phase=phase, database_name=database_name, object_name=object_name
    )
