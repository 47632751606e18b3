"""Publish a separate trip extract for each consumer account."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, expr, lit
from pyspark.sql.types import StructType

from stagelake.jobs.upkeep import delete_unnamed_trips
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.plans import sharing
from stagelake.plans.trip_weather import trips_weather
from stagelake.plans.trips import enriched
from stagelake.plans.weather import aggregate_hourly_weather
from stagelake.schemas import DOUBLE, STRING, WALL_CLOCK, columns
from stagelake.sources.outlet import PublishTarget
from stagelake.sources.scratch import materialize
from stagelake.sources.storage import Folder, literal_glob, read_parquet
from stagelake.tables.database import Table

FEED_SCHEMA = columns(
    acct=STRING,
    program_name=STRING,
    starttime_hr=WALL_CLOCK,
    **dict.fromkeys(sharing.MASKED_COLUMNS, STRING),
)
EXTRACT_SCHEMA = StructType(
    [*FEED_SCHEMA, *columns(**dict.fromkeys(sharing.SHARED_WEATHER_COLUMNS, DOUBLE))]
)
ACCOUNT_PARTITION_PREFIX = "account="


@dataclass(frozen=True)
class AccountPartitions:
    """A dataset partitioned by account. Each account sees only its own ``account=<id>`` directory."""

    spark: SparkSession
    location: str
    schema: StructType

    def write(self, rows: DataFrame) -> None:
        """Write to a new location. Each task writes its own files, so large accounts cause no skew."""
        rows.withColumn("account", col("acct")).write.partitionBy("account").parquet(
            self.location
        )

    def names(self) -> list[str]:
        """List the account partition directory names."""
        entries = Folder(self.spark, self.location).names()
        return [name for name in entries if name.startswith(ACCOUNT_PARTITION_PREFIX)]

    def read(self) -> DataFrame:
        """Read all account partitions."""
        partition_paths = [f"{self.location}/{name}" for name in self.names()]
        return read_parquet(self.spark, self.schema, partition_paths)


def get_current_extracts(spark: SparkSession, share: str) -> AccountPartitions:
    """Return the published extracts, stored per account at ``<share>/account=<id>``."""
    if not Folder(spark, share).exists():
        raise FileNotFoundError(f"nothing has been published at {share}")
    return AccountPartitions(spark, share, EXTRACT_SCHEMA)


def share_in_full(rows: DataFrame, consumers: DataFrame, share: str) -> None:
    """Publish all rows, unfiltered and unmasked, to the partition of each ``account`` in ``consumers``.

    Like every release, this replaces all previous extracts, so omitted accounts lose theirs.
    """
    accounts = consumers.agg(collect_set("account")).first()[0]
    replicated_df = rows.withColumn(
        "account", explode(lit(accounts).cast("array<string>"))
    )
    PublishTarget(rows.sparkSession, share).publish(
        replicated_df.write.partitionBy("account").parquet
    )


def publish_restricted_extracts(
    trips_weather_df: DataFrame, grants_df: DataFrame, share: str
) -> None:
    """Publish a filtered, masked extract to each granted account's partition. Other accounts get none."""
    spark = grants_df.sparkSession
    masked_df = sharing.apply_grants_and_masking(
        trips_weather_df, grants_df, sharing.SHARED_WEATHER_COLUMNS
    )
    PublishTarget(spark, share).publish(
        lambda path: AccountPartitions(spark, path, EXTRACT_SCHEMA).write(masked_df)
    )


def share_contents(spark: SparkSession, share: str) -> DataFrame:
    """Summarise the share by account and program, as a plain Parquet reader currently sees it."""
    schema = columns(
        program_name=STRING,
        start_station_name=STRING,
        temp_avg_c=DOUBLE,
        account=STRING,
    )
    published_df = spark.read.schema(schema).parquet(literal_glob(share))
    return published_df.groupBy(
        coalesce("account", lit("")).alias("acct"), "program_name"
    ).agg(
        count("*").alias("num_trips"),
        count("temp_avg_c").alias("trips_with_temp"),
        F.min("start_station_name").alias("first_station"),
    )


def run_share_lifecycle(
    trips: Table,
    stations: DataFrame,
    programs: DataFrame,
    weather: DataFrame,
    entitlements: DataFrame,
    consumers: DataFrame,
    revoked: DataFrame,
    share: str,
) -> DataFrame:
    """Open a share, clean its trips, restrict it, then revoke access for some accounts.

    Returns a summary of the share's contents after each phase. ``consumers`` and ``revoked`` list
    accounts in an ``account`` column.
    """
    hourly_weather_df = materialize(aggregate_hourly_weather(weather), "hourly-weather")
    reports = []

    def build_view() -> DataFrame:
        return trips_weather(
            enriched(trips.read(), stations, programs), hourly_weather_df
        )

    def record_phase(phase: str) -> None:
        reports.append(
            materialize(
                prepend_literal_columns(
                    share_contents(hourly_weather_df.sparkSession, share), phase=phase
                ),
                phase,
            )
        )

    share_in_full(build_view(), consumers, share)
    record_phase("open")
    delete_unnamed_trips(trips, programs)
    share_in_full(build_view(), consumers, share)
    record_phase("cleaned")
    grants_df = sharing.grants(programs, entitlements).join(
        consumers, expr("acct = account"), "left_semi"
    )
    publish_restricted_extracts(build_view(), grants_df, share)
    record_phase("restricted")
    publish_restricted_extracts(
        build_view(),
        grants_df.join(revoked, expr("acct = account"), "left_anti"),
        share,
    )
    record_phase("revoked")
    return union_by_name(reports)


def publish_extracts(
    trips: Table,
    stations: DataFrame,
    programs: DataFrame,
    weather: DataFrame,
    entitlements: DataFrame,
    share: str,
) -> DataFrame:
    """Delete trips of unnamed programs and publish each account's filtered, masked extract.

    The new release replaces all previous extracts, including those of accounts that are no longer
    entitled. Row counts per program and account are saved to ``share_report`` and returned.
    """
    spark = trips.database.spark
    delete_unnamed_trips(trips, programs)
    hourly_weather_df = materialize(aggregate_hourly_weather(weather), "hourly-weather")
    trips_weather_df = trips_weather(
        enriched(trips.read(), stations, programs), hourly_weather_df
    )
    publish_restricted_extracts(
        trips_weather_df, sharing.grants(programs, entitlements), share
    )
    published_df = get_current_extracts(spark, share).read()
    report_table = trips.database.table("share_report")
    report_table.replace(
        published_df.groupBy("program_name", "acct").agg(count("*").alias("num_trips"))
    )
    return report_table.read()
