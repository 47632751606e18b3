"""Data sharing queries: the data visible to consumer accounts, and entitlement audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stagelake.jobs.sharing import (
    get_current_extracts,
    publish_extracts,
    run_share_lifecycle,
)
from stagelake.jobs.views import publish
from stagelake.operators.joins import pattern_join
from stagelake.plans import sharing
from stagelake.queries.trips import trips_enriched
from stagelake.queries.weather import trips_weather
from stagelake.queries.workspace import create_working_copy
from stagelake.sources.datasets import read_tables, read_weather
from stagelake.sources.scratch import scratch_path

DEFAULT_ACCOUNT = "ACC1042"
# The organizations granted access to a share, and the one whose access is later revoked.
CONSUMERS = ("Harbor Housing", "Ridge Housing")
REVOKED = "Harbor Housing"


def secure_trips_weather(
    spark: SparkSession, data_dir: str, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Publish the trips-with-weather view, filtered and masked for one account."""
    access_tables = read_tables(spark, data_dir, "programs", "entitlements")
    visible_trips = sharing.secure_trips_weather(
        trips_weather(spark, data_dir), *access_tables, account
    )
    return publish(visible_trips, "secure_trips_weather")


def entitled_trips(
    spark: SparkSession, data_dir: str, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Return the unmasked enriched trips an account is entitled to, for publisher use only.

    Each trip appears once, even if multiple grants match it.
    """
    account_grants = _read_grants(spark, data_dir).filter(col("acct") == account)
    trips = trips_enriched(spark, data_dir)
    return trips.join(account_grants, "program_name", "left_semi").select(
        *trips.columns
    )


def departures_as_accounts_see_them(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by account and start station name, with each account's masking applied."""
    visible_trips = sharing.apply_grants_and_masking(
        trips_enriched(spark, data_dir), _read_grants(spark, data_dir)
    )
    return visible_trips.groupBy("acct", "start_station_name").agg(
        count("*").alias("num_trips")
    )


def share_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared rows per account that could re-identify a trip despite masking."""
    return sharing.compute_reidentification_risk(
        sharing.apply_grants_and_masking(
            trips_enriched(spark, data_dir), _read_grants(spark, data_dir)
        )
    )


def trips_by_program_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips visible to each account, by program."""
    return sharing.count_visible_trips(
        trips_enriched(spark, data_dir), _read_grants(spark, data_dir)
    )


def memberships_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat trip membership types each entitlement rule would match, with trip counts."""
    flat_trips, entitlements = read_tables(
        spark, data_dir, "trips_flat", "entitlements"
    )
    membership_counts = flat_trips.groupBy("membership_type").agg(
        count("*").alias("num_trips")
    )
    return pattern_join(
        membership_counts, "membership_type", entitlements, "program_filter"
    )


def entitlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit entitlements for unmatched rules and for overlapping rules that duplicate rows."""
    return sharing.audit_entitlements(
        *read_tables(spark, data_dir, "entitlements", "programs", "trips")
    )


def share_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sharing job and return the rows of all accounts' extracts."""
    share = scratch_path(spark, "share")
    _publish(spark, data_dir, share)
    return get_current_extracts(spark, share).read()


def share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sharing job and return the number of rows written per program and account."""
    return _publish(spark, data_dir, scratch_path(spark, "share"))


def share_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each consumer's extract after a share is opened, cleaned, restricted and revoked."""
    trips = create_working_copy(spark, data_dir, "trips").table("trips")
    weather = read_weather(spark, data_dir)
    stations, programs, entitlements = read_tables(
        spark, data_dir, "stations", "programs", "entitlements"
    )
    accounts = (
        entitlements.filter(col("account_name").isin(*names)).select("account")
        for names in (CONSUMERS, [REVOKED])
    )
    return run_share_lifecycle(
        trips,
        stations,
        programs,
        weather,
        entitlements,
        *accounts,
        scratch_path(spark, "share"),
    )


def _read_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.grants(*read_tables(spark, data_dir, "programs", "entitlements"))


def _publish(spark: SparkSession, data_dir: str, share: str) -> DataFrame:
    trips = create_working_copy(spark, data_dir, "trips").table("trips")
    weather = read_weather(spark, data_dir)
    stations, programs, entitlements = read_tables(
        spark, data_dir, "stations", "programs", "entitlements"
    )
    return publish_extracts(trips, stations, programs, weather, entitlements, share)
