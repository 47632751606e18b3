"""Views and reports over weather documents.

``documents`` always has a column ``v`` holding either variants from a loaded table or JSON text from
staged lines. Malformed and empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from stagelake.functions.json_values import Json
from stagelake.functions.times import hour_start, in_year, seconds_between, utc_to_local
from stagelake.functions.units import kelvin_to_celsius, kelvin_to_fahrenheit
from stagelake.operators.documents import (
    flatten,
    prefilter_json_text,
    parse_valid_documents,
    parse_json_column,
)
from stagelake.operators.execution import compute_once

# The weather feed's id for New York, where the rides take place.
RIDE_CITY_ID = 5128638

WET_CONDITIONS = ("Drizzle", "Rain", "Snow", "Thunderstorm")

# Maps each output column of the condition report to its city name.
COMPARED_CITIES = {
    "nyc_freq": "New York",
    "seattle_freq": "Seattle",
    "san_fran_freq": "San Francisco",
    "miami_freq": "Miami",
    "wash_freq": "Washington, D. C.",
}


def local_time(document: Json) -> Column:
    """Convert a document's UTC timestamp to US Eastern, the time zone of the trip data."""
    return utc_to_local(document.time("time"))


def filter_by_city(
    documents: DataFrame, city_id: int = RIDE_CITY_ID
) -> tuple[DataFrame, Json]:
    """Return one city's documents and their JSON path accessor."""
    parsed_df, document = parse_valid_documents(
        prefilter_json_text(documents, "v", city_id), "v"
    )
    return parsed_df.filter(document.integer("city.id") == city_id), document


def observations(documents: DataFrame, city_id: int = RIDE_CITY_ID) -> DataFrame:
    """Parse one city's documents into typed columns, using UTC, Celsius and the first condition only."""
    city_df, document = filter_by_city(documents, city_id)
    return compute_once(city_df, observation_time=document.time("time")).select(
        "observation_time",
        lit(city_id).cast("bigint").alias("city_id"),
        document.text("city.name").alias("city_name"),
        document.text("city.country").alias("country"),
        document.number("city.coord.lat").alias("city_lat"),
        document.number("city.coord.lon").alias("city_lon"),
        document.integer("clouds.all").alias("clouds"),
        kelvin_to_celsius(document.number("main.temp")).alias("temp_avg"),
        kelvin_to_celsius(document.number("main.temp_min")).alias("temp_min"),
        kelvin_to_celsius(document.number("main.temp_max")).alias("temp_max"),
        document.text("weather[0].main").alias("weather"),
        document.text("weather[0].description").alias("weather_desc"),
        document.text("weather[0].icon").alias("weather_icon"),
        document.number("wind.deg").alias("wind_dir"),
        document.number("wind.speed").alias("wind_speed"),
    )


def extract_local_readings(
    documents: DataFrame, city_id: int = RIDE_CITY_ID
) -> DataFrame:
    """Extract one city's readings (temperatures in Kelvin) and local time ``t``, keeping other columns."""
    city_df, document = filter_by_city(documents, city_id)
    if "t" not in documents.columns:
        city_df = compute_once(city_df, t=local_time(document))
    measurements = {
        "conditions": document.text("weather[0].main"),
        "temp": document.number("main.temp"),
        "temp_min": document.number("main.temp_min"),
        "temp_max": document.number("main.temp_max"),
        "wind_dir": document.number("wind.deg"),
        "wind_speed": document.number("wind.speed"),
    }
    passthrough_columns = [name for name in documents.columns if name not in ("v", "t")]
    return city_df.withColumns(measurements).select(
        *passthrough_columns, "t", *measurements
    )


def aggregate_hourly_weather(
    documents: DataFrame, city_id: int = RIDE_CITY_ID
) -> DataFrame:
    """Aggregate one city's temperature and wind by local hour. Wind direction is an arithmetic mean."""
    kelvin_aggs = {
        "avg": avg("temp"),
        "min": F.min("temp_min"),
        "max": F.max("temp_max"),
    }
    temperature_aggs = [
        convert(value).alias(f"temp_{name}_{unit}")
        for unit, convert in (("c", kelvin_to_celsius), ("f", kelvin_to_fahrenheit))
        for name, value in kelvin_aggs.items()
    ]
    wind_aggs = [avg(name).alias(name) for name in ("wind_dir", "wind_speed")]
    hour = hour_start(col("t")).alias("observation_time")
    return (
        extract_local_readings(documents, city_id)
        .groupBy(hour)
        .agg(*temperature_aggs, *wind_aggs)
    )


def filter_by_first_condition(
    documents: DataFrame, city: str, condition: str
) -> DataFrame:
    """Filter documents by city name and first weather condition, and add the local time."""
    parsed_df, document = parse_valid_documents(
        prefilter_json_text(documents, "v", condition), "v"
    )
    candidates = parsed_df.select(
        "v",
        local_time(document).alias("t"),
        document.text("city.name").alias("city"),
        document.text("weather[0].main").alias("conditions"),
    )
    return candidates.filter((col("city") == city) & (col("conditions") == condition))


def count_conditions_by_city(
    documents: DataFrame, year: int, cities: Mapping[str, str] = COMPARED_CITIES
) -> DataFrame:
    """Count occurrences of each condition in a year (local time), with one column per city."""
    parsed_df, document = parse_valid_documents(
        prefilter_json_text(documents, "v", *cities.values()), "v"
    )
    readings = compute_once(
        parsed_df, city=document.text("city.name"), _local=local_time(document)
    )
    filtered_df = readings.filter(
        col("city").isin(*cities.values()) & in_year(col("_local"), year)
    )
    exploded_df = flatten(
        filtered_df, document.elements("weather", "struct<main: string>"), "condition"
    )
    counts = [
        count_if(col("city") == city).alias(name) for name, city in cities.items()
    ]
    return exploded_df.groupBy(col("condition.main").alias("conditions")).agg(*counts)


def find_coverage_gaps(documents: DataFrame) -> DataFrame:
    """Summarize missing UTC hours per city, including the start of the longest gap.

    Documents are deduplicated by city and hour first, so the date range bounds each window partition.
    """
    parsed_df, document = parse_valid_documents(documents, "v")
    readings = compute_once(
        parsed_df, city_id=document.integer("city.id"), time=document.time("time")
    )
    hour = hour_start(col("time")).alias("hour")
    observed_hours = (
        readings.dropna(subset=["city_id", "time"]).select("city_id", hour).distinct()
    )
    missing_hours = (seconds_between(col("hour"), col("next_hour")) / 3600).cast(
        "bigint"
    ) - 1
    gap_sort_key = when(col("missing") > 0, struct(-col("missing"), "hour"))
    return (
        observed_hours.withColumn(
            "next_hour",
            lead("hour").over(Window.partitionBy("city_id").orderBy("hour")),
        )
        .withColumn("missing", coalesce(missing_hours, lit(0)))
        .groupBy("city_id")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("observed_hours"),
            count_if(col("missing") > 0).alias("num_gaps"),
            F.sum("missing").alias("missing_hours"),
            F.max("missing").alias("longest_gap_hours"),
            (F.min(gap_sort_key)["hour"] + lit(timedelta(hours=1))).alias(
                "longest_gap_start"
            ),
        )
    )


def summarize_duplicate_observations(documents: DataFrame) -> DataFrame:
    """Count timestamps reported more than once per city, as either duplicates or corrections.

    A correction changes any measurement: temperature, wind, clouds or conditions. The hourly means
    include both duplicates and corrections, so this shows how much extra weight they receive.
    """
    parsed_df, document = parse_valid_documents(documents, "v")
    readings = compute_once(
        parsed_df, city_id=document.integer("city.id"), time=document.time("time")
    )
    numeric_paths = (
        "main.temp",
        "main.temp_min",
        "main.temp_max",
        "wind.deg",
        "wind.speed",
        "clouds.all",
    )
    conditions = document.elements(
        "weather", "struct<main: string, description: string, icon: string>"
    )
    measurements = *map(document.number, numeric_paths), conditions
    timestamp_counts = (
        readings.dropna(subset=["city_id", "time"])
        .select("city_id", "time", struct(*measurements).alias("version"))
        .groupBy("city_id", "time")
        .agg(count("*").alias("reports"), count_distinct("version").alias("versions"))
    )
    return timestamp_counts.groupBy("city_id").agg(
        count("*").alias("num_instants"),
        count_if(col("reports") > col("versions")).alias("resent_instants"),
        count_if(col("versions") > 1).alias("corrected_instants"),
        F.sum(col("reports") - 1).alias("surplus_documents"),
    )


def summarize_staged_files(lines: DataFrame) -> DataFrame:
    """Return document, malformed line and distinct city counts and the UTC time range per staged file."""
    parsed_df, document, is_valid = parse_json_column(lines, "line_text")
    flagged_df = parsed_df.withColumn("is_valid", is_valid).select(
        "file_path",
        "is_valid",
        (~col("is_valid") & (col("line_text") != "")).alias("is_bad"),
        when(col("is_valid"), document.integer("city.id")).alias("city_id"),
        when(col("is_valid"), document.time("time")).alias("time"),
    )
    return flagged_df.groupBy("file_path").agg(
        count_if("is_valid").alias("num_documents"),
        count_if("is_bad").alias("bad_lines"),
        count_distinct("city_id").alias("num_cities"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
