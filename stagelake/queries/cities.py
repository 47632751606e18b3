"""Common queries over the weather documents of all cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, monthname

from stagelake.functions.json_values import Json
from stagelake.functions.sql import register_sql_functions
from stagelake.functions.times import seconds_between, utc_to_local
from stagelake.functions.units import kelvin_to_celsius
from stagelake.operators.documents import flatten, parse_valid_documents
from stagelake.plans.weather import COMPARED_CITIES
from stagelake.sources.datasets import read_weather


def compared_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's time and temperature for the five cities compared in reports."""
    weather_df, document = _read_weather_documents(spark, data_dir)
    readings = weather_df.select(
        document.text("city.name").alias("city"),
        "time",
        kelvin_to_celsius(col("kelvin")).alias("temp_c"),
    )
    return readings.filter(col("city").isin(*COMPARED_CITIES.values()))


def listed_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document into one row per weather condition, with its array position."""
    weather_df, document = _read_weather_documents(spark, data_dir)
    condition = Json("condition")
    return flatten(weather_df, document.elements("weather"), "condition").select(
        "city_id",
        "time",
        "condition_no",
        condition.text("main").alias("conditions"),
        condition.text("description").alias("description"),
    )


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by first and second condition, including those with no second condition."""
    weather_df, document = _read_weather_documents(spark, data_dir)
    return weather_df.groupBy(
        document.text("weather[0].main").alias("first_condition"),
        document.text("weather[1].main").alias("second_condition"),
    ).agg(count("*").alias("num_documents"))


def documents_by_utc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by US Eastern date and UTC offset; two rows for a date mark a DST transition."""
    weather_df, _ = _read_weather_documents(spark, data_dir)
    localized_df = weather_df.filter(isnotnull("time")).withColumn(
        "t", utc_to_local(col("time"))
    )
    return localized_df.groupBy(
        col("t").cast("date").alias("local_date"),
        (seconds_between(col("time"), col("t")) / 3600).alias("offset_hours"),
    ).agg(count("*").alias("num_documents"))


def temperature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width and midpoint of each document's temperature range in Celsius."""
    weather_df, document = _read_weather_documents(spark, data_dir)
    low = document.number("main.temp_min")
    high = document.number("main.temp_max")
    midpoint = kelvin_to_celsius((low + high) / 2).alias("middle_c")
    return weather_df.select("city_id", "time", (high - low).alias("width_c"), midpoint)


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean temperature per calendar month, across all years."""
    weather_df, _ = _read_weather_documents(spark, data_dir)
    return weather_df.groupBy("city_id", monthname("time").alias("month_name")).agg(
        kelvin_to_celsius(avg("kelvin")).alias("temp_avg_c")
    )


def frost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum Celsius temperature of below-freezing readings per city."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT city_id, count(*) AS num_readings, min(celsius) AS lowest_c
        FROM (SELECT city_id, kelvin_to_celsius(kelvin) AS celsius FROM {readings})
        WHERE celsius < 0 GROUP BY city_id
        """,
        readings=_read_weather_documents(spark, data_dir)[0],
    )


def fahrenheit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's minimum and maximum temperature in Fahrenheit."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT city_id, min(fahrenheit) AS lowest_f, max(fahrenheit) AS highest_f
        FROM (SELECT city_id, kelvin_to_fahrenheit(kelvin) AS fahrenheit FROM {readings})
        GROUP BY city_id
        """,
        readings=_read_weather_documents(spark, data_dir)[0],
    )


def _read_weather_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Json]:
    parsed_df, document = parse_valid_documents(read_weather(spark, data_dir), "v")
    common_columns = {
        "city_id": document.integer("city.id"),
        "time": document.time("time"),
        "kelvin": document.number("main.temp"),
    }
    return parsed_df.withColumns(common_columns), document
