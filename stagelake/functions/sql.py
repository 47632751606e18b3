"""SQL UDFs for use in Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stagelake.functions.geo import EARTH_RADIUS_KM
from stagelake.functions.units import ZERO_CELSIUS_IN_KELVIN

_HAVERSINE = """(pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))"""

SQL_FUNCTIONS = {
    "kelvin_to_celsius(kelvin DOUBLE)": f"kelvin - {ZERO_CELSIUS_IN_KELVIN}D",
    "kelvin_to_fahrenheit(kelvin DOUBLE)": f"(kelvin - {ZERO_CELSIUS_IN_KELVIN}D) * 9 / 5 + 32",
    "haversine_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)": (
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(if({_HAVERSINE} > 1, 1, abs({_HAVERSINE}))))"
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs in a session. Spark inlines them, so they add no overhead over plain SQL."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS DOUBLE RETURN {body}"
        )
