"""Temperature conversions."""

from __future__ import annotations

from pyspark.sql import Column

ZERO_CELSIUS_IN_KELVIN = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to degrees Celsius."""
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    """Convert Kelvin to degrees Fahrenheit."""
    return kelvin_to_celsius(kelvin) * 9 / 5 + 32
