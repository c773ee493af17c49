"""Weather condition buckets used by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rainfall thresholds in millimetres: above HEAVY is heavy rain, above LIGHT light rain.
HEAVY_RAIN_MM = 2.0
LIGHT_RAIN_MM = 0.2


def weather_condition(rainfall_mm: Column) -> Column:
    """NULL or NaN 'unknown'; > 2.0 'heavy_rain'; > 0.2 'light_rain'; else 'clear'."""
    return (
        F.when(rainfall_mm.isNull() | F.isnan(rainfall_mm), F.lit("unknown"))
        .when(rainfall_mm > HEAVY_RAIN_MM, F.lit("heavy_rain"))
        .when(rainfall_mm > LIGHT_RAIN_MM, F.lit("light_rain"))
        .otherwise(F.lit("clear"))
    )
