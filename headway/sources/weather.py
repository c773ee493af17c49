"""Weather payloads: JSON observation documents to reading rows.

Each payload holds a station's half-hourly readings for the 72 hours before
the fetch, so readings repeat across payloads.  Numeric leaves are read as
text because the feed mixes numbers, quoted numbers, '-' and ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.documents import json_elements, json_text
from headway.functions.numeric import lenient_double

SOURCE = "bom_IDQ60901"

READING_COLUMNS = [
    "station_id",
    "observed_at",
    "air_temp_c",
    "rainfall_mm",
    "humidity_pct",
    "wind_speed_kmh",
    "source",
]


def observation_time(text) -> F.Column:
    """First 14 characters as a UTC ``yyyyMMddHHmmss`` time; short or invalid is NULL."""
    head = F.substring(text, 1, 14)
    return F.when(
        (F.length(text) >= 14) & head.rlike(r"^\d{14}$"),
        F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyyMMddHHmmssX")),
    )


def weather_scan(payloads: DataFrame) -> DataFrame:
    """One row per valid reading of each distinct (station, fetch) payload."""
    parsed = payloads.dropDuplicates(["station_id", "fetched_at"]).select(
        "station_id",
        "fetched_at",
        F.posexplode(json_elements(F.col("payload"), ".observations.data")).alias("element_idx", "r"),
    )
    r = F.col("r")
    readings = parsed.select(
        "fetched_at",
        F.col("element_idx").cast("int").alias("element_idx"),
        "station_id",
        observation_time(json_text(r, "aifstime_utc")).alias("observed_at"),
        lenient_double(json_text(r, "air_temp")).alias("air_temp_c"),
        lenient_double(json_text(r, "rain_trace")).alias("rainfall_mm"),
        lenient_double(json_text(r, "rel_hum")).alias("humidity_pct"),
        lenient_double(json_text(r, "wind_spd_kmh")).alias("wind_speed_kmh"),
        F.lit(SOURCE).alias("source"),
    )
    return readings.filter(F.col("observed_at").isNotNull())


def first_readings(readings: DataFrame) -> DataFrame:
    """One row per (station, time): the reading written first (fetch, then element order).

    Later repeats, revised values included, are ignored.  ``first_pos`` is
    kept so that merges into a stored table can apply the same rule.
    """
    return earliest_readings(readings.withColumn("first_pos", F.struct("fetched_at", "element_idx")))


def earliest_readings(readings: DataFrame) -> DataFrame:
    """One row per (station, time) from rows with a ``first_pos``: the one with the least."""
    values = F.struct(*[c for c in READING_COLUMNS if c not in ("station_id", "observed_at")])
    return (
        readings.groupBy("station_id", "observed_at")
        .agg(F.min_by(values, "first_pos").alias("v"), F.min("first_pos").alias("first_pos"))
        .select("station_id", "observed_at", "v.*", "first_pos")
    )
