"""Delay forecasts for every timetabled departure of a service day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.timefn import instant, utc_hour, utc_weekday
from headway.operators.predict import attach_stats, choose_prediction, requested_bucket_stats
from headway.operators.stats import BUCKET
from headway.operators.timetable import WEEKDAYS

ADDED, REMOVED = 1, 2


def services_on(calendar: DataFrame, calendar_dates: DataFrame, date: str) -> DataFrame:
    """``service_id`` of the loaded services that run on a date.

    A dated exception overrules the weekly calendar, and can add a service without one.
    """
    day = F.lit(date).cast("date")
    exceptions = calendar_dates.where((F.col("date") == day) & F.col("exception_type").isin(ADDED, REMOVED))
    weekly = calendar.where(day.between(F.col("start_date"), F.col("end_date"))).where(F.get(F.array(*WEEKDAYS), F.weekday(day)))
    kept = weekly.select("service_id").join(exceptions, "service_id", "left_anti")
    return kept.union(exceptions.where(F.col("exception_type") == ADDED).select("service_id")).distinct()


def planned_departures(trips: DataFrame, stop_times: DataFrame, services: DataFrame, date: str) -> DataFrame:
    """Departures of the trips of ``services`` on a date; times past 24 hours fall on the next day."""
    midnight = F.unix_seconds(instant(f"{date} 00:00:00"))
    running = trips.join(services, "service_id", "left_semi").select("trip_id", "route_id")
    return stop_times.join(running, "trip_id").select(
        "trip_id", "stop_sequence", "route_id", "stop_id", F.timestamp_seconds(midnight + F.col("departure_time")).alias("scheduled_departure")
    )


def forecast_departures(departures: DataFrame, observations: DataFrame, as_of) -> DataFrame:
    """Each departure with its predicted delay, as live predictions would give it at ``as_of``.

    Each route, stop, hour and weekday is predicted once, however many trips depart in it.
    """
    at = F.col("scheduled_departure")
    timed = departures.withColumns({"hour_of_day": utc_hour(at), "day_of_week": utc_weekday(at)})
    asked = timed.select(*BUCKET).distinct()
    predicted = choose_prediction(attach_stats(asked, *requested_bucket_stats(observations, asked, as_of)))
    answers = ["predicted_delay_seconds", "method", "sample_size", "confidence"]
    found = timed.join(predicted.select(*BUCKET, *answers), BUCKET)
    late = F.timestamp_seconds(F.unix_seconds(at) + F.col("predicted_delay_seconds"))
    return found.select(
        "trip_id", "stop_sequence", "route_id", "stop_id", "scheduled_departure", "predicted_delay_seconds",
        late.alias("predicted_departure"), "method", "sample_size", "confidence",
    )
