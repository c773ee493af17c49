"""Service quality: planned trips against reported ones, where trips lose time, and what delays
do to riders: missed connections and bunched vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.text import flag_is_one
from headway.functions.timefn import compact_date
from headway.operators.realtime import POSITION
from headway.operators.timetable import WEEKDAYS, normalize_stop_times

ADDED, REMOVED = "1", "2"
CANCELLED = 3
#: Longest planned wait between two trips that counts as a connection.
CONNECTION_SECONDS = 600


def archive_days(trips: DataFrame, first: str, last: str) -> DataFrame:
    """``(archive_date, service_date)``: the newest archive on or before each day of the span."""
    until = F.date_sub(F.lead("archive_date").over(Window.orderBy("archive_date")), 1)
    low, high = F.lit(first).cast("date"), F.lit(last).cast("date")
    # One row for each archive.
    spans = trips.select("archive_date").distinct().select(
        "archive_date", F.greatest("archive_date", low).alias("low"), F.least(until, high).alias("high")
    )
    return spans.where("low <= high").select("archive_date", F.explode(F.sequence("low", "high")).alias("service_date"))


def running_services(days: DataFrame, calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """``(archive_date, service_date, service_id)``: weekly services, overruled by dated exceptions."""
    key = ["archive_date", "service_date", "service_id"]
    exceptions = days.join(
        calendar_dates.select("archive_date", compact_date(F.col("date")).alias("service_date"), "service_id", F.trim("exception_type").alias("kind")),
        ["archive_date", "service_date"],
    ).where(F.col("kind").isin(ADDED, REMOVED))
    weekly = (
        days.join(
            calendar.select(
                "archive_date", "service_id", F.array(*[flag_is_one(day) for day in WEEKDAYS]).alias("flags"),
                compact_date(F.col("start_date")).alias("start"), compact_date(F.col("end_date")).alias("end"),
            ),
            "archive_date",
        )
        .where("service_date BETWEEN start AND end")
        .where(F.get("flags", F.weekday("service_date")))
    )
    return weekly.join(exceptions, key, "left_anti").select(*key).union(exceptions.where(F.col("kind") == ADDED).select(*key)).distinct()


def planned_trips(
    trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, first: str, last: str
) -> DataFrame:
    """``archive_date, trip_id, route_id, direction_id, service_date`` of every trip planned in the span."""
    services = running_services(archive_days(trips, first, last), calendar, calendar_dates)
    direction = F.trim("direction_id").try_cast("smallint").alias("direction_id")
    once = trips.select("archive_date", "trip_id", "route_id", "service_id", direction).dropDuplicates(["archive_date", "trip_id"])
    return once.join(services, ["archive_date", "service_id"]).drop("service_id")


def service_coverage(planned: DataFrame, headers: DataFrame) -> DataFrame:
    """Planned, run, cancelled and unreported trips for every service date and route.

    ``planned`` are ``planned_trips``; ``headers`` are trip-update headers, repeated
    ones included.  A trip counts by its last update for the date; updates of
    unplanned trips do not count.
    """
    updates = headers.groupBy("trip_id", F.col("start_date").alias("service_date")).agg(
        F.max_by(F.struct("schedule_relationship"), F.struct(*POSITION)).alias("last")
    )
    cancelled = F.coalesce(F.col("last.schedule_relationship") == CANCELLED, F.lit(False))
    return (
        planned.join(updates, ["trip_id", "service_date"], "left")
        .groupBy("service_date", "route_id")
        .agg(
            F.count("*").alias("planned_trips"),
            F.count_if(F.col("last").isNotNull() & ~cancelled).alias("ran_trips"),
            F.count_if(cancelled).alias("cancelled_trips"),
            F.count_if(F.col("last").isNull()).alias("unreported_trips"),
        )
    )


def segment_delay_changes(observations: DataFrame, stop_times: DataFrame) -> DataFrame:
    """How the delay changes from each stop of a trip to its next one, by route.

    Both stops need an observation on the same service date.  A stop that a trip
    serves more than once is left out, since its observation does not tell the visit.
    """
    trip = Window.partitionBy("trip_id")
    places = (
        stop_times.withColumn("place", F.row_number().over(trip.orderBy("stop_sequence")))
        .withColumn("visits", F.count("*").over(Window.partitionBy("trip_id", "stop_id")))
        .where("visits = 1")
        .select("trip_id", "stop_id", "place")
    )
    run = Window.partitionBy("trip_id", "service_date").orderBy("place")
    steps = observations.join(places, ["trip_id", "stop_id"]).select(
        "route_id",
        F.lag("stop_id").over(run).alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        (F.col("place") - F.lag("place").over(run)).alias("step"),
        (F.col("delay_seconds").cast("bigint") - F.lag("delay_seconds").over(run)).alias("change"),
    )
    return (
        steps.where("step = 1")
        .groupBy("route_id", "from_stop_id", "to_stop_id")
        .agg(F.count("*").alias("n"), F.avg("change").alias("avg_change_seconds"), F.percentile("change", F.array(F.lit(0.5), F.lit(0.9))).alias("p"))
        .select(
            "route_id", "from_stop_id", "to_stop_id", "n", "avg_change_seconds",
            F.col("p")[0].alias("p50_change_seconds"), F.col("p")[1].alias("p90_change_seconds"),
        )
    )


def planned_visits(planned: DataFrame, stop_times: DataFrame, observations: DataFrame) -> DataFrame:
    """Stops of planned trips with the delay observed there, if any.

    ``stop_times`` is the landed member with all archives.  ``begins`` and ``ends`` mark the
    ends of a trip.  A stop that a trip serves more than once is left out, since its
    observation does not tell the visit.
    """
    trip = Window.partitionBy("archive_date", "trip_id")
    times = (
        normalize_stop_times(stop_times, "archive_date")
        .dropDuplicates(["archive_date", "trip_id", "stop_sequence"])
        .withColumn("begins", F.col("stop_sequence") == F.min("stop_sequence").over(trip))
        .withColumn("ends", F.col("stop_sequence") == F.max("stop_sequence").over(trip))
        .withColumn("visits", F.count("*").over(Window.partitionBy("archive_date", "trip_id", "stop_id")))
        .where("visits = 1")
        .select("archive_date", "trip_id", "stop_id", "arrival_time", "departure_time", "begins", "ends")
    )
    delays = observations.select("trip_id", "stop_id", "service_date", "delay_seconds")
    return planned.join(times, ["archive_date", "trip_id"]).join(delays, ["trip_id", "stop_id", "service_date"], "left")


def missed_connections(visits: DataFrame) -> DataFrame:
    """Planned, observed and missed connections from one route to another at each stop.

    A connection is an arrival and a departure of another route at most ten minutes
    later.  It is missed when the second trip actually leaves before the first arrives.
    Both are matched by ten-minute slots of the day, so an arrival meets only
    departures of its own slot and the next.
    """
    slot = F.floor(F.col("departure_time") / CONNECTION_SECONDS)
    arrivals = visits.where("NOT begins").select(
        "service_date", "stop_id", F.floor(F.col("arrival_time") / CONNECTION_SECONDS).alias("slot"),
        F.col("route_id").alias("from_route_id"), "arrival_time", (F.col("arrival_time") + F.col("delay_seconds")).alias("arrived"),
    )
    departures = visits.where("NOT ends").select(
        "service_date", "stop_id", F.explode(F.array(slot, slot - 1)).alias("slot"),
        F.col("route_id").alias("to_route_id"), "departure_time", (F.col("departure_time") + F.col("delay_seconds")).alias("left_at"),
    )
    wait = F.col("departure_time") - F.col("arrival_time")
    return (
        arrivals.join(departures, ["service_date", "stop_id", "slot"])
        .where((F.col("from_route_id") != F.col("to_route_id")) & wait.between(0, CONNECTION_SECONDS))
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(
            F.count("*").alias("planned_connections"),
            F.count_if(F.col("arrived").isNotNull() & F.col("left_at").isNotNull()).alias("observed_connections"),
            F.count_if(F.col("left_at") < F.col("arrived")).alias("missed_connections"),
        )
    )


def headway_regularity(visits: DataFrame) -> DataFrame:
    """Planned and actual headways between successive trips at each stop of a route.

    Only observed visits count.  The planned headway looks back to the visit planned just
    before, the actual one to the visit that left just before.  A vehicle is bunched if
    its actual headway is under a quarter of the planned one.
    """
    left = F.col("departure_time") + F.col("delay_seconds")
    line = Window.partitionBy("service_date", "route_id", "direction_id", "stop_id")
    planned, actual = line.orderBy("departure_time", "trip_id"), line.orderBy("left_at", "trip_id")
    headways = (
        visits.where("delay_seconds IS NOT NULL")
        .withColumn("left_at", left)
        .withColumn("planned", F.col("departure_time") - F.lag("departure_time").over(planned))
        .withColumn("actual", F.col("left_at") - F.lag("left_at").over(actual))
        .where("planned IS NOT NULL AND actual IS NOT NULL")
    )
    return headways.groupBy("route_id", "stop_id").agg(
        F.count("*").alias("n"),
        F.percentile("planned", F.lit(0.5)).alias("p50_planned_headway_seconds"),
        F.percentile("actual", F.lit(0.5)).alias("p50_actual_headway_seconds"),
        F.count_if(F.col("actual") * 4 < F.col("planned")).alias("n_bunched"),
    )
