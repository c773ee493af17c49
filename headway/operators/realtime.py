"""Realtime feed operators: flatten trip and vehicle feeds, reduce to observations.

Feed position ``(poll_seq, entity_idx)`` identifies an entity and, with the
0-based ``update_idx`` of a stop update in its list, gives the write order
that "last written wins" needs.  Delivery is at least once, so the same
position can land twice as an exact copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.text import blank_to_null
from headway.functions.timefn import (
    compact_date,
    epoch_or,
    epoch_or_null,
    utc_hour,
    utc_weekday,
)

POSITION = ["poll_seq", "entity_idx"]
UPDATE_POSITION = ["poll_seq", "entity_idx", "update_idx"]
OBSERVATION_KEY = ["trip_id", "stop_id", "service_date"]
TRIP_GROUPS = 16  # groups of trips into which a service date is dealt



def _tu() -> Column:
    return F.col("trip_update")


def recorded_at() -> Column:
    """When a feed row's trip update was recorded: its own time, else that of the fetch."""
    return epoch_or(_tu().getField("timestamp"), F.col("fetched_at"))


def _header_columns() -> list[Column]:
    trip = _tu().getField("trip")
    return [
        F.coalesce(trip.getField("trip_id"), F.lit("")).alias("trip_id"),
        blank_to_null(trip.getField("route_id")).alias("route_id"),
        blank_to_null(_tu().getField("vehicle").getField("id")).alias("vehicle_id"),
        recorded_at().alias("recorded_at"),
        compact_date(blank_to_null(trip.getField("start_date"))).alias("start_date"),
        trip.getField("schedule_relationship").cast("smallint").alias("schedule_relationship"),
    ]


def _delay(event: Column) -> Column:
    """The delay of an arrival or departure; one without a delay is on time."""
    return F.when(event.isNotNull(), F.coalesce(event.getField("delay"), F.lit(0))).cast("int")


def _update_columns(u: Column) -> list[Column]:
    arrival = u.getField("arrival")
    departure = u.getField("departure")
    return [
        blank_to_null(u.getField("stop_id")).alias("stop_id"),
        u.getField("stop_sequence").cast("int").alias("stop_sequence"),
        _delay(arrival).alias("arrival_delay_seconds"),
        epoch_or_null(arrival.getField("time")).alias("arrival_time"),
        _delay(departure).alias("departure_delay_seconds"),
        epoch_or_null(departure.getField("time")).alias("departure_time"),
        u.getField("schedule_relationship").cast("smallint").alias("schedule_relationship"),
    ]


def distinct_positions(feed: DataFrame) -> DataFrame:
    """One row per feed position (repeated deliveries are exact copies)."""
    return feed.dropDuplicates(POSITION)


def flatten_trip_updates(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One trip-update header per feed entity that carries a trip update."""
    rows = distinct_positions(feed) if dedupe else feed
    return rows.filter(_tu().isNotNull()).select(*POSITION, *_header_columns())


def flatten_stop_time_updates(feed: DataFrame, *more: str, dedupe: bool = True) -> DataFrame:
    """One row per stop-time update, linked to its header by feed position; ``more`` names columns to keep."""
    rows = distinct_positions(feed) if dedupe else feed
    exploded = rows.filter(_tu().isNotNull()).select(
        *POSITION,
        *more,
        F.posexplode(_tu().getField("stop_time_update")).alias("update_idx", "u"),
    )
    return exploded.select(
        *POSITION, F.col("update_idx").cast("int").alias("update_idx"), *_update_columns(F.col("u")), *more
    )


def trip_update_rows(feed: DataFrame, *more: str) -> DataFrame:
    """Stop updates with their header columns and ``more`` of the feed's, read in one pass without a join.

    Header and updates come from the same feed row, so joining the two logs
    back together would only add a shuffle.
    """
    exploded = feed.filter(_tu().isNotNull()).select(
        *POSITION,
        *more,
        *_header_columns(),
        F.posexplode(_tu().getField("stop_time_update")).alias("update_idx", "u"),
    )
    header = ["trip_id", "route_id", "vehicle_id", "recorded_at", "start_date"]
    return exploded.select(
        *POSITION,
        *more,
        F.col("update_idx").cast("int").alias("update_idx"),
        *header,
        F.col("schedule_relationship").alias("trip_schedule_relationship"),
        *_update_columns(F.col("u")),
    )


def extract_delay_observations(feed: DataFrame, *more: str, dedupe: bool = True) -> DataFrame:
    """Candidate observations: stop updates with a delay, stop, route and start date.

    The delay prefers arrival over departure.  Cancelled or skipped stops with
    a delay are kept.  Hour and weekday are those of the update time in UTC.
    ``more`` names columns of the feed to keep.
    """
    rows = trip_update_rows(distinct_positions(feed) if dedupe else feed, *more)
    delay = F.coalesce("arrival_delay_seconds", "departure_delay_seconds")
    return rows.filter(
        delay.isNotNull()
        & F.col("stop_id").isNotNull()
        & F.col("route_id").isNotNull()
        & F.col("start_date").isNotNull()
    ).select(
        *UPDATE_POSITION,
        *more,
        "route_id",
        "trip_id",
        "stop_id",
        F.col("recorded_at").alias("observed_at"),
        F.col("start_date").alias("service_date"),
        utc_hour(F.col("recorded_at")).alias("hour_of_day"),
        utc_weekday(F.col("recorded_at")).alias("day_of_week"),
        delay.cast("int").alias("delay_seconds"),
    )


def _first_and_last(rows: DataFrame, by: list[str], first_pos: str, last_pos: str) -> DataFrame:
    """Route by the least position, time and delay by the greatest, for each group of rows.

    A position and what it decides are one value, so that a group's state stays small.
    """
    found = rows.groupBy(*by).agg(
        F.min(F.struct(first_pos, "route_id")).alias("first"),
        F.max(F.struct(last_pos, "observed_at", "delay_seconds")).alias("last"),
    )
    return found.select(
        "first.route_id",
        *OBSERVATION_KEY,
        "last.observed_at",
        "last.delay_seconds",
        F.col("first")[first_pos].alias("first_pos"),
        F.col("last")[last_pos].alias("last_pos"),
    )


def reduce_observations(candidates: DataFrame) -> DataFrame:
    """Reduce candidates to one row per (trip, stop, service date), as ``reduced_observations`` does for a feed."""
    return _first_and_last(candidates.withColumn("pos", F.struct(*UPDATE_POSITION)), OBSERVATION_KEY, "pos", "pos")


def reduced_observations(feed: DataFrame) -> DataFrame:
    """One row per (trip, stop, service date) of a feed, keeping positions, ready to be stored by date.

    Delay and time come from the greatest position (last written, even when
    its time is older); route from the least position.  ``first_pos`` and
    ``last_pos`` are kept so that later batches can merge in any order.
    Repeated deliveries of a position do not change the result.

    Feed rows are brought together by service date and group of trips while they still
    hold their delays as a list: that moves less than one row for each stop update.
    """

    def delays(u: Column, i: Column) -> Column:
        delay = F.coalesce(_delay(u.getField("arrival")), _delay(u.getField("departure")))
        return F.struct(i.alias("update_idx"), blank_to_null(u.getField("stop_id")).alias("stop_id"), delay.alias("delay_seconds"))

    updates = F.transform(_tu().getField("stop_time_update"), delays)
    rows = feed.filter(_tu().isNotNull()).select(
        *POSITION, *_header_columns(), F.filter(updates, lambda u: u["stop_id"].isNotNull() & u["delay_seconds"].isNotNull()).alias("updates")
    )
    rows = rows.filter(F.col("route_id").isNotNull() & F.col("start_date").isNotNull() & (F.size("updates") > 0)).select(
        *POSITION,
        "route_id",
        "trip_id",
        F.col("recorded_at").alias("observed_at"),
        F.col("start_date").alias("service_date"),
        F.pmod(F.xxhash64("trip_id"), F.lit(TRIP_GROUPS)).alias("trips"),
        "updates",
    )
    together = ["service_date", "trips"]
    candidates = rows.repartition(*together).select("*", F.inline("updates"))
    return _first_and_last(candidates.withColumn("pos", F.struct(*UPDATE_POSITION)), [*OBSERVATION_KEY, "trips"], "pos", "pos")


def combine_observations(reduced: DataFrame) -> DataFrame:
    """One row per (trip, stop, service date) from the reduced rows of any number of batches.

    The order of the batches and repeated ones do not matter: the greatest position
    gives delay and time, the least one the route.  Rows are brought together first:
    most have no others of their key in the same task, so sorting them there would gain nothing.
    """
    return _first_and_last(reduced.repartition(*OBSERVATION_KEY), OBSERVATION_KEY, "first_pos", "last_pos")


def observation_columns(reduced: DataFrame) -> DataFrame:
    """The delay observations table's columns from reduced rows."""
    return reduced.select(
        "route_id",
        "trip_id",
        "stop_id",
        "observed_at",
        "service_date",
        utc_hour(F.col("observed_at")).alias("hour_of_day"),
        utc_weekday(F.col("observed_at")).alias("day_of_week"),
        "delay_seconds",
    )


def delay_observations(feed: DataFrame) -> DataFrame:
    """The delay observations a full ingest of ``feed`` produces, as one lazy plan."""
    return observation_columns(reduce_observations(extract_delay_observations(feed, dedupe=False)))


def flatten_vehicle_positions(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One position row per entity with a vehicle and a position."""
    rows = distinct_positions(feed) if dedupe else feed
    v = F.col("vehicle")
    pos = v.getField("position")
    trip = v.getField("trip")
    return rows.filter(v.isNotNull() & pos.isNotNull()).select(
        *POSITION,
        F.coalesce(blank_to_null(v.getField("vehicle").getField("id")), F.col("id")).alias(
            "vehicle_id"
        ),
        blank_to_null(trip.getField("trip_id")).alias("trip_id"),
        blank_to_null(trip.getField("route_id")).alias("route_id"),
        epoch_or(v.getField("timestamp"), F.col("fetched_at")).alias("recorded_at"),
        pos.getField("latitude").cast("double").alias("lat"),
        pos.getField("longitude").cast("double").alias("lon"),
        pos.getField("bearing").cast("double").alias("bearing"),
        pos.getField("speed").cast("double").alias("speed"),
        v.getField("current_status").cast("smallint").alias("status"),
        v.getField("congestion_level").cast("smallint").alias("congestion_level"),
        v.getField("current_stop_sequence").cast("int").alias("stop_sequence"),
        blank_to_null(v.getField("stop_id")).alias("current_stop_id"),
    )


def latest_vehicle_positions(positions: DataFrame) -> DataFrame:
    """Every row at each vehicle's greatest ``recorded_at``; ties are all kept.

    ``rank() == 1`` plans as a window group limit, so each task keeps only its
    local leaders before the shuffle.
    """
    w = Window.partitionBy("vehicle_id").orderBy(F.col("recorded_at").desc())
    return (
        positions.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank", "congestion_level")
    )


def latest_realtime_delay(headers: DataFrame, updates: DataFrame) -> DataFrame:
    """Per (trip, stop): the newest update's departure delay, else its arrival delay.

    Newest is the greatest header ``recorded_at``, ties broken by the greatest
    position.  The chosen update decides alone: when it has neither delay the
    result is NULL, and older updates are not consulted.
    """
    joined = updates.filter(F.col("stop_id").isNotNull()).join(
        headers.select(*POSITION, "trip_id", "recorded_at"), POSITION
    )
    order = F.struct("recorded_at", *UPDATE_POSITION)
    return joined.groupBy("trip_id", "stop_id").agg(
        F.max_by(
            F.struct(
                "recorded_at",
                F.coalesce("departure_delay_seconds", "arrival_delay_seconds").alias("delay"),
            ),
            order,
        ).alias("newest")
    ).select(
        "trip_id",
        "stop_id",
        F.col("newest.recorded_at").alias("recorded_at"),
        F.col("newest.delay").cast("int").alias("delay_seconds"),
    )


def latest_realtime_delay_from_feed(feed: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``latest_realtime_delay`` computed straight from feed rows, without the join.

    Repeated deliveries do not change the result.  ``wanted(trip_id, stop_id)``
    restricts it to those pairs before anything is aggregated.
    """
    rows = trip_update_rows(feed).filter(F.col("stop_id").isNotNull())
    if wanted is not None:
        rows = rows.join(wanted, ["trip_id", "stop_id"], "left_semi")
    order = F.struct("recorded_at", *UPDATE_POSITION)
    return rows.groupBy("trip_id", "stop_id").agg(
        F.max_by(
            F.struct(
                "recorded_at",
                F.coalesce("departure_delay_seconds", "arrival_delay_seconds").alias("delay"),
            ),
            order,
        ).alias("newest")
    ).select(
        "trip_id",
        "stop_id",
        F.col("newest.recorded_at").alias("recorded_at"),
        F.col("newest.delay").cast("int").alias("delay_seconds"),
    )
