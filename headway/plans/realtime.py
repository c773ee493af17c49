"""Realtime ingestion into stored logs and the delay observations table.

Tables (under one ``TableStore``):

- ``trip_updates``: header log, one row per feed position, partitioned by the
  hour of ``recorded_at`` (``hour_bucket``, hours since the epoch).
- ``stop_time_updates``: stop update log, partitioned by its header's hour.
- ``vehicle_positions``: position log, partitioned the same way.
- ``delay_observations``: for every batch one row per (trip, stop, service date)
  that it reports, partitioned by ``service_date``, with the first and last feed
  positions that shaped it.  Readers combine the rows, so batches may come in any
  order and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.timefn import instant
from headway.operators import realtime as rt
from headway.plans.store import TableStore

HOUR = "hour_bucket"


def _hour(col: str | F.Column = "recorded_at") -> F.Column:
    return F.floor(F.unix_seconds(col) / 3600).cast("bigint")


def _distinct_by_hour(rows: DataFrame) -> DataFrame:
    """One row per feed position, each hour's rows together: one shuffle serves both, and the log's files."""
    return rows.repartition(HOUR).dropDuplicates([*rt.POSITION, HOUR])


_POS = T.StructType(
    [
        T.StructField("poll_seq", T.LongType()),
        T.StructField("entity_idx", T.LongType()),
        T.StructField("update_idx", T.IntegerType()),
    ]
)
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("first_pos", _POS),
        T.StructField("last_pos", _POS),
        T.StructField("service_date", T.DateType()),
    ]
)


def _hours_of(batch: DataFrame) -> F.Column:
    """Keeps the read of a stored log to the hours that ``batch`` spans."""
    low, high = batch.agg(F.min(HOUR), F.max(HOUR)).first()
    return F.col(HOUR).between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint"))


def append_observations(store: TableStore, feed: DataFrame) -> None:
    """Add the observations of one batch of feed rows; nothing stored is read or rewritten."""
    reduced = rt.reduced_observations(feed).select(*OBSERVATION_SCHEMA.names)
    store.append("delay_observations", reduced, ["service_date"], grouped=True)


def compact_observations(store: TableStore, first: str, last: str) -> None:
    """Rewrite the service dates from ``first`` to ``last`` with one row for each observation.

    Batches leave a row for every trip, stop and date that they report.  Dates that
    receive no more updates are worth compacting once; what readers see does not change.
    """
    dates = F.col("service_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    stored = store.read("delay_observations", OBSERVATION_SCHEMA).where(dates)
    store.replace_partitions("delay_observations", rt.combine_observations(stored), ["service_date"])


def ingest_trip_feed(store: TableStore, feed: DataFrame) -> None:
    """Ingest one batch of trip-feed rows (a whole table or a micro-batch).

    Positions already in the header log are skipped.  The log is written last, so a
    batch that fails half way is new again when it is replayed: adding its
    observations a second time changes nothing, and stop updates that were stored
    before the failure are told by their own positions.
    """
    batch = feed.filter(F.col("trip_update").isNotNull()).withColumn(HOUR, _hour(rt.recorded_at()))
    again = store.exists("trip_updates")
    if again:
        hours = _hours_of(batch)
        batch = batch.join(store.read("trip_updates").filter(hours).select(*rt.POSITION, HOUR), [*rt.POSITION, HOUR], "left_anti")

    append_observations(store, batch)

    stops = F.struct(F.col("trip_update.stop_time_update")).alias("trip_update")
    fresh = batch.select(*rt.POSITION, HOUR, stops)
    if store.exists("stop_time_updates"):
        known = store.read("stop_time_updates")
        known = known.filter(hours) if again else known
        fresh = fresh.join(known.select(*rt.POSITION, HOUR), [*rt.POSITION, HOUR], "left_anti")
    updates = rt.flatten_stop_time_updates(_distinct_by_hour(fresh), HOUR, dedupe=False)
    store.append("stop_time_updates", updates, [HOUR], grouped=True)
    headers = rt.flatten_trip_updates(batch, dedupe=False).withColumn(HOUR, _hour())
    store.append("trip_updates", _distinct_by_hour(headers), [HOUR], grouped=True)


def stored_observations(store: TableStore) -> DataFrame:
    """The delay observations table: the newest state of every trip, stop and service date."""
    return rt.observation_columns(rt.combine_observations(store.read("delay_observations", OBSERVATION_SCHEMA)))


def ingest_vehicle_feed(store: TableStore, feed: DataFrame) -> None:
    """Append positions not stored yet to the hour-partitioned positions log."""
    positions = rt.flatten_vehicle_positions(feed, dedupe=False).withColumn(HOUR, _hour())
    if store.exists("vehicle_positions"):
        stored = store.read("vehicle_positions").filter(_hours_of(positions)).select(*rt.POSITION, HOUR)
        positions = positions.join(stored, [*rt.POSITION, HOUR], "left_anti")
    store.append("vehicle_positions", _distinct_by_hour(positions), [HOUR], grouped=True)


def prune_realtime(store: TableStore, as_of, hours: int = 6) -> DataFrame:
    """Drop log rows recorded before ``as_of - hours``; report what was removed.

    Whole hours before the cutoff's own go unread but for the count; only in that hour
    are stop updates matched to their headers.  They are not counted in the total.
    Delay observations are kept.
    """
    spark = store.spark
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    cutoff_value, hour = spark.range(1).select(cutoff.alias("c")).select("c", _hour("c")).first()
    cut = F.lit(cutoff_value)
    up_to, since = F.col(HOUR) <= hour, F.col(HOUR) >= hour
    logs = {name: store.read(name) for name in ("trip_updates", "vehicle_positions") if store.exists(name)}
    counts = {name: log.filter(up_to & (F.col("recorded_at") < cut)).count() for name, log in logs.items()}
    stop_removed = 0
    if "trip_updates" in logs and store.exists("stop_time_updates"):
        old = logs["trip_updates"].filter((F.col(HOUR) == hour) & (F.col("recorded_at") < cut)).select(*rt.POSITION)
        updates = store.read("stop_time_updates")
        split = updates.filter(F.col(HOUR) == hour)
        stop_removed = updates.filter(F.col(HOUR) < hour).count() + split.join(old, rt.POSITION, "left_semi").count()
        if stop_removed:
            kept = split.join(old, rt.POSITION, "left_anti").unionByName(updates.filter(F.col(HOUR) > hour))
            store.replace("stop_time_updates", kept, [HOUR])
    for name, log in logs.items():
        if counts[name]:
            store.replace(name, log.filter(since & (F.col("recorded_at") >= cut)), [HOUR])
    removed = [counts.get(name, 0) for name in ("trip_updates", "vehicle_positions")]
    return spark.createDataFrame(
        [(cutoff_value, *removed, stop_removed, sum(removed))],
        "cutoff timestamp, trip_updates_removed bigint, vehicle_positions_removed bigint, "
        "stop_time_updates_removed bigint, removed_total bigint",
    )
