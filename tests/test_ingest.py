"""Ingestion: batch cuts, replays, streams with a restart, and retention."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from headway.operators import realtime
from headway.plans import features as feature_tables
from headway.plans import realtime as realtime_tables
from headway.plans.store import TableStore
from headway.session import read_table
from headway.streaming import ingest as streams
from tests.compare import rows_of

KEY = ["trip_id", "stop_id", "service_date"]


def snapshot(df):
    return sorted(rows_of(df.toArrow(), sorted(df.columns)), key=str)


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return read_table(spark, sf0001, "trip_feed")


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_batches_in_any_order_and_replays_match_one_pass(spark, feed):
    expected = snapshot(realtime.delay_observations(feed))
    store = fresh_store(spark)
    bounds = feed.select(F.min("poll_seq"), F.max("poll_seq")).first()
    cut1 = bounds[0] + (bounds[1] - bounds[0]) // 3
    cut2 = bounds[0] + 2 * (bounds[1] - bounds[0]) // 3
    late = feed.filter(F.col("poll_seq") > cut2)
    middle = feed.filter((F.col("poll_seq") > cut1) & (F.col("poll_seq") <= cut2))
    early = feed.filter(F.col("poll_seq") <= cut1)
    for batch in (late, early, middle, early):
        realtime_tables.ingest_trip_feed(store, batch)
    assert snapshot(realtime_tables.stored_observations(store)) == expected
    headers = store.read("trip_updates").drop(realtime_tables.HOUR)
    assert snapshot(headers) == snapshot(realtime.flatten_trip_updates(feed))
    updates = store.read("stop_time_updates").drop(realtime_tables.HOUR)
    assert snapshot(updates) == snapshot(realtime.flatten_stop_time_updates(feed))


def test_logs_are_shuffled_once(spark, feed):
    """Dropping repeated deliveries and keeping an hour's rows together share one shuffle."""
    positions = realtime.flatten_trip_updates(feed, dedupe=False).withColumn(realtime_tables.HOUR, F.lit(1).cast("long") + F.hour("recorded_at"))
    one = realtime_tables._distinct_by_hour(positions.union(positions))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert one.count() == realtime.distinct_positions(positions).count()


def test_observations_are_reduced_after_one_shuffle(spark, feed):
    """Nothing is sorted before the shuffle, where a task may hold more rows than its memory."""
    reduced = realtime.reduced_observations(feed)
    for rows in (reduced, realtime.combine_observations(spark.createDataFrame([], realtime_tables.OBSERVATION_SCHEMA))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        before = plan[plan.index("Exchange hashpartitioning") :]
        assert "Aggregate" not in before and "Sort" not in before


def test_stream_with_restart_equals_batch(spark, feed):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = fresh_store(spark)
    checkpoint = store.path("_checkpoint")
    polls = feed.select(F.min("poll_seq"), F.max("poll_seq")).first()
    step = (polls[1] - polls[0]) // 4 + 1
    parts = [
        feed.filter((F.col("poll_seq") >= polls[0] + i * step) & (F.col("poll_seq") < polls[0] + (i + 1) * step))
        for i in range(4)
    ]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/part-{i}")
    pattern = f"{landing}/part-*"
    streams.stream_trip_updates(spark, pattern, store, checkpoint, feed.schema, files_per_batch=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{landing}/part-{i}")
    streams.stream_trip_updates(spark, pattern, store, checkpoint, feed.schema, files_per_batch=1).awaitTermination()
    assert snapshot(realtime_tables.stored_observations(store)) == snapshot(realtime.delay_observations(feed))


def test_prune_removes_old_rows_once(spark, sf0001, feed):
    store = fresh_store(spark)
    realtime_tables.ingest_trip_feed(store, feed)
    realtime_tables.ingest_vehicle_feed(store, read_table(spark, sf0001, "vehicle_feed"))
    headers_before = store.read("trip_updates").count()
    first = realtime_tables.prune_realtime(store, "2026-04-01 00:00:00", 6).first()
    assert first["removed_total"] == first["trip_updates_removed"] + first["vehicle_positions_removed"]
    assert store.read("trip_updates").count() == headers_before - first["trip_updates_removed"]
    assert store.read("trip_updates").filter(F.col("recorded_at") < first["cutoff"]).count() == 0
    second = realtime_tables.prune_realtime(store, "2026-04-01 00:00:00", 6).first()
    assert second["removed_total"] == 0 and second["stop_time_updates_removed"] == 0
    assert store.read("delay_observations").count() > 0


def test_compaction_keeps_what_readers_see(spark, feed):
    store = fresh_store(spark)
    for batch in (feed, feed.filter("poll_seq % 2 = 0")):
        realtime_tables.append_observations(store, realtime.distinct_positions(batch))
    before = snapshot(realtime_tables.stored_observations(store))
    assert store.read("delay_observations").count() > len(before)
    realtime_tables.compact_observations(store, "2000-01-01", "2100-01-01")
    assert store.read("delay_observations").count() == len(before)
    assert snapshot(realtime_tables.stored_observations(store)) == before == snapshot(realtime.delay_observations(feed))


def test_weather_in_any_batch_order(spark, sf0001):
    payloads = read_table(spark, sf0001, "weather_payloads")
    middle = payloads.agg(F.percentile(F.unix_seconds("fetched_at"), 0.5)).first()[0]
    late, early = (payloads.filter(F.unix_seconds("fetched_at") >= middle), payloads.filter(F.unix_seconds("fetched_at") < middle))
    store, forward = fresh_store(spark), fresh_store(spark)
    for batch in (late, early, late):
        feature_tables.ingest_weather(store, batch)
    feature_tables.ingest_weather(forward, payloads)
    assert snapshot(feature_tables.stored_weather(store)) == snapshot(feature_tables.stored_weather(forward))
