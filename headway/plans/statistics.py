"""Delay counts kept beside the stored observations, for statistics over any window.

``delay_counts`` is partitioned by service date like the observations.  A date is
counted again only when a batch has touched it; all other dates stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators import realtime as rt
from headway.operators.stats import counted_observations, delay_counts
from headway.plans import realtime as realtime_tables
from headway.plans.store import TableStore

COUNTS_SCHEMA = "observed_hour bigint, route_id string, stop_id string, delay_seconds int, n bigint, service_date date"


def add_observations(store: TableStore, feed: DataFrame) -> None:
    """Store the observations of one batch of feed rows and count the service dates it touches again."""
    batch = rt.distinct_positions(feed)
    realtime_tables.append_observations(store, batch)
    # One short row for each service date of the batch.
    touched = [r[0] for r in rt.flatten_trip_updates(feed).select("start_date").distinct().collect() if r[0]]
    if touched:
        observations = realtime_tables.stored_observations(store).where(F.col("service_date").isin(touched))
        store.replace_partitions("delay_counts", delay_counts(observations), ["service_date"])


def stored_counts(store: TableStore) -> DataFrame:
    """All counts, in the form that the statistics take."""
    schema = store.spark.createDataFrame([], COUNTS_SCHEMA).schema
    return counted_observations(store.read("delay_counts", schema))
