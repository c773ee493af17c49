"""Weather, holiday, route-statistics and feature tables kept up to date by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators import features as feat
from headway.operators.merge import upsert_columns, upsert_rows
from headway.operators.stats import route_delay_stats, trailing
from headway.plans.store import TableStore
from headway.sources.holidays import DEFAULT_REGION, holiday_scan, latest_holidays
from headway.sources.weather import READING_COLUMNS, earliest_readings, first_readings, weather_scan

WEATHER_KEY = ["station_id", "observed_at"]


def ingest_weather(store: TableStore, payloads: DataFrame) -> None:
    """Append readings that are not stored yet or were fetched before the stored ones.

    A payload that does not parse contributes no rows and does not affect
    other payloads or stations.  The first reading in fetch order wins, whatever the
    order of the batches; a replayed batch adds nothing.
    """
    incoming = first_readings(weather_scan(payloads))
    if store.exists("weather_observations"):
        stored = store.read("weather_observations").select(*WEATHER_KEY, F.col("first_pos").alias("stored_pos"))
        known = [incoming[c] == stored[c] for c in WEATHER_KEY]
        incoming = incoming.join(stored, [*known, stored.stored_pos <= incoming.first_pos], "left_anti")
    store.append("weather_observations", incoming)


def sync_public_holidays(
    store: TableStore, payloads: DataFrame, region: str = DEFAULT_REGION
) -> None:
    """Upsert holidays by date; within a batch the last entry in fetch order wins."""
    incoming = latest_holidays(holiday_scan(payloads, region))
    if store.exists("public_holidays"):
        incoming = upsert_rows(store.read("public_holidays"), incoming, ["date"])
    store.replace("public_holidays", incoming)


def refresh_route_delay_stats(
    store: TableStore, observations: DataFrame, as_of, days: int = 30
) -> DataFrame:
    """Upsert per-route statistics; routes without recent rows keep older ones."""
    fresh = route_delay_stats(observations, as_of, days)
    merged = fresh
    if store.exists("route_delay_stats"):
        merged = upsert_rows(store.read("route_delay_stats"), fresh, ["route_id"])
    store.replace("route_delay_stats", merged)
    return store.read("route_delay_stats")


def merge_training_features(store: TableStore, features: DataFrame) -> None:
    """Merge a feature build: new keys inserted whole, existing keys refresh some columns.

    The build is read for its dates and then whole, so its observations should be stored ones.
    """
    features = features.select(*feat.FEATURE_COLUMNS)
    if store.exists("training_features"):
        stored = store.read("training_features").select(*feat.FEATURE_COLUMNS)
        dates = F.broadcast(features.select("service_date").distinct())
        touched = stored.join(dates, "service_date", "left_semi")
        merged = upsert_columns(touched, features, feat.FEATURE_KEY, feat.REFRESHED_COLUMNS)
        store.replace_partitions("training_features", merged, ["service_date"])
    else:
        store.append("training_features", features, ["service_date"])


def refresh_features(
    store: TableStore,
    observations: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    as_of,
    days: int = 30,
) -> DataFrame:
    """Route statistics first, then the feature merge; one row of both counts."""
    if not 1 <= days <= 365:
        raise ValueError("window days must lie between 1 and 365")
    stats = route_delay_stats(observations, as_of, days)
    merged = stats
    if store.exists("route_delay_stats"):
        merged = upsert_rows(store.read("route_delay_stats"), stats, ["route_id"])
    store.replace("route_delay_stats", merged)
    stats_rows = stats.count()
    features = feat.build_training_features(observations, holidays, weather, as_of, days)
    merge_training_features(store, features)
    feature_rows = trailing(observations, as_of, days).count()  # a feature row for each
    return store.spark.createDataFrame(
        [(stats_rows, feature_rows)], "route_stats_rows bigint, feature_rows bigint"
    )


def stored_weather(store: TableStore) -> DataFrame:
    """The weather observations table: the first reading of every station and time."""
    return earliest_readings(store.read("weather_observations")).select(*READING_COLUMNS)


def fetched_before(feed: DataFrame, as_of) -> DataFrame:
    from headway.functions.timefn import instant

    return feed.filter(F.col("fetched_at") < instant(as_of))
