"""Runnable jobs: each takes a session and a folder of landed tables.

A folder holds one Parquet file per input table (``trip_feed.parquet``,
``api_requests.parquet``, ...).  Each job reads what it needs, runs its
operators as one lazy plan and returns the result DataFrame.  Jobs that keep
state (logs, merged tables, models, stream checkpoints) write under the
session's shared folder (``spark.checkpoint.dir``), in a fresh sub-folder per
run, and return the stored table.

The reporting instant is fixed by ``AS_OF`` so that reruns over the same
landed data give the same answer; call the operators directly to report at
another time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import backtest, forecast
from headway.operators import features as feat
from headway.operators import network, predict, realtime, service, stats
from headway.operators import model as model_ops
from headway.operators import timetable as timetable_ops
from headway.plans import features as feature_tables
from headway.plans import realtime as realtime_tables
from headway.plans import timetable as timetable_tables
from headway.plans import statistics, training
from headway.plans.store import TableStore
from headway.session import new_run_dir, read_table, shared_dir, use_utc
from headway.sources import holidays as hol
from headway.sources import requests as api
from headway.sources import weather as wx
from headway.streaming import ingest as streams

# Reporting instant of the landed data set (UTC).
AS_OF = "2026-04-01 00:00:00"
# The service day that follows it.
FORECAST_DATE = "2026-04-01"
# First and last service date of the landed feed.
SERVICE_DATES = ("2026-03-02", "2026-03-31")
FEATURE_DAYS = 30
HISTORY_DAYS = 14
# Instants of the earlier feature build that the merge job replays.
EARLIER_FEATURE_BUILD = "2026-03-23 00:00:00"
# Weekly route-statistics refreshes replayed by the refresh job, oldest first.
WEEKLY_REFRESHES = [
    "2026-03-09 00:00:00",
    "2026-03-16 00:00:00",
    "2026-03-23 00:00:00",
    "2026-03-30 00:00:00",
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.delay_observations(_table(spark, data_dir, "trip_feed"))


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.first_readings(wx.weather_scan(_table(spark, data_dir, "weather_payloads")))


def _holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.latest_holidays(hol.holiday_scan(_table(spark, data_dir, "holiday_payloads")))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_training_features(
        _observations(spark, data_dir),
        _holidays(spark, data_dir),
        _weather(spark, data_dir),
        AS_OF,
        FEATURE_DAYS,
    )


# --- realtime trip feed ---------------------------------------------------------


def flatten_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.flatten_trip_updates(_table(spark, data_dir, "trip_feed"))


def flatten_stop_time_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.flatten_stop_time_updates(_table(spark, data_dir, "trip_feed"))


def extract_delay_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.extract_delay_observations(_table(spark, data_dir, "trip_feed"))


def delay_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay observations a full ingest produces, computed without writing."""
    return _observations(spark, data_dir)


def ingest_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole trip feed into logs and the observations table; return the table."""
    store = _store(spark, "ingest_trip_feed")
    realtime_tables.ingest_trip_feed(store, _table(spark, data_dir, "trip_feed"))
    return realtime_tables.stored_observations(store)


def latest_realtime_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.latest_realtime_delay_from_feed(_table(spark, data_dir, "trip_feed"))


# --- statistics and predictions -------------------------------------------------


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.route_delay_stats(_observations(spark, data_dir), AS_OF, FEATURE_DAYS)


def bucket_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.bucket_delay_stats(_observations(spark, data_dir), AS_OF, HISTORY_DAYS)


def bucket_delay_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.bucket_delay_interval(_observations(spark, data_dir), AS_OF, HISTORY_DAYS)


def route_fallback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.route_fallback_stats(_observations(spark, data_dir), AS_OF, HISTORY_DAYS)


def answer_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = predict.prediction_requests(_table(spark, data_dir, "api_requests"))
    return predict.predict_delay(reqs, _observations(spark, data_dir), AS_OF)


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far off daily predictions would have been, by day and method."""
    versions, _ = _store(spark, "backtest_predictions").stage(backtest.observation_versions(_table(spark, data_dir, "trip_feed")))
    return backtest.backtest_predictions(versions)


def forecast_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every departure of the coming service day."""
    tables = _timetable(spark, data_dir)
    services = forecast.services_on(tables["calendar"], tables["calendar_dates"], FORECAST_DATE)
    departures = forecast.planned_departures(tables["trips"], tables["stop_times"], services, FORECAST_DATE)
    return forecast.forecast_departures(departures, _observations(spark, data_dir), AS_OF)


def refresh_route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly route-statistics refreshes; each reads only the feed rows landed since the last one."""
    store = _store(spark, "refresh_route_delay_stats")
    feed = _table(spark, data_dir, "trip_feed")
    for before, as_of in zip([None, *WEEKLY_REFRESHES], WEEKLY_REFRESHES):
        landed = feature_tables.fetched_before(feed, as_of)
        statistics.add_observations(store, landed.where(F.col("fetched_at") >= F.lit(before).cast("timestamp")) if before else landed)
        feature_tables.refresh_route_delay_stats(store, statistics.stored_counts(store), as_of, FEATURE_DAYS)
    return store.read("route_delay_stats")


# --- requests ---------------------------------------------------------------------


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests in a table and return it."""
    store = _store(spark, "validate_api_requests")
    rejected = api.validate_api_requests(_table(spark, data_dir, "api_requests"))
    store.replace("rejected_requests", rejected)
    return store.read("rejected_requests")


# --- vehicles -------------------------------------------------------------------


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.flatten_vehicle_positions(_table(spark, data_dir, "vehicle_feed"))


def ingest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions log a full ingest produces, computed without writing."""
    return _positions(spark, data_dir)


def ingest_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "ingest_vehicle_feed")
    realtime_tables.ingest_vehicle_feed(store, _table(spark, data_dir, "vehicle_feed"))
    return store.read("vehicle_positions").drop(realtime_tables.HOUR)


def latest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.latest_vehicle_positions(_positions(spark, data_dir))


def prune_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds, then apply the six-hour retention at ``AS_OF``."""
    store = _store(spark, "prune_realtime")
    realtime_tables.ingest_trip_feed(store, _table(spark, data_dir, "trip_feed"))
    realtime_tables.ingest_vehicle_feed(store, _table(spark, data_dir, "vehicle_feed"))
    return realtime_tables.prune_realtime(store, AS_OF, 6)


# --- weather and holidays -----------------------------------------------------------


def weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_scan(_table(spark, data_dir, "weather_payloads"))


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "ingest_weather")
    feature_tables.ingest_weather(store, _table(spark, data_dir, "weather_payloads"))
    return feature_tables.stored_weather(store)


def holiday_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.holiday_scan(_table(spark, data_dir, "holiday_payloads"))


def sync_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "sync_public_holidays")
    feature_tables.sync_public_holidays(store, _table(spark, data_dir, "holiday_payloads"))
    return store.read("public_holidays")


# --- features -------------------------------------------------------------------------


def join_weather_window(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = feat.join_weather_window(_observations(spark, data_dir), _weather(spark, data_dir))
    return joined.select("trip_id", "stop_id", "service_date", *feat.WEATHER_VALUES)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def latest_bucket_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.latest_bucket_rainfall(_features(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_set(_features(spark, data_dir), AS_OF, FEATURE_DAYS)


def browse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = api.accepted_requests(_table(spark, data_dir, "api_requests"), "features")
    return feat.browse_features(reqs, _features(spark, data_dir))


def merge_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """An earlier feature build over the feed landed by then, merged with today's.

    Both builds read the weather, and a build its observations several times, so they are stored first.
    """
    store = _store(spark, "merge_training_features")
    feed = _table(spark, data_dir, "trip_feed")
    holidays, (weather, _) = _holidays(spark, data_dir), store.stage(_weather(spark, data_dir))
    for landed, as_of in (
        (feature_tables.fetched_before(feed, EARLIER_FEATURE_BUILD), EARLIER_FEATURE_BUILD),
        (feed, AS_OF),
    ):
        observations, staging = store.stage(stats.trailing(realtime.delay_observations(landed), as_of, FEATURE_DAYS))
        build = feat.build_training_features(observations, holidays, weather, as_of, FEATURE_DAYS)
        feature_tables.merge_training_features(store, build)
        store.drop_stage(staging)
    return store.read("training_features").select(*feat.FEATURE_COLUMNS)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "refresh_features")
    return feature_tables.refresh_features(
        store,
        _recent_observations(spark, data_dir, "refresh_features"),
        _holidays(spark, data_dir),
        _weather(spark, data_dir),
        AS_OF,
        FEATURE_DAYS,
    )


# --- timetable ---------------------------------------------------------------------------


def _timetable(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Timetable tables after applying every landed archive, newest last (lazy, not validated).

    References that an archive leaves dangling stay visible here; ``load_timetable``
    is the strict form that rejects such an archive.
    """
    use_utc(spark)
    return timetable_tables.applied_archives(spark, timetable_tables.read_members(spark, data_dir))


def load_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "load_timetable")
    use_utc(spark)
    return timetable_tables.load_timetable(store, timetable_tables.read_members(spark, data_dir))


def loaded_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["agencies"]


def loaded_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["routes"]


def loaded_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["stops"]


def loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["trips"]


def loaded_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["stop_times"]


def loaded_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["calendar"]


def loaded_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timetable(spark, data_dir)["calendar_dates"]


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable_ops.integrity_violations(_timetable(spark, data_dir))


# --- network queries -------------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "api_requests")


def search_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _requests(spark, data_dir).filter(F.col("endpoint") == "stops")
    return network.search_stops(reqs, _timetable(spark, data_dir)["stops"])


def page_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = api.accepted_requests(_requests(spark, data_dir), "stops")
    return network.page_stops(reqs, _timetable(spark, data_dir)["stops"])


def lookup_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _requests(spark, data_dir).filter(
        (F.col("endpoint") == "stop") & F.col("stop_id").isNotNull()
    )
    return network.lookup_stops(reqs, _timetable(spark, data_dir)["stops"])


def nearby_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = api.accepted_requests(_requests(spark, data_dir), "nearby")
    return network.nearby_stops(reqs, _timetable(spark, data_dir)["stops"])


def trip_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _requests(spark, data_dir).filter(
        (F.col("endpoint") == "trip") & F.col("trip_id").isNotNull()
    )
    t = _timetable(spark, data_dir)
    return network.trip_detail(reqs, t["trips"], t["stop_times"], t["stops"])


def departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures are stored once; the feed is then read for their trips and stops only."""
    store = _store(spark, "departure_board")
    reqs = api.accepted_requests(_requests(spark, data_dir), "departures")
    t = _timetable(spark, data_dir)
    departures, _ = store.stage(network.scheduled_departures(reqs, t["stop_times"], t["trips"], t["routes"]))
    feed = _table(spark, data_dir, "trip_feed")
    shown = departures.select("trip_id", "stop_id").distinct()
    realtime_delays, _ = store.stage(realtime.latest_realtime_delay_from_feed(feed, shown))
    predictions = predict.predict_delay(
        network.departure_prediction_requests(departures, realtime_delays),
        realtime.delay_observations(feed),
        AS_OF,
        ids=("request_id", "rank"),
    )
    return network.departure_board(departures, realtime_delays, predictions)


def live_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = api.accepted_requests(_requests(spark, data_dir), "live_delays")
    feed = _table(spark, data_dir, "trip_feed")
    return network.live_delays(reqs, feed)


def vehicles_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = api.accepted_requests(_requests(spark, data_dir), "vehicles")
    return network.vehicles_in_bbox(reqs, realtime.latest_vehicle_positions(_positions(spark, data_dir)))


# --- service quality --------------------------------------------------------------------


def planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips planned for each landed service date by the timetable then in force."""
    members = (_table(spark, data_dir, name) for name in ("trips_txt", "calendar_txt", "calendar_dates_txt"))
    return service.planned_trips(*members, *SERVICE_DATES)


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, run, cancelled and unreported trips for each landed service date and route."""
    headers = realtime.flatten_trip_updates(_table(spark, data_dir, "trip_feed"), dedupe=False)
    return service.service_coverage(planned_trips(spark, data_dir), headers)


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.planned_visits(
        planned_trips(spark, data_dir), _table(spark, data_dir, "stop_times_txt"), _observations(spark, data_dir)
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transfers delays break: planned, observed and missed connections by stop and routes."""
    return service.missed_connections(_visits(spark, data_dir))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles bunch: planned and actual headways at each stop of a route."""
    return service.headway_regularity(_visits(spark, data_dir))


def segment_delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trips lose time: delay changes between neighbouring stops of each route."""
    return service.segment_delay_changes(_observations(spark, data_dir), _timetable(spark, data_dir)["stop_times"])


# --- model ------------------------------------------------------------------------------

def _recent_observations(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Observations of the feature window, stored once because the model's inputs read them several times."""
    return _store(spark, job).stage(stats.trailing(_observations(spark, data_dir), AS_OF, FEATURE_DAYS))[0]


def _training_rows(spark: SparkSession, data_dir: str, recent: DataFrame) -> DataFrame:
    """The training set; of the features it needs only the weather, not holidays or route history."""
    return feat.training_set(feat.join_weather_window(recent, _weather(spark, data_dir)), AS_OF, FEATURE_DAYS)


def _predict_requests(spark: SparkSession, data_dir: str, recent: DataFrame) -> DataFrame:
    reqs = predict.with_bucket(predict.predict_requests(_requests(spark, data_dir)), "datetime")
    asked = recent.join(reqs.select(*stats.BUCKET).distinct(), stats.BUCKET, "left_semi")
    rainfall = feat.latest_bucket_rainfall(feat.join_weather_window(asked, _weather(spark, data_dir)))
    return predict.with_weather_condition(reqs, rainfall)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = _recent_observations(spark, data_dir, "split_train_test")
    return model_ops.split_train_test(_training_rows(spark, data_dir, recent)).select(
        "trip_id", "stop_id", "service_date", "is_test"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = _recent_observations(spark, data_dir, "encode_categories")
    encoded = model_ops.encode_categories(
        _training_rows(spark, data_dir, recent), _predict_requests(spark, data_dir, recent)
    )
    return encoded.select(
        "request_id", "route_code", "stop_code", "weather_code", "hour_of_day", "day_of_week"
    )


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trees' own estimates for the test rows; no rows when there is nothing to learn from."""
    store = _store(spark, "train_delay_model")
    recent = _recent_observations(spark, data_dir, "train_delay_model")
    staged, _ = store.stage(model_ops.split_train_test(_training_rows(spark, data_dir, recent)))
    train, test = staged.filter(~F.col("is_test")), staged.filter(F.col("is_test"))
    if train.isEmpty():
        scored = test.limit(0).withColumn("estimate", F.lit(0.0))
    else:
        scored = model_ops.score_delays(model_ops.train_delay_model(train), test, "tree_estimate")
    return scored.select("trip_id", "stop_id", "service_date", "delay_seconds", "estimate")


def _model_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Where the model trained on a landed folder is published, shared by all jobs."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/headway/delay_model/{name}")


def _published_model(spark: SparkSession, data_dir: str, recent: DataFrame):
    """The published model, or None; it is trained first only when there is none.

    Too few training rows give no model.
    """
    store = _model_store(spark, data_dir)
    model = training.load_model(store)
    if model is None:
        training.retrain_delay_model(store, _training_rows(spark, data_dir, recent), AS_OF)
        model = training.load_model(store)
    return model


def retrain_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = _recent_observations(spark, data_dir, "retrain_delay_model")
    return training.retrain_delay_model(_model_store(spark, data_dir), _training_rows(spark, data_dir, recent), AS_OF)


def score_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published model's estimate for each predict request; no rows without a model."""
    recent = _recent_observations(spark, data_dir, "score_delays")
    model, requests = _published_model(spark, data_dir, recent), _predict_requests(spark, data_dir, recent)
    if model is None:
        return requests.limit(0).select("request_id", F.lit(0.0).alias("estimate"))
    return model_ops.score_delays(model, requests).select("request_id", "estimate")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published model and score the requests with it.

    Returns the stored metrics with ``reloaded`` (the published model loads)
    and ``scored_rows`` (requests the reloaded model scored).  Without a model
    the metrics are null and ``reloaded`` is false.
    """
    recent = _recent_observations(spark, data_dir, "model_save_load")
    model, store = _published_model(spark, data_dir, recent), _model_store(spark, data_dir)
    if model is None:
        metrics, scored = spark.createDataFrame([{}], training.METRICS_SCHEMA), 0
    else:
        metrics = store.read(training.METRICS).drop("model_path")
        # Counting estimates, not rows, makes the model give them.
        scored = model_ops.score_delays(model, _predict_requests(spark, data_dir, recent)).agg(F.count("estimate")).first()[0]
    return metrics.withColumns({"reloaded": F.lit(model is not None), "scored_rows": F.lit(scored).cast("bigint")})


def answer_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = _recent_observations(spark, data_dir, "answer_predict")
    model = _published_model(spark, data_dir, recent)
    reqs, _ = _store(spark, "answer_predict").stage(_predict_requests(spark, data_dir, recent))
    scored = None if model is None else model_ops.score_delays(model, reqs)
    return predict.predict_with_interval(reqs, recent, scored, AS_OF)


# --- streams ----------------------------------------------------------------------------


def _landed(data_dir: str, name: str) -> str:
    """A file pattern matching the landed table (the file source lists patterns, not files)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run_stream(spark: SparkSession, data_dir: str, name: str, job: str, start) -> TableStore:
    """Run a stream over a landed table until it has consumed everything, then stop."""
    store = _store(spark, job)
    schema = _table(spark, data_dir, name).schema
    query = start(spark, _landed(data_dir, name), store, store.path("_checkpoint"), schema)
    query.awaitTermination()
    return store


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _run_stream(spark, data_dir, "trip_feed", "stream_trip_updates", streams.stream_trip_updates)
    return realtime_tables.stored_observations(store)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _run_stream(
        spark, data_dir, "vehicle_feed", "stream_vehicle_positions", streams.stream_vehicle_positions
    )
    return store.read("vehicle_positions").drop(realtime_tables.HOUR)


def stream_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _run_stream(spark, data_dir, "weather_payloads", "stream_weather", streams.stream_weather)
    return feature_tables.stored_weather(store)
