"""Forecasts and their backtest on small tables.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from headway.operators import backtest, forecast

UTC = dt.timezone.utc
FEED = (
    "poll_seq long, entity_idx long, fetched_at timestamp, id string, trip_update struct<trip: struct<trip_id: string, route_id: string, "
    "start_date: string, schedule_relationship: int>, vehicle: struct<id: string>, timestamp: long, stop_time_update: array<struct<"
    "stop_id: string, stop_sequence: int, schedule_relationship: int, arrival: struct<delay: int, time: long>, departure: struct<delay: int, time: long>>>>"
)


def report(poll: int, at: dt.datetime, trip: str, delay: int, route: str = "R", seen: dt.datetime | None = None) -> tuple:
    """One fetched update of a trip at stop S; ``seen`` is the update's own time."""
    stop = ("S", 1, None, (delay, None), None)
    return (poll, 0, at, "e", ((trip, route, "20310101", None), None, int((seen or at).timestamp()), [stop]))


def day(number: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2031, 1, number, hour, tzinfo=UTC)


def errors_of(spark, rows: list[tuple]) -> dict:
    versions = backtest.observation_versions(spark.createDataFrame(rows, FEED))
    return {(r.day.day, r.method): (r.n, r.bias, r.mae) for r in backtest.backtest_predictions(versions).collect()}


def test_a_day_knows_only_what_was_fetched_before_it(spark):
    rows = [report(1, day(1), "a", 100), report(2, day(2), "b", 40), report(3, day(3), "c", 0)]
    early = {(1, "no_data"): (1, -100.0, 100.0), (2, "route_fallback"): (1, 60.0, 60.0), (3, "route_fallback"): (1, 70.0, 70.0)}
    assert errors_of(spark, rows + rows[:1]) == early
    # On the 4th, trip b is revised: the 3rd still used 40 s, and the revised row is a target of the 4th.
    later = errors_of(spark, rows + [report(4, day(4), "b", 500)])
    assert later[(3, "route_fallback")] == early[(3, "route_fallback")]
    assert (2, "route_fallback") not in later and later[(4, "route_fallback")] == (1, 47 - 500, 453)


def test_old_observations_leave_the_history(spark):
    rows = [report(1, day(1), "a", 100), report(2, day(15, 1), "b", 0), report(3, day(16, 1), "c", 7, route="Q"), report(4, day(16, 2), "d", 0)]
    found = errors_of(spark, rows)
    # The 15th looks back to the 1st; the 16th no longer does and knows only trip b.
    assert found[(15, "route_fallback")] == (1, 100.0, 100.0)
    assert found[(16, "route_fallback")] == (1, 0.0, 0.0) and found[(16, "no_data")] == (1, -7.0, 7.0)


def test_full_buckets_and_first_routes(spark):
    week = [report(i, day(1, 8) + dt.timedelta(minutes=i), f"t{i}", 10 * i) for i in range(1, 6)]
    moved = [report(6, day(1, 9), "t5", 50, route="Q", seen=day(1, 8))]
    # Trip t5 changes to route Q, but counts for the route it had first.
    found = errors_of(spark, week + moved + [report(9, day(8), "x", 0)])
    assert found[(8, "bucket_mean")] == (1, 30.0, 30.0)


def test_history_is_shuffled_once_for_each_bucket(spark):
    versions = backtest.observation_versions(spark.createDataFrame([report(1, day(1), "a", 100)], FEED))
    plan = backtest.backtest_predictions(versions)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(route_id#\d+, stop_id#", plan)) == 1
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan  # targets are not sorted to find their route


def test_odd_rows_in_the_backtest(spark):
    """Made-up rows without a fetch time or trip, with a clock that runs ahead, and delivered twice."""
    unfetched = (1, 0, None, *report(1, day(2), "a", 30)[3:])
    timeless = (2, 0, None, "e", (("b", "R", "20310101", None), None, 0, [("S", 1, None, (50, None), None)]))
    ahead = report(3, day(1), None, 100, seen=day(5))
    rows = [unfetched, timeless, ahead, report(4, day(3), "c", 0), report(5, day(20), "d", 0)]
    # What was never seen to arrive is no history, and without any time it has no day to be predicted for.
    # The clock that is ahead counts from its arrival on, and for fourteen days after its own time.
    expected = {(2, "route_fallback"): (1, 70.0, 70.0), (3, "route_fallback"): (1, 100.0, 100.0), (5, "route_fallback"): (1, -50.0, 50.0), (20, "no_data"): (1, 0.0, 0.0)}
    assert errors_of(spark, rows) == errors_of(spark, rows * 2) == expected
    assert errors_of(spark, []) == {}


def test_services_follow_dated_exceptions(spark):
    flags = ", ".join(f"{name} boolean" for name in forecast.WEEKDAYS)
    always, never = [True] * 7, [False] * 7
    first, last = dt.date(2031, 1, 1), dt.date(2031, 1, 8)
    calendar = spark.createDataFrame(
        [("daily", *always, first, last), ("off", *never, first, last), ("past", *always, first, dt.date(2031, 1, 7)), ("called off", *always, first, last)],
        f"service_id string, {flags}, start_date date, end_date date",
    )
    dates = spark.createDataFrame(
        [("called off", last, 2), ("extra", last, 1), ("off", first, 1), ("daily", first, 2)], "service_id string, date date, exception_type smallint"
    )
    services = forecast.services_on(calendar, dates, "2031-01-08")
    assert {r.service_id for r in services.collect()} == {"daily", "extra"}

    trips = spark.createDataFrame([("T", "R", "daily"), ("U", "R", "off")], "trip_id string, route_id string, service_id string")
    times = spark.createDataFrame([("T", 1, "S", 86_100), ("T", 2, "S", 90_000), ("U", 1, "S", 0)], "trip_id string, stop_sequence int, stop_id string, departure_time long")
    planned = forecast.planned_departures(trips, times, services, "2031-01-08")
    seen = spark.createDataFrame(
        [("R", "S", day(2, 23), 23, 2, delay) for delay in (10, 20, 30, 40, 51)] + [("R", "S", day(2, 1), 1, 3, 900)],
        "route_id string, stop_id string, observed_at timestamp, hour_of_day smallint, day_of_week smallint, delay_seconds int",
    )
    rows = {r.stop_sequence: r for r in forecast.forecast_departures(planned, seen, "2031-01-08 00:00:00").collect()}
    assert (rows[1].method, rows[1].predicted_delay_seconds, rows[1].sample_size) == ("bucket_mean", 30, 5)
    # 25:00 is one o'clock on the next day, a Thursday, with a single row of history: the route's mean of 175.17 s.
    assert (rows[2].method, rows[2].predicted_delay_seconds, rows[2].sample_size) == ("route_fallback", 175, 6)
    assert (rows[2].predicted_departure - rows[2].scheduled_departure).seconds == 175
    assert rows[2].scheduled_departure.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2031, 1, 9, 1)
