"""Service coverage and delay changes on small hand-built timetables.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from headway.operators import service

OLD, NEW = dt.date(2031, 1, 1), dt.date(2031, 1, 8)
MONDAY = dt.date(2031, 1, 6)


def test_coverage_follows_calendar_exceptions_and_last_update(spark):
    trips = spark.createDataFrame(
        [(OLD, "A", "R", "week"), (OLD, "B", "R", "week"), (OLD, "C", "R", "extra"), (OLD, "D", "Q", "week"), (NEW, "A", "R", "week")],
        "archive_date date, trip_id string, route_id string, service_id string",
    ).selectExpr("*", "' 1' AS direction_id")
    weekdays = ", ".join(f"{day} string" for day in service.WEEKDAYS)
    calendar = spark.createDataFrame(
        [(date, "week", "1", " 1", "0", "0", "0", "0", "0", "20310101", "20311231") for date in (OLD, NEW)],
        f"archive_date date, service_id string, {weekdays}, start_date string, end_date string",
    )
    exceptions = spark.createDataFrame(
        [(OLD, "extra", "20310106", "1"), (OLD, "week", "20310107", "2")],
        "archive_date date, service_id string, date string, exception_type string",
    )
    headers = spark.createDataFrame(
        [(1, 0, "A", MONDAY, 3), (2, 0, "A", MONDAY, None), (2, 0, "A", MONDAY, None), (3, 0, "B", MONDAY, 3), (3, 1, "X", MONDAY, 0)],
        "poll_seq long, entity_idx long, trip_id string, start_date date, schedule_relationship smallint",
    )
    planned = service.planned_trips(trips, calendar, exceptions, "2031-01-06", "2031-01-14")
    assert {r.direction_id for r in planned.collect()} == {1}
    found = service.service_coverage(planned, headers)
    got = {(r.service_date.day, r.route_id): tuple(r)[2:] for r in found.collect()}
    # The 7th is called off; on the 13th and 14th the newer archive has one trip left.
    assert got == {(6, "R"): (3, 1, 1, 1), (6, "Q"): (1, 0, 0, 1), (13, "R"): (1, 0, 0, 1), (14, "R"): (1, 0, 0, 1)}


def test_changes_only_between_neighbouring_stops_served_once(spark):
    times = spark.createDataFrame(
        [("T", 10, "a"), ("T", 20, "b"), ("T", 30, "c"), ("T", 40, "d"), ("L", 1, "a"), ("L", 2, "b"), ("L", 3, "a")],
        "trip_id string, stop_sequence int, stop_id string",
    )
    seen = spark.createDataFrame(
        [("R", "T", "a", MONDAY, 10), ("R", "T", "b", MONDAY, 40), ("R", "T", "d", MONDAY, 90),
         ("R", "T", "a", OLD, -5), ("R", "T", "b", OLD, 5), ("R", "L", "a", MONDAY, 0), ("R", "L", "b", MONDAY, 7), ("R", "U", "a", MONDAY, 1)],
        "route_id string, trip_id string, stop_id string, service_date date, delay_seconds int",
    )
    (row,) = service.segment_delay_changes(seen, times).collect()
    assert tuple(row) == ("R", "a", "b", 2, 20.0, 20.0, 28.0)


VISIT = (
    "service_date date, stop_id string, trip_id string, route_id string, direction_id smallint, "
    "arrival_time long, departure_time long, begins boolean, ends boolean, delay_seconds int"
)


def test_connections_break_when_the_second_trip_leaves_first(spark):
    def visit(trip, route, at, delay, begins=False, ends=False, day=MONDAY):
        return (day, "hub", trip, route, None, at, at + 30, begins, ends, delay)

    visits = spark.createDataFrame(
        [
            visit("a1", "A", 1_190, 0), visit("a2", "A", 1_800, 700), visit("a3", "A", 5_000, None),
            visit("b1", "B", 1_760, 0), visit("b2", "B", 2_370, 69), visit("b3", "B", 5_100, 5),
            visit("c1", "C", 1_795, 9, ends=True), visit("c2", "C", 1_700, 0, begins=True), visit("b9", "B", 1_200, 0, day=OLD),
        ],
        VISIT,
    )
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in service.missed_connections(visits).collect()}
    assert got == {
        # a1 to b1 waits exactly 600 s; a2 reaches the hub at 2500, b2 has left at 2469; a3 has no delay.
        ("A", "B"): (3, 2, 1),
        ("A", "C"): (1, 1, 0),
        # b1 to a2, 70 s later, is kept: a2 leaves at 2530.
        ("B", "A"): (1, 1, 0),
        # c1 reaches the hub 5 s after b1 was due to leave, and 605 s before b2.
        ("C", "A"): (1, 1, 0),
    }


def test_headways_follow_the_order_of_departure(spark):
    rows = [(MONDAY, "s", trip, "R", way, at, at, False, False, delay) for trip, way, at, delay in [
        ("t1", None, 0, 0), ("t2", None, 600, 650), ("t3", None, 1_200, 0), ("t4", None, 1_800, None), ("t5", 1, 700, 0),
    ]]
    (row,) = service.headway_regularity(spark.createDataFrame(rows, VISIT)).collect()
    # t3 leaves at 1200, 1200 s after t1; t2 at 1250, 50 s after t3.
    assert tuple(row) == ("R", "s", 2, 600.0, 625.0, 1)
