"""Network queries on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from headway.operators import network

FEED = (
    "poll_seq long, fetched_at timestamp, entity_idx long, id string, trip_update struct<"
    "trip:struct<trip_id:string,route_id:string,start_date:string,schedule_relationship:int>,vehicle:struct<id:string>,timestamp:long,"
    "stop_time_update:array<struct<stop_id:string,stop_sequence:int,schedule_relationship:int,"
    "arrival:struct<delay:int,time:long>,departure:struct<delay:int,time:long>>>>"
)
LIVE = "request_id long, route_id string, stop_id string, window_len int, max_rows int"


def feed_row(poll, seconds, route, *stops):
    """A made-up trip update recorded at ``seconds``, each stop late by its place in the list."""
    updates = [(stop, i, None, (i, None), None) for i, stop in enumerate(stops)]
    return (poll, dt.datetime(2031, 1, 1), 0, "e", (("T", route, "20310101", None), None, seconds, updates))


def test_live_delays_within_the_window(spark):
    feed = spark.createDataFrame(
        [feed_row(3, 100_000, "R", "a", "b"), feed_row(3, 100_000, "R", "a", "b"), feed_row(2, 99_950, "Q", "a"), feed_row(1, 99_300, "Q", "a")], FEED
    )
    reqs = spark.createDataFrame(
        [(1, None, None, 90, 10), (2, "Q", None, 600, 10), (3, None, "a", 10, 10), (4, None, None, 90, 1), (5, "R", "b", 90, 5), (6, "Z", None, 90, 5)], LIVE
    )
    rows = network.live_delays(reqs, feed).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r["rank"], r.route_id, r.stop_id, r.delay_seconds, r.n_returned) for r in rows] == [
        (1, 1, "R", "a", 0, 3), (1, 2, "R", "b", 1, 3), (1, 3, "Q", "a", 0, 3),
        (2, 1, "Q", "a", 0, 1), (3, 1, "R", "a", 0, 1), (4, 1, "R", "a", 0, 1), (5, 1, "R", "b", 1, 1),
    ]
    assert network.live_delays(reqs, feed.limit(0)).count() == 0


def test_requests_beyond_the_limits_raise_an_error(spark):
    live = spark.createDataFrame([(1, None, None, 601, 10)], LIVE)
    with pytest.raises(Exception, match="window_len of live_delays requests must not exceed 600"):
        network.live_delays(live, spark.createDataFrame([feed_row(1, 5, "R", "a")], FEED)).collect()
    near = spark.createDataFrame([(1, 0.0, 0.0, 20_000, 5)], "request_id long, lat double, lon double, radius_m int, max_rows int")
    with pytest.raises(Exception, match="radius_m"):
        network.nearby_stops(near, stops(spark)).collect()


def test_vehicles_in_boxes_of_any_size(spark):
    latest = spark.createDataFrame(
        [(1, 0, "v", None, "R", None, 10.0, 20.0, None, None, None, None, None), (1, 1, "w", None, None, None, None, None, None, None, None, None, None)],
        "poll_seq long, entity_idx long, vehicle_id string, trip_id string, route_id string, recorded_at timestamp, lat double, lon double, "
        "bearing double, speed double, status smallint, stop_sequence int, current_stop_id string",
    )
    reqs = spark.createDataFrame(
        [(1, None, "0,0,1e12,20", 5), (2, None, "", 5), (3, "R", None, 5), (4, None, "0,0,1,1", 5), (5, None, "19.99,9.99,20.01,10.01", 5), (6, None, "x", 5)],
        "request_id long, route_id string, bbox string, max_rows int",
    )
    found = sorted((r.request_id, r.vehicle_id) for r in network.vehicles_in_bbox(reqs, latest).collect())
    assert found == [(1, "v"), (2, "v"), (2, "w"), (3, "v"), (5, "v")]


def test_boxes_hold_the_first_vehicles_of_a_crowd(spark):
    # Made-up positions: most in one street, the others anywhere, every third one on route R.
    rng = random.Random(5)
    places = [(rng.gauss(10, 0.01), rng.gauss(20, 0.01)) if k % 4 else (rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(400)]
    latest = spark.createDataFrame(
        [(1, k, f"v{k:03}", None, None if k % 3 else "R", None, lat, lon, None, None, None, None, None) for k, (lat, lon) in enumerate(places)],
        "poll_seq long, entity_idx long, vehicle_id string, trip_id string, route_id string, recorded_at timestamp, lat double, lon double, "
        "bearing double, speed double, status smallint, stop_sequence int, current_stop_id string",
    )
    boxes = [(-180, -90, 180, 90), (-1e9, -1e9, 1e9, 1e9), (19.99, 9.99, 20.02, 10.01), (15, 5, 25, 15), (20, -90, 20.001, 90), (places[0][1], places[0][0]) * 2]
    asked = [(3 * n + m, route, box, rows) for n, box in enumerate(boxes) for m, (route, rows) in enumerate([(None, 7), (None, 200), ("R", 20)])]
    reqs = spark.createDataFrame(
        [(n, route, ",".join(map(str, box)), rows) for n, route, box, rows in asked], "request_id long, route_id string, bbox string, max_rows int"
    )
    expected = [
        (n, f"v{k:03}")
        for n, route, (west, south, east, north), rows in asked
        for k in [k for k, (lat, lon) in enumerate(places) if west <= lon <= east and south <= lat <= north and not (route and k % 3)][:rows]
    ]
    assert sorted((r.request_id, r.vehicle_id) for r in network.vehicles_in_bbox(reqs, latest).collect()) == expected


def test_pages_of_searches(spark):
    reqs = spark.createDataFrame(
        [(1, None, 2, 0), (2, "", 2, 2), (3, "r", 5, 1), (4, "", 500, 2**31 - 1)], "request_id long, q string, max_rows int, skip_rows int"
    )
    rows = network.page_stops(reqs, stops(spark)).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r["rank"], r.name) for r in rows] == [(1, 1, "East"), (1, 2, "Far"), (2, 1, "North"), (3, 1, "North")]


STOPS = (
    "stop_id string, code string, name string, description string, lat double, lon double, "
    "location_type smallint, parent_station string, platform_code string"
)


def stops(spark):
    # Made-up stops on the equator: 0.01 degrees east and north of the origin, and one far away.
    return spark.createDataFrame(
        [
            ("E", "100", "East", None, 0.0, 0.01, None, None, None),
            ("N", None, "North", None, 0.01, 0.0, None, None, None),
            ("FAR", "9", "Far", None, 0.2, 0.2, None, None, None),
        ],
        STOPS,
    )


def test_nearby_distances_and_order(spark):
    reqs = spark.createDataFrame(
        [(1, 0.0, 0.0, 1200, 25), (2, 0.0, 0.0, 1110, 25), (3, 0.0, 0.0, 5000, 1)],
        "request_id long, lat double, lon double, radius_m int, max_rows int",
    )
    rows = network.nearby_stops(reqs, stops(spark)).orderBy("request_id", "rank").collect()
    got = [(r["request_id"], r["rank"], r["stop_id"], round(r["distance_m"], 3)) for r in rows]
    assert got == [(1, 1, "N", 1105.743), (1, 2, "E", 1113.195), (2, 1, "N", 1105.743), (3, 1, "N", 1105.743)]


def test_bbox_parsing(spark):
    df = spark.createDataFrame([("1,2,3,4",), ("150.625;-33.942;1;2",), ("1,2,3",), ("a,b,c,d",), ("",)], "b string")
    got = [r[0] for r in df.select(network.parse_bbox(F.col("b"))).collect()]
    assert got[0] is not None and tuple(got[0]) == (1.0, 2.0, 3.0, 4.0)
    assert got[1:] == [None, None, None, None]


def test_search_with_wildcards_and_codes(spark):
    reqs = spark.createDataFrame(
        [(1, "ea"), (2, "N_RTH"), (3, ""), (4, "10"), (5, "%"), (6, "zz")], "request_id long, q string"
    )
    rows = network.search_stops(reqs, stops(spark)).collect()
    got = sorted((r["request_id"], r["stop_id"]) for r in rows)
    assert got == [
        (1, "E"), (2, "N"), (3, "E"), (3, "FAR"), (3, "N"), (4, "E"),
        (5, "E"), (5, "FAR"), (5, "N"),
    ]


def test_matches_of_one_search_are_spread_over_tasks(spark):
    """A text that every made-up stop matches does not leave its answer to one task."""
    many = spark.range(300).select(F.col("id").cast("string").alias("stop_id"), F.lit("Quay").alias("name"), F.lit(None).cast("string").alias("code"))
    found = network.search_stops(spark.createDataFrame([(1, ""), (2, None)], "request_id long, q string"), many)
    rows = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 600 and len(rows) > 4


def test_trip_without_stop_times_has_empty_list(spark):
    trips = spark.createDataFrame(
        [("T1", "R", "S", None, None, None), ("T2", "R", "S", "H", None, 1)],
        "trip_id string, route_id string, service_id string, headsign string, short_name string, direction_id smallint",
    )
    times = spark.createDataFrame(
        [("T2", 2, "N", 200, 210), ("T2", 1, "GONE", 100, 110)],
        "trip_id string, stop_sequence int, stop_id string, arrival_time long, departure_time long",
    )
    reqs = spark.createDataFrame([(1, "T1"), (2, "T2"), (3, "T9")], "request_id long, trip_id string")
    rows = {r["request_id"]: r for r in network.trip_detail(reqs, trips, times, stops(spark)).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["stop_times"] == []
    seq = [(e["stop_sequence"], e["stop_name"]) for e in rows[2]["stop_times"]]
    assert seq == [(1, None), (2, "North")]
