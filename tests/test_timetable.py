"""Timetable tables over two made-up archives, hand-computed."""

from __future__ import annotations

import datetime as dt

from headway.operators import timetable as tt
from headway.plans import timetable as plans
from headway.plans.store import TableStore

OLD, NEW = dt.date(2031, 1, 1), dt.date(2031, 2, 1)


def members(spark, **changes):
    """A network of one line and two stops; the newer archive moves a stop and renames the line."""

    def table(header, *rows):
        names = [*header.split(), "archive_date"]
        return spark.createDataFrame(list(rows), ", ".join(f"{n} {'date' if n == 'archive_date' else 'string'}" for n in names))

    made = {
        "agency_txt": table("agency_id agency_name agency_url agency_timezone", ("", "Ferries", None, "", OLD), ("", "Boats", "u", "UTC", NEW)),
        "routes_txt": table(
            "route_id agency_id route_short_name route_long_name route_type route_color route_text_color",
            ("F1", "", "1", "Bay", "4", None, None, OLD), ("F1", "", "1", "Harbour", "4", "", "", NEW), ("F0", "", "0", "Gone", "4", None, None, OLD),
        ),
        "stops_txt": table(
            "stop_id stop_code stop_name stop_desc stop_lat stop_lon location_type parent_station platform_code",
            ("1", "", "Pier", "", "-27.5", "153.0", "", "", None, OLD), ("1", "", "Pier", "", "-27.25", "153.0", "", "", "", NEW),
            ("2", "", "Quay", "", "-27.0", "153.5", "", "", None, OLD), ("3", "", "Nowhere", "", "", "", "", "", "", NEW),
        ),
        "trips_txt": table(
            "trip_id route_id service_id trip_headsign trip_short_name direction_id block_id shape_id",
            ("T", "F1", "S", "", "", "1", "", None, OLD), ("T", "F1", "S", "Quay", "", "1", "", "", NEW),
        ),
        "stop_times_txt": table(
            "trip_id arrival_time departure_time stop_id stop_sequence pickup_type drop_off_type shape_dist_traveled",
            ("T", "7:00:00", "7:00:00", "1", "1", "", "", "", OLD), ("T", "24:10:05", "24:11:00", "1", "1", "", "", "", NEW),
        ),
        "calendar_txt": table(
            "service_id monday tuesday wednesday thursday friday saturday sunday start_date end_date",
            *[("S", "1", " 1", "0", "", "1", "1", "0", "20310101", "20311231", d) for d in (OLD, NEW)],
        ),
        "calendar_dates_txt": table("service_id date exception_type", ("S", "20310505", "2", NEW)),
    }
    return made | {name: change(made[name]) for name, change in changes.items()}


def dangling(times):
    return times.union(times.sparkSession.createDataFrame([("T", "8:0:0", "8:0:0", "3", "2", "", "", "", NEW)], times.schema))


def test_newest_row_of_each_key_stays(spark):
    tables = plans.applied_archives(spark, members(spark))
    assert {n: t.count() for n, t in tables.items()} == {
        "agencies": 1, "routes": 2, "stops": 2, "trips": 1, "stop_times": 1, "calendar": 1, "calendar_dates": 1
    }
    assert sorted(r["lat"] if "lat" in r else r["stop_lat"] for r in tables["stops"].collect()) == [-27.25, -27.0]
    assert 86_400 + 605 in tables["stop_times"].first().asDict().values()


def test_dangling_stop_is_reported_and_rejects_the_archive(spark, tmp_path):
    broken = members(spark, stop_times_txt=dangling)
    tables = plans.applied_archives(spark, broken)
    assert tables["stop_times"].count() == 2
    found = [(r["rule"], r["table_name"], r["value"]) for r in tt.integrity_violations(tables).collect()]
    assert found == [("missing_parent", "stop_times", "3")]
    store = TableStore(spark, str(tmp_path / "strict"))
    for _ in range(2):  # loading again changes nothing
        counts = {r["table_name"]: r["row_count"] for r in plans.load_timetable(store, broken).collect()}
        assert counts["stop_times"] == 1 and counts["calendar_dates"] == 0
