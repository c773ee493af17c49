"""Payload parsing: weather readings and public holidays.  All payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from headway.sources.holidays import holiday_scan, latest_holidays
from headway.sources.weather import first_readings, weather_scan

NOON = dt.datetime(2031, 7, 2, 12)


GOOD = '{"observations": {"data": [{"aifstime_utc": "20310702113000"}]}}'


@pytest.mark.parametrize("payload", [GOOD.replace('"', "'"), GOOD + " x", GOOD + "] x", GOOD + "} x", GOOD + ", " + GOOD])
def test_texts_that_are_not_one_json_document(spark, payload):
    frame = spark.createDataFrame([("30001", NOON, payload), ("30002", NOON, f" {GOOD}\n")], "station_id string, fetched_at timestamp, payload string")
    assert [r["station_id"] for r in weather_scan(frame).collect()] == ["30002"]


def test_elements_of_another_type_leave_the_others_alone(spark):
    found = readings(spark, ["text", {"aifstime_utc": "20310702113000", "rel_hum": 40}, 7, None, [1]]).collect()
    assert [(r["element_idx"], r["humidity_pct"]) for r in found] == [(1, 40.0)]
    entries = [3, "text", {"date": "2031-03-03", "counties": "AU-VIC"}, {"date": "2031-03-04", "counties": []}, {"date": "2031-03-05", "counties": [None, "AU-QLD"]}]
    assert [(r["entry_idx"], r["subdivision"]) for r in holidays(spark, entries).collect()] == [(3, "AU"), (4, "AU-QLD")]


def readings(spark, *batches):
    """One payload for each batch of readings, fetched hour by hour at station 30001."""
    rows = [("30001", NOON + dt.timedelta(hours=i), json.dumps({"observations": {"data": b}})) for i, b in enumerate(batches)]
    return weather_scan(spark.createDataFrame(rows, "station_id string, fetched_at timestamp, payload string"))


@pytest.mark.parametrize(
    ("field", "column", "given", "want"),
    [
        ("air_temp", "air_temp_c", -4, -4.0),
        ("air_temp", "air_temp_c", None, None),
        ("rain_trace", "rainfall_mm", "17.25", 17.25),
        ("rain_trace", "rainfall_mm", "-", None),
        ("rain_trace", "rainfall_mm", "", None),
        ("rel_hum", "humidity_pct", 100, 100.0),
        ("wind_spd_kmh", "wind_speed_kmh", "63", 63.0),
        ("wind_spd_kmh", "wind_speed_kmh", 0, 0.0),
    ],
)
def test_each_weather_field(spark, field, column, given, want):
    row = readings(spark, [{"aifstime_utc": "20310702113000", field: given}]).first()
    assert (row[column], row["observed_at"]) == (want, dt.datetime(2031, 7, 2, 11, 30))


def test_readings_without_a_time_are_left_out(spark):
    times = ["", "2031", None, "20319902000000", "20310702100000"]
    assert readings(spark, [{"aifstime_utc": t, "air_temp": 1} for t in times]).count() == 1


@pytest.mark.parametrize("payload", ["", "null", "[]", '{"observations": 3}', '{"observations": {"data": [{"air_temp": 3'])
def test_payloads_without_readings(spark, payload):
    frame = spark.createDataFrame([("30001", NOON, payload)], "station_id string, fetched_at timestamp, payload string")
    assert weather_scan(frame).count() == 0


def test_revised_reading_is_ignored(spark):
    at = "20310701233000"
    kept = first_readings(readings(spark, [{"aifstime_utc": at, "rel_hum": 41}], [{"aifstime_utc": at, "rel_hum": 55}]))
    assert [r["humidity_pct"] for r in kept.collect()] == [41.0]


def holidays(spark, *payloads):
    rows = [(NOON + dt.timedelta(days=i), json.dumps(p)) for i, p in enumerate(payloads)]
    return holiday_scan(spark.createDataFrame(rows, "fetched_at timestamp, payload string"))


def test_holidays_of_the_region_and_the_nation(spark):
    found = holidays(
        spark,
        [
            {"date": "2031-08-13", "localName": "Show Day", "counties": ["AU-TAS", "AU-QLD"]},
            {"date": "2031-08-14", "localName": "Cup Day", "counties": ["AU-TAS"]},
            {"date": "2031-09-01", "localName": None, "name": "Wattle Day"},
            {"date": "", "localName": "Never", "counties": None},
        ],
    )
    assert {(r["date"].day, r["name"], r["subdivision"]) for r in found.collect()} == {(13, "Show Day", "AU-QLD"), (1, "Wattle Day", "AU")}


def test_last_entry_of_a_date_stays(spark):
    entry = lambda name: {"date": "2031-11-05", "localName": name}
    assert latest_holidays(holidays(spark, [entry("one"), entry("two")])).first()["name"] == "two"
    assert latest_holidays(holidays(spark, [entry("one"), entry("two")], [entry("three")])).first()["name"] == "three"
