"""Scalar rules: parsing, rounding, confidence and buckets."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from headway.functions.numeric import confidence, lenient_double, round_even
from headway.functions.text import contains_like, flag_is_one
from headway.functions.timefn import hms_seconds, utc_hour, utc_weekday
from headway.functions.weather import weather_condition
from headway.sources.holidays import iso_date
from headway.sources.weather import observation_time


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_times_past_midnight(spark):
    got = one_column(spark, ["25:30:15", "8:00:00", " 08:00:30", "bad", "1:2"], hms_seconds)
    assert got == [91815, 28800, 28830, None, None]


def test_round_half_even(spark):
    got = one_column(spark, [2.5, -2.5, 3.5, 14.000000000001, 2.4999999999999], round_even, "double")
    assert got == [2, -2, 4, 14, 2]


def test_confidence_is_zero_then_saturates(spark):
    got = one_column(spark, [0, 15, 60, 3_000], confidence, "int")
    for value, want in zip(got, [0, 1 - math.exp(-0.5), 1 - math.exp(-2), 1]):
        assert math.isclose(value, want, abs_tol=1e-9)


def test_rain_buckets(spark):
    got = one_column(spark, [0.2, 0.21, 2.0, 2.01, -1.0, None, float("nan")], weather_condition, "double")
    assert got == ["clear", "light_rain", "light_rain", "heavy_rain", "clear", "unknown", "unknown"]


def test_lenient_numbers(spark):
    got = one_column(spark, ["+0.75", "-", "", "1d", " 3 ", None, "-1.5e1"], lenient_double)
    assert got == [0.75, None, None, None, 3.0, None, -15.0]


def test_calendar_flags(spark):
    got = one_column(spark, ["1", " 1", "1\t", "0", "", None, "11"], flag_is_one)
    assert got == [True, True, True, False, False, False, False]


def test_weather_times(spark):
    # A leap day's last second, a text that goes on after the seconds, a month 13, a digit short, empty.
    texts = ["20280229235959", "20311231000001.5", "20311331000000", "2031123100000", "", None]
    got = one_column(spark, texts, observation_time)
    assert [g.isoformat() if g else None for g in got] == ["2028-02-29T23:59:59", "2031-12-31T00:00:01", None, None, None, None]


def test_iso_dates(spark):
    got = one_column(spark, ["2026-01-01", "2026", "2026-13-40", "", None], iso_date)
    assert [g.isoformat() if g else None for g in got] == ["2026-01-01", None, None, None, None]


def test_hour_and_weekday_are_utc(spark):
    df = spark.createDataFrame([(1774962000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    row = df.select(utc_hour(F.col("t")), utc_weekday(F.col("t"))).first()
    # 2026-03-31 13:00:00 UTC is a Tuesday.
    assert tuple(row) == (13, 1)


def test_like_wildcards(spark):
    df = spark.createDataFrame(
        [("Central Station", "ca%st"), ("Central", "C_NT"), ("Central", "x"), ("Café", "CAFÉ"), ("100%", "0%")],
        "name string, q string",
    )
    got = [r[0] for r in df.select(contains_like(F.col("name"), F.col("q"))).collect()]
    assert got == [False, True, False, True, True]
