"""Delay statistics over trailing windows of delay observations.

Percentiles are exact and interpolated (value at rank p*(n-1) of the sorted
delays).  Spark's ``percentile`` keeps a value-to-count map per group and
merges partial maps after the shuffle; delays are whole seconds, so a hot
route or stop holds one entry per distinct delay, not one per row.

Every statistic takes delay observations or their stored counts
(``delay_counts`` read through ``counted_observations``): counts add up over any
window, so a refresh does not read observations that it has counted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import round_even
from headway.functions.timefn import instant, minus_days, utc_date, utc_hour, utc_weekday

BUCKET = ["route_id", "stop_id", "hour_of_day", "day_of_week"]


def trailing(observations: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with ``observed_at >= as_of - days``; the window has no upper bound."""
    return observations.filter(F.col("observed_at") >= minus_days(instant(as_of), days))


def delay_counts(observations: DataFrame) -> DataFrame:
    """``n`` observations for each service date, hour of observation, route, stop and delay."""
    hour = F.floor(F.unix_seconds("observed_at") / 3600).cast("bigint").alias("observed_hour")
    return observations.groupBy("service_date", hour, "route_id", "stop_id", "delay_seconds").agg(F.count("*").alias("n"))


def counted_observations(counts: DataFrame) -> DataFrame:
    """Counts in the form of observations, ``n`` at once, each at the start of its hour.

    Windows over them are exact if they begin on a whole hour.
    """
    at = F.timestamp_seconds(F.col("observed_hour") * 3600)
    return counts.select(
        "route_id", "stop_id", "service_date", at.alias("observed_at"),
        utc_hour(at).alias("hour_of_day"), utc_weekday(at).alias("day_of_week"), "delay_seconds", "n",
    )


def _measures(table: DataFrame, *ranks: float) -> list[F.Column]:
    """Count, mean and exact percentiles of the delays of observations or of counted ones."""
    ranked = F.array(*map(F.lit, ranks))
    if "n" not in table.columns:
        count, mean, at = F.count("*"), F.avg("delay_seconds"), F.percentile("delay_seconds", ranked)
    else:
        count, at = F.sum("n"), F.percentile("delay_seconds", ranked, F.col("n"))
        mean = F.sum(F.col("delay_seconds") * F.col("n")) / F.sum(F.when(F.col("delay_seconds").isNotNull(), F.col("n")))
    return [count.alias("sample_count"), mean.alias("avg_delay_seconds"), *([at.alias("_p")] if ranks else [])]


def route_delay_stats(observations: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per route: count, mean, p50 and p90 over the trailing window, with its dates."""
    start = minus_days(instant(as_of), days)
    stats = (
        trailing(observations, as_of, days)
        .groupBy("route_id")
        .agg(*_measures(observations, 0.5, 0.9))
    )
    return stats.select(
        "route_id",
        utc_date(start).alias("window_start"),
        utc_date(instant(as_of)).alias("window_end"),
        F.col("sample_count").cast("int").alias("sample_count"),
        "avg_delay_seconds",
        F.col("_p")[0].alias("p50_delay_seconds"),
        F.col("_p")[1].alias("p90_delay_seconds"),
        instant(as_of).alias("refreshed_at"),
    )


def bucket_delay_stats(observations: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per route, stop, hour and weekday: count, mean, p50 and p90."""
    stats = (
        trailing(observations, as_of, days)
        .groupBy(*BUCKET)
        .agg(*_measures(observations, 0.5, 0.9))
    )
    return stats.select(
        *BUCKET,
        "sample_count",
        "avg_delay_seconds",
        F.col("_p")[0].alias("p50_delay_seconds"),
        F.col("_p")[1].alias("p90_delay_seconds"),
    )


def bucket_delay_interval(
    observations: DataFrame, as_of, days: int = 14, min_n: int = 5, with_mean: bool = False
) -> DataFrame:
    """Bucket p10, p50 and p90, and the 80 % interval for buckets of at least ``min_n`` rows."""
    stats = trailing(observations, as_of, days).groupBy(*BUCKET).agg(*_measures(observations, 0.1, 0.5, 0.9))
    enough = F.col("sample_count") >= min_n
    return stats.select(
        *BUCKET,
        "sample_count",
        *(["avg_delay_seconds"] if with_mean else []),
        F.col("_p")[0].alias("p10_delay_seconds"),
        F.col("_p")[1].alias("p50_delay_seconds"),
        F.col("_p")[2].alias("p90_delay_seconds"),
        F.when(enough, round_even(F.col("_p")[0])).alias("lower_seconds"),
        F.when(enough, round_even(F.col("_p")[2])).alias("upper_seconds"),
        F.when(enough, F.lit(0.8)).alias("level"),
    )


def route_fallback_stats(observations: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per route: count and mean over the 14-day prediction window."""
    return (
        trailing(observations, as_of, days)
        .groupBy("route_id")
        .agg(*_measures(observations))
    )
