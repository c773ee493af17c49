"""Delay predictions for tables of requests.

A request names a route, a stop and a wall-clock time.  Its bucket is the
route, the stop, and the hour and weekday of that wall clock, unconverted.
With at least ``min_n`` rows in the bucket the prediction is the bucket mean;
otherwise the route's mean over the same window at half confidence; otherwise
no data.  All requests are answered by one join against aggregates computed
once per request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import confidence, round_even
from headway.functions.timefn import wall_hour, wall_weekday
from headway.operators.stats import BUCKET, bucket_delay_interval, route_fallback_stats, trailing

MIN_BUCKET_ROWS = 5
HISTORY_DAYS = 14


def with_bucket(requests: DataFrame, time_col: str) -> DataFrame:
    """Add the hour and weekday (Monday 0) of a wall-clock column."""
    t = F.col(time_col)
    return requests.withColumns({"hour_of_day": wall_hour(t), "day_of_week": wall_weekday(t)})


def requested_bucket_stats(
    observations: DataFrame, requests: DataFrame, as_of, days: int = HISTORY_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Bucket and route aggregates, restricted to the buckets and routes requested.

    The semi-joins run before the aggregation, so percentiles are computed
    only for buckets that someone asked about.
    """
    window = trailing(observations, as_of, days)
    wanted = requests.select(*BUCKET).distinct()
    buckets = bucket_delay_interval(
        window.join(wanted, BUCKET, "left_semi"), as_of, days, with_mean=True
    )
    routes = route_fallback_stats(
        window.join(requests.select("route_id").distinct(), "route_id", "left_semi"), as_of, days
    )
    return buckets, routes


def choose_prediction(
    joined: DataFrame, estimate: str | None = None, min_n: int = MIN_BUCKET_ROWS
) -> DataFrame:
    """Pick the method per request row that has bucket (``b_*``) and route (``r_*``) columns.

    With ``estimate`` (a model's estimate column, NULL without a model) the
    ``ml_model`` method applies to buckets of at least ``min_n`` rows.
    """
    n = F.coalesce(F.col("b_n"), F.lit(0))
    m = F.coalesce(F.col("r_n"), F.lit(0))
    has_bucket = n >= min_n
    has_route = m > 0
    has_model = F.col(estimate).isNotNull() if estimate else F.lit(False)
    method = (
        F.when(has_bucket & has_model, F.lit("ml_model"))
        .when(has_bucket, F.lit("bucket_mean"))
        .when(has_route, F.lit("route_fallback"))
        .otherwise(F.lit("no_data"))
    )
    predicted = (
        F.when(method == "ml_model", round_even(F.col(estimate)) if estimate else F.lit(None))
        .when(method == "bucket_mean", round_even(F.col("b_mean")))
        .when(method == "route_fallback", round_even(F.col("r_mean")))
        .otherwise(F.lit(0))
    )
    sample = F.when(has_bucket, n).when(has_route, m).otherwise(F.lit(0))
    conf = (
        F.when(has_bucket, confidence(n))
        .when(has_route, confidence(m) / 2.0)
        .otherwise(F.lit(0.0))
    )
    return joined.withColumns(
        {
            "method": method,
            "predicted_delay_seconds": predicted.cast("int"),
            "sample_size": sample.cast("int"),
            "confidence": conf,
        }
    )


def attach_stats(requests: DataFrame, buckets: DataFrame, routes: DataFrame) -> DataFrame:
    b = buckets.select(
        *BUCKET,
        F.col("sample_count").alias("b_n"),
        F.col("avg_delay_seconds").alias("b_mean"),
        F.col("p50_delay_seconds").alias("b_p50"),
        F.col("p90_delay_seconds").alias("b_p90"),
        F.col("lower_seconds").alias("b_lower"),
        F.col("upper_seconds").alias("b_upper"),
        F.col("level").alias("b_level"),
    )
    r = routes.select(
        "route_id",
        F.col("sample_count").alias("r_n"),
        F.col("avg_delay_seconds").alias("r_mean"),
    )
    return requests.join(b, BUCKET, "left").join(r, "route_id", "left")


def predict_delay(
    requests: DataFrame, observations: DataFrame, as_of, ids: tuple[str, ...] = ("request_id",)
) -> DataFrame:
    """Answer prediction requests (``ids``, ``route_id``, ``stop_id``, ``target_time``)."""
    reqs = with_bucket(requests, "target_time")
    buckets, routes = requested_bucket_stats(observations, reqs, as_of)
    chosen = choose_prediction(attach_stats(reqs, buckets, routes))
    is_bucket = F.col("method") == "bucket_mean"
    return chosen.select(
        *ids,
        "route_id",
        "stop_id",
        "target_time",
        "predicted_delay_seconds",
        "sample_size",
        "confidence",
        "method",
        F.when(is_bucket, round_even(F.col("b_p50"))).alias("p50_delay_seconds"),
        F.when(is_bucket, round_even(F.col("b_p90"))).alias("p90_delay_seconds"),
    )


def prediction_requests(requests: DataFrame) -> DataFrame:
    """``predictions`` requests that carry a route, stop and time."""
    return requests.filter(
        (F.col("endpoint") == "predictions")
        & F.col("route_id").isNotNull()
        & F.col("stop_id").isNotNull()
        & F.col("at_time").isNotNull()
    ).select("request_id", "route_id", "stop_id", F.col("at_time").alias("target_time"))


def predict_requests(requests: DataFrame) -> DataFrame:
    """``predict`` requests with route and stop; the time is ``at_time`` or the UTC wall clock."""
    from headway.functions.timefn import utc_wall_clock

    return requests.filter(
        (F.col("endpoint") == "predict") & F.col("route_id").isNotNull() & F.col("stop_id").isNotNull()
    ).select(
        "request_id",
        "route_id",
        "stop_id",
        F.coalesce(F.col("at_time"), utc_wall_clock(F.col("received_at"))).alias("datetime"),
    )


def with_weather_condition(requests: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Attach each request bucket's latest weather condition ('unknown' when none)."""
    return requests.join(
        rainfall.select(*BUCKET, "weather_condition"), BUCKET, "left"
    ).withColumn("weather_condition", F.coalesce(F.col("weather_condition"), F.lit("unknown")))


def predict_with_interval(
    requests: DataFrame, observations: DataFrame, scored: DataFrame | None, as_of
) -> DataFrame:
    """Predictions with the bucket's 80 % interval.

    ``requests``: (request_id, route_id, stop_id, datetime) with bucket
    columns.  ``scored``: (request_id, estimate) from the model, or None
    without a model.  With a model and a full bucket the model's estimate is
    used; otherwise as ``predict_delay``.  Interval and confidence come from
    the bucket, so an estimate may fall outside its interval.
    """
    buckets, routes = requested_bucket_stats(observations, requests, as_of)
    joined = attach_stats(requests, buckets, routes)
    if scored is not None:
        joined = joined.join(scored.select("request_id", "estimate"), "request_id", "left")
        chosen = choose_prediction(joined, estimate="estimate")
    else:
        chosen = choose_prediction(joined)
    with_interval = F.col("method").isin("ml_model", "bucket_mean")
    return chosen.select(
        "request_id",
        "route_id",
        "stop_id",
        "datetime",
        "predicted_delay_seconds",
        "method",
        "sample_size",
        "confidence",
        F.when(with_interval, F.col("b_lower")).alias("lower_seconds"),
        F.when(with_interval, F.col("b_upper")).alias("upper_seconds"),
        F.when(with_interval, F.col("b_level")).alias("level"),
    )
