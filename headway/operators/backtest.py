"""How good delay predictions would have been, had they been made every midnight.

An observation changes while its trip is under way, so what a midnight knew of it differs
from what is known now.  Each observation's *versions* carry the midnights at which they
were the newest, and enter and leave the statistics there.  The statistics of all midnights
are running sums over those changes: one pass over the feed, whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.timefn import utc_date, utc_hour, utc_weekday
from headway.operators.predict import HISTORY_DAYS, choose_prediction
from headway.operators.realtime import OBSERVATION_KEY, UPDATE_POSITION, extract_delay_observations
from headway.operators.stats import BUCKET


def observation_versions(feed: DataFrame) -> DataFrame:
    """Every observation as the midnights between two changes knew it.

    ``known_from`` and ``known_until`` are the first and last such date; the last version
    has no ``known_until``.  Delay and time are those written last before ``known_from``,
    the route the one written first.
    """
    position = F.struct(*UPDATE_POSITION)
    daily = (
        extract_delay_observations(feed, "fetched_at", dedupe=False)
        .groupBy(*OBSERVATION_KEY, utc_date(F.col("fetched_at")).alias("fetched"))
        .agg(
            F.min(F.struct(position.alias("at"), "route_id")).alias("first"),
            F.max(F.struct(position.alias("at"), "observed_at", "delay_seconds")).alias("last"),
        )
    )
    days = Window.partitionBy(*OBSERVATION_KEY).orderBy("fetched")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = daily.select(
        *OBSERVATION_KEY,
        F.min("first").over(so_far).alias("first"),
        F.max("last").over(so_far).alias("last"),
        F.date_add("fetched", 1).alias("known_from"),
        F.lead("fetched").over(days).alias("known_until"),
    )
    observed = F.col("last.observed_at")
    return versions.select(
        "first.route_id", *OBSERVATION_KEY, observed.alias("observed_at"), utc_hour(observed).alias("hour_of_day"),
        utc_weekday(observed).alias("day_of_week"), "last.delay_seconds", "known_from", "known_until",
    )


def _events(versions: DataFrame) -> DataFrame:
    """The days after which versions enter and leave their bucket's history, and those of the targets.

    ``n`` and ``delay`` are what the history gains or loses; ``actual`` is the delay of a target.
    """
    day, fetched, newest = utc_date(F.col("observed_at")), F.date_sub("known_from", 1), F.col("known_until").isNull()
    # A midnight looks back to observations of the same time of day so many days before.
    last = F.least("known_until", utc_date(F.col("observed_at") + F.make_dt_interval(F.lit(HISTORY_DAYS))))
    used = F.coalesce(fetched < last, F.lit(False))
    # Most are fetched on their own day: one event then serves the history and the target.
    both = used & newest & (fetched == day)

    def event(when: Column, at: Column, sign: int, target: Column) -> Column:
        delay = F.col("delay_seconds")
        return F.when(when, F.struct(at.alias("day"), F.lit(sign).alias("n"), (delay * sign).alias("delay"), F.when(target, delay).alias("actual")))

    events = F.array(event(used, fetched, 1, both), event(used, last, -1, F.lit(False)), event(newest & ~both, day, 0, F.lit(True)))
    return versions.select(*BUCKET, F.inline(events)).where("day IS NOT NULL")


def _known(events: DataFrame, keys: list[str], n: str, mean: str) -> DataFrame:
    """Add the count and mean delay of each key's history at the midnight before the event."""
    before = f"(PARTITION BY {', '.join(keys)} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    total = events.withColumns({n: F.expr(f"sum(n) OVER {before}"), "total": F.expr(f"sum(delay) OVER {before}")})
    return total.withColumn(mean, F.when(F.col(n) > 0, F.col("total") / F.col(n))).drop("total")


def backtest_predictions(versions: DataFrame) -> DataFrame:
    """Errors of predicting each observation from the midnight before it, per day and method.

    ``versions`` are ``observation_versions``.  Targets are the last ones; bucket, route and
    thresholds are those of live predictions, with 0 where there is no history.

    A bucket's versions are brought together once, and its targets find its history there.
    Routes have too many versions for that: theirs are added up by day first.
    """
    targets = _known(_events(versions), BUCKET, "b_n", "b_mean").where("actual IS NOT NULL")
    daily = _events(versions).groupBy("route_id", "day").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    routes = _known(daily, ["route_id"], "r_n", "r_mean").select("route_id", "day", "r_n", "r_mean")
    # One row for each route and day is little to keep in memory; the many targets then need no sorting.
    joined = targets.select("route_id", "day", "actual", "b_n", "b_mean").join(routes.hint("shuffle_hash"), ["route_id", "day"], "left")
    predicted = choose_prediction(joined)
    error = F.col("predicted_delay_seconds") - F.col("actual")
    return predicted.groupBy("day", "method").agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(F.pow(error, 2))).alias("rmse")
    )
