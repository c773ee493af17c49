"""Delay statistics: worked by hand, and from stored counts after late and revised rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from headway.operators import realtime, stats
from headway.plans import statistics
from headway.plans.store import TableStore
from headway.session import read_table
from tests.compare import rows_of

AS_OF = "2026-03-16 00:00:00"


def snapshot(df):
    return sorted(rows_of(df.toArrow(), sorted(df.columns)), key=str)


def made_up(spark):
    """Six observations of route A at stop s on Mondays at 8 and one of route B just outside the window."""
    rows = [("A", f"t{k}", "s", datetime(2026, 3, 9, 8, k), date(2026, 3, 9), 8, 0, d) for k, d in enumerate([0, 10, 20, 30, 40, 100])]
    rows.append(("B", "t9", "s", datetime(2026, 3, 1, 23, 59, 59), date(2026, 3, 1), 23, 6, 50))
    rows.append(("B", "t8", "s", datetime(2026, 3, 2), date(2026, 3, 2), 0, 0, -7))
    return spark.createDataFrame(
        rows,
        "route_id string, trip_id string, stop_id string, observed_at timestamp, service_date date, hour_of_day int, day_of_week int, delay_seconds int",
    )


def test_statistics_by_hand(spark):
    table = made_up(spark)
    for source in (table, stats.counted_observations(stats.delay_counts(table))):
        routes = {r.route_id: r for r in stats.route_delay_stats(source, AS_OF, 14).collect()}
        # Ranks 2.5 and 4.5 of the sorted delays 0, 10, 20, 30, 40, 100.
        a, b = routes["A"], routes["B"]
        assert (a.sample_count, a.p50_delay_seconds, a.p90_delay_seconds) == (6, 25.0, 70.0)
        assert abs(a.avg_delay_seconds - 200 / 6) < 1e-9
        # The window begins at its first instant; the row a second earlier is out.
        assert (b.sample_count, b.avg_delay_seconds) == (1, -7.0)
        assert str(a.window_start) == "2026-03-02" and str(a.window_end) == "2026-03-16"
        buckets = {r.route_id: r for r in stats.bucket_delay_interval(source, AS_OF).collect()}
        full = buckets["A"]
        assert (full.stop_id, full.hour_of_day, full.day_of_week, full.sample_count) == ("s", 8, 0, 6)
        assert (full.p10_delay_seconds, full.lower_seconds, full.upper_seconds, full.level) == (5.0, 5, 70, 0.8)
        assert buckets["B"].lower_seconds is None and buckets["B"].level is None
        assert {r.route_id: r.sample_count for r in stats.route_fallback_stats(source, AS_OF).collect()} == {"A": 6, "B": 1}


def test_counts_after_each_batch_equal_a_full_recount(spark, tmp_path, sf0001):
    feed = read_table(spark, sf0001, "trip_feed")
    store = TableStore(spark, str(tmp_path))
    parts = [feed.filter(F.col("poll_seq") % 3 == k) for k in (2, 0, 1, 0)]
    for part in parts:
        statistics.add_observations(store, part)
    observations, counts = realtime.delay_observations(feed), statistics.stored_counts(store)
    for statistic in (stats.route_delay_stats, stats.bucket_delay_stats, stats.bucket_delay_interval, stats.route_fallback_stats):
        assert snapshot(statistic(counts, "2026-04-01 00:00:00")) == snapshot(statistic(observations, "2026-04-01 00:00:00"))
