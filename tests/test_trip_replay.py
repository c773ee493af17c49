"""A trip-feed batch that fails half way loses and repeats nothing when it is replayed."""

from __future__ import annotations

import pytest

from headway.plans import realtime
from headway.plans.store import TableStore


def content(store):
    logs = [sorted(map(str, store.read(name).collect())) for name in ("trip_updates", "stop_time_updates")]
    return [*logs, sorted(map(str, realtime.stored_observations(store).collect()))]


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/trip_feed.parquet").limit(300).cache()


def test_replay_after_each_write(spark, tmp_path, feed, monkeypatch):
    clean = TableStore(spark, str(tmp_path / "clean"))
    realtime.ingest_trip_feed(clean, feed)
    want = content(clean)
    assert all(want)
    for step in range(3):
        store, writes = TableStore(spark, str(tmp_path / f"failed{step}")), []

        def counted(write):
            def run(*args, **kwargs):
                if len(writes) == step:
                    raise RuntimeError("made to fail for the test")
                writes.append(1)
                return write(*args, **kwargs)

            return run

        with monkeypatch.context() as patch:
            patch.setattr(store, "append", counted(store.append))
            with pytest.raises(RuntimeError):
                realtime.ingest_trip_feed(store, feed)
        realtime.ingest_trip_feed(store, feed)
        assert content(store) == want
