"""Streaming ingestion over landed feed files.

Each stream reads a folder (or file pattern) of landed Parquet snapshots with
the file source, and applies the batch ingestion of ``headway.plans`` to
every micro-batch with ``foreachBatch``.  Progress lives in the checkpoint
folder, so a restarted stream resumes where it stopped.  A micro-batch that
is replayed after a failure changes nothing: ingestion skips feed positions
already stored and merges by feed position.  No watermark is used, because
late rows (stale updates, older updates landing later) must be kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.plans import features as feature_tables
from headway.plans import realtime as realtime_tables
from headway.plans.store import TableStore


def _start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    apply: Callable[[DataFrame], None],
    files_per_batch: int | None,
    available_now: bool,
    processing_time: str,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _epoch: apply(df))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_trip_updates(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Append header and stop-update logs and add delay observations per micro-batch."""
    return _start(
        spark, source, schema, checkpoint,
        lambda df: realtime_tables.ingest_trip_feed(store, df),
        files_per_batch, available_now, processing_time,
    )


def stream_vehicle_positions(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Append new positions to the positions log per micro-batch."""
    return _start(
        spark, source, schema, checkpoint,
        lambda df: realtime_tables.ingest_vehicle_feed(store, df),
        files_per_batch, available_now, processing_time,
    )


def stream_weather(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "30 minutes",
) -> StreamingQuery:
    """Insert readings not seen before per micro-batch; payload files may land in any order."""
    return _start(
        spark, source, schema, checkpoint,
        lambda df: feature_tables.ingest_weather(store, df),
        files_per_batch, available_now, processing_time,
    )
