"""Sharding by a minimax contiguous partition: equal texts stay together, shard sizes come out near equal.

Texts fall by their hash into a fixed number of atoms; equal texts share one.  Atoms are
ordered from the largest to the smallest, so small ones even out the last shards.  A
binary search finds the smallest shard capacity for which a greedy walk over the
atoms needs no more than the wanted shards.  The cuts keep to that capacity and, within
it, close each shard as near to an equal share as the rest allows.  The driver sees
one total per atom, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.session import read_table, shared_dir

SHARDS, ATOMS, SLOT_BLOCKS, ROW_BYTES = 40, 1 << 16, 1_024, 16


def shards_needed(ends: np.ndarray, capacity: int) -> np.ndarray:
    """Shards a greedy walk needs from each atom to the end; ``ends`` are running totals from 0."""
    reach = np.searchsorted(ends, ends[:-1] + capacity, "right") - 1
    needed = np.zeros(len(ends), dtype=np.int64)
    for k in range(len(ends) - 2, -1, -1):
        needed[k] = needed[reach[k]] + 1
    return needed


def _fits(ends: np.ndarray, capacity: int, shards: int) -> bool:
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
    return at == len(ends) - 1


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """Smallest feasible capacity, and the first atom of every shard but the first."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(sizes.max(initial=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, middle, shards) else (middle + 1, high)
    needed = shards_needed(ends, low)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        first = max(at, int(np.searchsorted(-needed, -left)))  # what follows must fit into the shards left
        last = int(np.searchsorted(ends, ends[at] + low, "right")) - 1
        share = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, share))
        if near > at and share - ends[near - 1] < ends[min(near, len(ends) - 1)] - share:
            near -= 1
        at = min(max(near, first), last)
        cuts.append(at)
    return low, cuts


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 16.  Shards balance these sizes, so
    ``law`` is ``bytes`` and ``grown_shard`` null.  Equal texts lie in one shard, so a
    text with more than an equal share of all bytes makes its shard larger.  ``slot``
    numbers a shard's rows from 0 without gaps.

    A null text counts as empty.  Repeated rows and null ids get slots of their own.
    Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
    ).checkpoint()
    sizes = np.zeros(ATOMS, dtype=np.int64)
    for row in sized.groupBy("atom").agg(F.sum("size").alias("total")).collect():
        sizes[row.atom] = row.total
    order = np.argsort(-sizes, kind="stable")
    _, cuts = minimax_cuts(sizes[order], shards)
    shard_of = np.searchsorted(cuts, np.arange(ATOMS), "right").astype(np.int32)
    table = pa.table({"atom": order.astype(np.int32), "shard": shard_of})
    # The table has one row for each atom, so its size is fixed.
    placed = sized.join(F.broadcast(docs.sparkSession.createDataFrame(table)), "atom").withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BLOCKS)))
    in_order = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("shard", "block")
        .agg(F.count("*").alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("before"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return placed.withColumn("number", number).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("number") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 40 shards of near equal bytes."""
    return sharded(read_table(spark, data_dir, "documents"))
