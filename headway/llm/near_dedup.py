"""Near-duplicate documents by fast similarity sketching and exact verification.

A document is the set of its distinct five-word shingles.  Its sketch has a
fixed number of coordinates, filled in rounds: in each of the first rounds every
shingle is thrown into one coordinate and the smallest value stays; the last
rounds visit each coordinate in turn, so none stays empty.  Sketches cut into
bands bring similar documents into common buckets, buckets are merged into
families, and only families are compared on full shingle sets.

Equal sets are compared once.  A bucket is never expanded into pairs: its members
are held against one leader, and those too far from the leader to share its
neighbours go on to the next leader.  Large families are dealt out as pairs of
blocks of bounded size, and each task returns a spanning set of its links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from headway.llm.components import connected_components
from headway.llm.words import mix, text_slices, word_hashes
from headway.session import read_table, shared_dir

WORDS = 5
#: Coordinates in a band, and one in how many pairs at the least similarity may miss all bands.
ROWS, MISSED = 5, 2_000_000
SAME_PERCENT = 85
#: Sketch agreement from which a bucket's member joins its leader's family, and how far
#: agreements stray.
FAMILY, STRAY, TURNS = 0.45, 0.05, 3
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_500
_ODD = np.array([0x9E3779B97F4A7C15 * k * 2 + 1 & (1 << 64) - 1 for k in range(1, 9)], dtype=np.uint64)


def band_count(same_percent: int) -> int:
    """Bands that sets of this similarity need to meet in one of them: 25 at 85 percent, 37 at 80."""
    return math.ceil(-math.log(MISSED) / math.log(1 - (min(same_percent, 99) / 100) ** ROWS))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text by text, and the row offsets into them."""
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - WORDS + 1, counts > 0))
    sizes = np.bincount(rows, minlength=len(counts))
    first = np.repeat(at[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(rows))
    padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
    short = (counts < WORDS)[rows]
    hashes = np.zeros(len(rows), dtype=np.uint64)
    for k in range(WORDS):
        inside = ~short | (k < counts[rows])
        hashes += np.where(inside, padded[first + k] * _ODD[k], np.uint64(0))
    hashes = mix(hashes + short * _ODD[7] * counts[rows].astype(np.uint64))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows = rows[new]
    return hashes[new], np.searchsorted(rows, np.arange(len(counts) + 1))


def sketches(shingles: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; a coordinate agrees as often as the sets overlap."""
    counts = np.diff(at)
    table = np.full((len(counts), size), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = table.reshape(-1)
    rows = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * size):
        if not len(rows):
            break
        value = mix(shingles + np.uint64((turn + 1) * int(_ODD[5]) & (1 << 64) - 1))
        low = np.uint64(turn) << np.uint64(48) | value >> np.uint64(16)
        coordinate = (value & np.uint64(0xFFFF)) % np.uint64(size) if turn < size else turn - size
        np.minimum.at(flat, rows * size + np.asarray(coordinate, dtype=np.int64), low)
        if turn < 4 or turn % 8 == 0:
            open_rows = (table[:, :] == np.iinfo(np.uint64).max).any(axis=1)
            keep = open_rows[rows]
            rows, shingles = rows[keep], shingles[keep]
    return table


def _sketcher(n_bands: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                sets, at = shingle_sets(data, offsets)
                sizes = np.diff(at)
                table = sketches(sets, at, n_bands * ROWS)
                total = lambda x: np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)
                first, second = total(mix(sets ^ _ODD[3])), total(mix(sets + _ODD[4]))
                bands = mix((table.reshape(-1, n_bands, ROWS) * _ODD[:ROWS]).sum(axis=2) + np.arange(n_bands, dtype=np.uint64))
                digests = (mix(table) & np.uint64(0xFFFF)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes.astype(np.int64)),
                        pa.array((first[at[1:]] - first[at[:-1]]).view(np.int64)),
                        pa.array((second[at[1:]] - second[at[:-1]]).view(np.int64)),
                        pa.array([row.tobytes() for row in digests], type=pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * n_bands), pa.array(bands.reshape(-1).view(np.int64))
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
                )

    return sketch


@F.pandas_udf(DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of coordinates in which two sketches agree."""
    if not len(left):
        return pd.Series([], dtype="float64")
    table = [np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(left), -1) for x in (left, right)]
    return pd.Series((table[0] == table[1]).mean(axis=1))


def _families(classes: DataFrame, same_percent: int) -> DataFrame:
    """``(node, component)``: groups outside which no class has a near-duplicate.

    A bucket is done once all its members are in its leader's family.  Otherwise one
    of those left out leads the next turn, and meets the members that could be close
    to it.  In the last turn whoever is left joins the family unseen: families only
    propose comparisons, so that loses no link.  A member near enough to its leader has
    all its near-duplicates in the family too, as Jaccard distance obeys the triangle
    inequality, and needs no further turn.
    """
    settled = FAMILY + STRAY + (100 - same_percent) / 100
    digests = classes.select("rep", "sketch")
    members = classes.select("rep", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("rep", "band"), F.col("rep").alias("lead"))).alias("first"), F.count("*").alias("n"))
    leaders = shared.where("n > 1").select("band", "first.lead")
    rows = (
        members.join(leaders, "band")
        .where("rep <> lead")
        .join(digests, "rep")
        .join(digests.select(F.col("rep").alias("lead"), F.col("sketch").alias("lead_sketch")), "lead")
    )
    edges = None
    for turn in range(1, TURNS + 1):
        least = FAMILY if turn < TURNS else 0.0
        held = rows.select("band", "rep", "sketch", "lead", _agreement("sketch", "lead_sketch").alias("alike")).checkpoint()
        found = held.where(F.col("alike") >= least).select(F.col("lead").alias("a"), F.col("rep").alias("b")).distinct()
        edges = found if edges is None else edges.union(found)
        outside = held.where(F.col("alike") < least)
        if outside.isEmpty():
            break
        next_leaders = outside.groupBy("band").agg(F.min_by(F.struct("rep", "sketch"), F.xxhash64("rep", "band")).alias("next"))
        rows = (
            held.where(F.col("alike") < settled)
            .select("band", "rep", "sketch")
            .join(next_leaders.select("band", F.col("next.rep").alias("lead"), F.col("next.sketch").alias("lead_sketch")), "band")
            .where("rep <> lead")
        )
    return connected_components(edges)


def linked_rows(ids: np.ndarray, sets: np.ndarray, at: np.ndarray, same_percent: int) -> np.ndarray:
    """The lowest id that each set reaches over links among these sets alone."""
    n, sizes = len(ids), np.diff(at)
    rows = np.repeat(np.arange(n), sizes)
    _, column, uses = np.unique(sets, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, rows = np.unique(column[shared], return_inverse=True)[1], rows[shared]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    common = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        span = slice(*np.searchsorted(column, [first, first + 4096]))
        present = np.zeros((n, 4096), dtype=np.float32)
        present[rows[span], column[span] - first] = 1
        common += present @ present.T
    linked = 100 * common.astype(np.float64) >= same_percent * (sizes[:, None] + sizes[None, :] - common.astype(np.float64))
    np.fill_diagonal(linked, True)
    label = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    while True:
        lower = np.where(linked, label[None, :], n).min(axis=1)
        if (lower == label).all():
            return np.sort(ids)[label]
        label = lower


def _link_block(table: pa.Table, same_percent: int) -> pa.Table:
    batch = table.select(["doc_id", "text"]).combine_chunks().to_batches()[0]
    parts = [shingle_sets(data, offsets) for _, data, offsets in text_slices(batch)]
    ids = batch.column("doc_id").to_numpy()
    sizes = np.concatenate([np.diff(at) for _, at in parts])
    at = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table({"a": ids, "b": linked_rows(ids, np.concatenate([sets for sets, _ in parts]), at, same_percent)})


def _links(docs: DataFrame, classes: DataFrame, families: DataFrame, same_percent: int) -> DataFrame:
    """Exact links ``(a, b)`` between classes, as spanning edges of each block pair."""
    sized = families.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    dealt = (
        families.join(blocks, "component")
        .withColumn("own", own)
        .select(F.col("node").alias("doc_id"), "component", "own", F.explode(others).alias("other"))
        .select("doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return (
        docs.join(dealt, "doc_id")
        .groupBy("component", "low", "high")
        .applyInArrow(lambda table: _link_block(table, same_percent), "a long, b long")
        .where("a <> b")
    )


def near_duplicates(docs: DataFrame, same_percent: int = SAME_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Two
    documents are linked when their distinct five-word shingles overlap by at
    least ``same_percent`` of the union; fewer than five words count as one shingle.
    ``component_id`` is the lowest ``doc_id`` reachable over links and ``kept``
    marks the document that has it.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that share a ``doc_id`` count as one document with all their texts.  A
    null ``doc_id`` gets a null component and is kept.  Other columns are ignored;
    an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = docs.mapInArrow(
        _sketcher(band_count(same_percent)), "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"
    ).checkpoint()
    known = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["set_a", "set_b", "n_shingles"]
    lowest = known.groupBy(*same).agg(F.min("doc_id").alias("rep"))
    named = known.join(lowest, same)
    copies = named.where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    classes = named.where("doc_id = rep").dropDuplicates(["rep"]).select("rep", "n_shingles", "sketch", "bands").checkpoint()
    links = _links(docs, classes, _families(classes, same_percent), same_percent)
    components = connected_components(links.union(copies))
    return (
        sketched.join(components, sketched["doc_id"] == components["node"], "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
