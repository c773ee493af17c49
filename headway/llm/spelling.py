"""Grouping of spelling variants: each word's nearest frequent neighbour.

Words are spelled along two tries, one from the front and one from the back.  A node's
number is a hash of its path, so that every task numbers nodes alike without a shared
counter.  Leaving out the letter at position i of a word gives the pair (front node before
i, back node after i).  Two words that differ in one letter share such a pair; a word that
lacks a letter of another reaches the same pair by splitting at i without leaving anything
out.  So all neighbours are found by grouping pairs of integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import new_run_dir

#: How a word comes to a pair of nodes: splitting it, or leaving out a letter.  In a run of
#: equal letters all omissions give the same shorter word, so only the first one stands for it.
SPLIT, OMITTED, OMITTED_IN_RUN = 0, 1, 2


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of the long and repeated words in ``words(word)``; nulls do not count."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words among rows in order of their nodes, each in both directions."""
    held = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
        nodes, how = rows.column("nodes").to_numpy(), rows.column("how").to_numpy()
        last = int(np.searchsorted(nodes, nodes[-1]))  # these nodes may go on in the next batch
        held = [rows.slice(last)]
        yield from _near(rows.slice(0, last), nodes[:last], how[:last])
    for rows in held:
        yield from _near(rows, rows.column("nodes").to_numpy(), rows.column("how").to_numpy())


def _near(rows: pa.RecordBatch, nodes: np.ndarray, how: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = []
    for step in range(1, len(nodes)):
        at = np.flatnonzero(nodes[step:] == nodes[:-step])
        if not len(at):
            break
        a, b = how[at], how[at + step]
        at = at[((a > 0) & (b > 0)) | (a + b == OMITTED)]
        found += [(at, at + step), (at + step, at)]
    if found:
        one, other = (rows.take(pa.array(np.concatenate(side))) for side in zip(*found))
        columns = [one.column("word"), other.column("word"), other.column("n"), one.column("at"), one.column("how"), other.column("how")]
        yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n", "at", "how", "near_how"])


def neighbours(counts: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``counts(word, n)`` that differ by exactly one
    inserted, deleted or replaced code point.

    Words are distinct and not null.  At most as many words share a pair of nodes as there
    are letters, so no group grows with the data.
    """
    at = F.col("at")
    front, back = F.hash(F.expr("left(word, at)")), F.hash(F.expr("substring(word, at + 1 + cast(how > 0 as int))"))
    nodes = F.shiftleft(front.cast("long"), 32).bitwiseOR(back.cast("long").bitwiseAND(0xFFFFFFFF))
    in_run = (at > 0) & (F.expr("substring(word, at, 1)") == F.expr("substring(word, at + 1, 1)"))
    ways = F.when(at == F.length("word"), F.array(F.lit(SPLIT))).otherwise(
        F.array(F.lit(SPLIT), F.when(in_run, OMITTED_IN_RUN).otherwise(OMITTED))
    )
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = counts.repartition(parts).select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at")).select("word", "n", "at", F.explode(ways).alias("how"))
    ordered = steps.select(nodes.alias("nodes"), "at", "how", "word", "n").repartition("nodes").sortWithinPartitions("nodes")
    found = ordered.mapInArrow(_pairs, "word string, near string, near_n long, at int, how int, near_how int")
    # Different letters may have got the same numbers, so the words themselves are compared.
    rest = "substring({0}, at + 1 + cast({1} > 0 as int))"
    same = F.expr(f"left(word, at) = left(near, at) AND {rest.format('word', 'how')} = {rest.format('near', 'near_how')}")
    return found.where(same & (F.col("word") != F.col("near"))).select("word", "near", "near_n")


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts(word, n)``.

    ``form`` is the neighbour with the largest count (of several, the first in code-point
    order) if that is at least ``ratio`` (2 or more) times the word's own, else null.
    ``root`` is where following the forms ends.  An empty table gives no rows.
    """
    folder = new_run_dir(counts.sparkSession, "spelling")
    counts.select("word", "n").write.parquet(f"{folder}/counts")
    counts = counts.sparkSession.read.parquet(f"{folder}/counts")
    order = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))
    best = neighbours(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("best"))
    known = counts.join(best, "word", "left")
    frequent = -F.col("best.less") >= F.col("n") * ratio
    known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    words = counts.sparkSession.read.parquet(f"{folder}/forms")
    # Counts grow from form to form, so chains are short and never closed.
    forms = words.where("form IS NOT NULL").select("word", "form")
    roots, ends, step = forms.select("word", F.col("form").alias("root")), None, 0
    further = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while True:
        moved = roots.join(further, "root", "left")
        done = moved.where("next IS NULL").select("word", "root")
        ends = done if ends is None else ends.union(done)
        moved.where("next IS NOT NULL").select("word", F.col("next").alias("root")).write.parquet(f"{folder}/open_{step}")
        roots, step = counts.sparkSession.read.parquet(f"{folder}/open_{step}"), step + 1
        if roots.isEmpty():
            break
    return words.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
