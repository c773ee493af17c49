"""Best-fit packing of documents into training sequences without conflicts.

Every text goes into the fullest sequence that still has room for it and does not
conflict with it.  Two copies of one text never share a sequence, and a sequence
takes a limited number of texts from one source.  Where that limit leaves sequences
partly empty, their texts are packed again with a wider one and at last with none.
Sequences are kept in order of
their remaining room, each with a bitmap of its sources and one of its duplicate
clusters; the search walks up from the tightest fit until the bitmaps allow it.

Texts are dealt into groups of bounded size by the hash of their id, and each group
is packed by itself, so the work spreads however skewed sources and clusters are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import read_table

CAPACITY, SAME_SOURCE, GROUP_PIECES = 16_384, 4, 8_000
#: Share of a sequence from which it counts as full.
FULL = 0.95


def pack(sizes: list[int], sources: list, clusters: list, capacity: int = CAPACITY, same_source: int = SAME_SOURCE) -> tuple[list[int], list[int]]:
    """Sequence and start of each piece; larger pieces are placed first.

    A bin's source bitmap has ``same_source`` bits for each source, filled in turn.
    """
    ranks = {x: k for k, x in enumerate(dict.fromkeys(clusters))}
    places = {x: k * same_source for k, x in enumerate(dict.fromkeys(sources))}
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], ranks[clusters[i]], places[sources[i]]))
    rooms: list[tuple[int, int]] = []
    room, source_bits, cluster_bits = [], [], []
    bins, starts = [0] * len(sizes), [0] * len(sizes)
    last, resume = None, (0, 0)
    for i in order:
        size, cluster, place = sizes[i], 1 << ranks[clusters[i]], places[sources[i]]
        # Bins that refused an equal piece refuse this one too: the search resumes after them.
        alike = (size, cluster, place)
        k = bisect_left(rooms, resume if alike == last else (size, -1))
        full = 1 << place + same_source - 1
        while k < len(rooms) and (cluster_bits[rooms[k][1]] & cluster or source_bits[rooms[k][1]] & full):
            k += 1
        if k < len(rooms):
            resume = rooms.pop(k)
            b = resume[1]
        else:
            b, resume = len(room), (capacity + 1, 0)
            room.append(capacity)
            source_bits.append(0)
            cluster_bits.append(0)
        last = alike
        bins[i], starts[i] = b, capacity - room[b]
        room[b] -= size
        cluster_bits[b] |= cluster
        taken = source_bits[b] >> place & (1 << same_source) - 1
        source_bits[b] |= (taken + 1) << place
        insort(rooms, (room[b], b))
    return bins, starts


def pack_full(sizes: list[int], sources: list, clusters: list, capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """As ``pack``, but the limit for a source gives way before sequences stay partly empty."""
    bins, starts = [0] * len(sizes), [0] * len(sizes)
    rest, used = list(range(len(sizes))), 0
    for limit in (SAME_SOURCE, 4 * SAME_SOURCE, None):
        kinds = [sources[i] if limit else None for i in rest]
        found, at = pack([sizes[i] for i in rest], kinds, [clusters[i] for i in rest], capacity, limit or len(rest) or 1)
        filled: dict[int, int] = {}
        for i, b in zip(rest, found):
            filled[b] = filled.get(b, 0) + sizes[i]
        number = {b: used + k for k, b in enumerate(b for b in filled if not limit or filled[b] >= FULL * capacity)}
        for i, b, start in zip(rest, found, at):
            if b in number:
                bins[i], starts[i] = number[b], start
        rest = [i for i, b in zip(rest, found) if b not in number]
        used += len(number)
    return bins, starts


def packed(docs: DataFrame, capacity: int = CAPACITY, tokens: str | None = None) -> DataFrame:
    """``doc_id, piece, first_char, n_chars, sequence, position`` for every piece of every row.

    Lengths are in characters, or in tokens if ``tokens`` names the column with each
    text's number of them; the columns are then ``first_token`` and ``n_tokens``.  A text
    longer than ``capacity`` is cut into full pieces and a rest; each piece lies whole in
    one sequence at ``position``, and no sequence exceeds ``capacity``.  Pieces of one text,
    or of equal texts, count as one duplicate cluster.  Null and empty texts take no room:
    their one row has a null sequence.  A null source is a source of its own.  Repeated
    rows are packed each for itself.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = F.coalesce(F.col(tokens).cast("int"), F.lit(0)) if tokens else F.length(text)
    first, count = ("first_token", "n_tokens") if tokens else ("first_char", "n_chars")
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64(text).alias("cluster"), length.alias("whole")
    )
    pieces = sized.select(
        "doc_id", "source", "cluster", "whole",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("whole") / capacity) - 1, F.lit(0)).cast("int"))).alias("piece"),
    ).select(
        "doc_id", "piece", "source", "cluster",
        (F.col("piece") * capacity).alias(first),
        F.least(F.col("whole") - F.col("piece") * capacity, F.lit(capacity)).alias(count),
    )
    total = sized.agg(F.sum(F.greatest(F.ceil(F.col("whole") / capacity), F.lit(1)))).first()[0] or 0
    groups = max(1, -(-total // GROUP_PIECES))

    def fill(table: pd.DataFrame) -> pd.DataFrame:
        bins, starts = pack_full(table[count].tolist(), table.source.tolist(), table.cluster.tolist(), capacity)
        sequence = (table.packing_group.astype("int64") * 2**32) + pd.Series(bins, index=table.index, dtype="int64")
        return table[["doc_id", "piece", first, count]].assign(sequence=sequence, position=starts)

    schema = f"doc_id long, piece int, {first} int, {count} int, sequence long, position int"
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    full = dealt.where(F.col(count) > 0).groupBy("packing_group").applyInPandas(fill, schema)
    nothing = pieces.where(F.col(count) <= 0).select(
        "doc_id", "piece", first, count, F.lit(None).cast("long").alias("sequence"), F.lit(None).cast("int").alias("position")
    )
    return full.union(nothing)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 16,384 characters."""
    return packed(read_table(spark, data_dir, "documents"))
