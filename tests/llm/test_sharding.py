"""Shards: smallest capacity by exhaustive search, laws of the result, odd rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from headway.llm.sharding import minimax_cuts, sharded


def test_capacity_is_the_smallest_possible():
    rng = random.Random(2)
    for _ in range(150):
        sizes = np.array([rng.choice([0, 1, 5, rng.randint(0, 60)]) for _ in range(rng.randint(1, 9))])
        shards = rng.randint(1, 5)
        worst = lambda cuts: max(sizes[a:b].sum() for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        every = combinations(sorted(list(range(len(sizes) + 1)) * (shards - 1)), shards - 1)
        capacity, cuts = minimax_cuts(sizes, shards)
        assert capacity == min(map(worst, every)) and len(cuts) == shards - 1
        assert cuts == sorted(cuts) and worst(cuts) <= capacity


def test_laws(spark):
    rows = [(i, "t%d " % i * (i % 40)) for i in range(3_000)] + [(9_000 + i, "hot text") for i in range(500)]
    rows += [(10_000, None), (10_001, ""), (10_002, "é"), (10_002, "é"), (None, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, shard int")
    got = sharded(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t in rows}
    by_text, by_shard, load = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        raw = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 16, zlib.crc32(raw), "bytes", None)
        by_text[texts[r.doc_id]].add(r.shard)
        by_shard[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(len(s) == 1 for s in by_text.values()) and set(by_shard) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    others = sorted(load.values())[:-1]
    assert others[-1] - others[0] < 1_000 and max(load.values()) < 500 * 24 + 1_000
    assert sharded(docs.limit(0)).count() == 0
