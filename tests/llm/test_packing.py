"""Packing: nothing lost, no overlap, no conflict, and the tightest compatible bin."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from headway.llm.packing import pack, packed


def brute_force(sizes, sources, clusters, capacity, same_source):
    """The fullest compatible bin by looking at all of them."""
    bins = []
    ranks, places = ({x: k for k, x in enumerate(dict.fromkeys(v))} for v in (clusters, sources))
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], ranks[clusters[i]], places[sources[i]])):
        fits = [
            (capacity - sum(sizes[j] for j in b), k)
            for k, b in enumerate(bins)
            if sum(sizes[j] for j in b) + sizes[i] <= capacity
            and clusters[i] not in {clusters[j] for j in b}
            and sum(sources[j] == sources[i] for j in b) < same_source
        ]
        if fits:
            bins[min(fits)[1]].append(i)
        else:
            bins.append([i])
    return [next(k for k, b in enumerate(bins) if i in b) for i in range(len(sizes))]


def test_pack_matches_a_full_search():
    rng = random.Random(3)
    for same_source in (1, 2, 3, 4):
        n = 250
        sizes = [rng.choice([rng.randint(1, 30), 7]) for _ in range(n)]
        sources = [rng.choice("aaaabcd") for _ in range(n)]
        clusters = [rng.choice([i, 0, 1]) for i in range(n)]
        bins, _ = pack(sizes, sources, clusters, 40, same_source)
        assert bins == brute_force(sizes, sources, clusters, 40, same_source)


def test_every_character_is_packed_once(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(0, 90) if i % 3 else "same", rng.choice(["a", "a", "b", None]), 9) for i in range(300)]
    rows += [(301, None, "a", 9), (302, "", "a", 9), (303, "long" * 100, "a", 9), (303, "long" * 100, "a", 9), (None, "é", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, piece int")
    got = packed(docs, 100).collect()
    assert Counter(r.doc_id for r in got for _ in range(r.n_chars)) == Counter(i for i, t, *_ in rows for _ in t or "")
    assert {r.sequence for r in got if not r.n_chars} == {None} and {i for i, *_ in rows} == {r.doc_id for r in got}
    bins = defaultdict(list)
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        if r.n_chars:
            bins[r.sequence].append((r.position, r.n_chars, texts[r.doc_id]))
    for pieces in bins.values():
        pieces.sort()
        assert [p for p, *_ in pieces] == [sum(n for _, n, _ in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) <= 100 and len({t for *_, t in pieces}) == len(pieces)
    assert packed(docs.limit(0)).count() == 0


def test_one_source_fills_its_sequences(spark):
    rows = [(i, f"{i} ", 350 + i % 100, "web") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, source string")
    got = packed(docs, 16_384, "length").groupBy("sequence").agg({"n_tokens": "sum"}).collect()
    filled = sorted(r[1] for r in got)
    assert sum(filled) == sum(r[2] for r in rows)
    assert filled[-1] <= 16_384 and filled[1] >= 0.9 * 16_384
