"""Syncmer fingerprints: choice of anchors by brute force, likeness, odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from headway.llm import fingerprints as fp


def made_up(n, seed):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefgh éß漢😀") for _ in range(n))


def test_anchors_are_closed_syncmers():
    text = made_up(900, 1)
    points = np.array([ord(c) + 1 for c in text], dtype=np.uint64)
    inner = fp._rolled(points, fp.INNER)
    want = [i for i in range(len(text) - 63) if min(inner[i : i + 57]) in (inner[i], inner[i + 56])]
    steps = np.frombuffer(bytes.fromhex(fp.fingerprint(text)), dtype=np.uint8)[::3]
    assert np.cumsum(steps).tolist() == want and max(steps) <= 57


def test_likeness_follows_shared_passages():
    text, other = made_up(6_000, 2), made_up(6_000, 3)
    mark = fp.fingerprint
    assert fp.likeness(mark(text), mark(text)) == 1
    assert fp.likeness(mark(text), mark(other)) < 0.05
    assert 0.35 < fp.likeness(mark(text), mark(text[:4_000] + other[:2_000])) < 0.65
    assert fp.likeness(mark(text), mark(other[:500] + text)) > 0.8, "a shift does not matter"
    assert fp.likeness(mark("abc"), mark("abd")) == 0 and fp.likeness("", mark("abc")) == 0 and mark("") == ""
    assert len(mark("x" * 50_000)) < 400_000


def test_words_put_in_at_several_places_keep_texts_alike():
    text = made_up(6_000, 4)
    longer = " inserted".join(text[k : k + 1_000] for k in range(0, 6_000, 1_000))
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint(longer)) > 0.8
    turned = text[3_000:] + text[:3_000]
    assert 0.25 < fp.likeness(fp.fingerprint(text), fp.fingerprint(turned)) < 0.5, "order matters"


def test_table(spark):
    rows = [(1, "a" * 100, None, 5), (None, None, "", 5), (1, "b", "b", None)]
    table = spark.createDataFrame(rows, "doc_id long, one string, two string, extra int")
    got = fp.with_fingerprints(table, {"one": "f", "two": "g"}, {"near": ("f", "g")})
    assert got.columns == ["doc_id", "extra", "f", "g", "near"]
    assert sorted(r.near for r in got.collect()) == [0, 1, 1]
    assert fp.with_fingerprints(table.limit(0), {"one": "f"}, {}).count() == 0
    with pytest.raises(ValueError):
        fp.with_fingerprints(table, {"one": "extra"}, {})
