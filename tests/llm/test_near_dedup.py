"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

import corpus_pipeline
from headway.llm.components import connected_components
from headway.llm.near_dedup import near_duplicates, sketches


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}
    changed = True
    links = [
        (a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {i: (len(s), root[i], root[i] == i) for i, s in sets}


def made_up_rows():
    """Random word texts with exact copies, edited copies and odd texts, made up for the test."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 200, 400]))]
        for _ in range(rng.choice([1, 3, 25])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "  "]).join(words).replace("w1", "W1" if rng.random() < 0.5 else "w1"))
    rows += [None, "", "  \t\n", "one", "ONE", "one two three", "one two three", "é è", "x" * 50_000, "a b c d e"]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, rep int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_lower_similarity_links_more(spark):
    """Texts of 104 made-up words; two changed words far apart leave 90 of 110 shingles, 82 percent, in common."""
    rows = []
    for group in range(30):
        words = [f"g{group}w{k}" for k in range(104)]
        rows += [" ".join(words), " ".join([*words[:30], "new", *words[31:70], "new", *words[71:]])]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent, kept in ((80, 30), (85, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent).collect()}
        assert got == brute_force(rows, percent) and sum(x[2] for x in got.values()) == kept
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 30


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicates(docs.repartition(3)).collect() if r.doc_id)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert near_duplicates(docs.where("doc_id is null")).first().kept
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketch_agreement_follows_similarity():
    base = np.arange(1, 1001, dtype=np.uint64)
    other = np.arange(101, 1101, dtype=np.uint64)
    table = sketches(np.concatenate([base, other, base[:1]]), np.array([0, 1000, 2000, 2001]), 2000)
    assert (table != np.iinfo(np.uint64).max).all()
    assert abs((table[0] == table[1]).mean() - 900 / 1100) < 0.04


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}
