"""Language profiles: held-out accuracy, binding by brute force, odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from headway.llm import language as lang
from headway.llm.words import text_slices

SYLLABLES = {"aa": ["the", "ing", "er", "sh", "wh"], "bb": ["ción", "que", "ñe", "lla", "os"], "cc": ["щи", "ко", "ра", "же", "ть"]}


def vectors(texts):
    batch = pa.record_batch({"text": pa.array(texts, type=pa.string())})
    return np.concatenate([lang.text_vectors(data, at) for _, data, at in text_slices(batch)])


def test_vector_is_the_bundle_of_bound_letters():
    first, second, third = lang._letter_vectors()
    code = lang._letter_codes()
    grams = [(0, "d", "é"), ("d", "é", 0), (0, "d", 0)]
    pick = lambda table, c: table[code[ord(c)] if c else 0]
    want = sum(pick(first, a) * pick(second, b) * pick(third, c) for a, b, c in grams)
    got = vectors(["x", "Dé, d", None, "12 !"])
    assert np.allclose(got[1], want / np.linalg.norm(want), atol=1e-5)
    assert not got[2:].any() and (vectors(["Dé, d"])[0] == got[1]).all()


def test_held_out_accuracy_and_odd_texts(spark):
    """Texts of random syllables from three made-up languages."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        name = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(rng.choice([3, 20, 500]))]
        rows.append((i, " ".join(words), name, 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    prototypes = lang.fit_prototypes(docs.where("doc_id < 400"))
    found = {r.doc_id: r.lang_pred for r in lang.languages(docs, prototypes).collect()}
    assert sum(found[i] == name for i, _, name, _ in rows if i >= 400) >= 196
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "12 %"), (2, "𐐷" * 9), (3, "que " * 50_000)], "doc_id long, text string")
    assert [r.lang_pred for r in lang.languages(odd, prototypes).collect()][:3] == ["und"] * 3
    assert lang.languages(odd.where("doc_id = 3"), prototypes).first().lang_pred == "bb"
    kept = lang.in_known_language(docs.union(spark.createDataFrame([(-1, " 7", "aa", 0.0)], docs.schema)), prototypes)
    assert kept.columns == docs.columns and kept.count() == 600
    assert lang.fit_prototypes(docs.limit(0)) == {}
    assert lang.languages(docs.limit(3), {}).first().lang_pred == "und"


def test_emoji_are_no_letters_but_rare_scripts_are():
    texts = ["😀🎉 😀", "𐐀𐐁"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    vectors = lang.text_vectors(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
    assert vectors.any(axis=1).tolist() == [False, True]
