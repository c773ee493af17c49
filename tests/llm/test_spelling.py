"""Spelling variants: against a comparison of every pair of words."""

from __future__ import annotations

import random

from headway.llm.spelling import neighbours, spelling_variants, word_counts


def one_step(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_words(seed: int) -> dict[str, int]:
    """Words of few letters, so that many are close, with counts over several powers of ten."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}
    return {word: rng.choice([2, 3, 20, 25, 200, 2_000, 30_000]) for word in words} | {"çççç": 7, "zzzzzzzzzz": 2}


def test_every_pair_of_words(spark):
    counts = made_words(1)
    table = spark.createDataFrame([(*row, 1) for row in counts.items()], "word string, n long, near int").repartition(5)
    near = {word: sorted(other for other in counts if one_step(word, other)) for word in counts}
    got = sorted((r.word, r.near, r.near_n) for r in neighbours(table).collect())
    assert got == sorted((word, other, counts[other]) for word in counts for other in near[word])

    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    want = {word: (forms[word], root(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()} == want
    assert any(forms[form] for form in forms.values() if form), "some forms have forms of their own"


def test_counts(spark):
    words = ["letters"] * 3 + ["letterz", "short", "short", "éèéèéèé", "éèéèéèé", None, None, ""]
    found = word_counts(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == {("letters", 3), ("éèéèéèé", 2)}
    assert spelling_variants(found.limit(0)).count() == 0
