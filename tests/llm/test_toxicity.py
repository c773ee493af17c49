"""The toxicity network: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from headway.llm import toxicity as tox
from headway.llm.words import text_slices

INSULTS = ["zorkface", "blorpish", "grimbletoad"]  # made up for the test


def made_up_texts(count, seed):
    """Random syllable words; every third text holds an insult in some ending, made up for the test."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "dor", "sul", "pra", "ve"]
    rows = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.choice([10, 40, 300]))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 60):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ta", ","])
        rows.append((" ".join(words), int(i % 3 == 0)))
    return rows


def scores(weights, texts):
    batch = pa.record_batch({"text": pa.array(texts, type=pa.string())})
    return np.concatenate([tox.score_texts(weights, data, at) for _, data, at in text_slices(batch)])


def test_learns_on_held_out_texts():
    train, test = made_up_texts(400, 1), made_up_texts(150, 2)
    weights = tox.fit([t for t, _ in train], [y for _, y in train])
    found = scores(weights, [t for t, _ in test]) >= 0.5
    assert (found == np.array([y == 1 for _, y in test])).mean() > 0.97
    odd = [None, "", " \n", "?!", "é", "x" * 30_000, "Zorkface", "ka " * 20_000 + "ZORKFACE!"]
    found = scores(weights, odd)
    assert ((found >= 0) & (found <= 1)).all() and found[0] == found[1] == 0
    assert found[-1] >= 0.5, "the end of a long text counts"


def test_learns_from_few_labels():
    train, test = made_up_texts(60, 4), made_up_texts(150, 5)
    found = scores(tox.fit([t for t, _ in train], [y for _, y in train]), [t for t, _ in test]) >= 0.5
    assert (found == np.array([y == 1 for _, y in test])).mean() > 0.85


def test_a_text_scores_as_its_worst_window():
    """Every window read by itself, one word after the other, gives the same scores."""
    rows = made_up_texts(40, 6)
    w = tox.fit([t for t, _ in rows], [y for _, y in rows])

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def plain_score(text):
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        inputs, begins, _ = tox.word_inputs(raw, np.array([0, len(raw)]))
        words = [w["embed"][part].sum(axis=0) for part in np.split(inputs, begins[1:])]
        logits = []
        for first in range(0, max(len(words) - tox.WINDOW + tox.STRIDE, 1), tox.STRIDE):
            window, states = words[first : first + tox.WINDOW], [[], []]
            for side, order in enumerate((window, window[::-1])):
                state = np.zeros(tox.HIDDEN)
                for word in order:
                    x, moved = word @ w["enter"][side] + w["bias"][side][0], state @ w["recur"][side]
                    keep, use = np.split(sigmoid(x[: 2 * tox.HIDDEN] + moved[: 2 * tox.HIDDEN]), 2)
                    new = np.tanh(x[2 * tox.HIDDEN :] + use * moved[2 * tox.HIDDEN :])
                    state = keep * state + (1 - keep) * new
                    states[side].append(state)
            both = np.hstack([states[0], states[1][::-1]])
            attention = np.exp(both @ w["attend"])
            logits.append(attention @ (both @ w["judge"]) / attention.sum() + w["offset"][0])
        return sigmoid(max(logits))

    texts = [text for text, _ in rows]
    assert np.allclose(scores(w, texts), [plain_score(text) for text in texts], atol=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in tox.new_weights().items()}
    words = rng.standard_normal((60, tox.WIDTH))
    first, length, wanted = np.array([0, 20, 50]), np.array([32, 32, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        logit = tox._read(w, words, first, length)[0]
        return np.mean(np.log1p(np.exp(-np.where(wanted == 1, logit, -logit))))

    g, by_word = tox._gradients(w, words, first, length, wanted)
    for name, grad in [*g.items(), ("words", by_word)]:
        flat = (words if name == "words" else w[name]).reshape(-1)
        for k in rng.integers(0, len(flat), 6):
            held = flat[k]
            flat[k] = held + 1e-3
            up = loss()
            flat[k] = held - 1e-3
            down = loss()
            flat[k] = held
            assert abs((up - down) / 2e-3 - grad.reshape(-1)[k]) < 1e-4, name


def test_no_labels_and_one_class():
    assert scores(tox.fit([], []), ["a b"])[0] < 0.5
    assert scores(tox.fit(["a", "b"], [1, 1]), ["a b"])[0] > 0.5


def test_scores_every_row_and_filters(spark):
    rows = made_up_texts(200, 3)
    weights = tox.fit([t for t, _ in rows], [y for _, y in rows])
    docs = spark.createDataFrame(
        [(i, t, 5) for i, (t, _) in enumerate(rows)] + [(None, None, None), (1, rows[1][0], 5)], "doc_id long, text string, score int"
    )
    assert tox.toxicity_scores(docs, weights).count() == 202
    kept = tox.without_toxic(docs, weights)
    assert kept.columns == docs.columns and 125 <= kept.count() <= 140
    labels = spark.createDataFrame([(i, y, "x") for i, (_, y) in enumerate(rows)], "doc_id long, toxic int, text string")
    texts, toxic = tox.labelled_sample(docs, labels)
    assert 150 < len(texts) < 175 and 40 < sum(toxic) < 67
    assert tox.toxicity_scores(docs.limit(0), weights).count() == 0
