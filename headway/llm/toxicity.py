"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of two inputs: an embedding of the word and
embeddings of its runs of four characters, so unseen forms of a known insult
still look familiar.  One part of an embedding tells how much more often toxic texts use
it than others; the rest starts at random and learns the faster the more labels there are.  The network reads overlapping windows of words in both
directions, attention pools the states of a window into one logit, and a text
scores as its worst window.

The network is plain numpy.  It is fitted on the driver on a bounded sample of
labelled texts; Spark tasks then score whole texts with the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.folds import in_training
from headway.llm.words import BYTE_VALUES, hashes_at, mix, text_slices, word_starts
from headway.session import read_table

WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN, BUCKETS, RUN = 8, 8, 1 << 15, 4
#: The network is fitted on at most so many labelled texts of each class; longer texts lend it one stretch of so many characters.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_CHARS = 2_000, 4_000, 8_000
PASSES, LEAST_STEPS, BATCH, RATE, SEED = 4, 300, 64, 0.01, 11
#: With fewer toxic texts embeddings learn more slowly: rare words would otherwise explain the few labels.
ENOUGH_TOXIC = 1_000
CHUNK = 2_048
_MARK = np.uint64(0x9E3779B97F4A7C15)
#: Words are made of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of all words, where each word's rows begin, and the row offsets of the texts into the words."""
    inside = ~_GAPS[data]
    starts = word_starts(inside, offsets)
    within = np.zeros(len(data) + RUN, dtype=np.int32)
    within[starts] = 1
    within = np.cumsum(within, dtype=np.int32)
    within[: len(data)] *= inside
    within[len(data) :] = 0
    values = np.concatenate([BYTE_VALUES[data], np.zeros(RUN, dtype=np.uint64)])
    runs = np.flatnonzero((within[:-RUN] > 0) & (within[:-RUN] == within[RUN - 1 : -1]))
    code = values[runs]
    for k in range(1, RUN):
        code = code * _MARK + values[runs + k]
    whole = mix(hashes_at(data, inside, starts) + np.uint64(1))
    before = np.searchsorted(runs, starts)
    rows = np.insert(mix(code), before, whole) & np.uint64(BUCKETS - 1)
    return rows.astype(np.int32), before + np.arange(len(starts)), np.searchsorted(starts, offsets)


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every overlapping window; a text without words has none."""
    counts = np.diff(at)
    per_text = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = at[text] + turn * STRIDE
    return first, np.minimum(at[text + 1] - first, WINDOW), text


def new_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(SEED)
    draw = lambda *shape, size: (rng.standard_normal(shape) * size).astype(np.float32)
    return {
        "embed": draw(BUCKETS, WIDTH, size=0.03),
        "enter": draw(2, WIDTH, 3 * HIDDEN, size=0.5),
        "recur": draw(2, HIDDEN, 3 * HIDDEN, size=0.3),
        "bias": np.zeros((2, 1, 3 * HIDDEN), dtype=np.float32),
        "attend": draw(2 * HIDDEN, size=0.3),
        "judge": draw(2 * HIDDEN, size=0.3),
        "offset": np.full(1, -1, dtype=np.float32),
    }


def _read(w: dict, words: np.ndarray, first: np.ndarray, length: np.ndarray, keep: bool = False) -> tuple:
    """Logits of windows over word vectors; with ``keep``, also what the gradients need."""
    step = np.arange(WINDOW)[:, None]
    valid = step < length
    index = first + np.minimum(step, length - 1)
    enter = np.matmul(words[None], w["enter"]) + w["bias"]
    state = np.zeros((2, len(first), HIDDEN), dtype=np.float32)
    states = np.zeros((2, WINDOW, len(first), HIDDEN), dtype=np.float32)
    saved = []
    for t in range(WINDOW):
        back = WINDOW - 1 - t
        moved = np.matmul(state, w["recur"])
        x = np.stack([enter[0][index[t]], enter[1][index[back]]])
        gates = 0.5 * np.tanh(0.5 * (x[..., : 2 * HIDDEN] + moved[..., : 2 * HIDDEN])) + 0.5
        new = np.tanh(x[..., 2 * HIDDEN :] + gates[..., HIDDEN:] * moved[..., 2 * HIDDEN :])
        on = np.stack([valid[t], valid[back]])[..., None]
        if keep:
            saved.append((state, moved, gates, new, on))
        state = np.where(on, new + gates[..., :HIDDEN] * (state - new), state)
        states[0, t], states[1, back] = state
    both = np.concatenate([states[0], states[1]], axis=2)
    weight = np.exp(np.where(valid, np.clip(both @ w["attend"], -30, 30), -np.inf))
    weight /= weight.sum(axis=0)
    verdicts = both @ w["judge"]
    logit = (weight * verdicts).sum(axis=0) + w["offset"][0]
    return logit, (saved, index, both, weight, verdicts)


def word_vectors(w: dict, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.add.reduceat(w["embed"][rows], begins, axis=0) if len(begins) else np.zeros((0, WIDTH), dtype=np.float32)


def window_logits(w: dict, words: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Logits of windows in the order of their text, a bounded number at a time."""
    found = [np.zeros(0, dtype=np.float32)]
    for k in range(0, len(first), CHUNK):
        part = slice(k, k + CHUNK)
        low, high = first[part][0], (first[part] + length[part]).max()
        found.append(_read(w, words[low:high], first[part] - low, length[part])[0])
    return np.concatenate(found)


def _gradients(w: dict, words: np.ndarray, first: np.ndarray, length: np.ndarray, wanted: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean log loss by weight, and by word vector."""
    logit, (saved, index, both, weight, verdicts) = _read(w, words, first, length, keep=True)
    error = (1 / (1 + np.exp(-logit)) - wanted) / len(wanted)
    pooled = (weight * verdicts).sum(axis=0)
    focus = weight * (verdicts - pooled) * error
    g = {k: np.zeros_like(v) for k, v in w.items() if k != "embed"}
    g["offset"][0] = error.sum()
    g["judge"] = np.einsum("tn,tnh->h", weight * error, both)
    g["attend"] = np.einsum("tn,tnh->h", focus, both)
    outer = (weight * error)[..., None] * w["judge"] + focus[..., None] * w["attend"]
    by_word = np.zeros((2, len(words), 3 * HIDDEN), dtype=np.float32)
    carried = np.zeros((2, len(first), HIDDEN), dtype=np.float32)
    for t in reversed(range(WINDOW)):
        back = WINDOW - 1 - t
        state, moved, gates, new, on = saved[t]
        z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
        arriving = carried + np.stack([outer[t, :, :HIDDEN], outer[back, :, HIDDEN:]])
        used = np.where(on, arriving, 0)
        d_new = used * (1 - z) * (1 - new**2)
        d_gates = np.concatenate([used * (state - new), d_new * moved[..., 2 * HIDDEN :]], axis=2) * gates * (1 - gates)
        d_moved = np.concatenate([d_gates, d_new * r], axis=2)
        d_enter = np.concatenate([d_gates, d_new], axis=2)
        g["recur"] += np.matmul(state.transpose(0, 2, 1), d_moved)
        np.add.at(by_word[0], index[t], d_enter[0])
        np.add.at(by_word[1], index[back], d_enter[1])
        carried = np.where(on, used * z, arriving) + np.matmul(d_moved, w["recur"].transpose(0, 2, 1))
    g["bias"] = by_word.sum(axis=1, keepdims=True)
    g["enter"] = np.matmul(words.T[None], by_word)
    return g, np.matmul(by_word, w["enter"].transpose(0, 2, 1)).sum(axis=0)


def telling_inputs(rows: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """From -1 to 1 for every embedding row: how far its toxic texts exceed their expected number.

    The network starts with this as one part of its inputs, so that a few labels suffice to find the words
    that matter.  Rows of a single text stay near 0.
    """
    found, toxic = (np.zeros(BUCKETS, dtype=np.float32) for _ in range(2))
    for text, label in zip(rows, wanted):
        used = np.unique(text)
        found[used] += 1
        toxic[used] += label
    expected = found * wanted.mean()
    return np.clip((toxic - expected) / np.sqrt(expected + 1) / 4, -1, 1)


def fit(texts: list[str | None], toxic: list[int]) -> dict[str, np.ndarray]:
    """Weights fitted on labelled texts; every text teaches by its worst window.

    Without texts of both classes there is nothing to tell apart: all texts then
    score near 1 if every label is toxic, else near 0.
    """
    w = new_weights()
    wanted = np.asarray(toxic, dtype=np.float32)
    if len(set(toxic)) < 2:
        w["judge"][:] = 0
        w["offset"][0] = 5 if toxic and toxic[0] else -5
        return w
    table = pa.record_batch({"text": pa.array(texts, type=pa.string())})
    inputs = [word_inputs(data, np.array([0, len(data)])) for row in range(len(texts)) for _, data, _ in text_slices(table.slice(row, 1))]
    w["embed"][:, 0] = telling_inputs([rows for rows, _, _ in inputs], wanted)
    rng = np.random.default_rng(SEED)
    first_moment, second_moment = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    pace = min(1, (wanted.sum() / ENOUGH_TOXIC) ** 2)
    known = np.array([len(begins) > 0 for _, begins, _ in inputs])
    hits, others = np.flatnonzero(known & (wanted == 1)), np.flatnonzero(known & (wanted == 0))
    lesson = np.concatenate([others, np.resize(hits, max(len(hits), len(others) // 3 * bool(len(hits))))])  # toxic texts are rare
    passes = max(PASSES, -(-LEAST_STEPS * BATCH // max(1, len(lesson))))
    for turn in range(passes):
        order = rng.permutation(lesson)
        for k in range(0, len(order), BATCH):
            chosen = order[k : k + BATCH]
            picked = [inputs[i] for i in chosen]
            rows = np.concatenate([x[0] for x in picked])
            begins = np.concatenate([x[1] + n for x, n in zip(picked, np.cumsum([0, *(len(x[0]) for x in picked)]))])
            at = np.cumsum([0, *(len(x[1]) for x in picked)])
            words = word_vectors(w, rows, begins)
            first, length, text = windows(at)
            logits = window_logits(w, words, first, length)
            worst = np.lexsort((logits, text))[np.searchsorted(text, np.arange(len(chosen)), "right") - 1]
            g, by_word = _gradients(w, words, first[worst], length[worst], wanted[chosen])
            g["embed"] = np.zeros_like(w["embed"])
            touched = np.flatnonzero(by_word.any(axis=1))
            ends = np.append(begins, len(rows))
            for word in touched:
                np.add.at(g["embed"], rows[ends[word] : ends[word + 1]], by_word[word])
            step += 1
            for name in w:
                first_moment[name] += 0.1 * (g[name] - first_moment[name])
                second_moment[name] += 0.01 * (g[name] ** 2 - second_moment[name])
                scale = RATE * (1 - turn / passes) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                scale *= pace if name == "embed" else 1
                w[name] -= (scale * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-7)).astype(np.float32)
    return w


def score_texts(w: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score from 0 to 1 of every text; a text without words scores 0."""
    rows, begins, at = word_inputs(data, offsets)
    first, length, text = windows(at)
    scores = np.zeros(len(offsets) - 1)
    if len(text):
        logits = window_logits(w, word_vectors(w, rows, begins), first, length)
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        scores[text[heads]] = 1 / (1 + np.exp(-np.maximum.reduceat(logits, heads).astype(np.float64)))
    return scores


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str | None], list[int]]:
    """Texts and labels of a bounded, repeatable sample of labelled documents outside the held-out fifth.

    The sample is drawn from the labels, so only its own texts leave the tasks;
    labelled rows without a text fall out, and a long text gives a stretch of it that
    depends on the document's id.
    """
    known = labels.where("toxic IN (0, 1)").where(in_training()).select("doc_id", "toxic")
    by_chance = F.xxhash64("doc_id", F.lit(SEED))
    drawn = [known.where(F.col("toxic") == label).orderBy(by_chance).limit(most) for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    # At most TOXIC_SAMPLE + CLEAN_SAMPLE pairs of numbers.
    chosen = F.broadcast(drawn[0].union(drawn[1]))
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    stretch = F.substring("text", 1 + F.pmod(by_chance, spare + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", stretch.alias("text")).join(chosen, "doc_id").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text, row.toxic))
    return [row.text for row in rows], [int(row.toxic) for row in rows]


def toxicity_scores(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``.

    The whole text is read.  Null and empty texts and texts without letters or
    digits score 0.  Rows are scored one by one, so repeated rows and null ids
    pass through.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                scores = score_texts(weights, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                yield part.filter(pa.array(score_texts(weights, data, offsets) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def fitted_on(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Weights fitted on a bounded sample of the labelled documents."""
    return fit(*labelled_sample(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    weights = fitted_on(docs, read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, weights).select("doc_id", (~in_training()).alias("held_out"), "score", "predicted")
