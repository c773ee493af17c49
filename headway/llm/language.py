"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  An n-gram's vector binds
(multiplies) the vectors of its three letters, each permuted by its place; a text's
vector bundles (adds) those of its n-grams; a language's prototype bundles the
texts known to be in it.  A text belongs to the prototype with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.folds import in_training
from headway.llm.words import text_slices
from headway.session import read_table

DIMENSIONS, SEED = 1_024, 7
#: Prototypes bundle about so many texts of each language, chosen by the hash of their id.
SAMPLE_PER_LANGUAGE = 5_000
#: Only the most frequent languages are learned, at most so many.
MOST_LANGUAGES = 1_000
LETTERS, ROWS = 64, 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of each character below U+10000: 0 for other than letters, a-z 1 to 26, further letters 27 to 63."""
    codes = np.zeros(1 << 16, dtype=np.int32)
    for c in range(1 << 16):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            codes[c] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors as permuted for the first, second and third place of an n-gram."""
    plain = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, DIMENSIONS))
    return [np.roll(plain, 2 - place, axis=1) for place in range(3)]


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit vector of every text, all zeros for a text without letters.

    Each letter gives one n-gram: itself between its neighbours, where anything
    but a letter, and the text's edge, reads as a gap.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = np.where(points < 1 << 16, _letter_codes()[points & 0xFFFF], 27 + points.astype(np.int64) % 37)
    far = points >= 1 << 16
    if far.any():
        others = [c for c in np.unique(points[far]).tolist() if not chr(c).isalpha()]
        codes[far & np.isin(points, others)] = 0
    left, right = np.zeros_like(codes), np.zeros_like(codes)
    left[1:], right[:-1] = codes[:-1], codes[1:]
    filled = at[:-1] < at[1:]
    left[at[:-1][filled]] = 0
    right[at[1:][filled] - 1] = 0
    letters = np.flatnonzero(codes)
    grams = (left * LETTERS**2 + codes * LETTERS + right)[letters]
    place = np.cumsum(np.bincount(grams, minlength=LETTERS**3) > 0) - 1
    used = np.flatnonzero(np.diff(place, prepend=-1))
    first, second, third = _letter_vectors()
    bound = first[used // LETTERS**2] * second[used // LETTERS % LETTERS] * third[used % LETTERS]
    owner, ends = np.repeat(np.arange(len(at) - 1), np.diff(at))[letters], np.searchsorted(letters, at)
    vectors = np.zeros((len(at) - 1, DIMENSIONS), dtype=np.float32)
    for k in range(0, len(vectors), ROWS):
        last = min(k + ROWS, len(vectors))
        span = slice(ends[k], ends[last])
        counts = np.bincount((owner[span] - k) * len(used) + place[grams[span]], minlength=(last - k) * len(used))
        vectors[k:last] = counts.reshape(last - k, len(used)).astype(np.float32) @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of every language in ``docs(doc_id, text, lang)``.

    Rows without a language or text teach nothing.  Tasks return one partial sum
    for each language and slice of the sample.
    """
    known = docs.select(F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    counts = known.groupBy("lang").agg(F.count("*").alias("n_texts")).orderBy(F.desc("n_texts"), "lang").limit(MOST_LANGUAGES)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(counts), "lang").where(chance * F.col("n_texts") < SAMPLE_PER_LANGUAGE).select("text", "lang")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                langs, vectors = np.array(part.column("lang").to_pylist()), text_vectors(data, offsets)
                for lang in np.unique(langs):
                    sums[str(lang)] = sums.get(str(lang), 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), type=pa.string()), pa.array([x.tobytes() for x in sums.values()], type=pa.binary())],
            names=["lang", "total"],
        )

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(bundle, "lang string, total binary").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.total)
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(totals.items()) if v.any()}


def classify(prototypes: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and cosine of every text; ``und`` and 0 without letters or prototypes."""
    vectors = text_vectors(data, offsets)
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    cosines = np.stack([vectors @ p for p in prototypes.values()] or [np.zeros(len(vectors))], axis=1)
    empty = ~vectors.any(axis=1) | (not prototypes)
    best = np.where(empty, len(names) - 1, cosines.argmax(axis=1))
    return names[best], np.where(empty, 0, np.clip(cosines.max(axis=1), 0, 1)).astype(np.float64)


def languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    The whole text is read.  Null texts and texts without letters are ``und`` with
    score 0; equal cosines go to the first language in alphabetical order.  Other
    columns are ignored, and repeated rows and null ids pass through.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                found, score = classify(prototypes, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, type=pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(name, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                yield part.filter(pa.array(classify(prototypes, data, offsets)[0] != UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from ``lang`` outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = languages(docs, fit_prototypes(docs.where(in_training())))
    return found.select("doc_id", (~in_training()).alias("held_out"), "lang_pred", "score")
