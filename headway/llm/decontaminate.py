"""Documents that contain benchmark questions, re-parameterised ones included.

Texts are read in three ways: as their literal words, and as templates in which
numbers, units after numbers and capitalised names become typed placeholders, once
with names inside sentences only and once with those that begin a sentence too.
Numbers may be spelled out, and several in a row are one placeholder.  Windows of
eight words are hash-joined between documents and benchmark, each reading with its
like.  A stretch of a document counts by the question's words that its matching windows
cover, so added or missing words only break the windows around them.  The placeholders
must agree: one value in the question always stands for one value in the document.

Documents pass a bitmap of the benchmark's windows, sized by their number, before
anything is shuffled; the join after it is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.words import hashes_at, mix, text_slices, word_starts
from headway.session import read_table

WINDOW, SHORTEST = 8, 5
#: Least share of words in a template's window that are no placeholders: with capitals
#: that begin a sentence counted as words, and without them.
LITERALS, PLAIN = 0.5, 0.4
#: A question of n words is found by n / 3 words and these, or by all of its words.
SURE_WORDS = 6
#: Most words added or missing between two matching windows of one stretch.
MOST_ADDED = 8
#: Bits for each key of the benchmark, and most bits in all: 16 MB, with a weaker filter beyond.
KEY_BITS, MOST_BITS = 16, 1 << 27
NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
)
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years percent dollar dollars euro euros cent cents degree degrees meter meters metre metres mile miles "
    "kilometer kilometers kilometre kilometres gram grams kilogram kilograms liter liters litre litres pound pounds inch inches foot feet"
)
_WORDLIKE = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_DIGIT = np.array([48 <= c <= 57 for c in range(256)])
_UPPER = np.array([65 <= c <= 90 for c in range(256)])
_BREAK = np.array([chr(c) in '.!?:"\n' for c in range(256)])
_SCHEMA = "id long, reading int, place int, key long, size int, slots array<long>"
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (0xA1, 0xB2, 0xC3))


def _hash_words(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), dtype=np.uint8)
    inside = _WORDLIKE[data]
    return hashes_at(data, inside, word_starts(inside, np.array([0, len(data)])))


_UNIT_HASHES, _NUMBER_HASHES = _hash_words(UNITS), _hash_words(NUMBERS)


class Reading(NamedTuple):
    """Forms of all words in one reading, which of them are placeholders, what they stand for, and the row offsets."""

    forms: np.ndarray
    slot: np.ndarray
    values: np.ndarray
    at: np.ndarray


def template(data: np.ndarray, offsets: np.ndarray) -> list[Reading]:
    """The three readings of the texts.

    A point or comma between digits belongs to the number.  The first reading
    has no placeholders; in the second a capital counts as a name unless it begins a
    sentence, a line or the text; in the third it always does.
    """
    inside, digit = _WORDLIKE[data], _DIGIT[data]
    inside[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    starts = word_starts(inside, offsets)
    at = np.searchsorted(starts, offsets)
    words = hashes_at(data, inside, starts)
    first = data[starts]
    upper = _UPPER[first] | ((first == 0xC3) & (data[np.minimum(starts + 1, max(len(data) - 1, 0))] < 0x9F))
    begins = np.zeros(len(starts) + 1, dtype=bool)
    begins[at[:-1]] = True
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data] & ~inside)])
    begins[1:-1] |= breaks[starts[1:]] > breaks[starts[:-1]]
    begins = begins[:-1]
    number = _DIGIT[first] | np.isin(words, _NUMBER_HASHES)
    after = np.zeros(len(words), dtype=bool)
    after[1:] = number[:-1] & ~begins[1:]
    unit = after & ~number & np.isin(words, _UNIT_HASHES)
    heads = np.flatnonzero(~(after & number))
    values = words
    if len(heads):
        rank = np.arange(len(words)) - np.repeat(heads, np.diff(heads, append=len(words)))
        values = np.add.reduceat(np.where(rank > 0, mix(words + rank.astype(np.uint64)), words), heads)
    places = np.searchsorted(heads, at)
    readings = [Reading(words, np.zeros(len(words), dtype=bool), words, at)]
    for name in (upper & ~begins & ~unit & ~number, upper & ~unit & ~number):
        forms = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
        readings.append(Reading(forms[heads], (number | unit | name)[heads], values, places))
    return readings


def _windows(readings: list[Reading], size: int, wanted: Callable) -> Iterator[tuple]:
    """``(row, reading, place, key, slots)`` of the windows of ``size`` words whose key ``wanted`` accepts."""
    inner = None
    for reading, (forms, slot, values, at) in enumerate(readings):
        count = len(forms) - size + 1
        if count <= 0:
            continue
        row = np.searchsorted(at, np.arange(len(forms)), "right") - 1
        whole = row[:count] == row[size - 1 :]
        key = np.zeros(count, dtype=np.uint64)
        for k in range(size):
            key = key * np.uint64(0x9E3779B97F4A7C15) + forms[k : k + count]
        key = mix(key + np.uint64(size + (WINDOW + 1) * reading))
        filled = np.concatenate([[0], np.cumsum(slot)])
        literal = size - (filled[size:] - filled[:-size])
        if reading < 2:
            telling = inner = literal >= LITERALS * size
        else:
            telling = inner & (literal >= PLAIN * size)
        for i in np.flatnonzero(telling & whole & wanted(key)):
            span = slice(i, i + size)
            slots = values[span][slot[span]].view(np.int64).tolist()
            yield int(row[i]), reading, int(i - at[row[i]]), int(key[i : i + 1].view(np.int64)[0]), slots


_ARROW = pa.schema(
    [
        ("id", pa.int64()), ("reading", pa.int32()), ("place", pa.int32()),
        ("key", pa.int64()), ("size", pa.int32()), ("slots", pa.list_(pa.int64())),
    ]
)


def _document_windows(texts: DataFrame, sizes: list[int], wanted: Callable) -> DataFrame:
    """Windows of ``texts(id, text)`` in the given sizes whose key ``wanted`` accepts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                ids, readings = part.column("id").to_pylist(), template(data, offsets)
                rows = [
                    {"id": ids[row], "reading": reading, "place": place, "key": key, "size": size, "slots": slots}
                    for size in sizes
                    for row, reading, place, key, slots in _windows(readings, size, wanted)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return texts.mapInArrow(cut, _SCHEMA)


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every question; one of five to seven words is a single window, a shorter one has none."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string")).where("id IS NOT NULL").distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                for part, data, offsets in text_slices(batch.slice(row, 1)):
                    item, readings = part.column("id")[0].as_py(), template(data, offsets)
                    lengths = [min(WINDOW, len(r.forms)) for r in readings]
                    for size in {n for n in lengths if n >= SHORTEST}:
                        for _, reading, place, key, slots in _windows(readings, size, lambda k: True):
                            if lengths[reading] == size:
                                rows.append({"id": item, "reading": reading, "place": place, "key": key, "size": size, "slots": slots})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return items.mapInArrow(cut, _SCHEMA)


def _bitmap(questions: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The questions' keys as set bits and their window sizes; the driver receives at most ``MOST_BITS / 32`` short rows."""
    by_size = questions.groupBy("size").agg(F.count("*").alias("keys")).collect()
    bits = min(MOST_BITS, max(1 << 16, 1 << (KEY_BITS * sum(r["keys"] for r in by_size)).bit_length()))
    bit = F.col("key").bitwiseAND(bits - 1)
    words = questions.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast((key & {bits - 1}) & 31 AS INT)))").alias("bits")
    ).toArrow()
    table = np.zeros(bits // 32, dtype=np.uint32)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table, sorted(r["size"] for r in by_size)


def _covered(places: F.Column) -> F.Column:
    """Number of words that the windows at an array of places cover."""
    end = lambda place: place + F.col("size")
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    step = lambda sum_, place: F.struct(
        (sum_["words"] + end(place) - F.greatest(sum_["end"], place)).alias("words"), end(place).alias("end")
    )
    return F.aggregate(F.array_sort(places), start, step)["words"]


def _agree(pairs: F.Column) -> F.Column:
    """True if every value of the question stands for one value in the document."""
    return F.size(F.array_distinct(pairs["slots"])) == F.size(pairs)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, matched, coverage, exact``: a row for each question found in a document.

    ``matched`` words of the question are covered by windows that occur in one stretch
    of the document, which is ``coverage`` of its words in the same reading; a third of the
    words and six more are needed, or all.  The reading with the highest coverage
    counts.  ``exact`` tells that no placeholder differs.  Documents without a question
    have no row.

    Whole texts are read.  Null and empty texts hold nothing; null ids are left
    out; questions under five words, and template windows that are mostly placeholders,
    are too common to count.  Repeated rows give one result.  Other columns are ignored.
    """
    questions = _question_windows(benchmark)
    bits, sizes = _bitmap(questions)
    last = np.uint64(len(bits) * 32 - 1)

    def known(keys: np.ndarray) -> np.ndarray:
        bit = keys & last
        return bits[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1 == 1

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where("id IS NOT NULL")
    found = _document_windows(texts, sizes, known).select(
        F.col("id").alias("doc_id"), "reading", F.col("place").alias("at"), "key", "size", F.col("slots").alias("values")
    )
    asked = questions.select(F.col("id").alias("item_id"), "reading", "place", "key", "size", "slots")
    total = (
        asked.groupBy("item_id", "reading", "size")
        .agg(F.collect_set("place").alias("places"))
        .select("item_id", "reading", _covered(F.col("places")).alias("words"))
    )
    # Windows at one shift follow each other word by word; nearby shifts belong to one stretch.
    question = ["doc_id", "item_id", "reading", "size"]
    in_order = Window.partitionBy(*question).orderBy("shift")
    shifts = (
        found.join(asked, ["key", "size", "reading"])
        .groupBy(*question, (F.col("at") - F.col("place")).alias("shift"))
        .agg(
            F.collect_set("place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "values")))).alias("pairs"),
        )
        .withColumn("begins", F.coalesce(F.col("shift") - F.lag("shift").over(in_order) > MOST_ADDED, F.lit(True)))
        .withColumn("stretch", F.count_if("begins").over(in_order))
    )
    alone = shifts.select(*question, "places", "pairs")
    together = (
        shifts.groupBy(*question, "stretch")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
        )
        .drop("stretch")
    )
    return (
        alone.union(together)
        .where(_agree(F.col("pairs")))
        .select(
            "doc_id", "item_id", "reading", _covered(F.col("places")).alias("matched"),
            F.forall("pairs", lambda pair: pair["slots"] == pair["values"]).alias("exact"),
        )
        .join(total, ["item_id", "reading"])
        .where(F.col("matched") >= F.least(F.col("words"), SURE_WORDS + F.col("words") / 3))
        .withColumn("coverage", F.col("matched") / F.col("words"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("coverage", "exact", "matched")).alias("best"))
        .select("doc_id", "item_id", "best.matched", "best.coverage", "best.exact")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
