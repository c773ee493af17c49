"""Document fingerprints from closed syncmers.

Of all runs of 64 characters, those count whose least inner run of eight characters
stands at either edge.  That choice looks at nothing outside the run, so equal
passages give equal anchors wherever they stand, at most 57 characters apart.  A
fingerprint lists a text's anchors in order, each as two hex digits for the step from
the anchor before and four for its hash.  Two fingerprints are as alike as their
anchors that match in the same order, so words put in or left out in between cost
only the anchors next to them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.words import mix, text_bytes

RUN, INNER = 64, 8
SPAN = RUN - INNER
ROWS = 200
_BASE = 0x9E3779B97F4A7C15


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values, built from runs of half the width."""
    size = 1
    while size < width:
        values = values[: len(values) - size] * np.uint64(pow(_BASE, size, 2**64)) + values[size:]
        size *= 2
    return mix(values)


def fingerprint(text: str) -> str:
    """Fingerprint of a whole text; a text shorter than a run has one anchor, an empty one none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if len(points) < RUN:
        if not len(points):
            return ""
        padded = np.concatenate([points, np.zeros(RUN - len(points), dtype=np.uint64)])
        return f"00{int(_rolled(padded, RUN)[0]) >> 48:04x}"
    inner = _rolled(points, INNER)
    least, size = inner, 1
    while size * 2 <= SPAN + 1:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    rest = SPAN + 1 - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[SPAN:]))
    anchors = _rolled(points, RUN)[at] >> np.uint64(48)
    steps = np.diff(at, prepend=0).astype(np.uint64)
    packed = (steps << np.uint64(16) | anchors).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    return packed.tobytes().hex()


def _anchors(mark: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchor hashes and the place where each first stands."""
    table = np.frombuffer(bytes.fromhex(mark), dtype=np.uint8).reshape(-1, 3).astype(np.int64)
    hashes, first = np.unique(table[:, 1] << 8 | table[:, 2], return_index=True)
    return hashes, np.cumsum(table[:, 0])[first]


def _longest_rise(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for place in places.tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends)


def likeness(one: str, other: str) -> float:
    """From 0 to 1: the most anchors that match in the same order, as a share of all distinct ones."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    (left, left_at), (right, right_at) = _anchors(one), _anchors(other)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    matched = _longest_rise(right_at[j][np.argsort(left_at[i])])
    return matched / (len(left) + len(right) - matched)


def with_fingerprints(table: DataFrame, texts: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``table`` with its text columns replaced by fingerprints and likenesses.

    ``texts`` maps each text column to the name of its fingerprint; ``pairs`` maps each
    new column to the two fingerprints it compares.  Whole texts are read.  A null text
    counts as empty; two empty texts are fully alike.  Other columns, repeated rows and
    nulls in them pass through.  A name in ``texts`` or ``pairs`` must not be a column
    that stays.
    """
    kept = [c for c in table.columns if c not in texts]
    clash = {*texts.values(), *pairs} & set(kept)
    if clash:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name in kept]
    schema = ", ".join([*fields, *(f"`{c}` string" for c in texts.values()), *(f"`{c}` double" for c in pairs)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS):
                batch = whole.slice(k, ROWS)
                marks: dict[str, list[str]] = {}
                for column, name in texts.items():
                    data, at = text_bytes(batch, column)
                    raw = data.tobytes()
                    marks[name] = [fingerprint(raw[a:b].decode("utf-8", "replace")) for a, b in zip(at[:-1], at[1:])]
                scores = [pa.array([likeness(a, b) for a, b in zip(marks[x], marks[y])], type=pa.float64()) for x, y in pairs.values()]
                columns = [*(batch.column(c) for c in kept), *(pa.array(m, type=pa.string()) for m in marks.values()), *scores]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *marks, *pairs])

    return table.mapInArrow(mark, schema)
