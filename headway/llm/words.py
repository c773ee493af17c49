"""Words of whole texts as 64-bit hashes, computed for many texts at once.

The helpers work on Arrow string columns inside ``mapInArrow`` tasks.  Texts are
taken in slices of a few megabytes, so a task's memory does not grow with its
partition; only a single text longer than a slice is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[65:91] = values[97:123]  # A-Z read as a-z
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    values[space] = 0
    return values, space


BYTE_VALUES, SPACE = _byte_tables()


@lru_cache(maxsize=1)
def _powers(log2: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(1 << log2, base, dtype=np.uint64) for base in (_STEP, _BACK))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and the row offsets into them; a null text has no bytes."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch, each with the column's UTF-8 bytes and the row offsets into them."""
    data, ends = text_bytes(batch, column)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which a run of bytes marked in ``inside`` begins; runs end with their text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def hashes_at(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the run of marked bytes at every start, letters A-Z lower-cased."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(max(21, int(len(data)).bit_length()))
    return mix(np.add.reduceat(BYTE_VALUES[data] * inside * up[: len(data)], starts) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word between white space, and the row offsets into them."""
    inside = ~SPACE[data]
    starts = word_starts(inside, offsets)
    return hashes_at(data, inside, starts), np.searchsorted(starts, offsets)
