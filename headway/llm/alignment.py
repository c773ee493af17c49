"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

The tokens of a text fall into groups at the bytes where a token of both tokenizers ends.
A stretch of a text gives a *fragment*: the tokens before its first common end (the group
may have begun earlier), its closed groups, and the tokens after its last common end (the
group may end later).  Joining fragments is associative, so very long texts are cut into
byte ranges that different tasks tokenize, and their fragments are joined as a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.session import new_run_dir, read_table

#: Texts above this many bytes are cut into ranges of that length.
RANGE_BYTES = 65_536
#: Fragments joined by one task at a time.
FAN_IN = 8
#: Link counts are sent to every task up to this many rows of 24 bytes; more are joined by a shuffle.
SENT_ROWS = 2_000_000
OUTPUT_BYTES = 8_000_000
#: How the byte-level vocabulary cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast form of A cannot read in one piece.
_BLANK = re.compile(r"\s{100000}")
#: A single space between printable ASCII characters: a token of either kind begins there.
_SEAM = re.compile(rb"(?<=[!-~])(?= [!-~])")


@dataclass(frozen=True)
class Fragment:
    """Tokens of a byte range, as text: ids joined by commas, sides by ``|``, groups by ``;``.

    Without a common end (``cut`` false) all tokens are in ``head_a`` and ``head_b``.
    ``links`` counts the pairs of tokens that end together, keyed by ``a << 32 | b``.
    """

    exact: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    cut: bool = False
    head_a: str = ""
    head_b: str = ""
    closed: str = ""
    tail_a: str = ""
    tail_b: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def groups(self) -> str:
        """The groups of a whole text."""
        return ";".join(filter(None, (self.head_a and f"{self.head_a}|{self.head_b}", self.closed)))


def _listed(*ids: str) -> str:
    return ",".join(filter(None, ids))


def join_fragments(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges; ``Fragment()`` is neutral."""
    pairs, at = np.unique(np.concatenate([left.pairs, right.pairs]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, at, np.concatenate([left.times, right.times]))
    head_a, head_b, tail_a, tail_b = left.head_a, left.head_b, right.tail_a, right.tail_b
    closed = [left.closed, right.closed]
    if not left.cut:
        head_a, head_b = _listed(head_a, right.head_a), _listed(head_b, right.head_b)
    elif right.cut:
        closed.insert(1, f"{_listed(left.tail_a, right.head_a)}|{_listed(left.tail_b, right.head_b)}")
    else:
        tail_a, tail_b = _listed(left.tail_a, right.head_a), _listed(left.tail_b, right.head_b)
    return Fragment(
        left.exact and right.exact, left.n_a + right.n_a, left.n_b + right.n_b, left.n_groups + right.n_groups,
        left.cut or right.cut, head_a, head_b, ";".join(filter(None, closed)), tail_a, tail_b, pairs, times,
    )


class TokenizerPair:
    """A byte-level BPE vocabulary (A, ``tokenizer.json``) and a sentencepiece model (B)."""

    def __init__(self, byte_json: bytes, piece_model: bytes):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        content = json.loads(byte_json)
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary = {
            bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
        }
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.slow_a = Tokenizer.from_buffer(byte_json)
        self.slow_a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size_b = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(size_b)
        ]
        self.length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.length_a[i] = len(token)
        self.length_b = np.array([len(token) for token in self.bytes_b])
        # Decimal ids followed by the sign that comes after them, padded with zero bytes.
        ids = range(max(len(self.length_a), size_b))
        self.written = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], dtype="S")

    def _text(self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """Closed groups as text: each group's A ids, then its B ids."""
        ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        out = np.empty(len(ids_a) + len(ids_b), self.written.dtype)
        out[np.arange(len(ids_a)) + np.append(0, ends_b)[group_a]] = self.written[cut_a.astype(np.int8), ids_a]
        out[np.arange(len(ids_b)) + ends_a[group_b]] = self.written[2 * cut_b.astype(np.int8), ids_b]
        return out.tobytes().translate(None, b"\0")[:-1].decode("ascii")

    def fragment(self, text: str, skip: int = 0, take: int | None = None) -> Fragment:
        """The fragment of the tokens of ``text`` that end within ``take`` bytes after the first ``skip``.

        ``text`` begins with a space, at the start of the document or at a seam.
        """
        blank = len(text) > 100_000 and _BLANK.search(text)
        ids_a = np.array(self.slow_a.encode(text, add_special_tokens=False).ids if blank else self.a.encode_ordinary(text), np.int64)
        found = self.b.encode(text[1:])
        ids_b, raw = np.array(found, np.int64), text.encode()
        if b"".join(map(self.bytes_b.__getitem__, found)) != raw:
            return Fragment(exact=False)
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        last = len(raw) if take is None else skip + take
        if skip or last < len(raw):
            a, b = (slice(*np.searchsorted(ends, [skip, last], "right")) for ends in (ends_a, ends_b))
            ids_a, ends_a, ids_b, ends_b = ids_a[a], ends_a[a], ids_b[b], ends_b[b]
        ending = np.zeros(last + 1, np.int8)
        ending[ends_a] += 1
        ending[ends_b] += 1
        cut_a, cut_b = ending[ends_a] == 2, ending[ends_b] == 2
        at_a, at_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)

        def ids(values: np.ndarray) -> str:
            return ",".join(map(str, values.tolist()))

        if not len(at_a):
            return Fragment(n_a=len(ids_a), n_b=len(ids_b), head_a=ids(ids_a), head_b=ids(ids_b))
        first_a, first_b, end_a, end_b = at_a[0] + 1, at_b[0] + 1, at_a[-1] + 1, at_b[-1] + 1
        pairs, times = np.unique(ids_a[at_a] << 32 | ids_b[at_b], return_counts=True)
        closed = self._text(ids_a[first_a:end_a], ids_b[first_b:end_b], cut_a[first_a:end_a], cut_b[first_b:end_b])
        return Fragment(
            True, len(ids_a), len(ids_b), len(at_a), True, ids(ids_a[:first_a]), ids(ids_b[:first_b]), closed,
            ids(ids_a[end_a:]), ids(ids_b[end_b:]), pairs, times,
        )


@lru_cache(maxsize=1)
def tokenizer_pair(byte_json: bytes, piece_model: bytes) -> TokenizerPair:
    """The pair, built once in each Python process."""
    return TokenizerPair(byte_json, piece_model)


def byte_ranges(text: str, length: int) -> Iterator[tuple[str, int, int]]:
    """``(text, skip, take)`` for ranges of about ``length`` bytes of a text that begins with a space.

    Each piece reaches from the seam before its range to the seam after it, so that its
    tokens are those of the whole text.  Where no seam is near, the range reaches to the next one.
    """
    raw, near = text.encode(), min(length // 2, 4_096)
    low, start = 0, 0  # the range's first byte, and the seam at or before it
    while low < len(raw):
        high = min(low + length, len(raw))
        before = [seam.start() for seam in _SEAM.finditer(raw, high - near, high + 2)]
        after = _SEAM.search(raw, high)
        end = after.start() if after else len(raw)
        if not before or end - high > near:
            high, before = end, [end]
        yield raw[start:end].decode(), low - start, high - low
        low, start = high, before[-1]


_FRAGMENT = {
    "exact": pa.bool_(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "cut": pa.bool_(),
    "head_a": pa.string(), "head_b": pa.string(), "closed": pa.string(), "tail_a": pa.string(),
    "tail_b": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
}
_PIECE_SQL = "row long, doc_id long, part long, text string, skip long, take long"
_FRAGMENT_SQL = (
    "row long, doc_id long, part long, exact boolean, n_a long, n_b long, n_groups long, cut boolean, head_a string, "
    "head_b string, closed string, tail_a string, tail_b string, pairs array<long>, times array<long>"
)
_ALIGNED_SQL = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
)


def _batches(rows: Iterator[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with their sizes as batches of a bounded size."""
    held, size = [], 0
    for row, length in rows:
        held.append(row)
        size += length
        if size > OUTPUT_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _schema(**more: pa.DataType) -> pa.Schema:
    return pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *more.items()])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(0, batch.num_rows, 100):
            yield from batch.slice(k, 100).to_pylist()


def _whole(row: dict, fragment: Fragment) -> tuple[dict, int]:
    found = fragment if fragment.exact else Fragment()
    groups = found.groups()
    out = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "groups": groups, "pairs": found.pairs, "times": found.times}
    return {"row": row["row"], "doc_id": row["doc_id"], **out}, len(groups) + 16 * len(found.pairs)


def aligned(docs: DataFrame, byte_json: bytes, piece_model: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Both tokenizers' groups for every row of ``docs(doc_id, text)``.

    Returns ``row`` (a number of the input row), ``doc_id``, the token and group counts,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group) and the pairs of
    tokens that end together with how often they do (``pairs`` as ``a << 32 | b``, ``times``).
    A reads a space and the text, B the text (it adds the space itself).  Texts that are
    null or empty, or that B does not give back byte by byte, have no tokens.  Rows with
    equal ids stay apart; other columns are ignored.
    """
    whole = _schema(n_a=pa.int64(), n_b=pa.int64(), n_groups=pa.int64(), groups=pa.string(), pairs=pa.list_(pa.int64()), times=pa.list_(pa.int64()))
    partial = _schema(part=pa.int64(), **_FRAGMENT)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_json, piece_model)
        return _batches((_whole(row, pair.fragment(f" {row['text']}") if row["text"] else Fragment()) for row in _rows(batches)), whole)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple[dict, int]]:
            for row in _rows(batches):
                for part, (text, skip, take) in enumerate(byte_ranges(f" {row['text']}", range_bytes)):
                    yield {**row, "part": part, "text": text, "skip": skip, "take": take}, len(text)

        return _batches(pieces(), _schema(part=pa.int64(), text=pa.string(), skip=pa.int64(), take=pa.int64()))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_json, piece_model)

        def fragments() -> Iterator[tuple[dict, int]]:
            for row in _rows(batches):
                found = pair.fragment(row["text"], row["skip"], row["take"])
                yield {"row": row["row"], "doc_id": row["doc_id"], "part": row["part"], **vars(found)}, 6 * len(row["text"])

        return _batches(fragments(), partial)

    def joined(step: Callable[[dict, Fragment], dict], schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
        def join(table: pa.Table) -> pa.Table:
            rows = sorted(table.to_pylist(), key=lambda row: row["part"])
            parts = [Fragment(**{k: np.array(row[k], np.int64) if k in ("pairs", "times") else row[k] for k in _FRAGMENT}) for row in rows]
            return pa.Table.from_pylist([step(rows[0], reduce(join_fragments, parts))], schema=schema)

        return join

    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    short = narrow.where(~long).mapInArrow(align, _ALIGNED_SQL)
    longest = narrow.agg(F.max(F.octet_length("text"))).first()[0] or 0
    if longest <= range_bytes:
        return short
    fragments = narrow.where(long).mapInArrow(cut, _PIECE_SQL).repartition("row", "part").mapInArrow(tokenize, _FRAGMENT_SQL)
    ranges = -(-(longest + 1) // range_bytes)
    while ranges > FAN_IN:
        up = joined(lambda row, found: {"row": row["row"], "doc_id": row["doc_id"], "part": row["part"] // FAN_IN, **vars(found)}, partial)
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("next")).applyInArrow(up, _FRAGMENT_SQL)
        ranges = -(-ranges // FAN_IN)
    return short.union(fragments.groupBy("row").applyInArrow(joined(lambda row, found: _whole(row, found)[0], whole), _ALIGNED_SQL))


def link_counts(found: DataFrame) -> DataFrame:
    """``pair, n, best`` of all documents: how often two tokens end together, and whether no
    token of A ends together with that token of B more often."""
    counted = found.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counted.select("pair", "n", (F.col("n") == most).alias("best"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers agree on each text of ``documents``, with the weight of its links.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.  ``n_best`` counts the links to the token of A that the token of B is
    most often linked with in all documents, ``count_sum`` adds up how often each link occurs there.
    """
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    folder = new_run_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = aligned(read_table(spark, data_dir, "documents"), *files)
    found.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    link_counts(found).write.parquet(f"{folder}/links")
    counts = spark.read.parquet(f"{folder}/links")
    if counts.count() <= SENT_ROWS:
        counts = F.broadcast(counts)
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    weights = (
        links.join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    )
    return found.join(weights, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
